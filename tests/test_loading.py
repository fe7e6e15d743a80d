"""Extract acceptance rules, dimension keys, initial load and incremental append.

Every extract row here is made up for the tests, including the malformed ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailstar.functions.text import normal_form, normal_form_py
from retailstar.operators import loading
from retailstar.operators.loading import (
    Lookups,
    dimension_keys,
    extract_quarantine,
    incremental_sales_append,
    publish_warehouse,
    read_warehouse_table,
    split_extract,
    type_extract,
    warehouse_initial_load,
)
from retailstar.schema import EXTRACT_SCHEMA, EXTRACT_TEXT_COLUMNS
from retailstar.sources.star import load_star
from tests.builders import make_star

GOOD = dict(
    order_id="NAM-2024-1", order_date="2024-10-02", ship_date="2024-10-04", ship_mode="Ground",
    order_priority="Normal", customer_code="CU-1", customer_name="Test Buyer", segment="Consumer",
    city="Springfield", state="Ohio", country="United States", region="Central", market="NAM",
    product_code="PR-1", product_name="Oak Chair", category="Furnishings", sub_category="Chairs",
    quantity="2", sales="20.00", discount="0.1", profit="3.00", shipping_cost="1.50",
)


def ext(line_id, batch="EXT-20241003", **changes):
    values = dict(GOOD, **changes)
    return (line_id, batch, dt.datetime(2024, 10, 3, 4, 0)) + tuple(values[c] for c in EXTRACT_TEXT_COLUMNS)


CASES = [
    (ext(1), None),
    (ext(2, customer_code="  "), "missing_field"),
    (ext(3, sales=None), "missing_field"),
    (ext(4, order_date="2024-13-02"), "bad_value"),
    (ext(5, order_date="05.11.2024"), "bad_value"),
    (ext(6, ship_date="2023-02-30"), "bad_value"),
    (ext(7, quantity="two"), "bad_value"),
    (ext(8, sales="1,234.50"), "bad_value"),
    (ext(9, shipping_cost="abc"), "bad_value"),
    (ext(10, market="XX"), "unknown_lookup"),
    (ext(11, ship_mode="Drone"), "unknown_lookup"),
    (ext(12, sub_category="Paper"), "unknown_lookup"),  # exists, but under another category
    (ext(13, product_name="y" * 256), "too_long"),
    (ext(14, sales="-5.00"), "Error: Sales amount cannot be negative"),
    (ext(15, ship_date="2024-10-01"), "Error: Ship date cannot be before order date"),
    (ext(16, discount="1.05"), "Error: Discount cannot exceed 100%"),
    (ext(17, quantity="0"), "range:quantity"),
    (ext(18, discount="-0.1"), "range:discount"),
    (ext(19, ship_mode="ground ", market="nam", customer_code="cu-1 ", shipping_cost=""), None),
    (ext(20, sales="20.005"), None),
]


@pytest.fixture()
def lookups(spark):
    return Lookups.from_star(make_star(spark, []))


def test_each_rule_and_its_order(spark, lookups):
    extract = spark.createDataFrame([c for c, _ in CASES] + [CASES[0][0]], EXTRACT_SCHEMA)  # line 1 twice
    got = {r["extract_line_id"]: r["reject_reason"] for r in extract_quarantine(extract, lookups).collect()}
    want = {c[0]: reason for c, reason in CASES if reason is not None}
    assert got == want


def test_accepted_and_quarantined_partition_the_distinct_lines(spark, lookups):
    extract = spark.createDataFrame([c for c, _ in CASES] * 2, EXTRACT_SCHEMA)
    accepted, quarantined = split_extract(type_extract(extract, lookups))
    ids_a = {r[0] for r in accepted.select("extract_line_id").collect()}
    ids_q = {r[0] for r in quarantined.select("extract_line_id").collect()}
    assert not ids_a & ids_q and ids_a | ids_q == {c[0] for c, _ in CASES}
    typed = {r["extract_line_id"]: r for r in accepted.collect()}
    assert str(typed[20]["t_sales"]) == "20.01"  # four-decimal money rounds half away from zero
    assert typed[19]["t_shipping_cost"] is None


def test_dimension_keys_fold_spellings(spark, lookups):
    extract = spark.createDataFrame([ext(1), ext(19, ship_mode="ground ", market="nam", customer_code="cu-1 "),
                                     ext(30, city="SPRINGFIELD ")], EXTRACT_SCHEMA)
    accepted, _ = split_extract(type_extract(extract, lookups))
    got = {(r["dimension"], r["natural_key"]): r["line_count"] for r in dimension_keys(accepted).collect()}
    assert got == {("customer", "CU-1"): 3, ("product", "PR-1"): 3,
                   ("location", "SPRINGFIELD|OHIO|UNITED STATES"): 3}


def test_initial_load_round_trip(spark, lookups, tmp_path):
    extract = spark.createDataFrame([c for c, _ in CASES] + [ext(40, customer_code="CU-2", city="Lyon")],
                                    EXTRACT_SCHEMA)
    root = str(tmp_path / "wh")
    loaded = warehouse_initial_load(extract, lookups, root, dt.datetime(2024, 10, 5))
    rows = {r["extract_line_id"]: r for r in loaded.collect()}
    assert set(rows) == {1, 19, 20, 40}
    assert rows[19]["customer_code"] == "CU-1"
    star = load_star(spark, root)
    assert star.dim_customer.count() == 2 and star.dim_location.count() == 2 and star.dim_product.count() == 1
    total = star.fact_sales.agg(F.sum("sales")).first()[0]
    assert str(total) == "80.01"


def test_incremental_append_laws(spark, tmp_path):
    base = make_star(spark, [])
    root = str(tmp_path / "wh")
    publish_warehouse(base, root)
    # Known customer C-1 in another spelling, a new customer twice, a new product, a known place.
    extract = spark.createDataFrame([
        ext(1, customer_code="c-1 ", product_code="P-1", city="Springfield"),
        ext(2, customer_code="NEW-9", product_code="P-1"),
        ext(3, customer_code="new-9", product_code="P-NEW"),
        ext(4, customer_code="NEW-8", product_code="P-NEW", city="Lyon", state="Rhone", country="France"),
    ], EXTRACT_SCHEMA)
    got = {r["extract_line_id"]: r for r in incremental_sales_append(extract, root).collect()}
    assert got[1]["customer_id"] == 1 and not got[1]["is_new_customer"]
    assert got[2]["customer_id"] == got[3]["customer_id"] and got[2]["is_new_customer"]
    assert got[4]["customer_id"] not in (1, 2, 3, got[2]["customer_id"])
    assert got[1]["product_id"] == 1 and got[3]["is_new_product"] and got[3]["product_id"] == got[4]["product_id"]
    assert got[1]["location_id"] == 1 and got[4]["location_id"] == 2
    # A rerun skips the applied batch and writes nothing twice.
    assert incremental_sales_append(extract, root).count() == 0
    assert load_star(spark, root).fact_sales.count() == 4


def test_fail_mode_writes_nothing(spark, tmp_path):
    base = make_star(spark, [])
    root = str(tmp_path / "wh")
    publish_warehouse(base, root)
    extract = spark.createDataFrame([ext(1), ext(2, market="XX")], EXTRACT_SCHEMA)
    with pytest.raises(ValueError):
        incremental_sales_append(extract, root, on_error="fail")
    assert read_warehouse_table(spark, root, "fact_sales").count() == 0
    assert read_warehouse_table(spark, root, "dim_customer").count() == 3


def test_jobs_see_rows_appended_after_an_earlier_job(spark, tmp_path):
    from retailstar import jobs
    from tests.builders import line

    root = str(tmp_path / "wh")
    publish_warehouse(make_star(spark, [line(1, sales="5.00")]), root)
    before = jobs.load_totals_check(spark, root).first()
    extract = spark.createDataFrame([ext(1), ext(2, sales="1.00")], EXTRACT_SCHEMA)
    incremental_sales_append(extract, root)
    after = jobs.load_totals_check(spark, root).first()
    assert str(before["total_revenue"]) == "5.00" and str(after["total_revenue"]) == "26.00"


def test_ids_continue_across_runs_from_recorded_marks(spark, tmp_path):
    from tests.builders import line

    root = str(tmp_path / "wh")
    publish_warehouse(make_star(spark, [line(7, sales="5.00")]), root)
    first = spark.createDataFrame([ext(1, batch="EXT-1", customer_code="NEW-1")], EXTRACT_SCHEMA)
    second = spark.createDataFrame([ext(2, batch="EXT-2", customer_code="NEW-2")], EXTRACT_SCHEMA)
    a = incremental_sales_append(first, root).first()
    b = incremental_sales_append(second, root).first()
    assert (a["customer_id"], b["customer_id"]) == (4, 5)
    fact = read_warehouse_table(spark, root, "fact_sales")
    assert sorted(r[0] for r in fact.select("sale_id").collect()) == [7, 8, 9]
    marks = spark.read.parquet(f"{root}/key_high_water.parquet")
    latest = {r["table_name"]: r["m"] for r in marks.groupBy("table_name").agg(F.max("max_id").alias("m")).collect()}
    # PR-1 is a new product code (the test star has P-1 to P-5), so it took id 6.
    assert latest == {"fact_sales": 9, "dim_customer": 5, "dim_product": 6, "dim_location": 3}
    quarantine = spark.read.schema("extract_line_id bigint, reject_reason string, load_batch string")
    assert quarantine.parquet(f"{root}/quarantine.parquet").count() == 0


def test_batch_in_two_parts_and_a_stop_halfway(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "star")
    publish_warehouse(make_star(spark, []), root)
    before = read_warehouse_table(spark, root, "fact_sales").count()
    rows = [ext(i, batch="EXT-1", customer_code=f"NEW-{i}") for i in (1, 2, 3)]
    incremental_sales_append(spark.createDataFrame(rows[:1], EXTRACT_SCHEMA), root)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(loading, "record_high_water", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental_sales_append(spark.createDataFrame(rows[:2], EXTRACT_SCHEMA), root)
    incremental_sales_append(spark.createDataFrame(rows, EXTRACT_SCHEMA), root)
    assert read_warehouse_table(spark, root, "fact_sales").count() == before + 3
    new = read_warehouse_table(spark, root, "dim_customer").where("customer_code like 'NEW-%'").collect()
    assert len(new) == len({r.customer_id for r in new}) == 3


def test_a_stopped_load_finishes_without_its_extract(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "star")
    publish_warehouse(make_star(spark, []), root)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(loading, "record_high_water", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental_sales_append(spark.createDataFrame([ext(1), ext(2, market="XX")], EXTRACT_SCHEMA), root)
    done = incremental_sales_append(spark.createDataFrame([ext(3, batch="EXT-2")], EXTRACT_SCHEMA), root, "fail")
    assert sorted(r.extract_line_id for r in done.collect()) == [1, 3]
    assert read_warehouse_table(spark, root, "fact_sales").count() == 2
    assert incremental_sales_append(spark.createDataFrame([], EXTRACT_SCHEMA), root).count() == 0


def test_a_rejected_line_may_be_mended_and_resent(spark, tmp_path):
    root = str(tmp_path / "star")
    publish_warehouse(make_star(spark, []), root)

    def send(*rows):
        return [r.extract_line_id for r in incremental_sales_append(spark.createDataFrame(list(rows), EXTRACT_SCHEMA), root).collect()]

    bad, mended = ext(2, market="XX"), ext(2, batch="EXT-2")
    assert send(ext(1), bad) == [1]
    assert send(ext(1), bad) == []  # quarantined once
    assert spark.read.parquet(f"{root}/quarantine.parquet").count() == 1
    assert send(mended) == [2]
    assert send(mended, bad) == []
    assert read_warehouse_table(spark, root, "fact_sales").count() == 2


def test_all_accents_fold(spark):
    spellings = ["Hu\u1ebf", "HUE ", "M\u00fcnchen", "Mu\u0308nchen"]
    frame = spark.createDataFrame([(s,) for s in spellings], "city string")
    assert [r[0] for r in frame.select(normal_form("city")).collect()] == ["HUE", "HUE", "MUNCHEN", "MUNCHEN"]
    assert [normal_form_py(s) for s in spellings] == ["HUE", "HUE", "MUNCHEN", "MUNCHEN"]


def test_copies_are_dropped_without_aggregating_the_text_columns(spark, lookups):
    # Made-up lines; the first is delivered three times.
    extract = spark.createDataFrame([ext(1), ext(1), ext(2), ext(1)], EXTRACT_SCHEMA)
    lines = loading.type_extract(extract, lookups)
    assert sorted(r["extract_line_id"] for r in lines.collect()) == [1, 2]
    assert "SortAggregate" not in lines._jdf.queryExecution().executedPlan().toString()
