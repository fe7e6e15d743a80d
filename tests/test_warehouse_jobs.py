"""Quarter close, merged dimensions, master data, CSV tables and baskets on small made-up stars."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from retailstar.operators import loading
from retailstar.operators.loading import publish_warehouse, read_warehouse_table
from retailstar.operators.master_data import load_master_data
from retailstar.schema import CORRECTIONS_SCHEMA, EXTRACT_SCHEMA, STAR_TABLES
from retailstar.sources.csv_tables import load_csv_warehouse, write_csv_table
from tests.builders import CUSTOMERS, D, line, make_star
from tests.test_loading import ext


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


# -- quarter close -----------------------------------------------------------------

def closing_inputs(spark):
    star = make_star(spark, [line(1), line(2, sales="20.00"), line(3, order_date=dt.date(2023, 2, 1), sales="5.00")])
    when = dt.datetime(2024, 10, 1)
    corrections = spark.createDataFrame([
        (1, 1, "update", None, D("12.50"), None, None, None, when, None), (2, 3, "DELETE", None, None, None, None, None, when, None),
        (3, 4, "DELETE", None, None, None, None, None, when, None),  # this id will be given to an appended line
    ], CORRECTIONS_SCHEMA)
    extract = spark.createDataFrame([ext(1, order_date="2023-01-05", ship_date="2023-01-06"), ext(2), ext(3, market="XX")],
                                    EXTRACT_SCHEMA)
    return star, extract, corrections


BRIDGE = [
    ("2023-01", D("30.00"), D("20.00"), D("2.50"), D("52.50"), D("5.00"), 3),
    ("2023-02", D("5.00"), D("0.00"), D("-5.00"), D("0.00"), D("0.00"), 0),
    ("2024-10", D("0.00"), D("20.00"), D("0.00"), D("20.00"), D("3.00"), 1),
]


# -- merged dimensions ---------------------------------------------------------------


# -- master data ---------------------------------------------------------------------

def test_master_data_comes_from_unloadable_lines_too_and_only_once(spark, tmp_path):
    root = str(tmp_path)
    publish_warehouse(make_star(spark, [line(1)]), root)
    extract = spark.createDataFrame([
        ext(5, customer_code="new-1 ", customer_name="Later", product_code="P-1"),
        ext(4, customer_code="NEW-1", customer_name="First ", quantity="none", product_code="P-1"),  # the line is no good
        ext(6, customer_code="C-1", product_code="NEW-P", sub_category="No such"),  # no known subcategory: no product
        ext(7, customer_code=" ", product_code="new-q", market="XX", city="Elsewhere"),  # no customer, no place
        ext(8, customer_code="NEW-2", customer_name="x" * 256, product_code="P-1", city="Ghent", market="euw"),
    ], EXTRACT_SCHEMA)
    assert rows_of(load_master_data(extract, root)) == [
        ("customer", "NEW-1", 4, "First ", "Consumer"), ("location", "GHENT|OHIO|UNITED STATES", 4, "Central", "2"),
        ("product", "NEW-Q", 6, "Oak Chair", "1")]
    assert load_master_data(extract, root).isEmpty()
    assert read_warehouse_table(spark, root, "fact_sales").count() == 1
    assert read_warehouse_table(spark, root, "dim_customer").count() == len(CUSTOMERS) + 1
    # A later load numbers its rows after the added ones.
    loading.incremental_sales_append(spark.createDataFrame([ext(9, customer_code="NEW-3", product_code="P-1")], EXTRACT_SCHEMA), root)
    assert read_warehouse_table(spark, root, "dim_customer").agg(F.max("customer_id")).first()[0] == 5


# -- CSV tables ----------------------------------------------------------------------

def test_csv_tables_keep_every_value(spark, tmp_path):
    names = ["", " both ", 'say "hi", then\nleave', "back\\slash", "\\N", "\\n", "a\r\nb\rc", '"', ",", "é ü", "\\", "\\\\s"]
    customers = [(i, f"C-{i}", name, "Consumer", dt.datetime(2024, 3, 31, 1, 30, 0, i) if i % 2 else None) for i, name in enumerate(names)]
    star = make_star(spark, [line(1, shipping_cost=None), line(2, sales="-0.01")], dim_customer=customers)
    for name in STAR_TABLES:
        write_csv_table(star.table(name), f"{tmp_path}/csv/{name}.csv")
    loaded = load_csv_warehouse(spark, f"{tmp_path}/csv", f"{tmp_path}/warehouse")
    for name in STAR_TABLES:
        assert [tuple(r) for r in loaded.table(name).orderBy(loaded.table(name).columns[0]).collect()] == [
            tuple(r) for r in star.table(name).orderBy(star.table(name).columns[0]).collect()], name


# -- baskets -------------------------------------------------------------------------


# -- file layout ---------------------------------------------------------------------

def test_fact_files_cover_separate_dates(spark, tmp_path):
    lines = [line(i, order_date=dt.date(2023, 1, 1) + dt.timedelta(days=i * 7 % 200)) for i in range(200)]
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish_warehouse(make_star(spark, lines), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    fact = read_warehouse_table(spark, str(tmp_path), "fact_sales")
    spans = fact.groupBy(F.input_file_name().alias("f")).agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).orderBy("a").collect()
    assert len(spans) > 3 and all(x.b <= y.a for x, y in zip(spans, spans[1:]))
