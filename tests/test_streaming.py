"""The ingest stream gives the same rows as a batch load, across a stop and restart.

The extract rows are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from retailstar.operators.loading import Lookups, split_extract, type_extract
from retailstar.schema import EXTRACT_SCHEMA
from retailstar.streaming.ingest import (
    daily_market_revenue, daily_market_totals, ingested_lines, order_totals, process_micro_batch, start_extract_ingest,
)
from tests.builders import make_star
from tests.test_loading import ext


def day_files():
    """Three daily files; line 2 is delivered again a day later, line 5 is a late order."""
    first = [ext(1, batch="EXT-1"), ext(2, batch="EXT-1", sales="7.00")]
    second = [ext(2, batch="EXT-1", sales="7.00"), ext(3, batch="EXT-2", market="XX"),
              ext(4, batch="EXT-2", customer_code="CU-4")]
    third = [ext(5, batch="EXT-3", order_date="2019-05-01", ship_date="2019-05-03"),
             ext(6, batch="EXT-3", market="EUW", city="Lyon", state="Rhone", country="France")]
    stamp = {0: dt.datetime(2024, 10, 3, 4), 1: dt.datetime(2024, 10, 4, 4), 2: dt.datetime(2024, 10, 5, 4)}
    out = []
    for i, rows in enumerate([first, second, third]):
        fixed = []
        for r in rows:
            # The redelivered copy keeps its first arrival time, as identical rows do.
            when = stamp[0] if r[0] in (1, 2) else stamp[i]
            fixed.append((r[0], r[1], when) + r[3:])
        out.append(fixed)
    return out


def test_stream_restart_matches_batch(spark, tmp_path):
    lookups = Lookups.from_star(make_star(spark, []))
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = day_files()
    spark.createDataFrame(files[0], EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_extract_ingest(spark, landing, lookups, out, ckpt).awaitTermination()
    for rows in files[1:]:
        spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_extract_ingest(spark, landing, lookups, out, ckpt).awaitTermination()

    every = spark.createDataFrame([r for rows in files for r in rows], EXTRACT_SCHEMA)
    accepted, _ = split_extract(type_extract(every, lookups))
    want = sorted(r[0] for r in accepted.select("extract_line_id").collect())
    got = ingested_lines(spark, out).collect()
    assert sorted(r["extract_line_id"] for r in got) == want == [1, 2, 4, 5, 6]

    codes = lookups.dim_market.select("market_id", "market_code")
    batch_daily = daily_market_revenue(order_totals(
        accepted.join(codes, "market_id").select(
            F.col("t_order_date").alias("order_date"), "market_code", "order_id",
            F.col("t_sales").alias("sales"), F.col("t_profit").alias("profit"))
    ))
    key = ["order_date", "market_code"]
    assert sorted(tuple(r) for r in daily_market_totals(spark, out).orderBy(*key).collect()) == sorted(
        tuple(r) for r in batch_daily.select(*key, "revenue", "profit", "orders", "lines").collect())


def test_stream_appends_to_the_star_once(spark, tmp_path):
    from retailstar.operators.loading import publish_warehouse, read_warehouse_table

    base = make_star(spark, [])
    lookups = Lookups.from_star(base)
    star_root = str(tmp_path / "wh")
    publish_warehouse(base, star_root)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for rows in day_files():
        spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_extract_ingest(spark, landing, lookups, out, ckpt, star_root=star_root).awaitTermination()
    fact = read_warehouse_table(spark, star_root, "fact_sales")
    assert fact.count() == 5 and fact.select("sale_id").distinct().count() == 5


def test_late_files_count_once_and_a_replay_changes_nothing(spark, tmp_path):
    lookups, out = Lookups.from_star(make_star(spark, [])), str(tmp_path)

    def arrive(epoch, *rows):
        process_micro_batch(spark.createDataFrame(list(rows), EXTRACT_SCHEMA), epoch, lookups, out)
        lines = sorted(r["extract_line_id"] for r in ingested_lines(spark, out).collect())
        days = {str(r["order_date"]): (str(r["revenue"]), r["orders"], r["lines"]) for r in daily_market_totals(spark, out).collect()}
        return lines, days

    def late(row, days):  # the whole file arrives so much earlier or later
        return (*row[:2], row[2] + dt.timedelta(days=days), *row[3:])

    first = arrive(0, ext(1, batch="EXT-9"), ext(2, batch="EXT-9", order_id="NAM-2024-2"))
    assert first == ([1, 2], {"2024-10-02": ("40.00", 2, 2)})
    # Sixty days behind the newest file, with a copy of a line taken before and one within the file.
    behind = [late(ext(3, batch="EXT-1"), -60), late(ext(3, batch="EXT-1"), -60), ext(1, batch="EXT-9"), ext(4, market="XX")]
    second = arrive(1, *behind)
    assert second == ([1, 2, 3], {"2024-10-02": ("60.00", 2, 3)})
    assert arrive(1, *behind) == second  # the same micro-batch again, as after a failure
    assert arrive(2, *behind) == second
    assert spark.read.parquet(f"{out}/quarantine.parquet").count() == 1
