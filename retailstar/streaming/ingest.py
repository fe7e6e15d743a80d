"""Continuous ingest of the daily extract files.

The stream reads extract files as they land (fixed all-text schema), drops
redelivered copies of a line, validates every line with the same rules as a
batch load, and in each micro-batch appends

* accepted lines to ``accepted.parquet`` and rejected ones, with their reason,
  to ``quarantine.parquet``;
* per-order partial sums to ``order_totals.parquet``, from which daily revenue
  per market is merged on read. A late line adds its own partial sum, so no
  earlier month is read or written again, however late it arrives.

Redelivered copies are found in ``seen_lines.parquet``, the ids of all lines
taken so far. Copies of a line are identical rows and so share its batch_id, by
which the ids are partitioned: a micro-batch reads only the ids of the batches
it brings, and there is no time limit after which a copy or a late line is lost.

Exactly once: the source progress lives in the stream's checkpoint, and every
write replaces only partitions named by the micro-batch's epoch (dynamic
partition overwrite). A micro-batch replayed after a failure ignores the ids of
its own epoch and rewrites its own partitions instead of adding rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstar.operators.loading import (
    Lookups, distinct_lines, incremental_sales_append, quarantine_rows, split_extract, type_lines,
)
from retailstar.sources.extract import read_extract_stream

SEEN_SCHEMA = "extract_line_id bigint, batch_id string, epoch bigint"


def _paths(out_root: str) -> dict[str, str]:
    names = ["accepted", "quarantine", "seen_lines", "order_totals"]
    return {name: f"{out_root.rstrip('/')}/{name}.parquet" for name in names}


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Replace only the partitions present in ``df``.

    The rebalance hint groups rows by partition value before the write and
    lets adaptive execution split a large partition and merge small ones, so
    each partition gets a few right-sized files instead of one per task.
    """
    (df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def new_lines(batch: DataFrame, seen_path: str, epoch_id: int) -> DataFrame:
    """The micro-batch's lines that no earlier epoch has taken, each once."""
    lines = distinct_lines(batch)
    try:
        seen = batch.sparkSession.read.schema(SEEN_SCHEMA).parquet(seen_path)
    except AnalysisException:  # the first micro-batch
        return lines
    # The join on the partition column prunes the ids to the batches at hand.
    seen = seen.where(F.col("epoch") != epoch_id).select("batch_id", "extract_line_id")
    return lines.join(seen, ["batch_id", "extract_line_id"], "left_anti")


def order_totals(accepted: DataFrame) -> DataFrame:
    """Partial sums per order, day and market; those of several micro-batches add up."""
    return accepted.groupBy("order_date", "market_code", "order_id").agg(
        F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("lines"),
    )


def daily_market_revenue(totals: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders and lines per (order_date, market_code) from partial sums per order."""
    return totals.groupBy("order_date", "market_code").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.countDistinct("order_id").alias("orders"), F.sum("lines").alias("lines"),
    )


def process_micro_batch(batch: DataFrame, epoch_id: int, lookups: Lookups, out_root: str,
                        star_root: str | None = None) -> None:
    """Validate the new lines of one micro-batch and write them, their ids and their partial sums.

    With ``star_root``, the new lines are also appended to the star there by
    the incremental load, which resolves customer, product and place ids and
    skips lines it has applied if the micro-batch is replayed.
    """
    paths = _paths(out_root)
    # Typed once for all the tables below.
    fresh = type_lines(new_lines(batch, paths["seen_lines"], epoch_id), lookups).persist()
    try:
        if fresh.isEmpty():
            return
        if star_root is not None:
            incremental_sales_append(fresh.select(*batch.columns), star_root)
        accepted, quarantined = split_extract(fresh)
        market_codes = lookups.dim_market.select("market_id", "market_code")
        epoch = F.lit(epoch_id).cast("bigint")
        lines = accepted.join(F.broadcast(market_codes), "market_id").select(
            "extract_line_id", "batch_id", "extracted_at", "order_id",
            F.col("t_order_date").alias("order_date"), F.col("t_ship_date").alias("ship_date"),
            F.col("n_customer_code").alias("customer_code"), F.col("n_product_code").alias("product_code"),
            "market_code", F.col("t_quantity").alias("quantity"), F.col("t_sales").alias("sales"),
            F.col("t_discount").alias("discount"), F.col("t_profit").alias("profit"),
            F.col("t_shipping_cost").alias("shipping_cost"), epoch.alias("epoch"),
        )
        _overwrite_partitions(lines, paths["accepted"], "epoch")
        _overwrite_partitions(order_totals(lines).withColumn("epoch", epoch), paths["order_totals"], "epoch")
        _overwrite_partitions(quarantine_rows(quarantined).withColumn("epoch", epoch), paths["quarantine"], "epoch")
        _overwrite_partitions(fresh.select("extract_line_id", "batch_id", epoch.alias("epoch")), paths["seen_lines"],
                              "batch_id", "epoch")
    finally:
        fresh.unpersist()


def start_extract_ingest(
    spark: SparkSession,
    landing_dir: str,
    lookups: Lookups,
    out_root: str,
    checkpoint_location: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    star_root: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are done.

    ``star_root``, when given, is a warehouse whose fact and dimensions each
    micro-batch is appended to.
    """
    writer = (
        read_extract_stream(spark, landing_dir, files_per_trigger).writeStream
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(lambda df, epoch: process_micro_batch(df, epoch, lookups, out_root, star_root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """The accepted lines written so far, one row per extract line."""
    df = spark.read.parquet(_paths(out_root)["accepted"])
    return df.select(
        F.col("extract_line_id").cast("bigint"), F.col("batch_id").cast("string"),
        F.col("order_id").cast("string"), F.col("order_date").cast("date"),
        F.col("sales").cast("decimal(12,2)"), F.col("profit").cast("decimal(12,2)"),
    )


def daily_market_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Daily revenue per market, merged from the partial sums written so far."""
    df = daily_market_revenue(spark.read.parquet(_paths(out_root)["order_totals"]))
    return df.select(
        F.col("order_date").cast("date"), F.col("market_code").cast("string"),
        F.col("revenue").cast("decimal(22,2)"), F.col("profit").cast("decimal(22,2)"),
        F.col("orders").cast("bigint"), F.col("lines").cast("bigint"),
    )
