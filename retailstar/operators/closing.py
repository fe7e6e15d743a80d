"""Closing a quarter: corrections, new lines and the bridge from opening to closing revenue.

A close works in its own folder and never touches its input. It goes through
three steps and records each one in ``close_steps.parquet`` once the step's
tables are written:

1. ``corrected``: the given star with the corrections applied to its fact, and
   the audit log;
2. ``appended``: the accepted extract lines with their new customers, products
   and places, and the quarantine;
3. ``explained``: the revenue bridge per month.

A close that stopped is called again with the same folder. It skips the
recorded steps and repeats the open one, whose writes replace what the stopped
attempt left, so the result is the same as without a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.audit import audit_log_rows, batch_is_small, corrected_fact, corrections_in_effect
from retailstar.operators.loading import (
    INITIAL_LOAD, JUDGED_EXTRACT_CTE, cents_sql, incremental_sales_append, publish_warehouse, read_log,
    read_warehouse_table, table_path,
)
from retailstar.operators.ranking import with_global_position
from retailstar.sources.star import Star

STEPS_TABLE = "close_steps"
BRIDGE_TABLE = "revenue_bridge"


def _recorded_steps(spark: SparkSession, root: str) -> set[str]:
    steps = read_log(spark, root, STEPS_TABLE)
    return set() if steps is None else {r["step"] for r in steps.collect()}


def _record_step(spark: SparkSession, root: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("append").parquet(table_path(root, STEPS_TABLE))


def apply_corrections_step(star: Star, corrections: DataFrame, root: str) -> None:
    """Write the star with its corrected fact, and the audit log with ids in order of change."""
    small = batch_is_small(corrections)
    effects = corrections_in_effect(star.fact_sales, corrections, small).checkpoint(eager=True)
    publish_warehouse(star.with_fact(corrected_fact(star.fact_sales, effects, small)), root)
    log = audit_log_rows(effects)
    numbered, _ = with_global_position(log, [F.col("changed_at").asc(), F.col("correction_id").asc()], "log_id")
    numbered.select("log_id", *log.columns).write.mode("overwrite").parquet(table_path(root, "audit_log"))


def revenue_bridge(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Per order month: opening revenue, what new lines and corrections change, and the closing totals.

    ``closing`` has the column load_batch, which tells the lines of the opening
    fact from those loaded since.
    """
    given = opening.select("order_date", "sales", "profit", F.lit("opening").alias("_part"))
    new = closing.select("order_date", "sales", "profit",
                         F.when(F.col("load_batch") == INITIAL_LOAD, "kept").otherwise("added").alias("_part"))

    def total(column: str, *parts: str):
        amount = F.sum(F.when(F.col("_part").isin(*parts), F.col(column)))
        return F.coalesce(amount, F.lit(0)).cast("decimal(22,2)")

    months = given.unionByName(new).groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
    opened, kept, added = (total("sales", p) for p in ("opening", "kept", "added"))
    return months.agg(
        opened.alias("opening_revenue"), added.alias("added_revenue"),
        (kept - opened).cast("decimal(22,2)").alias("correction_change"),
        total("sales", "kept", "added").alias("closing_revenue"),
        total("profit", "kept", "added").alias("closing_profit"),
        F.count_if(F.col("_part") != "opening").alias("closing_lines"),
    ).orderBy("order_month")


def close_quarter(star: Star, extract: DataFrame, corrections: DataFrame, root: str) -> DataFrame:
    """Close the quarter in the folder ``root`` and return the revenue bridge, one row per order month."""
    spark = star.spark
    done = _recorded_steps(spark, root)
    if "corrected" not in done:
        apply_corrections_step(star, corrections, root)
        _record_step(spark, root, "corrected")
    if "appended" not in done:
        incremental_sales_append(extract, root)
        _record_step(spark, root, "appended")
    if "explained" not in done:
        bridge = revenue_bridge(star.fact_sales, read_warehouse_table(spark, root, "fact_sales"))
        bridge.write.mode("overwrite").parquet(table_path(root, BRIDGE_TABLE))
        _record_step(spark, root, "explained")
    return spark.read.parquet(table_path(root, BRIDGE_TABLE))


# ---------------------------------------------------------------------------
# DuckDB statement of what the job returns (an independent check).
# ---------------------------------------------------------------------------

QUARTER_END_CLOSE_SQL = f"""{JUDGED_EXTRACT_CTE},
effects AS (
  SELECT sale_id, bool_or(kind = 'DELETE') AS gone,
         last(sales ORDER BY requested_at, correction_id) FILTER (WHERE kind = 'UPDATE' AND sales IS NOT NULL) AS sales,
         last(profit ORDER BY requested_at, correction_id) FILTER (WHERE kind = 'UPDATE' AND profit IS NOT NULL) AS profit
  FROM (SELECT *, upper(trim(change_type)) AS kind FROM sale_corrections) WHERE kind IN ('UPDATE', 'DELETE') GROUP BY 1),
parts AS (
  SELECT f.order_date, f.sales AS opening, 0 AS added, NOT coalesce(e.gone, false) AS stays,
         coalesce(e.sales, f.sales) AS sales, coalesce(e.profit, f.profit) AS profit
  FROM fact_sales f LEFT JOIN effects e USING (sale_id)
  UNION ALL
  SELECT t_order_date, 0, t_sales, true, t_sales, {cents_sql('profit')} FROM judged WHERE reject_reason IS NULL)
SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(sum(opening) AS DECIMAL(22,2)) AS opening_revenue,
       CAST(sum(added) AS DECIMAL(22,2)) AS added_revenue,
       CAST(coalesce(sum(sales) FILTER (WHERE stays), 0) - sum(opening) - sum(added) AS DECIMAL(22,2)) AS correction_change,
       CAST(coalesce(sum(sales) FILTER (WHERE stays), 0) AS DECIMAL(22,2)) AS closing_revenue,
       CAST(coalesce(sum(profit) FILTER (WHERE stays), 0) AS DECIMAL(22,2)) AS closing_profit,
       count(*) FILTER (WHERE stays) AS closing_lines
FROM parts GROUP BY 1"""
