"""Shared building blocks of the report plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions import measures as M
from retailstar.sources.star import Star


def typed(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Project ``columns`` in order, each cast to its declared type."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def month_start(col: str = "order_date") -> Column:
    return F.trunc(F.col(col), "month")


def month_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def distinct_per_product(star: Star, column: str, alias: str) -> DataFrame:
    """Per product_id the number of distinct values of a fact column.

    Lines are dealt by product and value before they are made distinct, so a
    task holds its share of the values and not those of a whole input file.
    """
    values = star.fact_sales.select("product_id", column).repartition("product_id", column).distinct()
    return values.groupBy("product_id").agg(F.count(column).alias(alias))


def product_totals(star: Star, with_distinct: bool = False) -> DataFrame:
    """Per product_id sums over its lines, joined to the product hierarchy.

    The fact is aggregated on product_id before the join (partial aggregation
    runs map-side, so a best-selling product costs no more than any other),
    and only one row per product meets the dimension join.
    """
    aggs = [
        M.n_lines("transactions"),
        M.units("units"),
        M.revenue("revenue"),
        M.profit("profit"),
        F.max("order_date").alias("last_sale_date"),
        F.count("profit").alias("_n_profit"),
        F.sum(F.when(F.col("profit") < 0, 1).otherwise(0)).cast("bigint").alias("loss_transactions"),
        F.sum(F.when(F.col("profit") < 0, F.col("profit"))).alias("_losses"),
    ]
    per_product = star.fact_sales.groupBy("product_id").agg(*aggs)
    if with_distinct:
        for column, alias in (("order_id", "orders"), ("customer_id", "customers")):
            per_product = per_product.join(distinct_per_product(star, column, alias), "product_id")
    return per_product.join(star.product_hierarchy(), "product_id")


def customer_totals(star: Star, join_dim: bool = True) -> DataFrame:
    """Per customer_id: orders, units, revenue, profit, line count and dates."""
    per_customer = star.fact_sales.groupBy("customer_id").agg(
        M.n_orders("orders"),
        M.units("units"),
        M.revenue("revenue"),
        M.profit("profit"),
        M.sales_count("_n_sales"),
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
    )
    if not join_dim:
        return per_customer
    cust = star.dim("dim_customer").select("customer_id", "customer_code", "customer_name", "segment")
    return per_customer.join(cust, "customer_id")


def by_id_desc(value: str, key: str) -> list[Column]:
    """Highest ``value`` first, ties to the lower ``key``."""
    return [F.col(value).desc_nulls_last(), F.col(key).asc()]
