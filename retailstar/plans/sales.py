"""Core sales reports: headline totals and revenue by year, customer,
segment, category, product, region, ship mode, discount band and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import labels as LB
from retailstar.functions import measures as M
from retailstar.functions import sqltext as Q
from retailstar.operators.ranking import top_n
from retailstar.plans.common import by_id_desc, customer_totals, product_totals, typed
from retailstar.sources.star import Star


def sales_totals(star: Star) -> DataFrame:
    """One row: orders, units, revenue, profit, mean profit per line, margin."""
    agg = star.fact_sales.agg(
        M.n_orders("total_orders"),
        M.units("total_units_sold"),
        M.revenue("total_revenue"),
        M.profit("total_profit"),
        F.count("profit").alias("_n"),
    )
    out = agg.select(
        "total_orders", "total_units_sold", "total_revenue", "total_profit",
        M.money_mean("total_profit", "_n").alias("avg_profit_per_sale"),
        M.pct("total_profit", "total_revenue").alias("overall_profit_margin_pct"),
    )
    return typed(out, [
        ("total_orders", "bigint"), ("total_units_sold", "bigint"), ("total_revenue", M.MONEY_SUM),
        ("total_profit", M.MONEY_SUM), ("avg_profit_per_sale", M.MONEY_MEAN),
        ("overall_profit_margin_pct", M.PCT),
    ])


def load_totals_check(star: Star) -> DataFrame:
    """Control totals of a load: revenue, profit and distinct orders."""
    out = star.fact_sales.agg(
        M.revenue("total_revenue"), M.profit("total_profit"), M.n_orders("total_orders")
    )
    return typed(out, [("total_revenue", M.MONEY_SUM), ("total_profit", M.MONEY_SUM), ("total_orders", "bigint")])


def sales_by_year(star: Star) -> DataFrame:
    out = (
        star.fact_sales.groupBy(F.year("order_date").alias("year"))
        .agg(M.n_orders("orders"), M.units("units_sold"), M.revenue("revenue"), M.profit("profit"))
        .orderBy("year")
    )
    return typed(out, [("year", "int"), ("orders", "bigint"), ("units_sold", "bigint"),
                       ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM)])


def top_customers(star: Star, n: int | None = 10) -> DataFrame:
    """The n customers with the highest revenue (ties to the lower id)."""
    ranked = top_n(customer_totals(star), n, by_id_desc("revenue", "customer_id"))
    return typed(
        ranked.withColumnsRenamed({"orders": "total_orders", "units": "total_units",
                                   "revenue": "total_revenue", "profit": "total_profit"}),
        [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
         ("total_orders", "bigint"), ("total_units", "bigint"), ("total_revenue", M.MONEY_SUM),
         ("total_profit", M.MONEY_SUM)],
    )


def top_customers_brief(star: Star, n: int | None = 10) -> DataFrame:
    ranked = top_n(customer_totals(star), n, by_id_desc("revenue", "customer_id"))
    return typed(
        ranked.withColumnsRenamed({"revenue": "total_revenue"}),
        [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
         ("total_revenue", M.MONEY_SUM), ("orders", "bigint")],
    )


def sales_by_segment(star: Star) -> DataFrame:
    """Per segment text; distinct counts are per segment."""
    agg = (
        star.sales_with_customers("order_id", "sales", "profit")
        .groupBy("segment")
        .agg(M.n_customers("unique_customers"), M.n_orders("total_orders"),
             M.revenue("total_revenue"), M.profit("total_profit"))
    )
    out = agg.withColumn("profit_margin_pct", M.pct("total_profit", "total_revenue")).orderBy(
        F.col("total_revenue").desc(), "segment"
    )
    return typed(out, [("segment", "string"), ("unique_customers", "bigint"), ("total_orders", "bigint"),
                       ("total_revenue", M.MONEY_SUM), ("total_profit", M.MONEY_SUM),
                       ("profit_margin_pct", M.PCT)])


def sales_by_category(star: Star) -> DataFrame:
    agg = (
        star.sales_with_products("order_id", "quantity", "sales", "profit")
        .groupBy("category_id", "category_name")
        .agg(M.n_orders("orders"), M.units("units_sold"), M.revenue("revenue"), M.profit("profit"))
    )
    out = agg.withColumn("profit_margin_pct", M.pct("profit", "revenue")).orderBy(
        F.col("revenue").desc(), "category_name"
    )
    return typed(out, [("category_name", "string"), ("orders", "bigint"), ("units_sold", "bigint"),
                       ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM), ("profit_margin_pct", M.PCT)])


def top_products(star: Star, n: int | None = 10) -> DataFrame:
    ranked = top_n(product_totals(star), n, by_id_desc("revenue", "product_id"))
    return typed(
        ranked.withColumnsRenamed({"units": "units_sold", "revenue": "total_revenue", "profit": "total_profit"}),
        [("product_id", "bigint"), ("product_name", "string"), ("subcategory_name", "string"),
         ("category_name", "string"), ("units_sold", "bigint"), ("total_revenue", M.MONEY_SUM),
         ("total_profit", M.MONEY_SUM)],
    )


def sales_by_region(star: Star) -> DataFrame:
    """Per region text, pooled across markets; a place without a market still counts."""
    loc = star.dim("dim_location").select("location_id", "region")
    agg = (
        star.fact_sales.select("location_id", "order_id", "sales", "profit")
        .join(loc, "location_id")
        .groupBy("region")
        .agg(M.n_orders("orders"), M.revenue("revenue"), M.profit("profit"))
    )
    out = agg.withColumn("profit_margin_pct", M.pct("profit", "revenue")).orderBy(F.col("revenue").desc(), "region")
    return typed(out, [("region", "string"), ("orders", "bigint"), ("revenue", M.MONEY_SUM),
                       ("profit", M.MONEY_SUM), ("profit_margin_pct", M.PCT)])


def sales_by_ship_mode(star: Star) -> DataFrame:
    """Orders, revenue and actual mean days to ship per mode, beside the expected days.

    Aggregated on ship_mode_id first; the five-row mode table joins the result.
    """
    per_mode = star.fact_sales.groupBy("ship_mode_id").agg(
        M.n_orders("orders"), M.revenue("revenue"),
        F.sum(M.days_to_ship()).alias("_days"), F.count(M.days_to_ship()).alias("_n_days"),
    )
    modes = star.lookup("dim_ship_mode").select("ship_mode_id", "ship_mode_name", "ship_rating", "avg_delivery_days")
    out = (
        per_mode.join(modes, "ship_mode_id")
        .withColumn("actual_avg_delivery_days", M.days_mean("_days", "_n_days"))
        .orderBy(F.col("ship_rating").asc_nulls_last(), "ship_mode_id")
    )
    return typed(out, [("ship_mode_name", "string"), ("avg_delivery_days", "int"), ("orders", "bigint"),
                       ("revenue", M.MONEY_SUM), ("actual_avg_delivery_days", M.DAYS_MEAN)])


def discount_bands(star: Star) -> DataFrame:
    band = LB.ladder(F.col("discount"), LB.DISCOUNT_BANDS_5, LB.DISCOUNT_BANDS_5_ELSE)
    agg = star.fact_sales.groupBy(band.alias("discount_band")).agg(
        M.n_lines("sale_count"), M.revenue("revenue"), M.profit("profit"),
        F.count("profit").alias("_n"), F.min("discount").alias("_min_discount"),
    )
    out = agg.withColumn("avg_profit", M.money_mean("profit", "_n")).orderBy("_min_discount")
    return typed(out, [("discount_band", "string"), ("sale_count", "bigint"), ("revenue", M.MONEY_SUM),
                       ("profit", M.MONEY_SUM), ("avg_profit", M.MONEY_MEAN)])


def monthly_summary(star: Star, year: int = 2023) -> DataFrame:
    """Month by month for one calendar year (a date range, so it reaches the scan)."""
    lines = star.fact_sales.where(
        F.col("order_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    )
    agg = lines.groupBy(F.month("order_date").alias("month_num")).agg(
        M.n_orders("orders"), M.units("units"), M.revenue("revenue"), M.profit("profit")
    )
    out = agg.withColumn(
        "month_name", F.date_format(F.make_date(F.lit(year), F.col("month_num"), F.lit(1)), "MMMM")
    ).orderBy("month_num")
    return typed(out, [("month_name", "string"), ("month_num", "int"), ("orders", "bigint"),
                       ("units", "bigint"), ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM)])


def load_reconciliation(star: Star) -> DataFrame:
    """Row count of each of the nine star tables, repeats included."""
    from retailstar.schema import STAR_TABLES

    parts = [
        star.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return typed(out, [("table_name", "string"), ("row_count", "bigint")])


# ---------------------------------------------------------------------------
# DuckDB statements of what these reports return (independent checks).
# ---------------------------------------------------------------------------

SALES_TOTALS_SQL = f"""
SELECT count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       {Q.money_mean('sum(profit)', 'count(profit)')} AS avg_profit_per_sale,
       {Q.pct('sum(profit)', 'sum(sales)')} AS overall_profit_margin_pct
FROM fact_sales"""

LOAD_TOTALS_CHECK_SQL = """
SELECT CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       count(DISTINCT order_id) AS total_orders
FROM fact_sales"""

SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM fact_sales GROUP BY 1 ORDER BY 1"""

_CUSTOMER_SUMS = """
SELECT f.customer_id, c.customer_name, c.segment, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit
FROM fact_sales f JOIN dim_customer c USING (customer_id)
GROUP BY f.customer_id, c.customer_name, c.segment"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, segment, orders AS total_orders, units AS total_units,
       revenue AS total_revenue, profit AS total_profit
FROM ({_CUSTOMER_SUMS}) ORDER BY revenue DESC, customer_id LIMIT 10"""

TOP_CUSTOMERS_BRIEF_SQL = f"""
SELECT customer_id, customer_name, segment, revenue AS total_revenue, orders
FROM ({_CUSTOMER_SUMS}) ORDER BY revenue DESC, customer_id LIMIT 10"""

SALES_BY_SEGMENT_SQL = f"""
SELECT segment, count(DISTINCT customer_id) AS unique_customers, count(DISTINCT order_id) AS total_orders,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       {Q.pct('sum(profit)', 'sum(sales)')} AS profit_margin_pct
FROM fact_sales JOIN dim_customer USING (customer_id) GROUP BY segment"""

SALES_BY_CATEGORY_SQL = f"""
SELECT category_name, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
       {Q.pct('sum(profit)', 'sum(sales)')} AS profit_margin_pct
FROM fact_sales JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id) GROUP BY category_id, category_name"""

TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_name, subcategory_name, category_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit
FROM fact_sales JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id)
GROUP BY product_id, product_name, subcategory_name, category_name
ORDER BY total_revenue DESC, product_id LIMIT 10"""

SALES_BY_REGION_SQL = f"""
SELECT region, count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit, {Q.pct('sum(profit)', 'sum(sales)')} AS profit_margin_pct
FROM fact_sales JOIN dim_location USING (location_id) GROUP BY region"""

SALES_BY_SHIP_MODE_SQL = f"""
SELECT ship_mode_name, avg_delivery_days, count(DISTINCT order_id) AS orders,
       CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       {Q.days_mean('sum(ship_date - order_date)', 'count(*)')} AS actual_avg_delivery_days
FROM fact_sales JOIN dim_ship_mode USING (ship_mode_id)
GROUP BY ship_mode_id, ship_mode_name, avg_delivery_days"""

DISCOUNT_BANDS_SQL = f"""
SELECT band AS discount_band, count(*) AS sale_count, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit, {Q.money_mean('sum(profit)', 'count(profit)')} AS avg_profit
FROM (SELECT *, CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.2 THEN 'Low (1-20%)'
                     WHEN discount <= 0.4 THEN 'Medium (21-40%)' WHEN discount <= 0.6 THEN 'High (41-60%)'
                     ELSE 'Very High (61%+)' END AS band FROM fact_sales)
GROUP BY band"""

MONTHLY_SUMMARY_SQL = """
SELECT monthname(min(order_date)) AS month_name, CAST(month(order_date) AS INTEGER) AS month_num,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM fact_sales WHERE year(order_date) = 2023 GROUP BY month(order_date)"""

LOAD_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["fact_sales", "dim_customer", "dim_product", "dim_location", "dim_market",
              "dim_category", "dim_subcategory", "dim_ship_mode", "dim_order_priority"]
)
