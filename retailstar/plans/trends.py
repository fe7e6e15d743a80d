"""Time-series and mix reports: months, quarters, years, weekdays, seasons,
discount bands and repeat-purchase mix.

Windows here run over one row per month or year with sales, a set bounded by
the calendar span rather than by the data volume, so an unpartitioned window
on it is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.functions import labels as LB
from retailstar.functions import measures as M
from retailstar.functions import sqltext as Q
from retailstar.plans.common import month_start, month_text, typed
from retailstar.sources.star import Star


def _monthly(star: Star) -> DataFrame:
    return star.fact_sales.groupBy(month_start().alias("_month")).agg(
        M.n_orders("orders"), M.units("units"), M.revenue("revenue"), M.profit("profit")
    )


def monthly_trend(star: Star) -> DataFrame:
    out = _monthly(star).select(
        month_text(F.col("_month")).alias("month"), "orders", "units", "revenue", "profit",
        M.pct("profit", "revenue").alias("margin_pct"),
    ).orderBy("month")
    return typed(out, [("month", "string"), ("orders", "bigint"), ("units", "bigint"),
                       ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM), ("margin_pct", M.PCT)])


def monthly_sales_trend(star: Star) -> DataFrame:
    out = star.fact_sales.groupBy(month_start().alias("_month")).agg(
        M.revenue("revenue"), M.profit("profit")
    ).select(month_text(F.col("_month")).alias("month"), "revenue", "profit").orderBy("month")
    return typed(out, [("month", "string"), ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM)])


def monthly_growth(star: Star) -> DataFrame:
    """Growth against the previous month that had sales (empty months are skipped)."""
    monthly = star.fact_sales.groupBy(month_start().alias("_month")).agg(
        M.revenue("revenue"), M.profit("profit"), M.n_orders("orders")
    )
    prev = F.lag("revenue").over(Window.orderBy("_month"))
    out = (
        monthly.withColumn("prev_month_revenue", prev)
        .withColumn("revenue_change", F.col("revenue") - F.col("prev_month_revenue"))
        .withColumn("growth_pct", M.pct("revenue_change", "prev_month_revenue"))
        .withColumn("month", month_text(F.col("_month")))
        .orderBy("_month")
    )
    return typed(out, [("month", "string"), ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM),
                       ("orders", "bigint"), ("prev_month_revenue", M.MONEY_SUM),
                       ("revenue_change", M.MONEY_SUM), ("growth_pct", M.PCT)])


def running_revenue(star: Star) -> DataFrame:
    """Running total and a three-month moving average over months with sales."""
    monthly = star.fact_sales.groupBy(month_start().alias("_month")).agg(M.revenue("monthly_revenue"))
    running = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = Window.orderBy("_month").rowsBetween(-2, Window.currentRow)
    out = (
        monthly.withColumn("running_total", F.sum("monthly_revenue").over(running))
        .withColumn("_s3", F.sum("monthly_revenue").over(last3))
        .withColumn("_n3", F.count("monthly_revenue").over(last3))
        .withColumn("moving_avg_3m", M.rounded_ratio("_s3", "_n3", 2, num_scale=2, dtype=M.MONEY_SUM))
        .withColumn("month", month_text(F.col("_month")))
        .orderBy("_month")
    )
    return typed(out, [("month", "string"), ("monthly_revenue", M.MONEY_SUM),
                       ("running_total", M.MONEY_SUM), ("moving_avg_3m", M.MONEY_SUM)])


def _yearly(star: Star) -> DataFrame:
    return star.fact_sales.groupBy(F.year("order_date").alias("year")).agg(
        M.revenue("revenue"), M.profit("profit")
    )


def yoy_growth(star: Star) -> DataFrame:
    """Growth against the previous year with sales; profit growth divides by the signed value."""
    w = Window.orderBy("year")
    out = (
        _yearly(star)
        .withColumn("prev_year_revenue", F.lag("revenue").over(w))
        .withColumn("prev_year_profit", F.lag("profit").over(w))
        .withColumn("revenue_change", F.col("revenue") - F.col("prev_year_revenue"))
        .withColumn("revenue_growth_pct", M.pct("revenue_change", "prev_year_revenue"))
        .withColumn("profit_growth_pct", M.pct(F.col("profit") - F.col("prev_year_profit"), "prev_year_profit"))
        .orderBy("year")
    )
    return typed(out, [("year", "int"), ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM),
                       ("prev_year_revenue", M.MONEY_SUM), ("revenue_change", M.MONEY_SUM),
                       ("revenue_growth_pct", M.PCT), ("prev_year_profit", M.MONEY_SUM),
                       ("profit_growth_pct", M.PCT)])


def yoy_revenue_brief(star: Star) -> DataFrame:
    out = (
        _yearly(star)
        .withColumn("prev_year", F.lag("revenue").over(Window.orderBy("year")))
        .withColumn("growth_pct", M.pct(F.col("revenue") - F.col("prev_year"), "prev_year"))
        .withColumnRenamed("year", "yr")
        .orderBy("yr")
    )
    return typed(out, [("yr", "int"), ("revenue", M.MONEY_SUM), ("prev_year", M.MONEY_SUM),
                       ("growth_pct", M.PCT)])


def category_mom_growth(star: Star) -> DataFrame:
    """Per category and month with sales, against the category's previous month with sales."""
    monthly = (
        star.sales_with_products("order_date", "sales")
        .groupBy("category_id", "category_name", month_start().alias("_month"))
        .agg(M.revenue("revenue"))
    )
    w = Window.partitionBy("category_id").orderBy("_month")
    out = (
        monthly.withColumn("prev_month", F.lag("revenue").over(w))
        .withColumn("change", F.col("revenue") - F.col("prev_month"))
        .withColumn("growth_pct", M.pct("change", "prev_month"))
        .withColumn("month", month_text(F.col("_month")))
        .orderBy("category_name", "_month")
    )
    return typed(out, [("category_name", "string"), ("month", "string"), ("revenue", M.MONEY_SUM),
                       ("prev_month", M.MONEY_SUM), ("change", M.MONEY_SUM), ("growth_pct", M.PCT)])


def quarterly_performance(star: Star) -> DataFrame:
    agg = star.fact_sales.groupBy(
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
    ).agg(M.n_orders("orders"), M.units("units"), M.revenue("revenue"), M.profit("profit"))
    out = agg.select(
        "year", "quarter", F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter_label"),
        "orders", "units", "revenue", "profit", M.pct("profit", "revenue").alias("margin_pct"),
    ).orderBy("year", "quarter")
    return typed(out, [("year", "int"), ("quarter", "int"), ("quarter_label", "string"),
                       ("orders", "bigint"), ("units", "bigint"), ("revenue", M.MONEY_SUM),
                       ("profit", M.MONEY_SUM), ("margin_pct", M.PCT)])


def sales_by_weekday(star: Star) -> DataFrame:
    """Per weekday of order date, Sunday = 1."""
    agg = star.fact_sales.groupBy(F.dayofweek("order_date").alias("day_num")).agg(
        M.n_orders("orders"), M.revenue("revenue"), M.sales_count("_n"), F.min("order_date").alias("_d")
    )
    out = agg.select(
        F.date_format("_d", "EEEE").alias("day_of_week"), "day_num", "orders", "revenue",
        M.money_mean("revenue", "_n").alias("avg_order_value"),
    ).orderBy("day_num")
    return typed(out, [("day_of_week", "string"), ("day_num", "int"), ("orders", "bigint"),
                       ("revenue", M.MONEY_SUM), ("avg_order_value", M.MONEY_MEAN)])


def seasonal_patterns(star: Star) -> DataFrame:
    """Calendar months pooled across years, with a season label."""
    agg = star.fact_sales.groupBy(F.month("order_date").alias("month_num")).agg(
        M.n_orders("orders"), M.units("units"), M.revenue("revenue"), M.profit("profit"),
        M.sales_count("_n"),
    )
    out = agg.select(
        F.date_format(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)), "MMMM").alias("month_name"),
        "month_num", "orders", "units", "revenue", "profit",
        M.money_mean("revenue", "_n").alias("avg_order_value"),
        M.pct("profit", "revenue").alias("margin_pct"),
        LB.ladder(F.col("month_num"), LB.SEASONS, LB.SEASONS_ELSE).alias("season"),
    ).orderBy("month_num")
    return typed(out, [("month_name", "string"), ("month_num", "int"), ("orders", "bigint"),
                       ("units", "bigint"), ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM),
                       ("avg_order_value", M.MONEY_MEAN), ("margin_pct", M.PCT), ("season", "string")])


def _net(c: str = "sales") -> F.Column:
    """Line revenue net of discount, exact."""
    return F.col(c) * (F.lit(1) - F.col("discount"))


def late_load_report(star: Star, late_days: int = 31) -> DataFrame:
    """Lines per load month and order month, and how many were loaded over late_days days after their order.

    Lines without a load time form one row per order month with no load month.
    """
    load_month, order_month = F.trunc("created_at", "month"), F.trunc("order_date", "month")
    lag = F.datediff(F.col("created_at").cast("date"), F.col("order_date"))
    out = star.fact_sales.groupBy(load_month.alias("_load"), order_month.alias("_order")).agg(
        M.n_lines("lines"), F.count_if(lag > late_days).alias("late_lines"),
    ).select(
        month_text(F.col("_load")).alias("load_month"), month_text(F.col("_order")).alias("order_month"),
        F.months_between("_load", "_order").alias("months_late"), "lines", "late_lines",
    ).orderBy("load_month", "order_month")
    return typed(out, [("load_month", "string"), ("order_month", "string"), ("months_late", "int"),
                       ("lines", "bigint"), ("late_lines", "bigint")])


def discount_impact(star: Star) -> DataFrame:
    cat = LB.ladder(F.col("discount"), LB.DISCOUNT_CATEGORIES_4, LB.DISCOUNT_CATEGORIES_4_ELSE)
    agg = star.fact_sales.groupBy(cat.alias("discount_category")).agg(
        M.n_lines("transaction_count"), M.revenue("gross_revenue"), F.sum(_net()).alias("_net"),
        M.profit("total_profit"), F.count("profit").alias("_n"), F.min("discount").alias("_min"),
    )
    out = agg.select(
        "discount_category", "transaction_count", "gross_revenue",
        M.round_half_up("_net", 2, M.MONEY_SUM).alias("net_revenue"), "total_profit",
        M.money_mean("total_profit", "_n").alias("avg_profit"),
        M.pct("total_profit", "gross_revenue").alias("profit_margin_pct"), "_min",
    ).orderBy("_min")
    return typed(out, [("discount_category", "string"), ("transaction_count", "bigint"),
                       ("gross_revenue", M.MONEY_SUM), ("net_revenue", M.MONEY_SUM),
                       ("total_profit", M.MONEY_SUM), ("avg_profit", M.MONEY_MEAN),
                       ("profit_margin_pct", M.PCT)])


def discount_profitability(star: Star) -> DataFrame:
    band = LB.ladder(F.col("discount"), LB.DISCOUNT_BANDS_6, LB.DISCOUNT_BANDS_6_ELSE)
    agg = star.fact_sales.groupBy(band.alias("discount_band")).agg(
        M.n_lines("transactions"), M.revenue("gross_revenue"), F.sum(_net()).alias("_net"),
        M.profit("total_profit"), F.count("profit").alias("_n"), F.min("discount").alias("_min"),
    )
    health = LB.ratio_ladder(
        F.col("total_profit"), F.col("gross_revenue"), LB.DISCOUNT_HEALTH, LB.DISCOUNT_HEALTH_ELSE
    )
    out = agg.select(
        "discount_band", "transactions", "gross_revenue",
        M.round_half_up("_net", 2, M.MONEY_SUM).alias("net_revenue"), "total_profit",
        M.money_mean("total_profit", "_n").alias("avg_profit_per_transaction"),
        M.pct("total_profit", "gross_revenue").alias("margin_pct"),
        health.alias("discount_health"), "_min",
    ).orderBy("_min")
    return typed(out, [("discount_band", "string"), ("transactions", "bigint"),
                       ("gross_revenue", M.MONEY_SUM), ("net_revenue", M.MONEY_SUM),
                       ("total_profit", M.MONEY_SUM), ("avg_profit_per_transaction", M.MONEY_MEAN),
                       ("margin_pct", M.PCT), ("discount_health", "string")])


def repeat_customer_mix(star: Star) -> DataFrame:
    """Buying customers by how many distinct orders they placed, with their share."""
    per_customer = star.fact_sales.groupBy("customer_id").agg(M.n_orders("order_count"))
    ctype = LB.ladder(F.col("order_count"), LB.CUSTOMER_TYPES, LB.CUSTOMER_TYPES_ELSE)
    mix = per_customer.groupBy(ctype.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.min("order_count").alias("_min")
    )
    # At most four rows, so a window over all of them is trivially small.
    out = mix.withColumn(
        "pct_of_customers", M.count_pct("customer_count", F.sum("customer_count").over(Window.partitionBy()))
    ).orderBy("_min")
    return typed(out, [("customer_type", "string"), ("customer_count", "bigint"), ("pct_of_customers", M.PCT)])


# ---------------------------------------------------------------------------
# DuckDB statements of what these reports return (independent checks).
# ---------------------------------------------------------------------------

_MONTHLY = f"""SELECT {Q.month()} AS month, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit FROM fact_sales GROUP BY 1"""

MONTHLY_TREND_SQL = f"""
SELECT month, orders, units, revenue, profit, {Q.pct('profit', 'revenue')} AS margin_pct
FROM ({_MONTHLY}) ORDER BY month"""

MONTHLY_SALES_TREND_SQL = f"SELECT month, revenue, profit FROM ({_MONTHLY}) ORDER BY month"

MONTHLY_GROWTH_SQL = f"""
SELECT month, revenue, profit, orders, prev AS prev_month_revenue,
       CAST(revenue - prev AS DECIMAL(22,2)) AS revenue_change, {Q.pct('revenue - prev', 'prev')} AS growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev FROM ({_MONTHLY})) ORDER BY month"""

RUNNING_REVENUE_SQL = f"""
SELECT month, revenue AS monthly_revenue,
       CAST(sum(revenue) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(22,2)) AS running_total,
       {Q.rounded_ratio('s3', 'n3', 2, 2, 0, 1, 'DECIMAL(22,2)')} AS moving_avg_3m
FROM (SELECT *, sum(revenue) OVER w AS s3, count(revenue) OVER w AS n3 FROM ({_MONTHLY})
      WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
ORDER BY month"""

_YEARLY = """SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit FROM fact_sales GROUP BY 1"""

YOY_GROWTH_SQL = f"""
SELECT year, revenue, profit, pr AS prev_year_revenue, CAST(revenue - pr AS DECIMAL(22,2)) AS revenue_change,
       {Q.pct('revenue - pr', 'pr')} AS revenue_growth_pct, pp AS prev_year_profit,
       {Q.pct('profit - pp', 'pp')} AS profit_growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY year) AS pr, lag(profit) OVER (ORDER BY year) AS pp FROM ({_YEARLY}))
ORDER BY year"""

YOY_REVENUE_BRIEF_SQL = f"""
SELECT year AS yr, revenue, pr AS prev_year, {Q.pct('revenue - pr', 'pr')} AS growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY year) AS pr FROM ({_YEARLY})) ORDER BY yr"""

CATEGORY_MOM_GROWTH_SQL = f"""
SELECT category_name, month, revenue, prev AS prev_month, CAST(revenue - prev AS DECIMAL(22,2)) AS "change",
       {Q.pct('revenue - prev', 'prev')} AS growth_pct
FROM (SELECT *, lag(revenue) OVER (PARTITION BY category_id ORDER BY month) AS prev
      FROM (SELECT category_id, category_name, {Q.month()} AS month, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue
            FROM fact_sales JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id) GROUP BY 1, 2, 3))
ORDER BY category_name, month"""

QUARTERLY_PERFORMANCE_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       'Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter_label, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit, {Q.pct('sum(profit)', 'sum(sales)')} AS margin_pct
FROM fact_sales GROUP BY 1, 2, 3 ORDER BY 1, 2"""

SALES_BY_WEEKDAY_SQL = f"""
SELECT dayname(min(order_date)) AS day_of_week, CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_num,
       count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       {Q.money_mean('sum(sales)', 'count(sales)')} AS avg_order_value
FROM fact_sales GROUP BY dayofweek(order_date) ORDER BY 2"""

SEASONAL_PATTERNS_SQL = f"""
SELECT monthname(min(order_date)) AS month_name, CAST(month(order_date) AS INTEGER) AS month_num,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
       {Q.money_mean('sum(sales)', 'count(sales)')} AS avg_order_value,
       {Q.pct('sum(profit)', 'sum(sales)')} AS margin_pct,
       CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter' WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(order_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM fact_sales GROUP BY month(order_date) ORDER BY 2"""

DISCOUNT_IMPACT_SQL = f"""
SELECT cat AS discount_category, count(*) AS transaction_count, CAST(sum(sales) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(round(sum(sales * (1 - discount)), 2) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit, {Q.money_mean('sum(profit)', 'count(profit)')} AS avg_profit,
       {Q.pct('sum(profit)', 'sum(sales)')} AS profit_margin_pct
FROM (SELECT *, CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.2 THEN 'Low Discount'
                     WHEN discount <= 0.5 THEN 'Medium Discount' ELSE 'High Discount' END AS cat FROM fact_sales)
GROUP BY cat"""

DISCOUNT_PROFITABILITY_SQL = f"""
SELECT band AS discount_band, count(*) AS transactions, CAST(sum(sales) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(round(sum(sales * (1 - discount)), 2) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       {Q.money_mean('sum(profit)', 'count(profit)')} AS avg_profit_per_transaction,
       {Q.pct('sum(profit)', 'sum(sales)')} AS margin_pct,
       CASE WHEN sum(sales) = 0 THEN 'ACCEPTABLE'
            WHEN sign(sum(sales)) * sum(profit) * 100 < 0 THEN 'PROFIT DESTROYING'
            WHEN sign(sum(sales)) * (sum(profit) * 100 - 5 * sum(sales)) < 0 THEN 'MARGIN ERODING'
            ELSE 'ACCEPTABLE' END AS discount_health
FROM (SELECT *, CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.1 THEN '0-10%'
                     WHEN discount <= 0.2 THEN '11-20%' WHEN discount <= 0.3 THEN '21-30%'
                     WHEN discount <= 0.5 THEN '31-50%' ELSE '50%+' END AS band FROM fact_sales)
GROUP BY band"""

REPEAT_CUSTOMER_MIX_SQL = f"""
SELECT ctype AS customer_type, count(*) AS customer_count,
       {Q.count_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_customers
FROM (SELECT customer_id, CASE WHEN n = 1 THEN 'One-Time' WHEN n <= 5 THEN 'Occasional (2-5)'
                               WHEN n <= 10 THEN 'Regular (6-10)' ELSE 'Frequent (11+)' END AS ctype
      FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM fact_sales GROUP BY 1))
GROUP BY ctype"""

LATE_LOAD_REPORT_SQL = f"""
SELECT strftime(created_at, '%Y-%m') AS load_month, {Q.month()} AS order_month,
       CAST(12 * (year(created_at) - year(order_date)) + month(created_at) - month(order_date) AS INTEGER) AS months_late,
       count(*) AS lines,
       count(*) FILTER (WHERE CAST(created_at AS DATE) - CAST(order_date AS DATE) > 31) AS late_lines
FROM fact_sales GROUP BY 1, 2, 3"""
