"""Market, region, country and state reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.functions import labels as LB
from retailstar.functions import measures as M
from retailstar.functions import sqltext as Q
from retailstar.operators.ranking import top_n
from retailstar.plans.common import month_start, month_text, typed
from retailstar.sources.star import Star


def top_states(star: Star, n: int | None = 30) -> DataFrame:
    lines = star.sales_with_markets("order_id", "customer_id", "quantity", "sales", "profit")
    agg = lines.groupBy("market_name", "country", "state").agg(
        M.n_orders("orders"), M.units("units_sold"), M.revenue("revenue"), M.profit("profit"),
        M.n_customers("unique_customers"),
    ).withColumn("margin_pct", M.pct("profit", "revenue"))
    out = top_n(agg, n, [F.col("revenue").desc(), F.col("market_name"), F.col("country"), F.col("state")])
    return typed(out, [("market_name", "string"), ("country", "string"), ("state", "string"),
                       ("orders", "bigint"), ("units_sold", "bigint"), ("revenue", M.MONEY_SUM),
                       ("profit", M.MONEY_SUM), ("margin_pct", M.PCT), ("unique_customers", "bigint")])


def market_penetration(star: Star) -> DataFrame:
    """Reach of each market.

    States and cities served are distinct place texts among locations with
    sales: they come from the distinct location ids of the fact joined to the
    location table, so the line-level aggregate carries only two distinct
    counts (customers and orders) instead of four.
    """
    lm = star.location_market()
    lines = star.fact_sales.select("location_id", "order_id", "customer_id", "sales", "profit").join(
        lm.select("location_id", "market_id"), "location_id"
    )
    per_market = lines.groupBy("market_id").agg(
        M.n_customers("unique_customers"), M.n_orders("total_orders"), M.revenue("total_revenue"),
        M.profit("total_profit"), M.sales_count("_n"),
    )
    places = (
        star.fact_sales.select("location_id").distinct()
        .join(lm.select("location_id", "market_id", "market_name", "state", "city"), "location_id")
        .groupBy("market_id", "market_name")
        .agg(F.countDistinct("state").alias("states_served"), F.countDistinct("city").alias("cities_served"))
    )
    out = per_market.join(places, "market_id").select(
        "market_name", "states_served", "cities_served", "unique_customers", "total_orders",
        "total_revenue", "total_profit", M.money_mean("total_revenue", "_n").alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc(), "market_name")
    return typed(out, [("market_name", "string"), ("states_served", "bigint"), ("cities_served", "bigint"),
                       ("unique_customers", "bigint"), ("total_orders", "bigint"),
                       ("total_revenue", M.MONEY_SUM), ("total_profit", M.MONEY_SUM),
                       ("avg_order_value", M.MONEY_MEAN)])


def regional_performance_matrix(star: Star) -> DataFrame:
    lines = star.sales_with_markets("order_id", "customer_id", "quantity", "sales", "profit")
    agg = lines.groupBy("market_name", "region", "country").agg(
        M.n_customers("customers"), M.n_orders("orders"), M.units("units"),
        M.revenue("revenue"), M.profit("profit"),
    )
    out = agg.select(
        "market_name", "region", "country", "customers", "orders", "units", "revenue", "profit",
        M.pct("profit", "revenue").alias("margin_pct"),
        M.money_ratio("revenue", "customers").alias("revenue_per_customer"),
        M.money_ratio("revenue", "orders").alias("avg_order_value"),
        LB.ratio_ladder(F.col("profit"), F.col("revenue"), LB.REGION_STATUS, LB.REGION_STATUS_ELSE)
        .alias("region_status"),
    ).orderBy(F.col("profit").desc(), "market_name", "region", "country")
    return typed(out, [("market_name", "string"), ("region", "string"), ("country", "string"),
                       ("customers", "bigint"), ("orders", "bigint"), ("units", "bigint"),
                       ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM), ("margin_pct", M.PCT),
                       ("revenue_per_customer", M.MONEY_SUM), ("avg_order_value", M.MONEY_SUM),
                       ("region_status", "string")])


def market_share(star: Star) -> DataFrame:
    """Each market's share of all revenue (the whole fact, markets or not)."""
    grand_total = star.fact_sales.agg(F.sum("sales")).scalar()
    per_loc = star.fact_sales.groupBy("location_id").agg(F.sum("sales").alias("_s"))
    per_market = (
        per_loc.join(star.location_market().select("location_id", "market_id", "market_name"), "location_id")
        .groupBy("market_id", "market_name").agg(F.sum("_s").alias("revenue"))
    )
    # One row per market, a fixed-size lookup: the running window is tiny.
    cum = F.sum("revenue").over(
        Window.orderBy(F.col("revenue").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = (
        per_market.withColumn("_total", grand_total)
        .withColumn("_cum", cum)
        .select(
            "market_name", "revenue", M.pct("revenue", "_total").alias("market_share_pct"),
            M.pct("_cum", "_total").alias("cumulative_share_pct"),
            LB.ratio_ladder(F.col("revenue"), F.col("_total"), LB.MARKET_POSITION, LB.MARKET_POSITION_ELSE)
            .alias("market_position"),
        )
        .orderBy(F.col("revenue").desc(), "market_name")
    )
    return typed(out, [("market_name", "string"), ("revenue", M.MONEY_SUM), ("market_share_pct", M.PCT),
                       ("cumulative_share_pct", M.PCT), ("market_position", "string")])


def geographic_performance_view(star: Star) -> DataFrame:
    lines = star.sales_with_markets("order_id", "customer_id", "quantity", "sales", "profit")
    agg = lines.groupBy("market_name", "region", "country", "state").agg(
        M.n_customers("unique_customers"), M.n_orders("total_orders"), M.units("total_units"),
        M.revenue("total_revenue"), M.profit("total_profit"), M.sales_count("_n"),
    )
    out = agg.select(
        "market_name", "region", "country", "state", "unique_customers", "total_orders", "total_units",
        "total_revenue", "total_profit", M.pct("total_profit", "total_revenue").alias("profit_margin_pct"),
        M.money_mean("total_revenue", "_n").alias("avg_order_value"),
        M.money_ratio("total_revenue", "unique_customers").alias("revenue_per_customer"),
    ).orderBy(F.col("total_revenue").desc(), "market_name", "region", "country", "state")
    return typed(out, [("market_name", "string"), ("region", "string"), ("country", "string"),
                       ("state", "string"), ("unique_customers", "bigint"), ("total_orders", "bigint"),
                       ("total_units", "bigint"), ("total_revenue", M.MONEY_SUM), ("total_profit", M.MONEY_SUM),
                       ("profit_margin_pct", M.PCT), ("avg_order_value", M.MONEY_MEAN),
                       ("revenue_per_customer", M.MONEY_SUM)])


def approx_customer_reach(star: Star, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per market and month, with exact revenue.

    HyperLogLog++ sketches merge map-side, so the distinct count costs a
    fixed-size state per group however many lines or customers it has. With
    a relative standard deviation of 1%, a 5% error is five deviations out.
    """
    lines = star.sales_with_markets("order_date", "customer_id", "sales")
    out = lines.groupBy("market_name", month_start().alias("_month")).agg(
        M.revenue("revenue"), F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    ).select("market_name", month_text(F.col("_month")).alias("month"), "revenue", "approx_customers")
    out = out.orderBy("market_name", "month")
    return typed(out, [("market_name", "string"), ("month", "string"), ("revenue", M.MONEY_SUM),
                       ("approx_customers", "double")])


# ---------------------------------------------------------------------------
# DuckDB statements of what these reports return (independent checks).
# ---------------------------------------------------------------------------

TOP_STATES_SQL = f"""
SELECT market_name, country, state, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
       {Q.pct('sum(profit)', 'sum(sales)')} AS margin_pct, count(DISTINCT customer_id) AS unique_customers
FROM fact_sales JOIN {Q.LOCATION_MARKET} g USING (location_id) GROUP BY 1, 2, 3
ORDER BY revenue DESC, market_name, country, state LIMIT 30"""

MARKET_PENETRATION_SQL = f"""
SELECT market_name, count(DISTINCT state) AS states_served, count(DISTINCT city) AS cities_served,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT order_id) AS total_orders,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       {Q.money_mean('sum(sales)', 'count(sales)')} AS avg_order_value
FROM fact_sales JOIN {Q.LOCATION_MARKET} g USING (location_id) GROUP BY market_id, market_name"""

REGIONAL_PERFORMANCE_MATRIX_SQL = f"""
SELECT market_name, region, country, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit, {Q.pct('sum(profit)', 'sum(sales)')} AS margin_pct,
       {Q.money_ratio('sum(sales)', 'count(DISTINCT customer_id)')} AS revenue_per_customer,
       {Q.money_ratio('sum(sales)', 'count(DISTINCT order_id)')} AS avg_order_value,
       CASE WHEN sum(sales) = 0 THEN 'Underperforming'
            WHEN sign(sum(sales)) * (sum(profit) * 100 - 15 * sum(sales)) >= 0 THEN 'Star Region'
            WHEN sign(sum(sales)) * (sum(profit) * 100 - 10 * sum(sales)) >= 0 THEN 'Growth Region'
            WHEN sign(sum(sales)) * (sum(profit) * 100 - 5 * sum(sales)) >= 0 THEN 'Stable Region'
            ELSE 'Underperforming' END AS region_status
FROM fact_sales JOIN {Q.LOCATION_MARKET} g USING (location_id) GROUP BY 1, 2, 3"""

MARKET_SHARE_SQL = f"""
SELECT market_name, revenue, {Q.pct('revenue', 't')} AS market_share_pct, {Q.pct('cum', 't')} AS cumulative_share_pct,
       CASE WHEN revenue * 100 >= 30 * t THEN 'Dominant' WHEN revenue * 100 >= 15 * t THEN 'Major'
            WHEN revenue * 100 >= 5 * t THEN 'Significant' ELSE 'Emerging' END AS market_position
FROM (SELECT *, (SELECT sum(sales) FROM fact_sales) AS t,
             sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM (SELECT market_id, market_name, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue
            FROM fact_sales JOIN {Q.LOCATION_MARKET} g USING (location_id) GROUP BY 1, 2))"""

GEOGRAPHIC_PERFORMANCE_VIEW_SQL = f"""
SELECT market_name, region, country, state, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       {Q.pct('sum(profit)', 'sum(sales)')} AS profit_margin_pct,
       {Q.money_mean('sum(sales)', 'count(sales)')} AS avg_order_value,
       {Q.money_ratio('sum(sales)', 'count(DISTINCT customer_id)')} AS revenue_per_customer
FROM fact_sales JOIN {Q.LOCATION_MARKET} g USING (location_id) GROUP BY 1, 2, 3, 4"""
