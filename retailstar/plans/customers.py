"""Customer reports: rankings, behaviour, breadth, quartiles, revenue share,
purchase gaps, retention and the 360-degree profile.

Per-customer measures are aggregated on customer_id before the customer
dimension joins. The wholesale customer, which holds a large share of all
lines, costs nothing extra there: partial aggregation collapses its lines in
every map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.functions import labels as LB
from retailstar.functions import measures as M
from retailstar.functions import sqltext as Q
from retailstar.operators.ranking import sum_at_or_above, top_n, top_n_surviving, with_ntile
from retailstar.plans.common import by_id_desc, customer_totals, typed
from retailstar.sources.star import Star

DEFAULT_AS_OF = dt.date(2024, 10, 1)


def customer_purchase_behavior(star: Star, n: int | None = 20) -> DataFrame:
    c = customer_totals(star)
    scored = c.select(
        "customer_id", "customer_name", "segment", F.col("orders").alias("total_orders"),
        F.col("units").alias("total_units"), F.col("revenue").alias("total_spent"),
        M.money_mean("revenue", "_n_sales").alias("avg_order_value"), F.col("profit").alias("total_profit"),
        "first_purchase", "last_purchase",
        F.datediff("last_purchase", "first_purchase").alias("customer_lifespan_days"),
    )
    out = top_n(scored, n, by_id_desc("total_spent", "customer_id"))
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
                       ("total_orders", "bigint"), ("total_units", "bigint"), ("total_spent", M.MONEY_SUM),
                       ("avg_order_value", M.MONEY_MEAN), ("total_profit", M.MONEY_SUM),
                       ("first_purchase", "date"), ("last_purchase", "date"),
                       ("customer_lifespan_days", "int")])


def customer_first_last_purchase(star: Star, n: int | None = 20) -> DataFrame:
    c = customer_totals(star)
    scored = c.select(
        "customer_id", "customer_name", "segment", F.col("orders").alias("total_orders"),
        "first_purchase", "last_purchase",
        F.datediff("last_purchase", "first_purchase").alias("customer_lifespan_days"),
    )
    out = top_n(scored, n, by_id_desc("total_orders", "customer_id"))
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
                       ("total_orders", "bigint"), ("first_purchase", "date"), ("last_purchase", "date"),
                       ("customer_lifespan_days", "int")])


def customer_ranking(star: Star, limit: int | None = 10, tiers: Sequence[float] = LB.DEFAULT_TIERS) -> DataFrame:
    c = customer_totals(star)
    scored = c.select(
        "customer_id", "customer_name", "segment", "orders", F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"), LB.customer_tier(F.col("revenue"), tiers).alias("tier"),
    )
    out = top_n(scored, limit, by_id_desc("total_revenue", "customer_id"))
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
                       ("orders", "bigint"), ("total_revenue", M.MONEY_SUM), ("total_profit", M.MONEY_SUM),
                       ("tier", "string")])


def customer_tiering(star: Star, tiers: Sequence[float] = LB.DEFAULT_TIERS) -> DataFrame:
    """A value tier for every customer in the dimension; no sales means Bronze."""
    totals = star.fact_sales.groupBy("customer_id").agg(F.sum("sales").alias("total_sales"))
    out = star.dim_customer.select("customer_id").join(totals, "customer_id", "left").select(
        "customer_id", "total_sales", LB.customer_tier(F.col("total_sales"), tiers).alias("customer_tier")
    )
    return typed(out, [("customer_id", "bigint"), ("total_sales", M.MONEY_SUM), ("customer_tier", "string")])


def above_average_sales(star: Star, n: int | None = 20, precut: bool | None = None) -> DataFrame:
    """The n largest lines among those above the exact mean line value.

    sales > sum / count is tested as sales x count > sum, with both totals
    from one scalar aggregate, so no rounded mean is involved. When the
    customer or product table is too large to broadcast, only a top cut of the
    qualifying lines is joined to them (``precut``), instead of shuffling
    every qualifying line to the dimension joins.
    """
    stats = star.fact_sales.agg(F.struct(F.sum("sales").alias("s"), F.count("sales").alias("c"))).scalar()
    above = star.fact_sales.where(F.col("sales") * stats.getField("c") > stats.getField("s")).select(
        "sale_id", "order_id", "order_date", "customer_id", "product_id", F.col("sales").alias("sale_amount"), "profit"
    )
    cust = star.dim("dim_customer").select("customer_id", "customer_name")
    prod = star.dim("dim_product").select("product_id", "product_name")

    def attach(lines: DataFrame) -> DataFrame:
        return lines.join(cust, "customer_id").join(prod, "product_id")

    order = by_id_desc("sale_amount", "sale_id")
    if precut is None:
        precut = not (star.is_small("dim_customer") and star.is_small("dim_product"))
    if n is not None and precut:
        out = top_n_surviving(above, n, order, attach)
    else:
        out = top_n(attach(above), n, order)
    return typed(out, [("sale_id", "bigint"), ("order_id", "string"), ("order_date", "date"),
                       ("customer_name", "string"), ("sale_amount", "decimal(12,2)"),
                       ("profit", "decimal(12,2)"), ("product_name", "string")])


def _category_breadth(star: Star) -> DataFrame:
    """Per customer over lines with a product hierarchy: categories, orders, sums.

    The category set per customer is bounded by the fixed category lookup.
    """
    lines = star.sales_with_products("customer_id", "order_id", "sales", "profit")
    return lines.groupBy("customer_id").agg(
        F.size(F.collect_set("category_id")).cast("bigint").alias("categories"),
        F.array_join(F.array_sort(F.collect_set("category_name")), ", ").alias("category_list"),
        M.n_orders("orders"), M.revenue("revenue"), M.profit("profit"),
    )


def cross_category_buyers(star: Star, min_categories: int = 2, n: int | None = 20) -> DataFrame:
    per = _category_breadth(star).where(F.col("categories") >= min_categories)
    cust = star.dim("dim_customer").select("customer_id", "customer_name", "segment")
    scored = per.join(cust, "customer_id").select(
        "customer_id", "customer_name", "segment", F.col("categories").alias("categories_purchased"),
        F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"), "category_list",
    )
    out = top_n(scored, n, by_id_desc("total_revenue", "customer_id"))
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
                       ("categories_purchased", "bigint"), ("total_orders", "bigint"),
                       ("total_revenue", M.MONEY_SUM), ("total_profit", M.MONEY_SUM),
                       ("category_list", "string")])


def all_category_buyers(star: Star, categories: int = 4, n: int | None = 20) -> DataFrame:
    lines = star.sales_with_products("customer_id", "sales")
    per = lines.groupBy("customer_id").agg(
        F.size(F.collect_set("category_id")).cast("bigint").alias("category_count"),
        M.revenue("total_spent"),
    ).where(F.col("category_count") == categories)
    cust = star.dim("dim_customer").select("customer_id", "customer_name", "segment")
    scored = per.join(cust, "customer_id")
    out = top_n(scored, n, by_id_desc("total_spent", "customer_id"))
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
                       ("category_count", "bigint"), ("total_spent", M.MONEY_SUM)])


def top_customer_per_region(star: Star) -> DataFrame:
    """Each region's highest-revenue customers, ties kept.

    Lines are summed per (location, customer) first, then per (region,
    customer); the leaders are the rows equal to their region's maximum,
    found with a second aggregate and a join rather than a ranking window.
    """
    per_loc = star.fact_sales.groupBy("location_id", "customer_id").agg(F.sum("sales").alias("_s"))
    cust = star.dim("dim_customer").select("customer_id", "customer_name")
    per_region = (
        per_loc.join(star.dim("dim_location").select("location_id", "region"), "location_id")
        .join(cust, "customer_id")
        .groupBy("region", "customer_id", "customer_name")
        .agg(F.sum("_s").alias("total_sales"))
    )
    best = per_region.groupBy("region").agg(F.max("total_sales").alias("total_sales"))
    out = per_region.join(best, ["region", "total_sales"]).orderBy(F.col("total_sales").desc(), "region", "customer_id")
    return typed(out, [("region", "string"), ("customer_id", "bigint"), ("customer_name", "string"),
                       ("total_sales", M.MONEY_SUM)])


def customer_quartiles(star: Star) -> DataFrame:
    """Revenue and profit quartiles (1 = best) of every buying customer.

    NTILE(4) over all customers, computed from distributed global positions.
    """
    c = customer_totals(star).select(
        "customer_id", "customer_name", "segment",
        F.col("revenue").alias("total_sales"), F.col("profit").alias("total_profit"),
    )
    c = with_ntile(c, [F.col("total_sales").desc(), F.col("customer_id").asc()], 4, "sales_quartile")
    c = with_ntile(c, [F.col("total_profit").desc(), F.col("customer_id").asc()], 4, "profit_quartile")
    tier = F.element_at(
        F.array(*[F.lit(LB.QUARTILE_TIERS[i]) for i in (1, 2, 3, 4)]), F.col("sales_quartile")
    )
    out = c.withColumn("sales_tier", tier)
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
                       ("total_sales", M.MONEY_SUM), ("total_profit", M.MONEY_SUM),
                       ("sales_quartile", "int"), ("profit_quartile", "int"), ("sales_tier", "string")])


def customer_revenue_share(star: Star, n: int = 20) -> DataFrame:
    """Top n customers with their share and the cumulative share down the ranking.

    Shares use the grand total over all customers (one scalar). The
    cumulative share of a kept row needs the revenue of every customer at or
    above it; only the distinct values at or above the n-th are grouped.
    """
    per = customer_totals(star).select("customer_id", "customer_name", "segment", "revenue")
    total = per.agg(F.sum("revenue")).scalar()
    if n is None or n < 1:
        raise ValueError("customer_revenue_share reports a top-n cut; pass n >= 1")
    order = by_id_desc("revenue", "customer_id")
    leaders = per.orderBy(*order).limit(n)
    threshold = leaders.agg(F.min("revenue")).scalar()
    # At most n distinct revenue values lie at or above the n-th: a bounded broadcast.
    cum = F.broadcast(sum_at_or_above(per, "revenue", threshold, "_cum"))
    out = (
        leaders.join(cum, "revenue")
        .withColumn("total_revenue", total)
        .withColumn("pct_of_total", M.pct("revenue", "total_revenue"))
        .withColumn("cumulative_pct", M.pct("_cum", "total_revenue"))
        .orderBy(*order)
    )
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
                       ("revenue", M.MONEY_SUM), ("total_revenue", M.MONEY_SUM),
                       ("pct_of_total", M.PCT), ("cumulative_pct", M.PCT)])


def customer_order_gaps(star: Star, n: int | None = 30) -> DataFrame:
    """Longest gaps between a customer's consecutive distinct purchase dates.

    A window per customer sees one row per distinct purchase date, so even the
    largest customer's partition is bounded by the calendar, not by its lines.
    """
    dates = star.fact_sales.select("customer_id", "order_date").distinct()
    dates = dates.join(star.dim("dim_customer").select("customer_id", "customer_name"), "customer_id")
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (
        dates.withColumn("prev_order_date", F.lag("order_date").over(w))
        .where(F.col("prev_order_date").isNotNull())
        .withColumn("days_between_orders", F.datediff("order_date", "prev_order_date"))
    )
    out = top_n(gaps, n, [F.col("days_between_orders").desc(), F.col("customer_id").asc(), F.col("order_date").asc()])
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("order_date", "date"),
                       ("prev_order_date", "date"), ("days_between_orders", "int")])


def customer_retention(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per acquisition year: customers won, their mean orders, value and recency, and activity buckets."""
    per = customer_totals(star, join_dim=False).select(
        F.year("first_purchase").alias("acquisition_year"), "orders", "revenue",
        F.datediff(F.lit(as_of), F.col("last_purchase")).alias("days_since_last"),
    )
    agg = per.groupBy("acquisition_year").agg(
        F.count(F.lit(1)).alias("customers_acquired"),
        F.sum("orders").alias("_orders"), F.sum("revenue").alias("_value"),
        F.sum("days_since_last").alias("_days"), F.count("revenue").alias("_n_value"),
        F.count("days_since_last").alias("_n_days"),
        F.count_if(F.col("days_since_last") <= 90).alias("active_customers"),
        F.count_if(F.col("days_since_last").between(91, 180)).alias("at_risk_customers"),
        F.count_if(F.col("days_since_last") > 180).alias("churned_customers"),
    )
    out = agg.select(
        "acquisition_year", "customers_acquired",
        M.rounded_ratio("_orders", "customers_acquired", 1, dtype=M.DAYS_MEAN).alias("avg_orders_per_customer"),
        M.money_mean("_value", "_n_value", dtype=M.MONEY_SUM).alias("avg_lifetime_value"),
        M.rounded_ratio("_days", "_n_days", 1, dtype=M.DAYS_MEAN).alias("avg_days_since_last"),
        "active_customers", "at_risk_customers", "churned_customers",
        M.count_pct("active_customers", "customers_acquired").alias("active_rate_pct"),
    ).orderBy("acquisition_year")
    return typed(out, [("acquisition_year", "int"), ("customers_acquired", "bigint"),
                       ("avg_orders_per_customer", M.DAYS_MEAN), ("avg_lifetime_value", M.MONEY_SUM),
                       ("avg_days_since_last", M.DAYS_MEAN), ("active_customers", "bigint"),
                       ("at_risk_customers", "bigint"), ("churned_customers", "bigint"),
                       ("active_rate_pct", M.PCT)])


def customer_360_view(
    star: Star, as_of: dt.date = DEFAULT_AS_OF, tiers: Sequence[float] = LB.DEFAULT_TIERS
) -> DataFrame:
    """One profile row per buying customer over lines with a customer and product hierarchy."""
    lines = star.sales_with_products("customer_id", "order_id", "order_date", "quantity", "sales", "profit")
    per = lines.groupBy("customer_id").agg(
        M.n_orders("total_orders"), M.units("total_units"), M.revenue("total_revenue"),
        M.profit("total_profit"), M.sales_count("_n"),
        F.min("order_date").alias("first_purchase"), F.max("order_date").alias("last_purchase"),
        # Both sets are bounded by the fixed category and subcategory lookups.
        F.size(F.collect_set("category_id")).cast("bigint").alias("categories_purchased"),
        F.size(F.collect_set("subcategory_id")).cast("bigint").alias("subcategories_purchased"),
    )
    cust = star.dim("dim_customer").select("customer_id", "customer_code", "customer_name", "segment")
    out = per.join(cust, "customer_id").select(
        "customer_id", "customer_code", "customer_name", "segment", "total_orders", "total_units",
        "total_revenue", "total_profit", M.money_mean("total_revenue", "_n").alias("avg_order_value"),
        "first_purchase", "last_purchase",
        F.datediff("last_purchase", "first_purchase").alias("customer_lifespan_days"),
        F.datediff(F.lit(as_of), F.col("last_purchase")).alias("days_since_last_purchase"),
        "categories_purchased", "subcategories_purchased",
        LB.customer_tier(F.col("total_revenue"), tiers).alias("customer_tier"),
    ).orderBy(F.col("total_revenue").desc(), "customer_id")
    return typed(out, [("customer_id", "bigint"), ("customer_code", "string"), ("customer_name", "string"),
                       ("segment", "string"), ("total_orders", "bigint"), ("total_units", "bigint"),
                       ("total_revenue", M.MONEY_SUM), ("total_profit", M.MONEY_SUM),
                       ("avg_order_value", M.MONEY_MEAN), ("first_purchase", "date"),
                       ("last_purchase", "date"), ("customer_lifespan_days", "int"),
                       ("days_since_last_purchase", "int"), ("categories_purchased", "bigint"),
                       ("subcategories_purchased", "bigint"), ("customer_tier", "string")])


# ---------------------------------------------------------------------------
# DuckDB statements of what these reports return (independent checks).
# ---------------------------------------------------------------------------

_CUSTOMER_SUMS = """SELECT customer_id, c.customer_code, c.customer_name, c.segment,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
       sum(sales) AS s, count(sales) AS n, min(order_date) AS first_purchase, max(order_date) AS last_purchase
FROM fact_sales JOIN dim_customer c USING (customer_id) GROUP BY ALL"""

CUSTOMER_PURCHASE_BEHAVIOR_SQL = f"""
SELECT customer_id, customer_name, segment, orders AS total_orders, units AS total_units, revenue AS total_spent,
       {Q.money_mean('s', 'n')} AS avg_order_value, profit AS total_profit, first_purchase, last_purchase,
       CAST(last_purchase - first_purchase AS INTEGER) AS customer_lifespan_days
FROM ({_CUSTOMER_SUMS}) ORDER BY revenue DESC, customer_id LIMIT 20"""

CUSTOMER_FIRST_LAST_PURCHASE_SQL = f"""
SELECT customer_id, customer_name, segment, orders AS total_orders, first_purchase, last_purchase,
       CAST(last_purchase - first_purchase AS INTEGER) AS customer_lifespan_days
FROM ({_CUSTOMER_SUMS}) ORDER BY orders DESC, customer_id LIMIT 20"""

_TIER = """CASE WHEN {v} >= 10000 THEN 'Platinum' WHEN {v} >= 5000 THEN 'Gold' WHEN {v} >= 1000 THEN 'Silver'
            ELSE 'Bronze' END"""

CUSTOMER_RANKING_SQL = f"""
SELECT customer_id, customer_name, segment, orders, revenue AS total_revenue, profit AS total_profit,
       {_TIER.format(v='revenue')} AS tier
FROM ({_CUSTOMER_SUMS}) ORDER BY revenue DESC, customer_id LIMIT 10"""

CUSTOMER_TIERING_SQL = f"""
SELECT c.customer_id, t.total_sales, {_TIER.format(v='t.total_sales')} AS customer_tier
FROM dim_customer c LEFT JOIN (SELECT customer_id, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
                               FROM fact_sales GROUP BY 1) t USING (customer_id)"""

ABOVE_AVERAGE_SALES_SQL = """
SELECT sale_id, order_id, order_date, c.customer_name, sales AS sale_amount, profit, p.product_name
FROM fact_sales f JOIN dim_customer c USING (customer_id) JOIN dim_product p USING (product_id)
WHERE f.sales * (SELECT count(sales) FROM fact_sales) > (SELECT sum(sales) FROM fact_sales)
ORDER BY sales DESC, sale_id LIMIT 20"""

CROSS_CATEGORY_BUYERS_SQL = f"""
SELECT customer_id, c.customer_name, c.segment, count(DISTINCT category_id) AS categories_purchased,
       count(DISTINCT order_id) AS total_orders, CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       array_to_string(list_sort(list_distinct(list(category_name))), ', ') AS category_list
FROM fact_sales JOIN dim_customer c USING (customer_id) JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id)
GROUP BY ALL HAVING count(DISTINCT category_id) >= 2 ORDER BY total_revenue DESC, customer_id LIMIT 20"""

ALL_CATEGORY_BUYERS_SQL = f"""
SELECT customer_id, c.customer_name, c.segment, count(DISTINCT category_id) AS category_count,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_spent
FROM fact_sales JOIN dim_customer c USING (customer_id) JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id)
GROUP BY ALL HAVING count(DISTINCT category_id) = 4 ORDER BY total_spent DESC, customer_id LIMIT 20"""

TOP_CUSTOMER_PER_REGION_SQL = """
SELECT region, customer_id, customer_name, total_sales FROM (
  SELECT *, max(total_sales) OVER (PARTITION BY region) AS best FROM (
    SELECT l.region, customer_id, c.customer_name, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
    FROM fact_sales JOIN dim_customer c USING (customer_id) JOIN dim_location l USING (location_id)
    GROUP BY ALL))
WHERE total_sales = best"""

CUSTOMER_QUARTILES_SQL = f"""
SELECT customer_id, customer_name, segment, revenue AS total_sales, profit AS total_profit,
       CAST(ntile(4) OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS sales_quartile,
       CAST(ntile(4) OVER (ORDER BY profit DESC, customer_id) AS INTEGER) AS profit_quartile,
       ['Top 25%', 'Upper Mid 25%', 'Lower Mid 25%', 'Bottom 25%'][ntile(4) OVER (ORDER BY revenue DESC, customer_id)]
         AS sales_tier
FROM ({_CUSTOMER_SUMS})"""

CUSTOMER_REVENUE_SHARE_SQL = f"""
SELECT customer_id, customer_name, segment, revenue, CAST(t AS DECIMAL(22,2)) AS total_revenue,
       {Q.pct('revenue', 't')} AS pct_of_total, {Q.pct('cum', 't')} AS cumulative_pct
FROM (SELECT *, sum(revenue) OVER () AS t,
             sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM ({_CUSTOMER_SUMS}))
ORDER BY revenue DESC, customer_id LIMIT 20"""

CUSTOMER_ORDER_GAPS_SQL = """
SELECT customer_id, customer_name, order_date, prev AS prev_order_date,
       CAST(order_date - prev AS INTEGER) AS days_between_orders
FROM (SELECT d.*, c.customer_name, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev
      FROM (SELECT DISTINCT customer_id, order_date FROM fact_sales) d JOIN dim_customer c USING (customer_id))
WHERE prev IS NOT NULL ORDER BY days_between_orders DESC, customer_id, order_date LIMIT 30"""

CUSTOMER_RETENTION_SQL = f"""
SELECT CAST(acq AS INTEGER) AS acquisition_year, count(*) AS customers_acquired,
       {Q.rounded_ratio('sum(orders)', 'count(*)', 1, 0, 0, 1, 'DECIMAL(10,1)')} AS avg_orders_per_customer,
       {Q.money_mean('sum(v)', 'count(v)', 'DECIMAL(22,2)')} AS avg_lifetime_value,
       {Q.rounded_ratio('sum(d)', 'count(d)', 1, 0, 0, 1, 'DECIMAL(10,1)')} AS avg_days_since_last,
       count(*) FILTER (WHERE d <= 90) AS active_customers,
       count(*) FILTER (WHERE d BETWEEN 91 AND 180) AS at_risk_customers,
       count(*) FILTER (WHERE d > 180) AS churned_customers,
       {Q.count_pct('count(*) FILTER (WHERE d <= 90)', 'count(*)')} AS active_rate_pct
FROM (SELECT customer_id, year(min(order_date)) AS acq, count(DISTINCT order_id) AS orders, sum(sales) AS v,
             DATE '2024-10-01' - max(order_date) AS d FROM fact_sales GROUP BY 1)
GROUP BY acq ORDER BY acq"""

CUSTOMER_360_VIEW_SQL = f"""
SELECT customer_id, c.customer_code, c.customer_name, c.segment, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units, CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit, {Q.money_mean('sum(sales)', 'count(sales)')} AS avg_order_value,
       min(order_date) AS first_purchase, max(order_date) AS last_purchase,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS customer_lifespan_days,
       CAST(DATE '2024-10-01' - max(order_date) AS INTEGER) AS days_since_last_purchase,
       count(DISTINCT category_id) AS categories_purchased, count(DISTINCT subcategory_id) AS subcategories_purchased,
       {_TIER.format(v='sum(sales)')} AS customer_tier
FROM fact_sales JOIN dim_customer c USING (customer_id) JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id)
GROUP BY customer_id, c.customer_code, c.customer_name, c.segment"""
