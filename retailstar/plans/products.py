"""Product, subcategory and category reports.

Per-product reports aggregate the fact on product_id before joining the
product hierarchy, so the dimension join sees one row per product. Reports
that count distinct orders or customers per category join at line level,
since distinct counts do not add up across products.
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
from retailstar.functions.text import normal_form, normal_form_py
from retailstar.operators.ranking import count_at_or_above, top_n, with_competition_rank
from retailstar.plans.common import by_id_desc, product_totals, typed
from retailstar.sources.star import Star


def _subcategory_totals(star: Star) -> DataFrame:
    """Per subcategory id: revenue and profit, summed from per-product totals."""
    return product_totals(star).groupBy(
        "subcategory_id", "subcategory_name", "category_id", "category_name"
    ).agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))


def subcategory_ranking(star: Star) -> DataFrame:
    """Competition ranks of subcategories by revenue, within category and overall.

    One row per subcategory, a fixed-size lookup, so the windows are tiny.
    """
    subs = _subcategory_totals(star)
    out = (
        subs.withColumn("rank_in_category", F.rank().over(
            Window.partitionBy("category_id").orderBy(F.col("revenue").desc())))
        .withColumn("overall_rank", F.rank().over(Window.orderBy(F.col("revenue").desc())))
        .orderBy("category_name", "rank_in_category", "subcategory_name")
    )
    return typed(out, [("category_name", "string"), ("subcategory_name", "string"),
                       ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM),
                       ("rank_in_category", "int"), ("overall_rank", "int")])


def subcategory_margin_bands(star: Star) -> DataFrame:
    subs = _subcategory_totals(star)
    out = subs.select(
        "category_name", "subcategory_name", "revenue", "profit",
        M.pct("profit", "revenue").alias("profit_margin_pct"),
        LB.ratio_ladder(F.col("profit"), F.col("revenue"), LB.MARGIN_BANDS, LB.MARGIN_BANDS_ELSE)
        .alias("performance_band"),
    ).orderBy(F.col("profit_margin_pct").desc_nulls_last(), "category_name", "subcategory_name")
    return typed(out, [("category_name", "string"), ("subcategory_name", "string"),
                       ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM),
                       ("profit_margin_pct", M.PCT), ("performance_band", "string")])


def top_products_per_category(star: Star, k: int = 5) -> DataFrame:
    """Products ranked by revenue within their category, ties kept at the cut.

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so only the leading candidates of each task move.
    """
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc())
    ranked = product_totals(star).withColumn("_rnk", F.rank().over(w)).where(F.col("_rnk") <= k)
    out = ranked.orderBy("category_name", "_rnk", "product_id")
    return typed(out, [("category_name", "string"), ("product_id", "bigint"),
                       ("product_name", "string"), ("revenue", M.MONEY_SUM)])


def top_n_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """Exactly the first k products by revenue per category (ties to the lower id)."""
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc(), F.col("product_id"))
    ranked = product_totals(star).withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k)
    out = ranked.orderBy("category_name", "rnk")
    return typed(out, [("category_name", "string"), ("product_id", "bigint"),
                       ("product_name", "string"), ("revenue", M.MONEY_SUM), ("rnk", "int")])


def above_average_margin_products(star: Star, n: int | None = 20) -> DataFrame:
    """Products whose rounded margin beats the unweighted mean line margin.

    The threshold is one scalar (an aggregate over the fact) evaluated once.
    """
    # Each line's margin is an exact decimal quotient (scale of at least six),
    # and their mean is a decimal average: no binary floating point is involved.
    line_margin = (F.col("profit") * 100) / F.col("sales")
    threshold = star.fact_sales.where(F.col("sales") > 0).agg(F.avg(line_margin)).scalar()
    products = product_totals(star).withColumn("profit_margin_pct", M.pct("profit", "revenue"))
    kept = products.where(F.col("profit_margin_pct") > threshold)
    out = top_n(kept, n, by_id_desc("profit_margin_pct", "product_id"))
    return typed(out.withColumnRenamed("units", "units_sold"), [
        ("product_id", "bigint"), ("product_name", "string"), ("subcategory_name", "string"),
        ("category_name", "string"), ("units_sold", "bigint"), ("revenue", M.MONEY_SUM),
        ("profit", M.MONEY_SUM), ("profit_margin_pct", M.PCT)])


def products_never_sold(star: Star) -> DataFrame:
    """Catalogue products (with a known subcategory) that no fact line references."""
    sold = star.fact_sales.select("product_id").distinct()
    out = star.product_hierarchy().join(sold, "product_id", "left_anti").orderBy(
        "category_name", "subcategory_name", "product_id"
    )
    return typed(out, [("product_id", "bigint"), ("product_code", "string"), ("product_name", "string"),
                       ("subcategory_name", "string"), ("category_name", "string")])


def sales_vs_category_average(star: Star, n: int | None = 30) -> DataFrame:
    """Order lines furthest above their category's exact mean line value.

    Category means are one row per category (a fixed-size lookup), broadcast
    back to the lines. Comparisons use sales x count against the exact sum.
    """
    lines = star.sales_with_products("sale_id", "order_id", "order_date", "sales")
    stats = lines.groupBy("category_id").agg(F.sum("sales").alias("_sum"), F.count("sales").alias("_cnt"))
    scored = lines.join(star.broadcast_if(stats, "dim_category"), "category_id")
    diff_num = F.col("sales") * F.col("_cnt") - F.col("_sum")
    scored = scored.select(
        "sale_id", "order_id", "order_date", "product_name", "category_name",
        F.col("sales").alias("sale_amount"),
        M.money_mean("_sum", "_cnt").alias("category_avg"),
        M.rounded_ratio(diff_num, "_cnt", 2, num_scale=2, dtype=M.MONEY_MEAN).alias("vs_category_avg"),
        F.when(diff_num > 0, "Above Average").when(diff_num < 0, "Below Average")
        .otherwise("Average").alias("performance"),
    )
    out = top_n(scored, n, by_id_desc("vs_category_avg", "sale_id"))
    return typed(out, [("sale_id", "bigint"), ("order_id", "string"), ("order_date", "date"),
                       ("product_name", "string"), ("category_name", "string"),
                       ("sale_amount", "decimal(12,2)"), ("category_avg", M.MONEY_MEAN),
                       ("vs_category_avg", M.MONEY_MEAN), ("performance", "string")])


def product_percentiles(star: Star, n: int | None = 30) -> DataFrame:
    """Percent rank of each product by revenue (ascending), reported for the top n.

    percent_rank = (N - rows at or above the value) / (N - 1). Only the distinct
    revenue values at or above the n-th are grouped, never the whole set.
    """
    sub = star.lookup("dim_subcategory").select("subcategory_id", "subcategory_name")
    per_product = (
        star.fact_sales.groupBy("product_id").agg(F.sum("sales").alias("total_sales"))
        .join(star.dim("dim_product").select("product_id", "product_name", "subcategory_id"), "product_id")
        .join(sub, "subcategory_id")
    )
    order = by_id_desc("total_sales", "product_id")
    if n is None:
        # Every product reported: a distributed competition rank over all of them.
        ranked, total = with_competition_rank(per_product, "total_sales", "product_id", "_rank")
        below = F.col("_rank") - 1
        leaders = ranked
    else:
        total = per_product.agg(F.count(F.lit(1))).scalar()
        leaders = per_product.orderBy(*order).limit(n)
        threshold = leaders.agg(F.min("total_sales")).scalar()
        # At most n distinct values lie at or above the n-th: a bounded broadcast.
        at_or_above = count_at_or_above(per_product, "total_sales", threshold, "_ge")
        leaders = leaders.join(F.broadcast(at_or_above), "total_sales")
        below = total - F.col("_ge")
    total_col = F.lit(total) if isinstance(total, int) else total
    pr = F.when(total_col > 1, below.cast("double") / (total_col - 1).cast("double")).otherwise(F.lit(0.0))
    out = (
        leaders.withColumn("percentile_rank", pr)
        .withColumn("performance_tier", LB.ladder(F.col("percentile_rank"), LB.PERCENTILE_TIERS,
                                                  LB.PERCENTILE_TIERS_ELSE))
        .orderBy(*order)
    )
    return typed(out, [("product_id", "bigint"), ("product_name", "string"), ("subcategory_name", "string"),
                       ("total_sales", M.MONEY_SUM), ("percentile_rank", "double"),
                       ("performance_tier", "string")])


def subcategory_rank_comparison(star: Star) -> DataFrame:
    """Revenue per subcategory name (pooled across categories) with three rankings."""
    sub = star.lookup("dim_subcategory").select("subcategory_id", "subcategory_name")
    per_name = (
        star.fact_sales.groupBy("product_id").agg(F.sum("sales").alias("revenue"))
        .join(star.dim("dim_product").select("product_id", "subcategory_id"), "product_id")
        .join(sub, "subcategory_id")
        .groupBy("subcategory_name").agg(F.sum("revenue").alias("revenue"))
    )
    by_rev = Window.orderBy(F.col("revenue").desc())
    out = per_name.select(
        "subcategory_name", "revenue",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("subcategory_name"))).alias("row_num"),
        F.rank().over(by_rev).alias("rank_val"),
        F.dense_rank().over(by_rev).alias("dense_rank_val"),
    ).orderBy("row_num")
    return typed(out, [("subcategory_name", "string"), ("revenue", M.MONEY_SUM), ("row_num", "int"),
                       ("rank_val", "int"), ("dense_rank_val", "int")])


def product_discontinuation(
    star: Star,
    as_of: dt.date = dt.date(2024, 10, 1),
    stale_before: dt.date = dt.date(2022, 10, 1),
    n: int | None = 30,
) -> DataFrame:
    """Loss makers, stale products and low-margin products, worst n by profit."""
    p = product_totals(star)
    loss = F.col("profit") < 0
    stale = F.col("last_sale_date") < F.lit(stale_before)
    low = LB.ratio_compare(F.col("profit"), F.col("revenue"), "<", LB.LOW_MARGIN)
    rec = (
        F.when(loss, "DISCONTINUE - Loss Maker").when(stale, "DISCONTINUE - No Recent Sales")
        .when(low, "REVIEW - Low Margin")
    )
    timeline = F.when(loss, "Immediate").when(stale, "Within 90 days").when(low, "Within 6 months")
    scored = p.select(
        "product_id", "product_name", "subcategory_name", "category_name",
        F.col("units").alias("units_sold"), F.col("revenue").alias("total_sales"),
        F.col("profit").alias("total_profit"), M.pct("profit", "revenue").alias("margin_pct"),
        "last_sale_date", F.datediff(F.lit(as_of), F.col("last_sale_date")).alias("days_since_last_sale"),
        rec.alias("recommendation"), timeline.alias("action_timeline"),
    ).where(F.col("recommendation").isNotNull())
    out = top_n(scored, n, [F.col("total_profit").asc(), F.col("product_id").asc()])
    return typed(out, [("product_id", "bigint"), ("product_name", "string"), ("subcategory_name", "string"),
                       ("category_name", "string"), ("units_sold", "bigint"), ("total_sales", M.MONEY_SUM),
                       ("total_profit", M.MONEY_SUM), ("margin_pct", M.PCT), ("last_sale_date", "date"),
                       ("days_since_last_sale", "int"), ("recommendation", "string"),
                       ("action_timeline", "string")])


def product_loss_analysis(star: Star, n: int | None = 30) -> DataFrame:
    """Products losing money overall or on many lines, the n with the largest losses."""
    p = product_totals(star)
    high_risk = LB.ratio_compare(F.col("loss_transactions"), F.col("transactions"), ">", LB.HIGH_LOSS_RATE)
    health = F.when(F.col("profit") < 0, "LOSS MAKER").when(high_risk, "HIGH RISK").otherwise("PROFITABLE")
    scored = p.select(
        "product_id", "category_name", "subcategory_name", "product_name", "transactions", "units",
        "revenue", "profit", M.pct("profit", "revenue").alias("margin_pct"), "loss_transactions",
        F.coalesce(F.col("_losses"), F.lit(0).cast("decimal(22,2)")).alias("total_losses"),
        M.count_pct("loss_transactions", "transactions").alias("loss_rate_pct"),
        health.alias("product_health"),
    ).where(F.col("product_health") != "PROFITABLE")
    out = top_n(scored, n, [F.col("total_losses").asc(), F.col("product_id").asc()])
    return typed(out, [("product_id", "bigint"), ("category_name", "string"), ("subcategory_name", "string"),
                       ("product_name", "string"), ("transactions", "bigint"), ("units", "bigint"),
                       ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM), ("margin_pct", M.PCT),
                       ("loss_transactions", "bigint"), ("total_losses", M.MONEY_SUM),
                       ("loss_rate_pct", M.PCT), ("product_health", "string")])


def category_scorecard(star: Star) -> DataFrame:
    """Per category: volume, value, margin, breadth, two ranks and a status label."""
    agg = (
        star.sales_with_products("order_id", "customer_id", "quantity", "sales", "profit")
        .groupBy("category_id", "category_name")
        .agg(M.n_orders("orders"), M.units("units"), M.revenue("revenue"), M.profit("profit"),
             F.countDistinct("product_id").alias("products_sold"), M.n_customers("unique_customers"))
    )
    scored = agg.select(
        "category_name", "orders", "units", "revenue", "profit",
        M.pct("profit", "revenue").alias("margin_pct"), "products_sold", "unique_customers",
        M.money_ratio("revenue", "orders").alias("avg_order_value"),
        M.money_ratio("revenue", "unique_customers").alias("revenue_per_customer"),
    )
    # One row per category (a fixed-size lookup): the ranking windows are tiny.
    scored = scored.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("revenue").desc())))
    scored = scored.withColumn("margin_rank", F.rank().over(Window.orderBy(F.col("margin_pct").desc_nulls_last())))
    status = (
        F.when((F.col("revenue_rank") <= 2) & (F.col("margin_rank") <= 2), "STAR")
        .when(F.col("revenue_rank") <= 2, "CASH COW")
        .when(F.col("margin_rank") <= 2, "HIGH MARGIN")
        .otherwise("REVIEW NEEDED")
    )
    out = scored.withColumn("category_status", status).orderBy("revenue_rank", "category_name")
    return typed(out, [("category_name", "string"), ("orders", "bigint"), ("units", "bigint"),
                       ("revenue", M.MONEY_SUM), ("profit", M.MONEY_SUM), ("margin_pct", M.PCT),
                       ("products_sold", "bigint"), ("unique_customers", "bigint"),
                       ("avg_order_value", M.MONEY_SUM), ("revenue_per_customer", M.MONEY_SUM),
                       ("revenue_rank", "int"), ("margin_rank", "int"), ("category_status", "string")])


def product_performance_view(star: Star) -> DataFrame:
    """Standing per-product view of every product that sold."""
    p = product_totals(star, with_distinct=True)
    out = p.select(
        "category_name", "subcategory_name", "product_id", "product_name", "transactions",
        F.col("units").alias("total_quantity"), F.col("revenue").alias("total_sales"),
        F.col("profit").alias("total_profit"), M.pct("profit", "revenue").alias("profit_margin_pct"),
        F.col("orders").alias("order_count"), F.col("customers").alias("unique_customers"), "last_sale_date",
    ).orderBy(F.col("total_sales").desc(), "product_id")
    return typed(out, [("category_name", "string"), ("subcategory_name", "string"), ("product_id", "bigint"),
                       ("product_name", "string"), ("transactions", "bigint"), ("total_quantity", "bigint"),
                       ("total_sales", M.MONEY_SUM), ("total_profit", M.MONEY_SUM),
                       ("profit_margin_pct", M.PCT), ("order_count", "bigint"),
                       ("unique_customers", "bigint"), ("last_sale_date", "date")])


def product_analysis(star: Star, category: str | None = "stationery") -> DataFrame:
    """Per product for one category (matched ignoring case, accents, trailing blanks) or all."""
    p = product_totals(star)
    if category is not None:
        p = p.where(normal_form(F.col("category_name")) == F.lit(normal_form_py(category)))
    out = p.select(
        "product_id", "product_name", "subcategory_name", "category_name",
        F.col("units").alias("units_sold"), "revenue", "profit",
        M.pct("profit", "revenue").alias("margin_pct"),
    ).orderBy(F.col("revenue").desc(), "product_id")
    return typed(out, [("product_id", "bigint"), ("product_name", "string"), ("subcategory_name", "string"),
                       ("category_name", "string"), ("units_sold", "bigint"), ("revenue", M.MONEY_SUM),
                       ("profit", M.MONEY_SUM), ("margin_pct", M.PCT)])


def product_name_search(star: Star, terms: Sequence[str] = ("Red", "widget")) -> DataFrame:
    """Products whose name holds any term as a whole word, ignoring case.

    A name's words are its maximal runs of letters and digits. The search
    terms are a small parameter list held as a literal array.
    """
    wanted = sorted({t.lower() for t in terms if t})
    words = F.array_distinct(
        F.filter(F.split(F.lower(F.col("product_name")), r"[^\p{L}\p{N}]+"), lambda w: w != F.lit(""))
    )
    hits = F.size(F.array_intersect(words, F.array(*[F.lit(t) for t in wanted])))
    out = (
        star.dim("dim_product").select("product_id", "product_name", hits.alias("matched_terms"))
        .where(F.col("matched_terms") > 0)
        .orderBy(F.col("matched_terms").desc(), "product_id")
    )
    return typed(out, [("product_id", "bigint"), ("product_name", "string"), ("matched_terms", "int")])


# ---------------------------------------------------------------------------
# DuckDB statements of what these reports return (independent checks).
# ---------------------------------------------------------------------------

_PRODUCT_SUMS = f"""SELECT product_id, product_code, product_name, subcategory_id, subcategory_name, category_id,
       category_name, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
       max(order_date) AS last_sale_date, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE profit < 0) AS loss_transactions,
       CAST(coalesce(sum(profit) FILTER (WHERE profit < 0), 0) AS DECIMAL(22,2)) AS losses
FROM fact_sales JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id) GROUP BY ALL"""

_SUBCATEGORY_SUMS = f"""SELECT subcategory_id, category_id, category_name, subcategory_name,
       CAST(sum(sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM fact_sales JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id) GROUP BY ALL"""

SUBCATEGORY_RANKING_SQL = f"""
SELECT category_name, subcategory_name, revenue, profit,
       CAST(rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS INTEGER) AS rank_in_category,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS overall_rank
FROM ({_SUBCATEGORY_SUMS})"""

SUBCATEGORY_MARGIN_BANDS_SQL = f"""
SELECT category_name, subcategory_name, revenue, profit, {Q.pct('profit', 'revenue')} AS profit_margin_pct,
       CASE WHEN revenue = 0 THEN 'Loss Making'
            WHEN sign(revenue) * (profit * 100 - 20 * revenue) >= 0 THEN 'Excellent'
            WHEN sign(revenue) * (profit * 100 - 10 * revenue) >= 0 THEN 'Good'
            WHEN sign(revenue) * profit >= 0 THEN 'Average' ELSE 'Loss Making' END AS performance_band
FROM ({_SUBCATEGORY_SUMS})"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category_name, product_id, product_name, revenue FROM (
  SELECT *, rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS r FROM ({_PRODUCT_SUMS}))
WHERE r <= 5"""

TOP_N_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category_name, product_id, product_name, revenue, CAST(r AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id) AS r
  FROM ({_PRODUCT_SUMS}))
WHERE r <= 3"""

PRODUCTS_NEVER_SOLD_SQL = f"""
SELECT product_id, product_code, product_name, subcategory_name, category_name FROM {Q.PRODUCT_HIERARCHY} h
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_id = h.product_id)"""

SALES_VS_CATEGORY_AVERAGE_SQL = f"""
SELECT sale_id, order_id, order_date, product_name, category_name, sales AS sale_amount,
       {Q.money_mean('s', 'n')} AS category_avg,
       {Q.rounded_ratio('sales * n - s', 'n', 2, 2, 0, 1, 'DECIMAL(16,2)')} AS vs_category_avg,
       CASE WHEN sales * n > s THEN 'Above Average' WHEN sales * n < s THEN 'Below Average'
            ELSE 'Average' END AS performance
FROM (SELECT f.*, h.product_name, h.category_name, sum(f.sales) OVER (PARTITION BY h.category_id) AS s,
             count(f.sales) OVER (PARTITION BY h.category_id) AS n
      FROM fact_sales f JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id))
ORDER BY vs_category_avg DESC, sale_id LIMIT 30"""

PRODUCT_PERCENTILES_SQL = """
SELECT product_id, product_name, subcategory_name, total_sales, percentile_rank,
       CASE WHEN percentile_rank >= 0.9 THEN 'Top 10%' WHEN percentile_rank >= 0.75 THEN 'Top 25%'
            WHEN percentile_rank >= 0.5 THEN 'Top 50%' ELSE 'Bottom 50%' END AS performance_tier
FROM (SELECT product_id, product_name, subcategory_name, total_sales,
             CAST(percent_rank() OVER (ORDER BY total_sales) AS DOUBLE) AS percentile_rank
      FROM (SELECT product_id, p.product_name, s.subcategory_name, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
            FROM fact_sales JOIN dim_product p USING (product_id) JOIN dim_subcategory s USING (subcategory_id)
            GROUP BY ALL))
ORDER BY total_sales DESC, product_id LIMIT 30"""

SUBCATEGORY_RANK_COMPARISON_SQL = """
SELECT subcategory_name, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, subcategory_name) AS INTEGER) AS row_num,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank_val,
       CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS dense_rank_val
FROM (SELECT s.subcategory_name, CAST(sum(sales) AS DECIMAL(22,2)) AS revenue
      FROM fact_sales JOIN dim_product p USING (product_id) JOIN dim_subcategory s USING (subcategory_id)
      GROUP BY 1)"""

PRODUCT_DISCONTINUATION_SQL = f"""
SELECT * FROM (
  SELECT product_id, product_name, subcategory_name, category_name, units AS units_sold, revenue AS total_sales,
         profit AS total_profit, {Q.pct('profit', 'revenue')} AS margin_pct, last_sale_date,
         CAST(DATE '2024-10-01' - last_sale_date AS INTEGER) AS days_since_last_sale,
         CASE WHEN profit < 0 THEN 'DISCONTINUE - Loss Maker'
              WHEN last_sale_date < DATE '2022-10-01' THEN 'DISCONTINUE - No Recent Sales'
              WHEN revenue <> 0 AND sign(revenue) * (profit * 100 - 5 * revenue) < 0 THEN 'REVIEW - Low Margin'
         END AS recommendation,
         CASE WHEN profit < 0 THEN 'Immediate' WHEN last_sale_date < DATE '2022-10-01' THEN 'Within 90 days'
              WHEN revenue <> 0 AND sign(revenue) * (profit * 100 - 5 * revenue) < 0 THEN 'Within 6 months'
         END AS action_timeline
  FROM ({_PRODUCT_SUMS}))
WHERE recommendation IS NOT NULL ORDER BY total_profit, product_id LIMIT 30"""

PRODUCT_LOSS_ANALYSIS_SQL = f"""
SELECT * FROM (
  SELECT product_id, category_name, subcategory_name, product_name, transactions, units, revenue, profit,
         {Q.pct('profit', 'revenue')} AS margin_pct, loss_transactions, losses AS total_losses,
         {Q.count_pct('loss_transactions', 'transactions')} AS loss_rate_pct,
         CASE WHEN profit < 0 THEN 'LOSS MAKER' WHEN loss_transactions * 100 > 30 * transactions THEN 'HIGH RISK'
              ELSE 'PROFITABLE' END AS product_health
  FROM ({_PRODUCT_SUMS}))
WHERE product_health <> 'PROFITABLE' ORDER BY total_losses, product_id LIMIT 30"""

CATEGORY_SCORECARD_SQL = f"""
SELECT *, CASE WHEN revenue_rank <= 2 AND margin_rank <= 2 THEN 'STAR' WHEN revenue_rank <= 2 THEN 'CASH COW'
               WHEN margin_rank <= 2 THEN 'HIGH MARGIN' ELSE 'REVIEW NEEDED' END AS category_status
FROM (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
             CAST(rank() OVER (ORDER BY margin_pct DESC NULLS LAST) AS INTEGER) AS margin_rank
      FROM (SELECT category_name, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
                   CAST(sum(sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
                   {Q.pct('sum(profit)', 'sum(sales)')} AS margin_pct, count(DISTINCT product_id) AS products_sold,
                   count(DISTINCT customer_id) AS unique_customers,
                   {Q.money_ratio('sum(sales)', 'count(DISTINCT order_id)')} AS avg_order_value,
                   {Q.money_ratio('sum(sales)', 'count(DISTINCT customer_id)')} AS revenue_per_customer
            FROM fact_sales JOIN {Q.PRODUCT_HIERARCHY} h USING (product_id) GROUP BY category_id, category_name))"""

PRODUCT_PERFORMANCE_VIEW_SQL = f"""
SELECT category_name, subcategory_name, product_id, product_name, transactions, units AS total_quantity,
       revenue AS total_sales, profit AS total_profit, {Q.pct('profit', 'revenue')} AS profit_margin_pct,
       orders AS order_count, customers AS unique_customers, last_sale_date
FROM ({_PRODUCT_SUMS})"""

PRODUCT_ANALYSIS_SQL = f"""
SELECT product_id, product_name, subcategory_name, category_name, units AS units_sold, revenue, profit,
       {Q.pct('profit', 'revenue')} AS margin_pct
FROM ({_PRODUCT_SUMS}) WHERE upper(rtrim(category_name)) = 'STATIONERY'"""

PRODUCT_NAME_SEARCH_SQL = """
SELECT product_id, product_name, CAST(len(list_intersect(
         list_distinct(list_filter(regexp_split_to_array(lower(product_name), '[^[:alnum:]]+'), lambda w: w <> '')),
         ['red', 'widget'])) AS INTEGER) AS matched_terms
FROM dim_product WHERE matched_terms > 0"""
