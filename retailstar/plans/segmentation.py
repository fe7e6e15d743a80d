"""Customer segmentation: RFM scoring, cohort retention, spend quantiles and
the scored marketing profile."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import labels as LB
from retailstar.functions import measures as M
from retailstar.functions import sqltext as Q
from retailstar.operators.ranking import with_ntile
from retailstar.plans.common import customer_totals, month_start, month_text, typed
from retailstar.plans.customers import DEFAULT_AS_OF, customer_360_view
from retailstar.sources.star import Star


def rfm_segmentation(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quartile scores (4 is best) with a segment.

    Each score is NTILE(4) over every buying customer, ties to the lower id,
    computed from distributed global positions rather than one global window.
    """
    c = customer_totals(star).select(
        "customer_id", "customer_name", "segment",
        F.datediff(F.lit(as_of), F.col("last_purchase")).alias("recency"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"),
    )
    cid = F.col("customer_id").asc()
    c = with_ntile(c, [F.col("recency").desc(), cid], 4, "r_score")
    c = with_ntile(c, [F.col("frequency").asc(), cid], 4, "f_score")
    c = with_ntile(c, [F.col("monetary").asc(), cid], 4, "m_score")
    seg = LB.rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    out = (
        c.withColumn("rfm_segment", F.concat_ws("", *[F.col(s).cast("string") for s in ("r_score", "f_score", "m_score")]))
        .withColumn("customer_segment", seg)
        .withColumn("recommended_action", LB.rfm_action(F.col("customer_segment")))
    )
    return typed(out, [("customer_id", "bigint"), ("customer_name", "string"), ("segment", "string"),
                       ("recency", "int"), ("frequency", "bigint"), ("monetary", M.MONEY_SUM),
                       ("r_score", "int"), ("f_score", "int"), ("m_score", "int"), ("rfm_segment", "string"),
                       ("customer_segment", "string"), ("recommended_action", "string")])


def rfm_segment_summary(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rfm = rfm_segmentation(star, as_of)
    out = rfm.groupBy("customer_segment", "recommended_action").agg(
        F.count(F.lit(1)).alias("customers")
    ).orderBy(F.col("customers").desc(), "customer_segment")
    return typed(out, [("customer_segment", "string"), ("customers", "bigint"),
                       ("recommended_action", "string")])


def cohort_retention(star: Star, max_period: int = 12) -> DataFrame:
    """Monthly acquisition cohorts and the share active in each following month.

    Activity is reduced to distinct (customer, month) first, so a customer's
    window sees at most one row per calendar month.
    """
    activity = star.fact_sales.select("customer_id", month_start().alias("_month")).distinct()
    cohorts = activity.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    period = (
        (F.year("_month") - F.year("_cohort")) * 12 + (F.month("_month") - F.month("_cohort"))
    )
    active = (
        activity.join(cohorts, "customer_id")
        .withColumn("period_num", period)
        .where(F.col("period_num").between(0, max_period))
        .groupBy("_cohort", "period_num").agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("total_users"))
    out = (
        active.join(sizes, "_cohort")
        .withColumn("cohort_month", month_text(F.col("_cohort")))
        .withColumn("retention_pct", M.count_pct("active_users", "total_users"))
        .orderBy("_cohort", "period_num")
    )
    return typed(out, [("cohort_month", "string"), ("total_users", "bigint"), ("period_num", "int"),
                       ("active_users", "bigint"), ("retention_pct", M.PCT)])


def approx_customer_spend_quantiles(
    star: Star, quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 100_000
) -> DataFrame:
    """Approximate spend quantiles per segment from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per segment; a rank error of
    at most 1/accuracy of the segment's customers keeps each estimate close
    to the exact quantile.
    """
    spend = (
        star.fact_sales.groupBy("customer_id").agg(F.sum("sales").alias("spend"))
        .join(star.dim("dim_customer").select("customer_id", "segment"), "customer_id")
    )
    qs = F.percentile_approx(F.col("spend").cast("double"), list(quantiles), accuracy)
    agg = spend.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), qs.alias("_q"))
    names = ["p25", "p50", "p75", "p90"]
    out = agg.select("segment", "customers", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]).orderBy("segment")
    return typed(out, [("segment", "string"), ("customers", "bigint"), ("p25", "double"), ("p50", "double"),
                       ("p75", "double"), ("p90", "double")])


def customer_profile_scored(
    star: Star, as_of: dt.date = DEFAULT_AS_OF, tiers: Sequence[float] = LB.DEFAULT_TIERS
) -> DataFrame:
    """The 360 profile's value tier and breadth joined with the RFM scores."""
    profile = customer_360_view(star, as_of, tiers).select(
        "customer_id", "customer_code", "total_revenue", "customer_tier", "categories_purchased"
    )
    rfm = rfm_segmentation(star, as_of).select("customer_id", "r_score", "f_score", "m_score", "customer_segment")
    out = profile.join(rfm, "customer_id")
    return typed(out, [("customer_id", "bigint"), ("customer_code", "string"), ("total_revenue", M.MONEY_SUM),
                       ("customer_tier", "string"), ("categories_purchased", "bigint"), ("r_score", "int"),
                       ("f_score", "int"), ("m_score", "int"), ("customer_segment", "string")])


def publish_customer_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Write the scored profiles for the marketing team and read them back."""
    profiles.write.mode("overwrite").parquet(path)
    return profiles.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------
# DuckDB statements of what these reports return (independent checks).
# ---------------------------------------------------------------------------

RFM_SEGMENTATION_SQL = """
SELECT customer_id, customer_name, segment, recency, frequency, monetary, r AS r_score, f AS f_score, m AS m_score,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_segment, seg AS customer_segment,
       CASE seg WHEN 'Champions' THEN 'Reward them. Early adopter for new products.'
                WHEN 'Loyal Customers' THEN 'Upsell higher value products.'
                WHEN 'New Customers' THEN 'Make them familiar, nurture them.'
                WHEN 'At Risk' THEN 'Send personalized reactivation campaigns.'
                WHEN 'Cannot Lose Them' THEN 'Win them back via renewals/helpful products.'
                WHEN 'Hibernating' THEN 'Offer discounts/other products.'
                ELSE 'Ignore them. Not worth the effort.' END AS recommended_action
FROM (SELECT *, CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal Customers'
                     WHEN r >= 3 THEN 'New Customers' WHEN f >= 3 AND m >= 3 THEN 'At Risk'
                     WHEN f >= 2 THEN 'Cannot Lose Them' WHEN m >= 3 THEN 'Hibernating' ELSE 'Lost' END AS seg
      FROM (SELECT *, CAST(ntile(4) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r,
                   CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f,
                   CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m
            FROM (SELECT customer_id, c.customer_name, c.segment,
                         CAST(DATE '2024-10-01' - max(order_date) AS INTEGER) AS recency,
                         count(DISTINCT order_id) AS frequency, CAST(sum(sales) AS DECIMAL(22,2)) AS monetary
                  FROM fact_sales JOIN dim_customer c USING (customer_id) GROUP BY ALL)))"""

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT customer_segment, count(*) AS customers, recommended_action
FROM ({RFM_SEGMENTATION_SQL}) GROUP BY customer_segment, recommended_action"""

COHORT_RETENTION_SQL = f"""
SELECT {Q.month('cohort')} AS cohort_month, total_users, CAST(period AS INTEGER) AS period_num, active_users,
       {Q.count_pct('active_users', 'total_users')} AS retention_pct
FROM (SELECT cohort, period, count(*) AS active_users, any_value(total_users) AS total_users
      FROM (SELECT a.customer_id, a.m, c.cohort, c.total_users,
                   (year(a.m) - year(c.cohort)) * 12 + month(a.m) - month(c.cohort) AS period
            FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM fact_sales) a
            JOIN (SELECT customer_id, cohort, count(*) OVER (PARTITION BY cohort) AS total_users
                  FROM (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM fact_sales GROUP BY 1)) c
            USING (customer_id))
      WHERE period BETWEEN 0 AND 12 GROUP BY cohort, period)"""
