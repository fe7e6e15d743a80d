"""Publishing reports as tables for dashboards.

``nightly_report_refresh`` recomputes every report, view and segmentation
after a load and writes each as its own Parquet table. Reports are
independent Spark jobs, so a few run at once from a small thread pool; each
one is itself distributed.

``executive_monthly_pack`` builds the month-end board pack: the fact is
first frozen as a snapshot of the lines ordered up to the month's end, and
the dashboard, regional matrix, category scorecard, market share, shipping
review and discount health are all computed from that one snapshot, so they
agree with each other even if the warehouse changes while the pack runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.plans import (
    baskets, customers, executive, findings, geography, products, sales, segmentation, shipping, trends,
)
from retailstar.sources.star import Star

# Every dashboard table, by name, with its default parameters.
DASHBOARD_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "sales_totals": sales.sales_totals,
    "sales_by_year": sales.sales_by_year,
    "top_customers": sales.top_customers,
    "sales_by_segment": sales.sales_by_segment,
    "sales_by_category": sales.sales_by_category,
    "top_products": sales.top_products,
    "sales_by_region": sales.sales_by_region,
    "sales_by_ship_mode": sales.sales_by_ship_mode,
    "discount_bands": sales.discount_bands,
    "monthly_summary": sales.monthly_summary,
    "monthly_growth": trends.monthly_growth,
    "monthly_trend": trends.monthly_trend,
    "running_revenue": trends.running_revenue,
    "yoy_growth": trends.yoy_growth,
    "category_mom_growth": trends.category_mom_growth,
    "quarterly_performance": trends.quarterly_performance,
    "sales_by_weekday": trends.sales_by_weekday,
    "seasonal_patterns": trends.seasonal_patterns,
    "discount_impact": trends.discount_impact,
    "discount_profitability": trends.discount_profitability,
    "repeat_customer_mix": trends.repeat_customer_mix,
    "subcategory_ranking": products.subcategory_ranking,
    "subcategory_margin_bands": products.subcategory_margin_bands,
    "top_products_per_category": products.top_products_per_category,
    "top_n_products_per_category": products.top_n_products_per_category,
    "above_average_margin_products": products.above_average_margin_products,
    "products_never_sold": products.products_never_sold,
    "sales_vs_category_average": products.sales_vs_category_average,
    "product_percentiles": products.product_percentiles,
    "subcategory_rank_comparison": products.subcategory_rank_comparison,
    "product_discontinuation": products.product_discontinuation,
    "product_loss_analysis": products.product_loss_analysis,
    "category_scorecard": products.category_scorecard,
    "product_performance_view": products.product_performance_view,
    "customer_purchase_behavior": customers.customer_purchase_behavior,
    "customer_first_last_purchase": customers.customer_first_last_purchase,
    "above_average_sales": customers.above_average_sales,
    "cross_category_buyers": customers.cross_category_buyers,
    "all_category_buyers": customers.all_category_buyers,
    "top_customer_per_region": customers.top_customer_per_region,
    "customer_quartiles": customers.customer_quartiles,
    "customer_revenue_share": customers.customer_revenue_share,
    "customer_order_gaps": customers.customer_order_gaps,
    "customer_retention": customers.customer_retention,
    "customer_360_view": customers.customer_360_view,
    "top_states": geography.top_states,
    "market_penetration": geography.market_penetration,
    "regional_performance_matrix": geography.regional_performance_matrix,
    "market_share": geography.market_share,
    "geographic_performance_view": geography.geographic_performance_view,
    "shipping_efficiency": shipping.shipping_efficiency,
    "shipping_cost_review": shipping.shipping_cost_review,
    "shipping_performance_view": shipping.shipping_performance_view,
    "priority_performance": shipping.priority_performance,
    "executive_dashboard": executive.executive_dashboard,
    "executive_summary_view": executive.executive_summary_view,
    "sales_report_by_period": executive.sales_report_by_period,
    "rfm_segmentation": segmentation.rfm_segmentation,
    "rfm_segment_summary": segmentation.rfm_segment_summary,
    "cohort_retention": segmentation.cohort_retention,
    "customer_profile_scored": segmentation.customer_profile_scored,
    "top_product_revenue_share": findings.top_product_revenue_share,
    "regional_discount_analysis": findings.regional_discount_analysis,
    "q4_revenue_share": findings.q4_revenue_share,
    "customer_ranking": customers.customer_ranking,
    "customer_tiering": customers.customer_tiering,
    "product_analysis": products.product_analysis,
    "monthly_sales_trend": trends.monthly_sales_trend,
    "top_customers_brief": sales.top_customers_brief,
    "yoy_revenue_brief": trends.yoy_revenue_brief,
    "late_load_report": trends.late_load_report,
    "approx_customer_reach": geography.approx_customer_reach,
    "approx_customer_spend_quantiles": segmentation.approx_customer_spend_quantiles,
    "load_totals_check": sales.load_totals_check,
    "load_reconciliation": sales.load_reconciliation,
    "products_bought_together": baskets.products_bought_together,
}


def _publish(star: Star, reports: dict[str, Callable[[Star], DataFrame]], out_root: str,
             parallelism: int) -> DataFrame:
    spark = star.spark

    def run(item: tuple[str, Callable[[Star], DataFrame]]) -> tuple[str, str, int]:
        name, build = item
        path = f"{out_root.rstrip('/')}/{name}.parquet"
        build(star).write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, reports.items()))
    return spark.createDataFrame(results, "report string, path string, row_count bigint")


def nightly_report_refresh(star: Star, out_root: str, parallelism: int = 4) -> DataFrame:
    """Recompute and publish every dashboard table; returns (report, path, row_count)."""
    return _publish(star, DASHBOARD_REPORTS, out_root, parallelism)


EXECUTIVE_PACK: dict[str, Callable[[Star], DataFrame]] = {
    "executive_dashboard": executive.executive_dashboard,
    "regional_performance_matrix": geography.regional_performance_matrix,
    "category_scorecard": products.category_scorecard,
    "market_share": geography.market_share,
    "shipping_cost_review": shipping.shipping_cost_review,
    "discount_profitability": trends.discount_profitability,
}


def executive_monthly_pack(star: Star, out_root: str, month_end: dt.date | None = None,
                           parallelism: int = 3) -> DataFrame:
    """The board pack as of ``month_end`` (default: the end of the latest month with sales).

    Returns (section, path, row_count, month_end) for the six sections.
    """
    spark = star.spark
    if month_end is None:
        latest = star.fact_sales.agg(F.max("order_date")).first()[0]
        if latest is None:
            raise ValueError("the fact is empty; there is no month to report")
        month_end = (dt.date(latest.year + (latest.month == 12), latest.month % 12 + 1, 1) - dt.timedelta(days=1))
    snapshot_path = f"{out_root.rstrip('/')}/snapshot/fact_sales.parquet"
    star.fact_sales.where(F.col("order_date") <= F.lit(month_end)).write.mode("overwrite").parquet(snapshot_path)
    frozen = star.with_fact(spark.read.parquet(snapshot_path))
    summary = _publish(frozen, EXECUTIVE_PACK, out_root, parallelism)
    return summary.withColumnRenamed("report", "section").withColumn("month_end", F.lit(month_end))
