"""Runnable jobs: one function per report or load step, taking
``(spark, root)`` where ``root`` is the folder holding the star tables as
``<table>.parquet``. Each returns a lazy DataFrame with the report's columns;
parameters take their documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailstar.plans import (
    baskets, customers, executive, findings, geography, products, sales, segmentation, shipping, trends,
)
from retailstar.sources.star import Star, load_star
from retailstar.sources.versions import TableVersion, plain_table

_SIZE_CHECKS: dict[tuple, bool] = {}


def star_at(spark: SparkSession, root: str) -> Star:
    """A fresh read of the star under ``root``.

    Each job lists the table files again, so a job run after a load sees the
    loaded rows. A table's broadcast size check is reused by later jobs only
    while its list of files is unchanged.
    """
    star = load_star(spark, root)
    star._small = _SizeMemo(star)
    return star


class _SizeMemo(dict):
    """A Star's size checks, shared across jobs and keyed by each table's current files."""

    def __init__(self, star: Star):
        super().__init__()
        self._star = star

    def _key(self, name: str) -> tuple:
        return name, tuple(sorted(self._star.table(name).inputFiles()))

    def __contains__(self, name: object) -> bool:
        if dict.__contains__(self, name):
            return True
        key = self._key(str(name))
        if key in _SIZE_CHECKS:
            dict.__setitem__(self, name, _SIZE_CHECKS[key])
            return True
        return False

    def __setitem__(self, name: str, small: bool) -> None:
        dict.__setitem__(self, name, small)
        _SIZE_CHECKS[self._key(name)] = small


# -- headline and core sales ----------------------------------------------------

def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals of the whole fact: orders, units, revenue, profit, mean profit, margin."""
    return sales.sales_totals(star_at(spark, root))


def load_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of a load: revenue, profit and distinct orders."""
    return sales.load_totals_check(star_at(spark, root))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the nine star tables, to reconcile a load."""
    return sales.load_reconciliation(star_at(spark, root))


def sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue and profit per calendar year."""
    return sales.sales_by_year(star_at(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return sales.top_customers(star_at(spark, root), 10)


def top_customers_brief(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest revenue, in brief."""
    return sales.top_customers_brief(star_at(spark, root), 10)


def sales_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders, revenue, profit and margin per customer segment."""
    return sales.sales_by_segment(star_at(spark, root))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue, profit and margin per product category."""
    return sales.sales_by_category(star_at(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return sales.top_products(star_at(spark, root), 10)


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, profit and margin per region name."""
    return sales.sales_by_region(star_at(spark, root))


def sales_by_ship_mode(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and actual days to ship per ship mode."""
    return sales.sales_by_ship_mode(star_at(spark, root))


def discount_bands(spark: SparkSession, root: str) -> DataFrame:
    """Lines, revenue and profit per five-step discount band."""
    return sales.discount_bands(star_at(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-month totals for 2023."""
    return sales.monthly_summary(star_at(spark, root), 2023)


# -- trends -----------------------------------------------------------------------

def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with growth against the previous month with sales."""
    return trends.monthly_growth(star_at(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue, profit and margin per month."""
    return trends.monthly_trend(star_at(spark, root))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and profit per month, to check a load."""
    return trends.monthly_sales_trend(star_at(spark, root))


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, running total and three-month moving average."""
    return trends.running_revenue(star_at(spark, root))


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue and profit with growth against the previous year."""
    return trends.yoy_growth(star_at(spark, root))


def yoy_revenue_brief(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue with the previous year and growth, in brief."""
    return trends.yoy_revenue_brief(star_at(spark, root))


def category_mom_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per category with growth against its previous month."""
    return trends.category_mom_growth(star_at(spark, root))


def quarterly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue, profit and margin per calendar quarter."""
    return trends.quarterly_performance(star_at(spark, root))


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and mean line value per weekday."""
    return trends.sales_by_weekday(star_at(spark, root))


def seasonal_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Sales by calendar month pooled across years, with a season."""
    return trends.seasonal_patterns(star_at(spark, root))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    """Gross and net revenue, profit and margin per discount category."""
    return trends.discount_impact(star_at(spark, root))


def discount_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit and margin per six-step discount band, with a health label."""
    return trends.discount_profitability(star_at(spark, root))


def repeat_customer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers by repeat-purchase type, with their share."""
    return trends.repeat_customer_mix(star_at(spark, root))


# -- products ---------------------------------------------------------------------

def subcategory_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Subcategory revenue ranked within category and overall."""
    return products.subcategory_ranking(star_at(spark, root))


def subcategory_margin_bands(spark: SparkSession, root: str) -> DataFrame:
    """Subcategory margin with a performance band."""
    return products.subcategory_margin_bands(star_at(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Top five products per category by revenue, ties kept."""
    return products.top_products_per_category(star_at(spark, root), 5)


def top_n_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Exactly the top three products per category, numbered."""
    return products.top_n_products_per_category(star_at(spark, root), 3)


def above_average_margin_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose margin beats the mean line margin, top twenty."""
    return products.above_average_margin_products(star_at(spark, root), 20)


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products with no sales line."""
    return products.products_never_sold(star_at(spark, root))


def sales_vs_category_average(spark: SparkSession, root: str) -> DataFrame:
    """The thirty lines furthest above their category's mean line value."""
    return products.sales_vs_category_average(star_at(spark, root), 30)


def product_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of products by revenue, top thirty."""
    return products.product_percentiles(star_at(spark, root), 30)


def subcategory_rank_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per subcategory name with row number, rank and dense rank."""
    return products.subcategory_rank_comparison(star_at(spark, root))


def product_discontinuation(spark: SparkSession, root: str) -> DataFrame:
    """Products to discontinue or review, worst thirty by profit."""
    return products.product_discontinuation(star_at(spark, root), dt.date(2024, 10, 1), dt.date(2022, 10, 1), 30)


def product_loss_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Loss-making or high-risk products, thirty largest losses."""
    return products.product_loss_analysis(star_at(spark, root), 30)


def category_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Category scorecard with revenue and margin ranks and a status."""
    return products.category_scorecard(star_at(spark, root))


def product_performance_view(spark: SparkSession, root: str) -> DataFrame:
    """Standing per-product view of every product that sold."""
    return products.product_performance_view(star_at(spark, root))


def product_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per-product measures for the Stationery category."""
    return products.product_analysis(star_at(spark, root), "stationery")


def product_name_search(spark: SparkSession, root: str) -> DataFrame:
    """Products whose names contain the words Red or widget."""
    return products.product_name_search(star_at(spark, root), ("Red", "widget"))


# -- customers --------------------------------------------------------------------

def customer_purchase_behavior(spark: SparkSession, root: str) -> DataFrame:
    """The twenty biggest-spending customers with behaviour measures."""
    return customers.customer_purchase_behavior(star_at(spark, root), 20)


def customer_first_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """The twenty customers with the most orders, with first and last purchase."""
    return customers.customer_first_last_purchase(star_at(spark, root), 20)


def customer_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top ten customers by revenue with a value tier."""
    return customers.customer_ranking(star_at(spark, root), 10)


def customer_tiering(spark: SparkSession, root: str) -> DataFrame:
    """A value tier for every customer in the dimension."""
    return customers.customer_tiering(star_at(spark, root))


def above_average_sales(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest lines above the mean line value."""
    return customers.above_average_sales(star_at(spark, root), 20)


def cross_category_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Top customers buying from at least two categories."""
    return customers.cross_category_buyers(star_at(spark, root), 2, 20)


def all_category_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Top customers buying from all four categories."""
    return customers.all_category_buyers(star_at(spark, root), 4, 20)


def top_customer_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Each region's highest-revenue customer, ties kept."""
    return customers.top_customer_per_region(star_at(spark, root))


def customer_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and profit quartiles of every buying customer."""
    return customers.customer_quartiles(star_at(spark, root))


def customer_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """The twenty biggest customers with share and cumulative share of revenue."""
    return customers.customer_revenue_share(star_at(spark, root), 20)


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The thirty longest gaps between a customer's purchase dates."""
    return customers.customer_order_gaps(star_at(spark, root), 30)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition-year cohorts with activity buckets as of 2024-10-01."""
    return customers.customer_retention(star_at(spark, root), dt.date(2024, 10, 1))


def customer_360_view(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per buying customer."""
    return customers.customer_360_view(star_at(spark, root), dt.date(2024, 10, 1))


# -- geography, shipping, executive -------------------------------------------------

def top_states(spark: SparkSession, root: str) -> DataFrame:
    """The thirty states with the highest revenue."""
    return geography.top_states(star_at(spark, root), 30)


def market_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Reach of each market."""
    return geography.market_penetration(star_at(spark, root))


def regional_performance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per market, region and country measures with a status label."""
    return geography.regional_performance_matrix(star_at(spark, root))


def market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each market's share of all revenue with cumulative share and position."""
    return geography.market_share(star_at(spark, root))


def geographic_performance_view(spark: SparkSession, root: str) -> DataFrame:
    """Standing view per market, region, country and state."""
    return geography.geographic_performance_view(star_at(spark, root))


def approx_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per market and month, exact revenue."""
    return geography.approx_customer_reach(star_at(spark, root))


def shipping_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Expected against actual days to ship, and shipping cost, per mode."""
    return shipping.shipping_efficiency(star_at(spark, root))


def shipping_cost_review(spark: SparkSession, root: str) -> DataFrame:
    """Shipping cost against revenue per mode, with an efficiency label."""
    return shipping.shipping_cost_review(star_at(spark, root))


def shipping_performance_view(spark: SparkSession, root: str) -> DataFrame:
    """Standing view per ship mode with the on-time rate."""
    return shipping.shipping_performance_view(star_at(spark, root))


def shipment_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment rated on time or by its delay."""
    return shipping.shipment_ratings(star_at(spark, root))


def priority_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue, profit, mean discount and margin per priority."""
    return shipping.priority_performance(star_at(spark, root))


def executive_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Yearly executive KPIs."""
    return executive.executive_dashboard(star_at(spark, root))


def executive_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """Standing yearly summary view."""
    return executive.executive_summary_view(star_at(spark, root))


def sales_report_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per month and category for 2023 (inclusive range)."""
    return executive.sales_report_by_period(star_at(spark, root), dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def line_profit_margin(spark: SparkSession, root: str) -> DataFrame:
    """Every line scored with its margin as decimal(5,2)."""
    return executive.line_profit_margin(star_at(spark, root))


# -- segmentation -------------------------------------------------------------------

def rfm_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """RFM quartile scores and marketing segment of every buying customer."""
    return segmentation.rfm_segmentation(star_at(spark, root), dt.date(2024, 10, 1))


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customer counts per RFM segment with the recommended action."""
    return segmentation.rfm_segment_summary(star_at(spark, root), dt.date(2024, 10, 1))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts and retention over the following twelve months."""
    return segmentation.cohort_retention(star_at(spark, root), 12)


def approx_customer_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate spend quartiles and 90th percentile per segment."""
    return segmentation.approx_customer_spend_quantiles(star_at(spark, root))


# -- quality, audit and loading -------------------------------------------------------

def _out_root(spark: SparkSession, out_root: str | None, label: str) -> str:
    """The given output folder, else a new one under the session's checkpoint folder."""
    from retailstar.session import fresh_path

    return out_root or fresh_path(spark, label)


def validate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines failing the sales rule, with the first failing reason."""
    from retailstar.operators.quality import validate_sales_lines as run

    return run(star_at(spark, root))


def required_field_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every missing value in a required column of the nine star tables."""
    from retailstar.operators.quality import required_field_gaps as run

    return run(star_at(spark, root))


def star_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every constraint violation across the nine star tables."""
    from retailstar.operators.quality import star_quality_report as run

    return run(star_at(spark, root))


def _fact_and_corrections(spark: SparkSession, root: str) -> tuple[TableVersion, DataFrame]:
    folder = root.rstrip("/")
    return plain_table(spark, f"{folder}/fact_sales.parquet"), spark.read.parquet(f"{folder}/sale_corrections.parquet")


def apply_sale_corrections(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the corrections batch: a new fact version plus the audit log rows written."""
    from pyspark.sql import functions as F

    from retailstar.operators.audit import publish_corrections

    out = _out_root(spark, out_root, "corrections")
    log = publish_corrections(*_fact_and_corrections(spark, root), f"{out}/fact_sales", f"{out}/audit_log.parquet",
                              f"{out}/update_range_violations.parquet")
    return log.select(
        F.col("correction_id").cast("bigint"), F.col("table_name").cast("string"),
        F.col("action_type").cast("string"), F.col("record_id").cast("bigint"),
        F.col("old_value").cast("string"), F.col("new_value").cast("string"),
        F.col("changed_at").cast("timestamp"),
    )


def customer_correction_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every applied correction per sale, in order, with the amounts before and after it."""
    from retailstar.operators.audit import customer_correction_history as run

    return run(*_fact_and_corrections(spark, root), _out_root(spark, out_root, "history"))


def _extract(spark: SparkSession, root: str) -> DataFrame:
    from retailstar.sources.extract import read_extract

    return read_extract(spark, f"{root.rstrip('/')}/sales_extract.parquet")


def extract_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Extract lines that cannot be loaded, with the first rule broken, written to a quarantine table."""
    from retailstar.operators.loading import Lookups, extract_quarantine as run

    out = _out_root(spark, out_root, "quarantine")
    return run(_extract(spark, root), Lookups.from_star(star_at(spark, root)), f"{out}/quarantine.parquet")


def extract_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers, products and places named by the loadable extract lines."""
    from retailstar.operators.loading import Lookups, extract_dimension_keys as run

    return run(_extract(spark, root), Lookups.from_star(star_at(spark, root)))


def warehouse_initial_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build and publish the typed star from the flat extract and the lookups."""
    from retailstar.operators.loading import Lookups, warehouse_initial_load as run

    out = _out_root(spark, out_root, "warehouse")
    return run(_extract(spark, root), Lookups.from_star(star_at(spark, root)), out)


def quarter_end_close(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the corrections, append the extract and explain each month's revenue from opening to closing."""
    from retailstar.operators.closing import close_quarter

    corrections = spark.read.parquet(f"{root.rstrip('/')}/sale_corrections.parquet")
    return close_quarter(star_at(spark, root), _extract(spark, root), corrections, _out_root(spark, out_root, "close"))


def merge_duplicate_dimensions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge customers, products and places entered more than once and repoint their sales lines."""
    from retailstar.operators.merging import merge_duplicate_dimensions as run

    return run(star_at(spark, root), _out_root(spark, out_root, "merged"))


# -- published tables ------------------------------------------------------------------

def customer_profile_scored(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The scored marketing profile, written as a table for the marketing team and read back."""
    out = _out_root(spark, out_root, "profiles")
    profiles = segmentation.customer_profile_scored(star_at(spark, root), dt.date(2024, 10, 1))
    return segmentation.publish_customer_profiles(profiles, f"{out}/customer_profile_scored.parquet")


def nightly_report_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Recompute and publish every report, view and segmentation as dashboard tables."""
    from retailstar.plans.refresh import nightly_report_refresh as run

    return run(star_at(spark, root), _out_root(spark, out_root, "dashboards"))


def executive_monthly_pack(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The month-end board pack computed from one snapshot of the fact."""
    from retailstar.plans.refresh import executive_monthly_pack as run

    return run(star_at(spark, root), _out_root(spark, out_root, "board-pack"))


# -- findings --------------------------------------------------------------------------

def top_product_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share of the twenty best-selling products."""
    return findings.top_product_revenue_share(star_at(spark, root), 20)


def regional_discount_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Discounting and margin per market and region."""
    return findings.regional_discount_analysis(star_at(spark, root))


def q4_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Fourth-quarter share of each year's revenue."""
    return findings.q4_revenue_share(star_at(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    return baskets.products_bought_together(star_at(spark, root))


def late_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per load and order month, with those loaded over a month late."""
    return trends.late_load_report(star_at(spark, root), 31)
