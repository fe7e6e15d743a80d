"""Laws that hold across reports, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from retailstar import jobs


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_grouped_revenue_adds_up_to_the_headline(spark, sf001):
    headline = jobs.sales_totals(spark, sf001).first()["total_revenue"]
    assert total(jobs.sales_by_year(spark, sf001), "revenue") == headline
    assert total(jobs.monthly_trend(spark, sf001), "revenue") == headline
    assert total(jobs.quarterly_performance(spark, sf001), "revenue") == headline
    assert total(jobs.discount_bands(spark, sf001), "revenue") == headline
    assert total(jobs.discount_profitability(spark, sf001), "gross_revenue") == headline
    assert total(jobs.sales_by_weekday(spark, sf001), "revenue") == headline
    assert total(jobs.seasonal_patterns(spark, sf001), "revenue") == headline


def test_period_zero_retention_is_full(spark, sf001):
    rows = jobs.cohort_retention(spark, sf001).where("period_num = 0").collect()
    assert rows and all(str(r["retention_pct"]) == "100.00" and r["active_users"] == r["total_users"] for r in rows)


def test_customer_mix_covers_every_buyer(spark, sf001):
    mix = jobs.repeat_customer_mix(spark, sf001)
    buyers = jobs.star_at(spark, sf001).fact_sales.select("customer_id").distinct().count()
    assert total(mix, "customer_count") == buyers


def test_rfm_summary_counts_every_scored_customer(spark, sf001):
    assert total(jobs.rfm_segment_summary(spark, sf001), "customers") == jobs.rfm_segmentation(spark, sf001).count()


@pytest.mark.parametrize("name", ["customer_quartiles", "rfm_segmentation", "product_percentiles",
                                  "customer_revenue_share", "top_n_products_per_category", "cohort_retention"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, name):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return sorted(tuple(r) for r in getattr(jobs, name)(spark, sf001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(1) == run(13)
