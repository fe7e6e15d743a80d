"""The approximate dashboards stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from retailstar import jobs


def test_customer_reach_within_five_percent(spark, sf001):
    star = jobs.star_at(spark, sf001)
    approx = jobs.approx_customer_reach(spark, sf001)
    exact = (
        star.sales_with_markets("order_date", "customer_id")
        .groupBy("market_name", F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    joined = approx.join(exact, ["market_name", "month"], "full_outer").collect()
    assert joined and all(r["exact"] is not None and r["approx_customers"] is not None for r in joined)
    assert all(abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_spend_quantiles_within_two_percent(spark, sf001):
    star = jobs.star_at(spark, sf001)
    spend = (star.fact_sales.groupBy("customer_id").agg(F.sum("sales").alias("spend"))
             .join(star.dim_customer.select("customer_id", "segment"), "customer_id").collect())
    by_segment = {}
    for r in spend:
        by_segment.setdefault(r["segment"], []).append(float(r["spend"]))
    got = {r["segment"]: r for r in jobs.approx_customer_spend_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_segment)
    for segment, values in by_segment.items():
        values.sort()
        assert got[segment]["customers"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            # smallest t with at least q x N values <= t
            exact = next(v for i, v in enumerate(values, start=1) if i >= q * len(values))
            assert abs(got[segment][col] - exact) <= 0.02 * abs(exact)
