"""Report edge cases on small stars built by the tests (all rows made up)."""

import datetime as dt
from decimal import Decimal as D

from retailstar.plans import customers, geography, products, sales, segmentation, trends
from tests.builders import line, make_star


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_discount_band_edges(spark):
    star = make_star(spark, [line(1, discount="0"), line(2, discount="0.2"), line(3, discount="0.2001"),
                             line(4, discount="1"), line(5, discount="-0.1")])
    got = {r["discount_band"]: r["sale_count"] for r in rows(sales.discount_bands(star))}
    assert got == {"No Discount": 1, "Low (1-20%)": 2, "Medium (21-40%)": 1, "Very High (61%+)": 1}


def test_customer_tiers_from_totals(spark):
    lines = [line(1, customer_id=1, sales="999.99"), line(2, customer_id=2, sales="7500.00")]
    star = make_star(spark, lines)
    got = {r["customer_id"]: r["customer_tier"] for r in rows(customers.customer_tiering(star))}
    assert got == {1: "Bronze", 2: "Gold", 3: "Bronze"}


def test_rank_ties_and_shares(spark):
    # Revenues 40, 40, 20 for three customers.
    lines = [line(1, customer_id=1, sales="40.00"), line(2, customer_id=2, sales="40.00"),
             line(3, customer_id=3, sales="20.00", location_id=2)]
    star = make_star(spark, lines)
    share = {r["customer_id"]: (r["pct_of_total"], r["cumulative_pct"]) for r in
             rows(customers.customer_revenue_share(star, 20))}
    assert share == {1: (D("40.00"), D("80.00")), 2: (D("40.00"), D("80.00")), 3: (D("20.00"), D("100.00"))}
    leaders = rows(customers.top_customer_per_region(star))
    assert sorted((r["region"], r["customer_id"]) for r in leaders) == [("Central", 1), ("Central", 2)]


def test_percent_rank_of_products(spark):
    lines = [line(1, product_id=1, sales="40.00"), line(2, product_id=2, sales="40.00"),
             line(3, product_id=3, sales="20.00")]
    star = make_star(spark, lines)
    for n in (30, None):
        got = {r["product_id"]: r["percentile_rank"] for r in rows(products.product_percentiles(star, n))}
        assert got == {1: 0.5, 2: 0.5, 3: 0.0}


def test_subcategory_names_pool_across_categories(spark):
    star = make_star(spark, [line(1, product_id=1, sales="40.00"), line(2, product_id=2, sales="40.00"),
                             line(3, product_id=3, sales="20.00")])
    got = rows(products.subcategory_rank_comparison(star))
    assert [(r["row_num"], r["rank_val"], r["dense_rank_val"]) for r in got] == [(1, 1, 1), (2, 1, 1), (3, 3, 2)]


def test_same_name_customers_stay_separate(spark):
    star = make_star(spark, [line(1, customer_id=1), line(2, customer_id=3)])
    got = rows(sales.top_customers(star, 10))
    assert [r["customer_id"] for r in got] == [1, 3]


def test_growth_skips_months_without_sales(spark):
    star = make_star(spark, [line(1, order_date=dt.date(2023, 1, 5), sales="10.00"),
                             line(2, order_date=dt.date(2023, 3, 5), sales="15.00")])
    got = rows(trends.monthly_growth(star))
    assert got[1]["month"] == "2023-03" and got[1]["prev_month_revenue"] == D("10.00")
    assert got[1]["growth_pct"] == D("50.00")


def test_profit_growth_divides_by_signed_previous_value(spark):
    star = make_star(spark, [line(1, order_date=dt.date(2022, 5, 1), profit="-100.00"),
                             line(2, order_date=dt.date(2023, 5, 1), profit="50.00")])
    got = rows(trends.yoy_growth(star))
    assert got[1]["profit_growth_pct"] == D("-150.00")


def test_cohort_periods_and_cutoff(spark):
    dates = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 12, 31), dt.date(2022, 1, 1)]
    star = make_star(spark, [line(i, order_date=d) for i, d in enumerate(dates, start=1)])
    got = rows(segmentation.cohort_retention(star, 12))
    assert [(r["period_num"], r["retention_pct"]) for r in got] == [(0, D("100.00")), (1, D("100.00")),
                                                                   (12, D("100.00"))]


def test_order_gaps_and_lifespan(spark):
    d = dt.date(2023, 1, 1)
    star = make_star(spark, [line(1, order_id="A", order_date=d), line(2, order_id="B", order_date=d),
                             line(3, order_id="C", order_date=d + dt.timedelta(days=10))])
    gaps = rows(customers.customer_order_gaps(star, 30))
    assert [r["days_between_orders"] for r in gaps] == [10]
    life = rows(customers.customer_first_last_purchase(star, 20))
    assert life[0]["customer_lifespan_days"] == 10 and life[0]["total_orders"] == 3


def test_retention_buckets(spark):
    as_of = dt.date(2024, 10, 1)
    lines = [line(i, customer_id=c, order_date=as_of - dt.timedelta(days=days), order_id=f"O{i}")
             for i, (c, days) in enumerate([(1, 90), (2, 91), (3, 180)], start=1)]
    lines.append(line(9, customer_id=4, order_date=as_of - dt.timedelta(days=181), order_id="O9"))
    star = make_star(spark, lines)
    got = rows(customers.customer_retention(star, as_of))
    total = {k: sum(r[k] for r in got) for k in ("active_customers", "at_risk_customers", "churned_customers")}
    assert total == {"active_customers": 1, "at_risk_customers": 2, "churned_customers": 1}


def test_loss_rate_labels(spark):
    profitable = [line(i, product_id=1, profit="100.00") for i in range(1, 8)]
    three_losses = [line(10 + i, product_id=1, profit="-10.00") for i in range(3)]
    star = make_star(spark, profitable + three_losses)
    assert rows(products.product_loss_analysis(star, None)) == []
    star = make_star(spark, profitable + three_losses + [line(20, product_id=1, profit="-10.00")])
    got = rows(products.product_loss_analysis(star, None))
    assert got[0]["product_health"] == "HIGH RISK"


def test_place_without_market(spark):
    star = make_star(spark, [line(1, location_id=1, sales="50.00"), line(2, location_id=3, sales="50.00")])
    regions = {r["region"] for r in rows(sales.sales_by_region(star))}
    assert regions == {"Central", "West"}
    assert len(rows(geography.top_states(star, 30))) == 1
    share = rows(geography.market_share(star))
    assert [r["market_share_pct"] for r in share] == [D("50.00")]


def test_empty_fact(spark):
    star = make_star(spark, [])
    totals = rows(sales.sales_totals(star))
    assert totals == [{"total_orders": 0, "total_units_sold": None, "total_revenue": None, "total_profit": None,
                       "avg_profit_per_sale": None, "overall_profit_margin_pct": None}]
    assert rows(sales.sales_by_year(star)) == []
    assert len(rows(products.products_never_sold(star))) == 5


def test_all_rfm_segments_from_score_triples(spark):
    from pyspark.sql import functions as F

    from retailstar.functions.labels import rfm_segment

    triples = [(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)]
    df = spark.createDataFrame(triples, "r int, f int, m int")
    got = {(r["r"], r["f"], r["m"]): r["s"] for r in
           df.select("r", "f", "m", rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()}
    assert len(set(got.values())) == 7
    assert got[(3, 2, 1)] == "Loyal Customers" and got[(2, 2, 4)] == "Cannot Lose Them"


def test_product_search_whole_words(spark):
    prods = [(1, "P-1", "Smart Widget, Red", 1, None), (2, "P-2", "Widgets Box", 1, None),
             (3, "P-3", "RED widget red", 1, None)]
    star = make_star(spark, [line(1)], dim_product=prods)
    got = {r["product_id"]: r["matched_terms"] for r in rows(products.product_name_search(star, ["red", "WIDGET", "Red"]))}
    assert got == {1: 2, 3: 2}


def test_precut_top_lines_match_full_join(spark):
    from retailstar.operators.ranking import top_n_surviving

    # Lines 6 and 7 (the largest) have no customer row, so the first cut of four must widen.
    lines = [line(i, sales=f"{100 + i}.00", customer_id=(99 if i in (6, 7) else 1)) for i in range(1, 8)]
    lines += [line(20 + i, sales="1.00") for i in range(10)]
    star = make_star(spark, lines)
    full = rows(customers.above_average_sales(star, 4, precut=False))
    cut = rows(customers.above_average_sales(star, 4, precut=True))
    assert full == cut and [r["sale_id"] for r in cut] == [5, 4, 3, 2]
    from pyspark.sql import functions as F

    df = spark.range(1, 50).withColumn("keep", F.col("id") % 7 == 0)
    got = top_n_surviving(df, 3, [F.col("id").desc()], lambda d: d.where("keep")).collect()
    assert [r["id"] for r in got] == [49, 42, 35]
