"""Physical plans: what a large cluster would run, read from explain()."""

import pytest

from retailstar import jobs

REPORTS = [
    "sales_by_category", "sales_by_segment", "top_customers", "top_products", "sales_by_region",
    "category_scorecard", "customer_360_view", "top_states", "market_penetration", "above_average_sales",
    "sales_vs_category_average", "top_customer_per_region", "cohort_retention", "customer_order_gaps",
    "product_percentiles", "customer_revenue_share", "regional_discount_analysis",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def broadcast_subtrees(text: str) -> list[str]:
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            body = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                body.append(nxt)
            out.append("\n".join(body))
    return out


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_no_cartesian_and_fact_never_broadcast(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    for subtree in broadcast_subtrees(text):
        # A broadcast may carry an aggregate of the fact, never its raw lines.
        if "fact_sales" in subtree:
            head = subtree[: subtree.index("fact_sales")]
            assert "HashAggregate" in head, subtree


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_date_parameters_reach_the_scan(spark, sf001):
    text = formatted(jobs.monthly_summary(spark, sf001))
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in text
    assert "LessThanOrEqual(order_date,2023-12-31)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.sales_by_year(spark, sf001))
    scan = next(line for line in text.splitlines() if "fact_sales" in line)
    assert "shipping_cost" not in scan and "customer_id" not in scan


@pytest.mark.parametrize("name", ["customer_quartiles", "rfm_segmentation", "customer_360_view"])
def test_no_single_partition_exchange_over_customers(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "SinglePartition" not in text


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_distinct_values_per_product_are_dealt_before_they_are_held(spark, sf001):
    text = plan_text(jobs.product_performance_view(spark, sf001))
    assert "Expand" not in text and text.count("REPARTITION_BY_COL") == 2
