"""SQL functions and temp views."""

from decimal import Decimal as D

from retailstar.catalog import register_functions, register_star
from tests.builders import line, make_star


def test_sql_functions_give_the_documented_examples(spark):
    register_functions(spark)
    row = spark.sql(
        "SELECT fn_profit_margin(1000, 150) AS m, fn_profit_margin(1.00, 10.00) AS overflow, "
        "fn_profit_margin(0, 5) AS zero, fn_customer_tier(7500) AS tier, fn_customer_tier(NULL) AS no_sales, "
        "fn_ship_rating(5, 4) AS rating, fn_ship_rating(5, NULL) AS unknown"
    ).first()
    assert row["m"] == D("15.00") and row["overflow"] is None and row["zero"] == D("0.00")
    assert row["tier"] == "Gold" and row["no_sales"] == "Bronze"
    assert row["rating"] == "Slight Delay" and row["unknown"] == "Significantly Delayed"


def test_sql_function_inlines_without_python(spark):
    register_functions(spark)
    plan = spark.sql("SELECT fn_customer_tier(CAST(id AS DECIMAL(22,2))) FROM range(3)")._jdf.queryExecution()
    assert "Python" not in plan.executedPlan().toString()


def test_views_are_queryable(spark):
    register_star(make_star(spark, [line(1, sales="10.00"), line(2, order_id="O-2", sales="30.00")]))
    row = spark.sql("SELECT total_orders, total_revenue FROM vw_executive_summary").first()
    assert row["total_orders"] == 2 and row["total_revenue"] == D("40.00")
    assert spark.sql("SELECT count(*) AS n FROM fact_sales").first()["n"] == 2
