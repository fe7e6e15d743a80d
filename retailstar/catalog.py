"""SQL access: the star's tables and standing views as temp views, and the
three scalar functions as SQL functions.

The functions are SQL user functions (``CREATE TEMPORARY FUNCTION ...
RETURN``), which Spark inlines into the query like any built-in expression,
so they run in generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from retailstar.plans import customers, executive, geography, products, shipping
from retailstar.schema import STAR_TABLES
from retailstar.sources.star import Star

# Margin of a sale as decimal(5,2): 0.00 for zero or NULL sales, NULL when it does not fit.
PROFIT_MARGIN_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_profit_margin(sales DECIMAL(12,2), profit DECIMAL(12,2))
RETURNS DECIMAL(5,2)
RETURN CASE
  WHEN sales IS NULL OR sales = 0 THEN CAST(0 AS DECIMAL(5,2))
  ELSE try_cast(round(profit * 100 / sales, 2) AS DECIMAL(5,2))
END
"""

# Value tier of a customer's total sales; NULL is Bronze.
CUSTOMER_TIER_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_customer_tier(total_sales DECIMAL(22,2))
RETURNS STRING
RETURN CASE
  WHEN total_sales >= 10000 THEN 'Platinum'
  WHEN total_sales >= 5000 THEN 'Gold'
  WHEN total_sales >= 1000 THEN 'Silver'
  ELSE 'Bronze'
END
"""

# Shipment rating of actual against expected days; NULL is Significantly Delayed.
SHIP_RATING_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_ship_rating(actual_days INT, expected_days INT)
RETURNS STRING
RETURN CASE
  WHEN actual_days <= expected_days THEN 'On Time'
  WHEN actual_days <= expected_days + 1 THEN 'Slight Delay'
  WHEN actual_days <= expected_days + 3 THEN 'Delayed'
  ELSE 'Significantly Delayed'
END
"""


def register_functions(spark: SparkSession) -> None:
    for statement in (PROFIT_MARGIN_FUNCTION, CUSTOMER_TIER_FUNCTION, SHIP_RATING_FUNCTION):
        spark.sql(statement)


STANDING_VIEWS = {
    "vw_executive_summary": executive.executive_summary_view,
    "vw_product_performance": products.product_performance_view,
    "vw_customer_360": customers.customer_360_view,
    "vw_geographic_performance": geography.geographic_performance_view,
    "vw_shipping_performance": shipping.shipping_performance_view,
}


def register_star(star: Star) -> None:
    """The nine tables and the five standing views as temp views (lazy: evaluated on each read)."""
    for name in STAR_TABLES:
        star.table(name).createOrReplaceTempView(name)
    for name, build in STANDING_VIEWS.items():
        build(star).createOrReplaceTempView(name)
