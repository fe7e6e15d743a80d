"""Small stars built row by row inside tests.

All names, codes and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from retailstar.schema import SCHEMAS, STAR_TABLES
from retailstar.sources.star import Star

D = Decimal

MARKETS = [(1, "North America", "NAM", None), (2, "Western Europe", "EUW", None)]
CATEGORIES = [(1, "Furnishings", None), (2, "Stationery", None), (3, "Electronics", None), (4, "Kitchen", None)]
SUBCATEGORIES = [(1, "Chairs", 1, None), (2, "Paper", 2, None), (3, "Phones", 3, None), (4, "Cookware", 4, None),
                 (5, "Storage", 2, None), (6, "Storage", 4, None)]
SHIP_MODES = [(1, "Express", 1, 1, None), (2, "Ground", 3, 4, None), (3, "Store Pickup", None, None, None)]
PRIORITIES = [(1, "Urgent", 1, None), (2, "Normal", 3, None)]
LOCATIONS = [(1, "Springfield", "Ohio", "United States", "Central", 1, None),
             (2, "Lyon", "Rhone", "France", "Central", 2, None),
             (3, "Nowhere", "Void", "Atlantis", "West", None, None)]
CUSTOMERS = [(1, "C-1", "Ann Example", "Consumer", None), (2, "C-2", "Bob Example", "Corporate", None),
             (3, "C-3", "Ann Example", "Consumer", None)]
PRODUCTS = [(1, "P-1", "Oak Chair", 1, None), (2, "P-2", "Red Paper Pack", 2, None),
            (3, "P-3", "Smart Widget Phone", 3, None), (4, "P-4", "Steel Pot", 4, None),
            (5, "P-5", "Unsold Box", 5, None)]


def line(sale_id, order_id="O-1", order_date=dt.date(2023, 1, 10), ship_date=None, customer_id=1, product_id=1,
         location_id=1, ship_mode_id=2, priority_id=2, quantity=1, sales="10.00", discount="0", profit="1.00",
         shipping_cost="1.00"):
    """One fact row with defaults for everything the test does not care about."""
    return (
        sale_id, order_id, order_date, ship_date or order_date, customer_id, product_id, location_id,
        ship_mode_id, priority_id, quantity, D(sales), D(discount), D(profit),
        None if shipping_cost is None else D(shipping_cost), None, None,
    )


def make_star(spark: SparkSession, lines, **overrides) -> Star:
    rows = {
        "fact_sales": lines, "dim_customer": CUSTOMERS, "dim_product": PRODUCTS, "dim_location": LOCATIONS,
        "dim_market": MARKETS, "dim_category": CATEGORIES, "dim_subcategory": SUBCATEGORIES,
        "dim_ship_mode": SHIP_MODES, "dim_order_priority": PRIORITIES,
    }
    rows.update(overrides)
    frames = {}
    for name in STAR_TABLES:
        schema = SCHEMAS[name]
        frames[name] = spark.createDataFrame(rows[name], schema)
    return Star(**frames)
