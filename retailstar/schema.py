"""Declared schemas, keys and rules of the star, kept as data."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

L, S, I, TS, DT = LongType(), StringType(), IntegerType(), TimestampType(), DateType()
MONEY = DecimalType(12, 2)
FRACTION = DecimalType(5, 4)


def _struct(*cols: tuple) -> StructType:
    return StructType([StructField(name, t, nullable) for name, t, nullable in cols])


SCHEMAS: dict[str, StructType] = {
    "dim_market": _struct(
        ("market_id", L, False), ("market_name", S, False), ("market_code", S, False),
        ("created_at", TS, True),
    ),
    "dim_category": _struct(("category_id", L, False), ("category_name", S, False), ("created_at", TS, True)),
    "dim_subcategory": _struct(
        ("subcategory_id", L, False), ("subcategory_name", S, False), ("category_id", L, False),
        ("created_at", TS, True),
    ),
    "dim_ship_mode": _struct(
        ("ship_mode_id", L, False), ("ship_mode_name", S, False), ("ship_rating", I, True),
        ("avg_delivery_days", I, True), ("created_at", TS, True),
    ),
    "dim_order_priority": _struct(
        ("priority_id", L, False), ("priority_level", S, False), ("priority_rank", I, False),
        ("created_at", TS, True),
    ),
    "dim_location": _struct(
        ("location_id", L, False), ("city", S, False), ("state", S, False), ("country", S, False),
        ("region", S, False), ("market_id", L, True), ("created_at", TS, True),
    ),
    "dim_customer": _struct(
        ("customer_id", L, False), ("customer_code", S, False), ("customer_name", S, False),
        ("segment", S, False), ("created_at", TS, True),
    ),
    "dim_product": _struct(
        ("product_id", L, False), ("product_code", S, False), ("product_name", S, False),
        ("subcategory_id", L, False), ("created_at", TS, True),
    ),
    "fact_sales": _struct(
        ("sale_id", L, False), ("order_id", S, False), ("order_date", DT, False), ("ship_date", DT, False),
        ("customer_id", L, False), ("product_id", L, False), ("location_id", L, False),
        ("ship_mode_id", L, False), ("priority_id", L, False), ("quantity", I, False),
        ("sales", MONEY, False), ("discount", FRACTION, False), ("profit", MONEY, False),
        ("shipping_cost", MONEY, True), ("created_at", TS, True), ("updated_at", TS, True),
    ),
    "audit_log": _struct(
        ("log_id", L, False), ("correction_id", L, True), ("table_name", S, True),
        ("action_type", S, True), ("record_id", L, True), ("old_value", S, True),
        ("new_value", S, True), ("changed_at", TS, True),
    ),
}

# The raw flat extract: every business column is text exactly as delivered.
EXTRACT_TEXT_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", "order_priority",
    "customer_code", "customer_name", "segment", "city", "state", "country", "region", "market",
    "product_code", "product_name", "category", "sub_category",
    "quantity", "sales", "discount", "profit", "shipping_cost",
]
EXTRACT_SCHEMA = StructType(
    [StructField("extract_line_id", L, False), StructField("batch_id", S, False),
     StructField("extracted_at", TS, False)]
    + [StructField(c, S, True) for c in EXTRACT_TEXT_COLUMNS]
)

CORRECTIONS_SCHEMA = _struct(
    ("correction_id", L, False), ("sale_id", L, False), ("change_type", S, True),
    ("quantity", I, True), ("sales", MONEY, True), ("discount", FRACTION, True),
    ("profit", MONEY, True), ("shipping_cost", MONEY, True), ("requested_at", TS, False),
    ("note", S, True),
)

STAR_TABLES = [
    "fact_sales", "dim_customer", "dim_product", "dim_location", "dim_market",
    "dim_category", "dim_subcategory", "dim_ship_mode", "dim_order_priority",
]

# Fixed-size lookup dimensions: safe to broadcast once their size is checked.
LOOKUP_TABLES = ["dim_market", "dim_category", "dim_subcategory", "dim_ship_mode", "dim_order_priority"]

# Columns that a star row may leave empty; every other column is required.
OPTIONAL_COLUMNS = {"avg_delivery_days", "shipping_cost", "created_at", "updated_at"}

# Primary key (first column) of each star table.
PRIMARY_KEYS = {name: SCHEMAS[name].fields[0].name for name in STAR_TABLES}

# Natural keys, compared ignoring case, accents and trailing blanks.
NATURAL_KEYS = {
    "dim_customer": ["customer_code"],
    "dim_product": ["product_code"],
    "dim_location": ["city", "state", "country"],
    "dim_market": ["market_code"],
    "dim_ship_mode": ["ship_mode_name"],
    "dim_order_priority": ["priority_level"],
    "dim_category": ["category_name"],
    "dim_subcategory": ["subcategory_name", "category_id"],
}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("fact_sales", "customer_id", "dim_customer"),
    ("fact_sales", "product_id", "dim_product"),
    ("fact_sales", "location_id", "dim_location"),
    ("fact_sales", "ship_mode_id", "dim_ship_mode"),
    ("fact_sales", "priority_id", "dim_order_priority"),
    ("dim_location", "market_id", "dim_market"),
    ("dim_subcategory", "category_id", "dim_category"),
    ("dim_product", "subcategory_id", "dim_subcategory"),
]

# Maximum text lengths checked on load.
MAX_LENGTHS = {
    "dim_customer": {"customer_name": 255},
    "dim_product": {"product_name": 255},
    "dim_location": {"city": 100, "state": 100, "country": 100},
}

# Validation messages of the sales rule, in the order they are checked.
MSG_NEGATIVE_SALES = "Error: Sales amount cannot be negative"
MSG_SHIP_BEFORE_ORDER = "Error: Ship date cannot be before order date"
MSG_DISCOUNT_OVER_ONE = "Error: Discount cannot exceed 100%"
