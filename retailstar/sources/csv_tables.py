"""Warehouse tables as CSV files that lose nothing, and loading a warehouse from them.

Every field is quoted, and quotes inside a field are doubled. A backslash starts
an escape: ``\\N`` alone is NULL, and within text ``\\n``, ``\\r`` and ``\\s`` are a
line feed, a carriage return and a backslash. So NULL differs from empty text, and a record
never spans lines: Spark can split a large file over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retailstar.operators.loading import publish_warehouse, read_warehouse_table
from retailstar.schema import SCHEMAS, STAR_TABLES
from retailstar.sources.star import Star

# The backslash itself comes first when writing and last when reading.
ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "", "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _for_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def _escaped(c: Column) -> Column:
    for plain, escape in ESCAPES:
        c = F.replace(c, F.lit(plain), F.lit(escape))
    return c


def _unescaped(c: Column) -> Column:
    for plain, escape in reversed(ESCAPES):
        c = F.replace(c, F.lit(escape), F.lit(plain))
    return c


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def write_csv_table(df: DataFrame, path: str) -> None:
    _for_text(df, _escaped).write.mode("overwrite").options(**CSV_OPTIONS, quoteAll=True).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A warehouse table from its CSV files; a field that its column cannot hold stops the read."""
    return _for_text(spark.read.schema(SCHEMAS[name]).options(**CSV_OPTIONS, mode="FAILFAST").csv(path), _unescaped)


def load_csv_warehouse(spark: SparkSession, csv_root: str, root: str) -> Star:
    """Publish the nine typed tables from ``<csv_root>/<table>.csv``, dimensions first, and check their row counts."""
    tables = {name: read_csv_table(spark, csv_path(csv_root, name), name) for name in STAR_TABLES}
    publish_warehouse(Star(**tables), root)
    loaded = {name: read_warehouse_table(spark, root, name) for name in STAR_TABLES}
    for name, df in loaded.items():
        # Only the quoted first field of each record is read to count the file's rows.
        want, got = tables[name].count(), df.count()
        if want != got:
            raise RuntimeError(f"{name}: loaded {got} rows of {want}")
    return Star(**{name: df.drop("load_batch") for name, df in loaded.items()})


def loaded_sales_lines(star: Star) -> DataFrame:
    """Every fact line with the values its ids lead to; where an id is NULL or has no row, these are NULL."""
    places = star.dim_location.join(star.lookup("dim_market").select("market_id", "market_code"), "market_id", "left")
    products = (
        star.dim_product.join(star.lookup("dim_subcategory").select("subcategory_id", "subcategory_name", "category_id"),
                              "subcategory_id", "left")
        .join(star.lookup("dim_category").select("category_id", "category_name"), "category_id", "left")
    )
    out = star.fact_sales
    for dimension, df, key, columns in [
        ("dim_customer", star.dim_customer, "customer_id", ["customer_code", "customer_name", "segment"]),
        ("dim_product", products, "product_id", ["product_code", "product_name", "subcategory_name", "category_name"]),
        ("dim_location", places, "location_id", ["city", "state", "country", "region", "market_code"]),
        ("dim_ship_mode", star.dim_ship_mode, "ship_mode_id", ["ship_mode_name"]),
        ("dim_order_priority", star.dim_order_priority, "priority_id", ["priority_level"]),
    ]:
        out = out.join(star.broadcast_if(df.select(key, *columns), dimension), key, "left")
    return out.select(
        "sale_id", "order_id", "order_date", "ship_date", "customer_code", "customer_name", "segment", "product_code",
        "product_name", "subcategory_name", "category_name", "city", "state", "country", "region", "market_code",
        "ship_mode_name", "priority_level", "quantity", "sales", "discount", "profit", "shipping_cost", "created_at",
        "updated_at",
    )
