"""The star schema as a set of lazy DataFrames, with its join paths.

Tables are read from a folder holding ``<table>.parquet`` (a file or a folder
of part files). Reads are lazy, so Catalyst prunes columns and pushes filters
into each Parquet scan.

Join strategy: the fact is never broadcast. The fixed-size lookup dimensions
(market, category, subcategory, ship mode, priority) are broadcast after
their row count is checked against ``LOOKUP_BROADCAST_MAX_ROWS``. Customer,
product and location grow with the data: they are broadcast only while their
checked row count is within ``DIMENSION_BROADCAST_MAX_ROWS``; past it they
join by shuffle, and adaptive execution splits skewed join partitions (one
customer or product may hold a large share of all lines). Reports aggregate
the fact on the foreign key before the dimension join wherever the grain
allows, so most dimension joins see one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.schema import LOOKUP_TABLES, STAR_TABLES

LOOKUP_BROADCAST_MAX_ROWS = 100_000
# Customer, product and location rows are narrow; up to this many rows a
# dimension is broadcast to the fact instead of shuffling the fact to it.
DIMENSION_BROADCAST_MAX_ROWS = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Star:
    """The nine star tables plus cached size checks for the lookups."""

    fact_sales: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_market: DataFrame
    dim_category: DataFrame
    dim_subcategory: DataFrame
    dim_ship_mode: DataFrame
    dim_order_priority: DataFrame
    _small: dict = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.fact_sales.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_fact(self, fact: DataFrame) -> "Star":
        tables = {n: self.table(n) for n in STAR_TABLES}
        tables["fact_sales"] = fact
        return Star(**tables, _small=self._small)

    # -- lookups -------------------------------------------------------------

    def is_small(self, name: str) -> bool:
        """Whether a dimension's row count is within its broadcast bound.

        The count runs once per Star; on Parquet it reads only file footers.
        The fact is never broadcast.
        """
        if name == "fact_sales":
            return False
        if name not in self._small:
            bound = LOOKUP_BROADCAST_MAX_ROWS if name in LOOKUP_TABLES else DIMENSION_BROADCAST_MAX_ROWS
            self._small[name] = self.table(name).count() <= bound
        return self._small[name]

    def dim(self, name: str) -> DataFrame:
        """A growing dimension, hinted for broadcast only if its checked row count is within bound.

        Past the bound it joins by shuffle; adaptive execution then splits any
        skewed join partition (a best-selling product, the wholesale customer).
        """
        df = self.table(name)
        return F.broadcast(df) if self.is_small(name) else df

    def lookup(self, name: str) -> DataFrame:
        """A lookup dimension, broadcast if its checked row count is small."""
        df = self.table(name)
        return F.broadcast(df) if self.is_small(name) else df

    def broadcast_if(self, df: DataFrame, bounded_by: str) -> DataFrame:
        """Broadcast ``df`` when it has at most one row per row of a dimension within its bound."""
        return F.broadcast(df) if self.is_small(bounded_by) else df

    # -- join paths ------------------------------------------------------------

    def product_hierarchy(self) -> DataFrame:
        """product_id with its subcategory and category (inner joins)."""
        sub = self.lookup("dim_subcategory").select("subcategory_id", "subcategory_name", "category_id")
        cat = self.lookup("dim_category").select("category_id", "category_name")
        hierarchy = (
            self.dim_product.select("product_id", "product_code", "product_name", "subcategory_id")
            .join(sub, "subcategory_id")
            .join(cat, "category_id")
        )
        return self.broadcast_if(hierarchy, "dim_product")

    def location_market(self) -> DataFrame:
        """location_id with its place and market (inner join: no market, no row)."""
        market = self.lookup("dim_market").select("market_id", "market_name", "market_code")
        places = (
            self.dim_location.select("location_id", "city", "state", "country", "region", "market_id")
            .join(market, "market_id")
        )
        return self.broadcast_if(places, "dim_location")

    def sales_with_products(self, *fact_cols: str) -> DataFrame:
        """Fact lines with their product hierarchy; lines without one drop out."""
        return self.fact_sales.select("product_id", *fact_cols).join(self.product_hierarchy(), "product_id")

    def sales_with_customers(self, *fact_cols: str) -> DataFrame:
        cust = self.dim("dim_customer").select("customer_id", "customer_code", "customer_name", "segment")
        return self.fact_sales.select("customer_id", *fact_cols).join(cust, "customer_id")

    def sales_with_markets(self, *fact_cols: str) -> DataFrame:
        return self.fact_sales.select("location_id", *fact_cols).join(self.location_market(), "location_id")

    def sales_with_ship_modes(self, *fact_cols: str) -> DataFrame:
        modes = self.lookup("dim_ship_mode").select(
            "ship_mode_id", "ship_mode_name", "ship_rating", "avg_delivery_days"
        )
        return self.fact_sales.select("ship_mode_id", *fact_cols).join(modes, "ship_mode_id")


def load_star(spark: SparkSession, root: str) -> Star:
    """Lazily read the nine star tables under ``root``."""
    return Star(**{name: read_table(spark, root, name) for name in STAR_TABLES})
