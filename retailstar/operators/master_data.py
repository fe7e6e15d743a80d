"""Adding customers, products and places independently of sales lines.

An extract line names a customer, a product and a place, and each of them can be
good even where the line itself cannot be loaded. This job adds every offered
row whose natural key the dimension lacks, and writes no sales line.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.text import is_blank
from retailstar.operators.loading import (
    DIMENSION_SPECS, MAX_NAME_LENGTH, Lookups, existing_keys, next_id, read_warehouse_table, record_high_water,
    table_path, type_extract, write_partitioned,
)
from retailstar.operators.ranking import with_global_position
from retailstar.schema import LOOKUP_TABLES, SCHEMAS

# Per dimension: its name in reports, the text a line must fill, the name and the parent of the offered row.
OFFERS = {
    "dim_customer": ("customer", ["customer_code", "customer_name", "segment"], "customer_name", "segment"),
    "dim_product": ("product", ["product_code", "product_name"], "product_name", "subcategory_id"),
    "dim_location": ("location", ["city", "state", "country", "region"], "region", "market_id"),
}
# Columns of a dimension that hold the natural key in normal form.
CODES = {"customer_code": "n_customer_code", "product_code": "n_product_code"}


def offers_row(table: str) -> Column:
    """Whether a typed extract line holds a complete row of the dimension."""
    _, filled, name, parent = OFFERS[table]
    complete = F.col(parent).isNotNull() & (F.char_length(name) <= MAX_NAME_LENGTH)
    for c in filled:
        complete = complete & ~is_blank(F.col(c))
    return complete


def load_master_data(extract: DataFrame, root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append the offered rows that the dimensions under ``root`` lack, and return them.

    Where lines differ, the lowest extract_line_id that offers a key gives the
    values, as written. New ids are reserved before rows are written, and a
    second run finds all keys and adds nothing, so a stopped run is repeated.
    """
    spark = extract.sparkSession
    lookups = Lookups(**{n: read_warehouse_table(spark, root, n) for n in LOOKUP_TABLES})
    lines = type_extract(extract, lookups).checkpoint(eager=True)
    stamp = F.lit(loaded_at) if loaded_at else F.current_timestamp()
    run_id, added = f"master-{uuid.uuid4().hex[:16]}", []
    for table, (dimension, _, name, parent) in OFFERS.items():
        id_col, keys, _ = DIMENSION_SPECS[table]
        current = read_warehouse_table(spark, root, table)
        columns = [c for c in SCHEMAS[table].fieldNames() if c not in (id_col, "created_at", *CODES)]
        first = F.min_by(F.struct(*columns), "extract_line_id").alias("_first")
        missing = lines.where(offers_row(table)).groupBy(*keys).agg(first) \
            .join(existing_keys(current, table), keys, "left_anti")
        numbered, count = with_global_position(missing, [F.col(k).asc() for k in keys], "_pos")
        first_id = next_id(spark, root, table, run_id, current)
        rows = numbered.select((F.col("_pos") + F.lit(first_id - 1)).cast("bigint").alias(id_col), *keys, "_first.*")
        record_high_water(spark, root, f"{run_id}-{dimension}", {table: first_id - 1 + count})
        stored = rows.withColumns({c: F.col(k) for c, k in CODES.items() if k in keys}).withColumn("created_at", stamp)
        write_partitioned(stored.select(*SCHEMAS[table].fieldNames(), F.lit(run_id).alias("load_batch")),
                          table_path(root, table))
        added.append(rows.select(
            F.lit(dimension).alias("dimension"), F.concat_ws("|", *keys).alias("natural_key"),
            F.col(id_col).alias("new_id"), F.col(name).alias("name"), F.col(parent).cast("string").alias("parent"),
        ))
    return reduce(DataFrame.unionByName, added)
