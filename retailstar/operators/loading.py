"""Loading the flat extract into the star.

Steps, each a distributed job:

1. ``type_extract``: one row per distinct extract_line_id (redelivered copies
   are identical), text typed (dates, integers, exact decimals), natural keys
   put in normal form and lookups (market, ship mode, priority, category,
   subcategory within category) matched ignoring case, accents and trailing
   blanks, with the first failing acceptance rule as ``reject_reason``.
2. ``split_extract``: accepted lines and quarantined lines; together they are
   exactly the distinct lines.
3. ``build_dimensions``: one customer, product and place per natural key,
   with a deterministic survivor (the attributes of its earliest line) and
   surrogate ids numbered after the largest existing id.
4. ``warehouse_initial_load`` / ``incremental_sales_append``: write the star.

Warehouse layout: each table is ``<root>/<table>.parquet``. The growing
tables (fact, customer, product, location) are partitioned by
``load_batch``, one value per load run. A run stores its lines as delivered in
``load_lines.parquet`` first and its batches in ``load_batches.parquet`` last.
A run without the second record stopped halfway; the next call repeats it from
the stored lines under the same id, and dynamic partition overwrite replaces
what it had written.
Each run also records
the largest id of every growing table in ``key_high_water.parquet``, so the
next run numbers new rows without scanning the fact for its largest id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from retailstar.functions.text import is_blank, normal_form
from retailstar.operators.ranking import with_global_position
from retailstar.schema import (
    EXTRACT_SCHEMA,
    LOOKUP_TABLES,
    MSG_DISCOUNT_OVER_ONE,
    MSG_NEGATIVE_SALES,
    MSG_SHIP_BEFORE_ORDER,
    PRIMARY_KEYS,
    SCHEMAS,
    STAR_TABLES,
)
from retailstar.session import fresh_path
from retailstar.sources.star import DIMENSION_BROADCAST_MAX_ROWS, LOOKUP_BROADCAST_MAX_ROWS, Star

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^-?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

REQUIRED_FIELDS = [
    "order_id", "order_date", "ship_date", "customer_code", "customer_name", "segment", "product_code",
    "product_name", "city", "state", "country", "region", "quantity", "sales", "discount", "profit",
]
MAX_NAME_LENGTH = 255
INITIAL_LOAD = "initial"
GROWING_TABLES = ["fact_sales", "dim_customer", "dim_product", "dim_location"]
FACT_ORDER = ["order_date", "sale_id"]
HIGH_WATER_TABLE = "key_high_water"
HIGH_WATER_SCHEMA = "table_name string, max_id bigint, load_batch string"
RESOLVED_SCHEMA = (
    "extract_line_id bigint, customer_id bigint, product_id bigint, location_id bigint, "
    "is_new_customer boolean, is_new_product boolean, is_new_location boolean"
)


@dataclass
class Lookups:
    """The fixed-size lookup dimensions a load matches against."""

    dim_market: DataFrame
    dim_category: DataFrame
    dim_subcategory: DataFrame
    dim_ship_mode: DataFrame
    dim_order_priority: DataFrame
    _small: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_star(cls, star: Star) -> "Lookups":
        return cls(**{name: star.table(name) for name in LOOKUP_TABLES})

    def keyed(self, name: str, id_col: str, *key_cols: str) -> DataFrame:
        """Lookup rows by normal-form key; a key spelt several ways resolves to the lowest id."""
        df = getattr(self, name)
        keys = [normal_form(F.col(c)).alias(f"_n_{c}") if dict(df.dtypes)[c] == "string" else F.col(c)
                for c in key_cols]
        out = df.groupBy(*keys).agg(F.min(id_col).alias(id_col))
        if name not in self._small:
            self._small[name] = df.count() <= LOOKUP_BROADCAST_MAX_ROWS
        return F.broadcast(out) if self._small[name] else out


def _money(c: str) -> Column:
    """Exact cents from plain decimal text, rounded half away from zero; NULL if unusable."""
    return F.round(F.col(c).try_cast("decimal(38,10)"), 2).try_cast("decimal(12,2)")


def _is_plain_decimal(c: str) -> Column:
    return F.col(c).rlike(PLAIN_DECIMAL) & F.col(c).try_cast("decimal(38,10)").isNotNull()


def _is_iso_date(c: str) -> Column:
    return F.col(c).rlike(ISO_DATE) & F.try_to_date(F.col(c), "yyyy-MM-dd").isNotNull()


def distinct_lines(extract: DataFrame) -> DataFrame:
    """One row per extract_line_id.

    Numbering the copies of a line sorts by its id alone. ``dropDuplicates``
    would aggregate every text column, which took about twice as long.
    """
    copies = Window.partitionBy("extract_line_id").orderBy("extract_line_id")
    return extract.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def type_extract(extract: DataFrame, lookups: Lookups) -> DataFrame:
    """Distinct extract lines, typed, keyed in normal form, with lookups matched and a reject reason."""
    return type_lines(distinct_lines(extract), lookups)


def type_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """``type_extract`` for lines of which each is there once."""
    lines = lines.select(
        "*",
        F.try_to_date(F.col("order_date"), "yyyy-MM-dd").alias("t_order_date"),
        F.try_to_date(F.col("ship_date"), "yyyy-MM-dd").alias("t_ship_date"),
        F.col("quantity").try_cast("int").alias("t_quantity"),
        _money("sales").alias("t_sales"),
        F.round(F.col("discount").try_cast("decimal(38,10)"), 4).alias("t_discount_exact"),
        _money("profit").alias("t_profit"),
        F.when(is_blank(F.col("shipping_cost")), F.lit(None)).otherwise(_money("shipping_cost")).alias("t_shipping_cost"),
        normal_form("customer_code").alias("n_customer_code"),
        normal_form("product_code").alias("n_product_code"),
        normal_form("city").alias("n_city"),
        normal_form("state").alias("n_state"),
        normal_form("country").alias("n_country"),
        normal_form("market").alias("_n_market_code"),
        normal_form("ship_mode").alias("_n_ship_mode_name"),
        normal_form("order_priority").alias("_n_priority_level"),
        normal_form("category").alias("_n_category_name"),
        normal_form("sub_category").alias("_n_subcategory_name"),
    )
    lines = (
        lines.join(lookups.keyed("dim_market", "market_id", "market_code"), "_n_market_code", "left")
        .join(lookups.keyed("dim_ship_mode", "ship_mode_id", "ship_mode_name"), "_n_ship_mode_name", "left")
        .join(lookups.keyed("dim_order_priority", "priority_id", "priority_level"), "_n_priority_level", "left")
        .join(lookups.keyed("dim_category", "category_id", "category_name"), "_n_category_name", "left")
        .join(lookups.keyed("dim_subcategory", "subcategory_id", "subcategory_name", "category_id"),
              ["_n_subcategory_name", "category_id"], "left")
    )
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | is_blank(F.col(c))
    bad_value = (
        ~_is_iso_date("order_date") | ~_is_iso_date("ship_date")
        | ~F.col("quantity").rlike(PLAIN_INTEGER) | F.col("t_quantity").isNull()
        | ~_is_plain_decimal("sales") | F.col("t_sales").isNull()
        | ~_is_plain_decimal("discount")
        | ~_is_plain_decimal("profit") | F.col("t_profit").isNull()
        | (~is_blank(F.col("shipping_cost")) & (~_is_plain_decimal("shipping_cost") | F.col("t_shipping_cost").isNull()))
    )
    unknown = (
        F.col("market_id").isNull() | F.col("ship_mode_id").isNull() | F.col("priority_id").isNull()
        | F.col("category_id").isNull() | F.col("subcategory_id").isNull()
    )
    too_long = (F.char_length("customer_name") > MAX_NAME_LENGTH) | (F.char_length("product_name") > MAX_NAME_LENGTH)
    reason = (
        F.when(missing, "missing_field")
        .when(bad_value, "bad_value")
        .when(unknown, "unknown_lookup")
        .when(too_long, "too_long")
        .when(F.col("t_sales") < 0, MSG_NEGATIVE_SALES)
        .when(F.col("t_ship_date") < F.col("t_order_date"), MSG_SHIP_BEFORE_ORDER)
        .when(F.col("t_discount_exact") > 1, MSG_DISCOUNT_OVER_ONE)
        .when(F.col("t_quantity") <= 0, "range:quantity")
        .when(F.col("t_discount_exact") < 0, "range:discount")
    )
    return lines.withColumn("reject_reason", reason).withColumn(
        "t_discount", F.col("t_discount_exact").try_cast("decimal(5,4)")
    )


def split_extract(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): the distinct lines, partitioned by whether a rule fails."""
    return typed.where(F.col("reject_reason").isNull()), typed.where(F.col("reject_reason").isNotNull())


def quarantine_rows(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines with their original text and the reason, for fixing and resending."""
    return quarantined.select(*[F.col(f.name) for f in EXTRACT_SCHEMA.fields], "reject_reason")


def extract_quarantine(extract: DataFrame, lookups: Lookups, quarantine_path: str | None = None) -> DataFrame:
    """Every distinct extract line that cannot be loaded, with the first rule it breaks."""
    _, quarantined = split_extract(type_extract(extract, lookups))
    if quarantine_path is not None:
        quarantine_rows(quarantined).write.mode("overwrite").parquet(quarantine_path)
        quarantined = quarantined.sparkSession.read.parquet(quarantine_path)
    return quarantined.select(
        F.col("extract_line_id").cast("bigint"), F.col("batch_id").cast("string"),
        F.col("reject_reason").cast("string"),
    )


def dimension_keys(accepted: DataFrame) -> DataFrame:
    """(dimension, natural_key, line_count) for the customers, products and places named by lines."""
    keys = accepted.select(
        F.explode(F.array(
            F.struct(F.lit("customer").alias("dimension"), F.col("n_customer_code").alias("natural_key")),
            F.struct(F.lit("product").alias("dimension"), F.col("n_product_code").alias("natural_key")),
            F.struct(F.lit("location").alias("dimension"),
                     F.concat_ws("|", "n_city", "n_state", "n_country").alias("natural_key")),
        )).alias("k")
    ).select("k.*")
    return keys.groupBy("dimension", "natural_key").agg(F.count(F.lit(1)).alias("line_count"))


def extract_dimension_keys(extract: DataFrame, lookups: Lookups) -> DataFrame:
    accepted, _ = split_extract(type_extract(extract, lookups))
    out = dimension_keys(accepted)
    return out.select(F.col("dimension").cast("string"), F.col("natural_key").cast("string"),
                      F.col("line_count").cast("bigint"))


# -- dimensions and fact --------------------------------------------------------------------

DIMENSION_SPECS = {
    # dimension table: (id column, normal-form key columns, survivor attributes)
    "dim_customer": ("customer_id", ["n_customer_code"], ["customer_name", "segment"]),
    "dim_product": ("product_id", ["n_product_code"], ["product_name", "subcategory_id"]),
    "dim_location": ("location_id", ["n_city", "n_state", "n_country"], ["city", "state", "country", "region", "market_id"]),
}


def existing_keys(dim: DataFrame, table: str, wanted: DataFrame | None = None) -> DataFrame:
    """Existing dimension rows by normal-form natural key; duplicates resolve to the lowest id.

    With ``wanted``, a table of such keys, only those are looked up and grouped.
    """
    id_col, key_cols, _ = DIMENSION_SPECS[table]
    source = {"n_customer_code": "customer_code", "n_product_code": "product_code",
              "n_city": "city", "n_state": "state", "n_country": "country"}
    keyed = dim.select(*[normal_form(source[k]).alias(k) for k in key_cols], id_col)
    if wanted is not None:
        keyed = keyed.join(wanted, key_cols, "left_semi")
    return keyed.groupBy(*key_cols).agg(F.min(id_col).alias(id_col))


def new_dimension_rows(accepted: DataFrame, table: str, known: DataFrame | None, first_id: int,
                       loaded_at: Column, load_batch: str) -> DataFrame:
    """One new row per unknown natural key, ids first_id, first_id + 1, ... in key order.

    Survivor attributes come from the key's earliest line (lowest extract_line_id).
    """
    id_col, key_cols, attrs = DIMENSION_SPECS[table]
    per_key = accepted.groupBy(*key_cols).agg(
        F.min_by(F.struct(*[F.col(a) for a in attrs]), F.col("extract_line_id")).alias("_first")
    )
    if known is not None:
        per_key = per_key.join(known.select(*key_cols), key_cols, "left_anti")
    numbered, _ = with_global_position(per_key, [F.col(k).asc() for k in key_cols], "_pos")
    out = numbered.select(
        (F.col("_pos") + F.lit(first_id - 1)).cast("bigint").alias(id_col), *key_cols, "_first.*"
    ).withColumn("created_at", loaded_at).withColumn("load_batch", F.lit(load_batch))
    if table == "dim_customer":
        return out.select("customer_id", F.col("n_customer_code").alias("customer_code"),
                          F.rtrim("customer_name").alias("customer_name"), F.rtrim("segment").alias("segment"),
                          "created_at", "load_batch")
    if table == "dim_product":
        return out.select("product_id", F.col("n_product_code").alias("product_code"),
                          F.rtrim("product_name").alias("product_name"), "subcategory_id", "created_at", "load_batch")
    return out.select("location_id", F.rtrim("city").alias("city"), F.rtrim("state").alias("state"),
                      F.rtrim("country").alias("country"), F.rtrim("region").alias("region"), "market_id",
                      "created_at", "load_batch")


def fact_rows(accepted: DataFrame, resolved: DataFrame, first_sale_id: int | None, loaded_at: Column,
              load_batch: str) -> DataFrame:
    """Typed fact lines; sale_id is the extract line id on an initial load, else numbered after first_sale_id."""
    lines = accepted.join(resolved, "extract_line_id").select(
        "order_id", F.col("t_order_date").alias("order_date"),
        F.col("t_ship_date").alias("ship_date"), "customer_id", "product_id", "location_id", "ship_mode_id",
        "priority_id", F.col("t_quantity").alias("quantity"), F.col("t_sales").alias("sales"),
        F.col("t_discount").alias("discount"), F.col("t_profit").alias("profit"),
        F.col("t_shipping_cost").alias("shipping_cost"), loaded_at.alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"), F.lit(load_batch).alias("load_batch"),
        "extract_line_id",
    )
    if first_sale_id is None:
        return lines.select(F.col("extract_line_id").alias("sale_id"), "*")
    # Numbering sorts and stores its rows, so it gets only the fact's own columns.
    numbered, _ = with_global_position(lines, [F.col("extract_line_id").asc()], "_pos")
    return numbered.select((F.col("_pos") + F.lit(first_sale_id - 1)).cast("bigint").alias("sale_id"), *lines.columns)


def resolve_keys(accepted: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """extract_line_id with the customer, product and location ids of its natural keys."""
    out = accepted.select("extract_line_id", "n_customer_code", "n_product_code", "n_city", "n_state", "n_country")
    for table, (id_col, key_cols, _) in DIMENSION_SPECS.items():
        out = out.join(dims[table].select(*key_cols, id_col), key_cols)
    return out.select("extract_line_id", "customer_id", "product_id", "location_id")


# -- writing the star --------------------------------------------------------------------------

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A warehouse table read with its declared schema (so an empty table still reads)."""
    schema = SCHEMAS[name]
    if name in GROWING_TABLES:
        schema = StructType(schema.fields + [StructField("load_batch", StringType(), True)])
    return spark.read.schema(schema).parquet(table_path(root, name))


def write_partitioned(df: DataFrame, path: str, *sort_by: str) -> None:
    """Replace only the load_batch partitions present in ``df`` (idempotent re-runs).

    With ``sort_by``, each file covers a narrow range of those columns, so a
    filter on them skips whole files. Otherwise rebalancing lets adaptive
    execution cut the run's rows into right-sized files.
    """
    if sort_by:
        out = df.repartitionByRange("load_batch", *sort_by).sortWithinPartitions("load_batch", *sort_by)
    else:
        out = df.hint("rebalance", "load_batch")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(path))


def publish_warehouse(star: Star, root: str, batch: str = INITIAL_LOAD, tables: Sequence[str] = STAR_TABLES) -> None:
    """Write a star into the warehouse layout under ``root``.

    The growing tables are written under ``load_batch=<batch>``, in files of
    neighbouring dates or keys; the fixed lookups are written as they are.
    """
    growing = [name for name in GROWING_TABLES if name in tables]
    for name in LOOKUP_TABLES:
        if name in tables:
            star.table(name).write.mode("overwrite").parquet(table_path(root, name))
    for name in growing:
        df = star.table(name).select(*SCHEMAS[name].fieldNames()).withColumn("load_batch", F.lit(batch))
        order = FACT_ORDER if name == "fact_sales" else [PRIMARY_KEYS[name]]
        write_partitioned(df, table_path(root, name), *order)
    spark = star.spark
    record_high_water(spark, root, batch, {
        name: read_warehouse_table(spark, root, name).agg(F.max(PRIMARY_KEYS[name])).first()[0] or 0
        for name in growing
    })


def record_high_water(spark: SparkSession, root: str, load_batch: str, marks: dict[str, int]) -> None:
    """Record the largest id of each growing table after a load run (one partition per run)."""
    rows = [(name, int(max_id), load_batch) for name, max_id in marks.items()]
    write_partitioned(spark.createDataFrame(rows, HIGH_WATER_SCHEMA), table_path(root, HIGH_WATER_TABLE))


def next_id(spark: SparkSession, root: str, table: str, run_id: str, current: DataFrame) -> int:
    """The first unused id of ``table``: one past its high-water mark from earlier runs.

    Marks are a few rows per load run, so finding the next id does not scan the
    table; a warehouse without marks falls back to the table's own maximum.
    """
    try:
        marks = spark.read.schema(HIGH_WATER_SCHEMA).parquet(table_path(root, HIGH_WATER_TABLE))
        mark = marks.where((F.col("table_name") == table) & (F.col("load_batch") != run_id)) \
            .agg(F.max("max_id")).first()[0]
    except AnalysisException:  # no marks recorded yet
        mark = None
    if mark is None:
        mark = current.agg(F.max(PRIMARY_KEYS[table])).first()[0] or 0
    return mark + 1


def _with_normal_keys(dim_rows: DataFrame, table: str) -> DataFrame:
    if table == "dim_customer":
        return dim_rows.withColumn("n_customer_code", normal_form("customer_code"))
    if table == "dim_product":
        return dim_rows.withColumn("n_product_code", normal_form("product_code"))
    return (dim_rows.withColumn("n_city", normal_form("city")).withColumn("n_state", normal_form("state"))
            .withColumn("n_country", normal_form("country")))


def warehouse_initial_load(
    extract: DataFrame, lookups: Lookups, root: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Build and publish the typed star from the flat extract and the lookup dimensions.

    Returns one row per accepted line as loaded, read back from the written
    tables, after checking the written row counts.
    """
    spark = extract.sparkSession
    stamp = F.lit(loaded_at) if loaded_at else F.current_timestamp()
    typed = type_extract(extract, lookups).checkpoint(eager=True)
    accepted, quarantined = split_extract(typed)
    write_partitioned(quarantine_rows(quarantined).withColumn("load_batch", F.lit(INITIAL_LOAD)),
                       table_path(root, "quarantine"))

    for name in LOOKUP_TABLES:
        getattr(lookups, name).write.mode("overwrite").parquet(table_path(root, name))
    dims = {}
    for table in DIMENSION_SPECS:
        rows = new_dimension_rows(accepted, table, None, 1, stamp, INITIAL_LOAD)
        write_partitioned(rows, table_path(root, table))
        dims[table] = _with_normal_keys(read_warehouse_table(spark, root, table), table)

    resolved = resolve_keys(accepted, dims)
    fact = fact_rows(accepted, resolved, None, stamp, INITIAL_LOAD)
    write_partitioned(fact.drop("extract_line_id"), table_path(root, "fact_sales"), *FACT_ORDER)

    written = {t: read_warehouse_table(spark, root, t) for t in GROWING_TABLES}
    expected = {"fact_sales": accepted.count()}
    keys = dimension_keys(accepted).groupBy("dimension").count().collect()
    for r in keys:
        expected[{"customer": "dim_customer", "product": "dim_product", "location": "dim_location"}[r["dimension"]]] = r["count"]
    for table, want in expected.items():
        got = written[table].count()
        if got != want:
            raise RuntimeError(f"{table}: wrote {got} rows, expected {want}")
    record_high_water(spark, root, INITIAL_LOAD, {
        t: written[t].agg(F.max(PRIMARY_KEYS[t])).first()[0] or 0 for t in GROWING_TABLES
    })

    fact_back = written["fact_sales"]
    cust = written["dim_customer"].select("customer_id", "customer_code")
    prod = written["dim_product"].select("product_id", "product_code")
    out = fact_back.join(cust, "customer_id").join(prod, "product_id").select(
        F.col("sale_id").alias("extract_line_id"), "order_id", "order_date", "ship_date", "customer_code",
        "product_code", "quantity", "sales", "discount", "profit", "shipping_cost",
    )
    return out


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException:  # nothing appended yet
        return None


def incremental_sales_append(
    extract: DataFrame, root: str, on_error: str = "quarantine", loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Append the extract's new batches to the star under ``root``.

    Known customers, products and places (same normal-form key) keep their
    lowest existing id; unknown keys get new ids after the largest existing
    one, shared by all lines with that key. Rejected lines go to quarantine;
    with ``on_error="fail"`` nothing is written if any line is rejected.
    Lines that earlier runs accepted are skipped, so a batch may arrive in
    several parts; a rejected line may be resent under its old id once it is
    mended, and counts once while it is not. A run stores its lines before it
    writes data. If it stopped halfway, the next call first finishes it from
    them, whatever that call brings. Returns the accepted lines with their
    resolved ids and whether each key was new.
    """
    spark = extract.sparkSession
    appended = spark.createDataFrame([], RESOLVED_SCHEMA)
    logged = read_log(spark, root, "load_lines")
    if logged is not None:
        finished = read_log(spark, root, "load_batches")
        runs = logged.select("load_batch").distinct()  # a partition column: no data is read
        if finished is not None:
            runs = runs.join(finished.select("load_batch"), "load_batch", "left_anti")
        # At most one run is open unless loads ran side by side.
        for (run_id,) in runs.orderBy("load_batch").collect():
            lines = logged.where(F.col("load_batch") == run_id).select(*EXTRACT_SCHEMA.fieldNames())
            appended = appended.union(_append_run(_stored(_typed(lines, root)), root, run_id, True, loaded_at))
        first, last = extract.agg(F.min("extract_line_id"), F.max("extract_line_id")).first()
        # Files of the log hold neighbouring ids, so this range leaves most of them unread.
        logged = logged.where(F.col("extract_line_id").between(F.lit(first), F.lit(last)))
        accepted = logged.where("reject_reason IS NULL").select("extract_line_id")
        extract = extract.join(accepted, "extract_line_id", "left_anti")
    typed = _typed(extract, root)
    if logged is not None:
        same = ["extract_line_id", "reject_reason", "content"]
        typed = typed.withColumn("content", _content()).join(
            logged.where("reject_reason IS NOT NULL").withColumn("content", _content()).select(*same), same, "left_anti"
        )
    typed = _stored(typed)
    if typed.isEmpty():
        return appended
    if on_error == "fail" and not typed.where("reject_reason IS NOT NULL").isEmpty():
        raise ValueError("rejected lines in the batch; nothing was written")
    return appended.union(_append_run(typed, root, f"load-{uuid.uuid4().hex[:16]}", False, loaded_at))


def _stored(typed: DataFrame) -> DataFrame:
    """Typed lines written once, so that each later step reads only the columns it needs."""
    path = fresh_path(typed.sparkSession, "typed-lines")
    typed.write.parquet(path)
    return typed.sparkSession.read.schema(typed.schema).parquet(path)


def _typed(extract: DataFrame, root: str) -> DataFrame:
    """The extract judged by the lookups of the warehouse under ``root``."""
    spark = extract.sparkSession
    lookups = Lookups(**{name: read_warehouse_table(spark, root, name) for name in LOOKUP_TABLES})
    return type_extract(extract, lookups)


def _content() -> Column:
    """A digest of what a line says, whichever file brought it."""
    said = [f for f in EXTRACT_SCHEMA.fieldNames() if f not in ("extract_line_id", "batch_id", "extracted_at")]
    return F.sha2(F.to_json(F.struct(*said)), 256)


def _append_run(typed: DataFrame, root: str, run_id: str, resumed: bool, loaded_at: dt.datetime | None) -> DataFrame:
    """Write one run's partition of every table; running it again replaces them."""
    spark = typed.sparkSession
    stamp = F.lit(loaded_at) if loaded_at else F.current_timestamp()
    star = Star(**{n: read_warehouse_table(spark, root, n) for n in
                   ["fact_sales", "dim_customer", "dim_product", "dim_location", *LOOKUP_TABLES]})
    accepted, quarantined = split_extract(typed)
    if not resumed:
        lines = typed.select(*EXTRACT_SCHEMA.fieldNames(), "reject_reason", F.lit(run_id).alias("load_batch"))
        write_partitioned(lines, table_path(root, "load_lines"), "extract_line_id")
    few = accepted.count() <= DIMENSION_BROADCAST_MAX_ROWS

    # Rows of an earlier attempt at this same run are replaced, not counted as existing.
    def before(df: DataFrame) -> DataFrame:
        return df.where(F.col("load_batch") != F.lit(run_id))

    resolved_dims, flags, marks = {}, {}, {}
    for table, (id_col, key_cols, _) in DIMENSION_SPECS.items():
        current = before(star.table(table))
        at_hand = accepted.select(*key_cols).distinct()
        known = existing_keys(current, table, F.broadcast(at_hand) if few else at_hand)
        first_id = next_id(spark, root, table, run_id, current)
        new_rows = new_dimension_rows(accepted, table, known, first_id, stamp, run_id)
        marks[table] = new_rows.agg(F.max(id_col)).first()[0] or first_id - 1
        write_partitioned(new_rows, table_path(root, table))
        # New rows carry ids from a checkpointed numbering, so they are stable to reuse here.
        fresh = _with_normal_keys(new_rows, table).select(*key_cols, id_col)
        resolved_dims[table] = known.withColumn("_new", F.lit(False)).unionByName(fresh.withColumn("_new", F.lit(True)))
        flags[table] = f"is_new_{table.split('_', 1)[1]}"

    lines = accepted.select("extract_line_id", "n_customer_code", "n_product_code", "n_city", "n_state", "n_country")
    for table, (id_col, key_cols, _) in DIMENSION_SPECS.items():
        lines = lines.join(resolved_dims[table].withColumnRenamed("_new", flags[table]), key_cols)
    resolved = lines.select("extract_line_id", "customer_id", "product_id", "location_id", *flags.values())
    resolved = resolved.checkpoint(eager=True)

    first_sale_id = next_id(spark, root, "fact_sales", run_id, before(star.fact_sales))
    fact = fact_rows(accepted, resolved.select("extract_line_id", "customer_id", "product_id", "location_id"),
                     first_sale_id, stamp, run_id)
    write_partitioned(fact.drop("extract_line_id"), table_path(root, "fact_sales"), *FACT_ORDER)
    marks["fact_sales"] = fact.agg(F.max("sale_id")).first()[0] or first_sale_id - 1
    write_partitioned(quarantine_rows(quarantined).withColumn("load_batch", F.lit(run_id)),
                       table_path(root, "quarantine"))
    record_high_water(spark, root, run_id, marks)
    # The batch log is written last: a run that fails before it is simply run again.
    batch_log = (
        typed.groupBy("batch_id").agg(F.count_if(F.col("reject_reason").isNull()).alias("lines"))
        .withColumn("load_batch", F.lit(run_id)).withColumn("applied_at", stamp)
    )
    write_partitioned(batch_log, table_path(root, "load_batches"))
    return resolved.select(
        F.col("extract_line_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.col("product_id").cast("bigint"), F.col("location_id").cast("bigint"),
        F.col("is_new_customer").cast("boolean"), F.col("is_new_product").cast("boolean"),
        F.col("is_new_location").cast("boolean"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what these jobs return (independent checks).
# ---------------------------------------------------------------------------


def _nf(col: str) -> str:
    return f"upper(strip_accents(rtrim({col})))"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '')"


def _plain_decimal(col: str) -> str:
    return f"(regexp_full_match({col}, '-?[0-9]+(\\.[0-9]+)?') AND TRY_CAST({col} AS DECIMAL(38,10)) IS NOT NULL)"


def _iso_date(col: str) -> str:
    return f"(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL)"


def cents_sql(col: str) -> str:
    return f"TRY_CAST(round(TRY_CAST({col} AS DECIMAL(38,10)), 2) AS DECIMAL(12,2))"


JUDGED_EXTRACT_CTE = f"""
WITH lines AS (SELECT DISTINCT ON (extract_line_id) * FROM sales_extract ORDER BY extract_line_id),
mk AS (SELECT {_nf('market_code')} AS k, min(market_id) AS market_id FROM dim_market GROUP BY 1),
sm AS (SELECT {_nf('ship_mode_name')} AS k, min(ship_mode_id) AS ship_mode_id FROM dim_ship_mode GROUP BY 1),
op AS (SELECT {_nf('priority_level')} AS k, min(priority_id) AS priority_id FROM dim_order_priority GROUP BY 1),
ct AS (SELECT {_nf('category_name')} AS k, min(category_id) AS category_id FROM dim_category GROUP BY 1),
sc AS (SELECT {_nf('subcategory_name')} AS k, category_id, min(subcategory_id) AS subcategory_id
       FROM dim_subcategory GROUP BY 1, 2),
typed AS (
  SELECT l.*, mk.market_id, sm.ship_mode_id, op.priority_id, ct.category_id, sc.subcategory_id,
         {cents_sql('l.sales')} AS t_sales, round(TRY_CAST(l.discount AS DECIMAL(38,10)), 4) AS t_discount,
         TRY_CAST(l.quantity AS INTEGER) AS t_quantity,
         CAST(try_strptime(l.order_date, '%Y-%m-%d') AS DATE) AS t_order_date,
         CAST(try_strptime(l.ship_date, '%Y-%m-%d') AS DATE) AS t_ship_date
  FROM lines l
  LEFT JOIN mk ON mk.k = {_nf('l.market')}
  LEFT JOIN sm ON sm.k = {_nf('l.ship_mode')}
  LEFT JOIN op ON op.k = {_nf('l.order_priority')}
  LEFT JOIN ct ON ct.k = {_nf('l.category')}
  LEFT JOIN sc ON sc.k = {_nf('l.sub_category')} AND sc.category_id = ct.category_id),
judged AS (
  SELECT *, CASE
    WHEN {' OR '.join(_blank(c) for c in REQUIRED_FIELDS)} THEN 'missing_field'
    WHEN NOT {_iso_date('order_date')} OR NOT {_iso_date('ship_date')}
         OR NOT regexp_full_match(quantity, '-?[0-9]+') OR t_quantity IS NULL
         OR NOT {_plain_decimal('sales')} OR t_sales IS NULL OR NOT {_plain_decimal('discount')}
         OR NOT {_plain_decimal('profit')} OR {cents_sql('profit')} IS NULL
         OR (NOT {_blank('shipping_cost')} AND (NOT {_plain_decimal('shipping_cost')} OR {cents_sql('shipping_cost')} IS NULL))
      THEN 'bad_value'
    WHEN market_id IS NULL OR ship_mode_id IS NULL OR priority_id IS NULL OR category_id IS NULL
         OR subcategory_id IS NULL THEN 'unknown_lookup'
    WHEN length(customer_name) > {MAX_NAME_LENGTH} OR length(product_name) > {MAX_NAME_LENGTH} THEN 'too_long'
    WHEN t_sales < 0 THEN '{MSG_NEGATIVE_SALES}'
    WHEN t_ship_date < t_order_date THEN '{MSG_SHIP_BEFORE_ORDER}'
    WHEN t_discount > 1 THEN '{MSG_DISCOUNT_OVER_ONE}'
    WHEN t_quantity <= 0 THEN 'range:quantity'
    WHEN t_discount < 0 THEN 'range:discount'
  END AS reject_reason FROM typed)"""

EXTRACT_QUARANTINE_SQL = f"""{JUDGED_EXTRACT_CTE}
SELECT extract_line_id, batch_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL"""

EXTRACT_DIMENSION_KEYS_SQL = f"""{JUDGED_EXTRACT_CTE}
SELECT dimension, natural_key, count(*) AS line_count FROM (
  SELECT 'customer' AS dimension, {_nf('customer_code')} AS natural_key FROM judged WHERE reject_reason IS NULL
  UNION ALL SELECT 'product', {_nf('product_code')} FROM judged WHERE reject_reason IS NULL
  UNION ALL SELECT 'location', {_nf('city')} || '|' || {_nf('state')} || '|' || {_nf('country')}
            FROM judged WHERE reject_reason IS NULL)
GROUP BY 1, 2"""

WAREHOUSE_INITIAL_LOAD_SQL = f"""{JUDGED_EXTRACT_CTE}
SELECT extract_line_id, order_id, t_order_date AS order_date, t_ship_date AS ship_date,
       {_nf('customer_code')} AS customer_code, {_nf('product_code')} AS product_code, t_quantity AS quantity,
       t_sales AS sales, CAST(t_discount AS DECIMAL(5,4)) AS discount, {cents_sql('profit')} AS profit,
       CASE WHEN {_blank('shipping_cost')} THEN NULL ELSE {cents_sql('shipping_cost')} END AS shipping_cost
FROM judged WHERE reject_reason IS NULL"""
