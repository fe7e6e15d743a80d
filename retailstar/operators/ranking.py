"""Ranking without funnelling every row through one task.

Spark runs a window with no PARTITION BY on a single partition. That is fine
for months or categories, but not for every customer or product. These
helpers give the same answers with distributed work:

* ``top_n`` is a distributed top-k (each partition keeps its best n, then one
  small merge).
* ``with_global_position`` numbers rows 1..N in a total order. Rows are
  range-partitioned on the full sort key (value plus a unique id, so a value
  shared by many rows still spreads over many partitions), sorted within each
  partition and written to a reliable checkpoint, which fixes the partition
  layout. A count per partition gives each partition's starting offset; a row's
  position is that offset plus its index within the partition.
* ``ntile_of`` turns a position into NTILE(k) exactly as SQL defines it.
* ``count_at_or_above`` and ``sum_at_or_above`` give, for the rows kept by a
  top-n cut, how many rows (or how much value) in the whole set rank at or
  above them. Only the distinct values at or above the n-th value are grouped,
  so the work is bounded by n however large the set is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.session import checkpoint_root


def top_n(df: DataFrame, n: int | None, order: Sequence[Column]) -> DataFrame:
    """The first n rows in ``order`` (all rows, sorted, when n is None)."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def with_global_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``name`` = 1..N in ``order``; returns the DataFrame and N.

    ``order`` must be a total order (end it with a unique key).
    """
    checkpoint_root(df.sparkSession)
    n_parts = partitions or _partitions(df)
    staged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
    )
    pid = F.spark_partition_id()
    counts = sorted(
        (r["pid"], r["n"]) for r in staged.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    total = 0
    offsets = {}
    for p, n in counts:
        offsets[p] = total
        total += n
    if not offsets:
        return staged.withColumn(name, F.lit(None).cast("bigint")), 0
    by_pid = F.element_at(
        F.array(*[F.lit(offsets.get(p, 0)).cast("bigint") for p in range(max(offsets) + 1)]), pid + 1
    )
    index_in_partition = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return staged.withColumn(name, by_pid + index_in_partition + 1), total


def ntile_of(position: Column, total: int, k: int) -> Column:
    """NTILE(k) of 1-based ``position`` among ``total`` rows.

    Groups differ in size by at most one and the larger groups come first.
    """
    if total <= 0:
        return F.lit(None).cast("int")
    q, r = divmod(total, k)
    big = r * (q + 1)
    head = F.ceil(position / F.lit(q + 1))
    if q == 0:
        return head.cast("int")
    tail = F.lit(r) + F.ceil((position - F.lit(big)) / F.lit(q))
    return F.when(position <= F.lit(big), head).otherwise(tail).cast("int")


def with_ntile(
    df: DataFrame, order: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Add NTILE(k) over the whole DataFrame in ``order`` without a global window."""
    ranked, total = with_global_position(df, order, "_position")
    return ranked.withColumn(name, ntile_of(F.col("_position"), total, k)).drop("_position")


def count_at_or_above(all_rows: DataFrame, value: str, threshold: Column, name: str) -> DataFrame:
    """For each distinct ``value`` >= ``threshold``: rows of ``all_rows`` with value >= it."""
    per_value = all_rows.where(F.col(value) >= threshold).groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    running = Window.orderBy(F.col(value).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_value.select(value, F.sum("_k").over(running).alias(name))


def sum_at_or_above(all_rows: DataFrame, value: str, threshold: Column, name: str) -> DataFrame:
    """For each distinct ``value`` >= ``threshold``: the sum of value over rows at or above it."""
    per_value = all_rows.where(F.col(value) >= threshold).groupBy(value).agg(F.sum(value).alias("_s"))
    running = Window.orderBy(F.col(value).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_value.select(value, F.sum("_s").over(running).alias(name))


def with_competition_rank(df: DataFrame, value: str, key: str, name: str, descending: bool = False) -> tuple[DataFrame, int]:
    """Add RANK() over the whole DataFrame by ``value`` (ties share the lowest rank).

    Rows are numbered in (value, key) order without a global window; a value's
    rank is the smallest position among its rows. Returns the DataFrame and N.
    """
    v = F.col(value).desc() if descending else F.col(value).asc()
    positioned, total = with_global_position(df, [v, F.col(key).asc()], "_position")
    first = positioned.groupBy(value).agg(F.min("_position").alias(name))
    return positioned.drop("_position").join(first, value), total


def top_n_surviving(
    candidates: DataFrame, n: int, order: Sequence[Column], attach: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The first n rows, in ``order``, of ``attach(candidates)``, joining only a top cut.

    ``attach`` may only drop rows (inner joins to tables with unique keys) and
    must keep ``order``'s columns. Rather than joining every candidate, take the
    top k candidates, attach, and widen k fourfold until n rows survive or the
    candidates run out; each round is a distributed top-k plus a join of at
    most k rows. ``order`` must be a total order.
    """
    k = max(n, 1)
    while True:
        head = candidates.orderBy(*order).limit(k).persist()
        try:
            exhausted = head.count() < k
            enough = attach(head).count() >= n
        finally:
            head.unpersist()
        if enough or exhausted:
            return attach(candidates.orderBy(*order).limit(k)).orderBy(*order).limit(n)
        k *= 4
