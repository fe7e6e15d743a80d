"""Exact business measures as Spark Column expressions.

Money stays decimal end to end. Every ratio or mean in a report is computed
from exact sums and rounded once, half away from zero, with integer arithmetic
on the unscaled values, so no intermediate rounding can flip a half-cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"

# Output types shared by the reports.
MONEY_SUM = "decimal(22,2)"
MONEY_MEAN = "decimal(16,2)"
PCT = "decimal(12,2)"
DAYS_MEAN = "decimal(10,1)"
RATE4 = "decimal(10,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pow10(k: int) -> Column:
    return F.lit(10**k).cast(INT38)


def _unscaled(c: Column | str, scale: int) -> Column:
    """The exact integer value of ``c * 10**scale`` as decimal(38,0)."""
    c = _col(c)
    if scale:
        c = c * _pow10(scale)
    return c.cast(INT38)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exactly: (a - a % b) / b is whole."""
    return ((a - a % b) / b).cast(INT38)


def rounded_ratio(
    num: Column | str,
    den: Column | str,
    places: int,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    factor: int = 1,
    dtype: str = PCT,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs (0 for
    integers). NULL when ``den`` is NULL or zero, or when ``num`` is NULL.
    """
    k = den_scale - num_scale + places
    n = _unscaled(num, num_scale)
    d = _unscaled(den, den_scale)
    if factor != 1 or k > 0:
        n = (n * _pow10(max(k, 0)) * F.lit(factor).cast(INT38)).cast(INT38)
    if k < 0:
        d = (d * _pow10(-k)).cast(INT38)
    an, ad = F.abs(n), F.abs(d)
    q = _floor_div(an * F.lit(2).cast(INT38) + ad, ad * F.lit(2).cast(INT38))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed.cast(INT38) / _pow10(places)).cast(dtype)
    return F.when(d != 0, value)


def pct(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """100 x num / den for two amounts of the same scale, to 2 places."""
    return rounded_ratio(num, den, 2, num_scale=scale, den_scale=scale, factor=100, dtype=PCT)


def count_pct(num: Column | str, den: Column | str) -> Column:
    """100 x num / den for two counts, to 2 places."""
    return rounded_ratio(num, den, 2, factor=100, dtype=PCT)


def money_mean(total: Column | str, count: Column | str, dtype: str = MONEY_MEAN) -> Column:
    """Exact mean of a money column from its sum and count, to cents."""
    return rounded_ratio(total, count, 2, num_scale=2, dtype=dtype)


def money_ratio(total: Column | str, count: Column | str) -> Column:
    """Money per unit (order, customer), to cents, as a report sum type."""
    return rounded_ratio(total, count, 2, num_scale=2, dtype=MONEY_SUM)


def days_mean(total_days: Column | str, count: Column | str) -> Column:
    """Mean of whole days to one place."""
    return rounded_ratio(total_days, count, 1, dtype=DAYS_MEAN)


def round_half_up(c: Column | str, places: int, dtype: str) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round``)."""
    return F.round(_col(c), places).cast(dtype)


# ---------------------------------------------------------------------------
# Aggregates over fact lines. Each returns an aliased aggregate Column.
# ---------------------------------------------------------------------------

def n_lines(alias: str = "_lines") -> Column:
    return F.count(F.lit(1)).alias(alias)


def n_orders(alias: str = "orders") -> Column:
    return F.countDistinct("order_id").alias(alias)


def n_customers(alias: str = "customers") -> Column:
    return F.countDistinct("customer_id").alias(alias)


def units(alias: str = "units") -> Column:
    return F.sum("quantity").cast("bigint").alias(alias)


def revenue(alias: str = "revenue") -> Column:
    return F.sum("sales").alias(alias)


def profit(alias: str = "profit") -> Column:
    return F.sum("profit").alias(alias)


def sales_count(alias: str = "_n_sales") -> Column:
    """Lines with a sales value, the divisor of a per-line mean."""
    return F.count("sales").alias(alias)


def days_to_ship() -> Column:
    return F.datediff(F.col("ship_date"), F.col("order_date"))
