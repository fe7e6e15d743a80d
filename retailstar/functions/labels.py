"""Label ladders used by the reports.

A ladder is a list of (predicate, label) steps; the first step that holds
wins and anything else, NULL included, takes the fallback label.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Step = tuple[Callable[[Column], Column], str]


def ladder(value: Column, steps: Sequence[Step], fallback: str | None) -> Column:
    out = None
    for test, label in steps:
        cond = test(value)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    if out is None:
        return F.lit(fallback)
    return out.otherwise(F.lit(fallback)) if fallback is not None else out


def _d(x: str) -> Column:
    """A decimal literal, so comparisons stay exact."""
    return F.lit(Decimal(x))


def eq(x: str):
    return lambda v: v == _d(x)


def le(x: str):
    return lambda v: v <= _d(x)


def lt(x: str):
    return lambda v: v < _d(x)


def ge(x: str):
    return lambda v: v >= _d(x)


def gt(x: str):
    return lambda v: v > _d(x)


# Five-step discount bands (first match; negative discounts land in the low band).
DISCOUNT_BANDS_5 = [
    (eq("0"), "No Discount"),
    (le("0.2"), "Low (1-20%)"),
    (le("0.4"), "Medium (21-40%)"),
    (le("0.6"), "High (41-60%)"),
]
DISCOUNT_BANDS_5_ELSE = "Very High (61%+)"

# Four-step discount categories.
DISCOUNT_CATEGORIES_4 = [
    (eq("0"), "No Discount"),
    (le("0.2"), "Low Discount"),
    (le("0.5"), "Medium Discount"),
]
DISCOUNT_CATEGORIES_4_ELSE = "High Discount"

# Six-step discount bands of the profitability review.
DISCOUNT_BANDS_6 = [
    (eq("0"), "No Discount"),
    (le("0.1"), "0-10%"),
    (le("0.2"), "11-20%"),
    (le("0.3"), "21-30%"),
    (le("0.5"), "31-50%"),
]
DISCOUNT_BANDS_6_ELSE = "50%+"

# Ladders on a percentage ratio (100 x numerator / denominator), as
# (comparison, threshold, label) steps. They compare the exact ratio.
DISCOUNT_HEALTH = [("<", "0", "PROFIT DESTROYING"), ("<", "5", "MARGIN ERODING")]
DISCOUNT_HEALTH_ELSE = "ACCEPTABLE"

# Subcategory performance by margin percentage.
MARGIN_BANDS = [(">=", "20", "Excellent"), (">=", "10", "Good"), (">=", "0", "Average")]
MARGIN_BANDS_ELSE = "Loss Making"

# Regional status by margin percentage.
REGION_STATUS = [(">=", "15", "Star Region"), (">=", "10", "Growth Region"), (">=", "5", "Stable Region")]
REGION_STATUS_ELSE = "Underperforming"

# Shipping cost as a percentage of revenue.
SHIPPING_EFFICIENCY = [(">", "15", "HIGH COST - Review"), (">", "10", "MODERATE - Monitor")]
SHIPPING_EFFICIENCY_ELSE = "EFFICIENT"

# Market position by share of all revenue.
MARKET_POSITION = [(">=", "30", "Dominant"), (">=", "15", "Major"), (">=", "5", "Significant")]
MARKET_POSITION_ELSE = "Emerging"

# Products: recommendation when the margin is low.
LOW_MARGIN = "5"

# Products: loss rate above which a profitable product is high risk.
HIGH_LOSS_RATE = "30"


# Product percentile tiers.
PERCENTILE_TIERS = [
    (lambda v: v >= F.lit(0.9), "Top 10%"),
    (lambda v: v >= F.lit(0.75), "Top 25%"),
    (lambda v: v >= F.lit(0.5), "Top 50%"),
]
PERCENTILE_TIERS_ELSE = "Bottom 50%"

# Quartile number to tier label.
QUARTILE_TIERS = {1: "Top 25%", 2: "Upper Mid 25%", 3: "Lower Mid 25%", 4: "Bottom 25%"}

# Customer value tier thresholds on total sales: Platinum, Gold, Silver, else Bronze.
DEFAULT_TIERS = (10000, 5000, 1000)
TIER_NAMES = ("Platinum", "Gold", "Silver")
TIER_ELSE = "Bronze"

# Repeat-purchase customer types by distinct order count.
CUSTOMER_TYPES = [
    (lambda v: v == 1, "One-Time"),
    (lambda v: v.between(2, 5), "Occasional (2-5)"),
    (lambda v: v.between(6, 10), "Regular (6-10)"),
]
CUSTOMER_TYPES_ELSE = "Frequent (11+)"

# Seasons by month number.
SEASONS = [
    (lambda m: m.isin(12, 1, 2), "Winter"),
    (lambda m: m.isin(3, 4, 5), "Spring"),
    (lambda m: m.isin(6, 7, 8), "Summer"),
]
SEASONS_ELSE = "Fall"

# RFM segments, first match, with the marketing action for each.
RFM_ACTIONS = {
    "Champions": "Reward them. Early adopter for new products.",
    "Loyal Customers": "Upsell higher value products.",
    "New Customers": "Make them familiar, nurture them.",
    "At Risk": "Send personalized reactivation campaigns.",
    "Cannot Lose Them": "Win them back via renewals/helpful products.",
    "Hibernating": "Offer discounts/other products.",
    "Lost": "Ignore them. Not worth the effort.",
}


def ratio_compare(num: Column, den: Column, op: str, threshold: str, factor: int = 100) -> Column:
    """Exact ``factor * num / den <op> threshold`` by cross-multiplying.

    NULL when ``den`` is zero or NULL, so a ladder falls through to its else.
    """
    lhs = num * F.lit(factor)
    rhs = den * _d(threshold)
    flip = {"<": ">", "<=": ">=", ">": "<", ">=": "<="}
    cmp = {
        "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
        ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
    }
    return F.when(den > 0, cmp[op](lhs, rhs)).when(den < 0, cmp[flip[op]](lhs, rhs))


def ratio_ladder(num: Column, den: Column, steps, fallback: str, factor: int = 100) -> Column:
    """First step whose exact ratio comparison holds; else (NULL ratio too) ``fallback``."""
    out = None
    for op, threshold, label in steps:
        cond = ratio_compare(num, den, op, threshold, factor)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(F.lit(fallback))


def customer_tier(total: Column, tiers: Sequence[float] = DEFAULT_TIERS) -> Column:
    """Platinum, Gold or Silver at or above each threshold; else, NULL included, Bronze."""
    steps = [
        (lambda v, t=t: v >= F.lit(Decimal(str(t))), name) for t, name in zip(tiers, TIER_NAMES)
    ]
    return ladder(total, steps, TIER_ELSE)


def ship_status(actual: Column, expected: Column) -> Column:
    """On time, or how late a shipment was against its mode's expected days."""
    return (
        F.when(actual <= expected, "On Time")
        .when(actual <= expected + 1, "Slight Delay")
        .when(actual <= expected + 3, "Delayed")
        .otherwise("Significantly Delayed")
    )


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (
        F.when((r >= 3) & (f >= 3) & (m >= 3), "Champions")
        .when((r >= 3) & (f >= 2), "Loyal Customers")
        .when(r >= 3, "New Customers")
        .when((f >= 3) & (m >= 3), "At Risk")
        .when(f >= 2, "Cannot Lose Them")
        .when(m >= 3, "Hibernating")
        .otherwise("Lost")
    )


def rfm_action(segment: Column) -> Column:
    out = None
    for name, action in RFM_ACTIONS.items():
        out = F.when(segment == name, action) if out is None else out.when(segment == name, action)
    return out
