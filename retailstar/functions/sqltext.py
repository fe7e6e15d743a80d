"""Snippets of DuckDB SQL for the independent report checks.

DuckDB divides and averages decimals in floating point, so the checks round
ratios with 128-bit integer arithmetic on unscaled values instead: the same
exact half-away-from-zero rule the Spark measures use.
"""

from __future__ import annotations


def rounded_ratio(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0,
                  factor: int = 1, dtype: str = "DECIMAL(12,2)") -> str:
    k = den_scale - num_scale + places
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {factor * 10 ** max(k, 0)})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** max(-k, 0)})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    scaled = f"CAST({signed} AS DECIMAL(38,0)) * CAST('{unit}' AS DECIMAL({places + 1},{places}))"
    return f"CAST(CASE WHEN {d} <> 0 THEN {scaled} END AS {dtype})"


def pct(num: str, den: str) -> str:
    """100 x num / den of two cent amounts, to 2 places."""
    return rounded_ratio(num, den, 2, 2, 2, 100)


def count_pct(num: str, den: str) -> str:
    return rounded_ratio(num, den, 2, 0, 0, 100)


def money_mean(total: str, count: str, dtype: str = "DECIMAL(16,2)") -> str:
    return rounded_ratio(total, count, 2, 2, 0, 1, dtype)


def money_ratio(total: str, count: str) -> str:
    return rounded_ratio(total, count, 2, 2, 0, 1, "DECIMAL(22,2)")


def days_mean(total: str, count: str) -> str:
    return rounded_ratio(total, count, 1, 0, 0, 1, "DECIMAL(10,1)")


def month(col: str = "order_date") -> str:
    return f"strftime({col}, '%Y-%m')"


PRODUCT_HIERARCHY = """(SELECT p.product_id, p.product_code, p.product_name, p.subcategory_id,
        s.subcategory_name, s.category_id, c.category_name
   FROM dim_product p JOIN dim_subcategory s USING (subcategory_id)
   JOIN dim_category c USING (category_id))"""

LOCATION_MARKET = """(SELECT l.location_id, l.city, l.state, l.country, l.region, l.market_id,
        m.market_name, m.market_code
   FROM dim_location l JOIN dim_market m USING (market_id))"""
