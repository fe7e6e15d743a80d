"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

STAR_TABLES = [
    "fact_sales", "dim_customer", "dim_product", "dim_location", "dim_market",
    "dim_category", "dim_subcategory", "dim_ship_mode", "dim_order_priority",
    "sales_extract", "sale_corrections",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STAR_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), normalized_rows(rel.fetchall())
