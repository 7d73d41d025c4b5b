"""Helpers for tests: compare a Spark result with rows from DuckDB or a model."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("retail_lines", "deals", "accounts", "products", "sales_agents")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and not isinstance(a, dt.datetime):
        return a == (b.date() if isinstance(b, dt.datetime) else b)
    return a == b


def rows_match(left: list[tuple], right: list[tuple]) -> str | None:
    """None when the two row multisets agree (floats within 1e-9), else a message."""
    left = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing row:\n  spark {a}\n  other {b}"
    return None


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
