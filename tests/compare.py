"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return canonical(value.item())
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(canonical(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(canonical(v) for v in row) for row in con.execute(sql).fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())[:limit]
    only_right = list((rc - lc).elements())[:limit]
    return f"only in spark ({sum((lc - rc).values())}): {only_left}\nonly in duckdb ({sum((rc - lc).values())}): {only_right}"


def assert_same_rows(left: list[tuple], right: list[tuple]) -> None:
    assert Counter(left) == Counter(right), diff(left, right)
