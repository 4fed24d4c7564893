"""Comparison of Spark results with DuckDB statements over the same Parquet tables.

Rows are compared as Python values (``collect`` and ``fetchall``), which keep null and
NaN apart; doubles are rounded, integers compared exactly, order optional.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("forecasts", "observations", "requests")


class Result:
    def __init__(self, columns, rows):
        self.columns, self.rows = list(columns), rows


def duck(source: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(source) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _close(x, y, digits: int) -> bool:
    """Equal, or rounded to neighbouring values because they lie on either side of a half."""
    return x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5 * 10**-digits


def key(r):
    return tuple((0, "") if v is None else (1, str(v)) for v in r)


def assert_same(spark_df, expected: Result, ordered: bool = False, digits: int = 6):
    cols = spark_df.columns
    assert cols == expected.columns, (cols, expected.columns)
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(expected.rows, digits)
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (a, b) in enumerate(zip(got, want)):
        assert all(_close(x, y, digits) for x, y in zip(a, b)), (i, a, b)
