"""Compare a Spark result with DuckDB SQL over the same raw tables.

Names, types and values must be equal; only doubles may differ, by rounding.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "raw_customers", "raw_orders", "raw_items", "raw_products", "raw_stores", "raw_supplies",
)
TYPE_NAMES = {"varchar": "string", "integer": "int"}


def duckdb_rows(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Column names with Spark's names of their types, and the rows."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    result = con.sql(sql)
    types = [str(t).lower() for t in result.types]
    return [(c, TYPE_NAMES.get(t, t)) for c, t in zip(result.columns, types)], result.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (x if not isinstance(x, float) else round(x, 6)))
                 for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches_sql(df: DataFrame, sql: str, folder: str, tol: float = 1e-9) -> int:
    cols, expected = duckdb_rows(sql, folder)
    assert df.dtypes == cols, f"columns differ: {df.dtypes} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
    return len(got)
