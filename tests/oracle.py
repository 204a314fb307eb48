"""Comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["payments", "landed_files", "feed_messages", "model_releases"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _key(row):
    return tuple((x is None, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [[_norm(r[c]) for c in df.columns] for r in df.collect()]


def assert_matches(df, con, sql, rel=1e-9, abs_tol=1e-9, float_round=6):
    """Same columns, same multiset of rows (floats compared with tolerance)."""
    expect = con.sql(sql)
    assert list(df.columns) == list(expect.columns), (df.columns, expect.columns)
    got = rows_of_spark(df)
    exp = [[_norm(x) for x in row] for row in expect.fetchall()]
    assert len(got) == len(exp), (len(got), len(exp))

    def sort_key(row):
        return tuple((x is None, round(x, float_round) if isinstance(x, float) else str(x)) for x in row)

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)), (g, e)
