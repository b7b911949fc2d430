"""Compare a Spark result with SQL run by DuckDB over the raw tables."""

import math
import os
from decimal import Decimal

import duckdb

from tests.conftest import RAW_TABLES


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, root: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == list(cols), (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)


def assert_same_frames(got_df, want_df):
    """Two DataFrames hold the same rows, doubles compared with a tolerance."""
    assert got_df.columns == want_df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_df.collect()), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, e in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
