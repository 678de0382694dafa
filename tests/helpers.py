"""Comparison helpers for the test-suite."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "symbols", "stocks", "excluded_tickers", "listings", "company_meta", "ohlcv",
    "bar_batches", "statements", "ledger_lines", "security_map", "sheet_cells", "positions",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, "" if v is None else (str(v) if not isinstance(v, (int, float)) else v))
                 for v in row)


def rows_match(actual, expected, rel=1e-9, abs_=1e-9, ordered=False):
    """Compare two lists of tuples; floats with a tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            assert _close(va, ve, rel, abs_), f"{ra} != {re_}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
