"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("borrower_train", "borrower_test", "loans", "repayments", "collection_scenarios")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9):
    """Compare two row lists as multisets, floats within tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)), f"{ra} != {rb}"
