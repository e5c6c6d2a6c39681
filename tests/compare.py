"""Comparing a Spark result with a DuckDB statement over the same extracts."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (tuple, list)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        # Large sums differ in their last digits with the order of summing.
        return round(value, 9) if abs(value) < 1000 else float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, folder: str, sql: str):
    """The Spark frame and the statement have the same columns and the same rows, repeats
    counted."""
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns, (df.columns, columns)
    got = as_bag(df.collect())
    want = as_bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
    return len(expected)
