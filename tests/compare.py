"""Comparing a Spark result with expected rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("song_lines", "tracks", "genre_terms")


def _norm(value, digits: int):
    if value is None:
        return ("null",)
    if isinstance(value, float | np.floating):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("num", round(float(value), digits) + 0.0)
    if isinstance(value, bool | np.bool_):
        return ("bool", bool(value))
    if isinstance(value, int | np.integer):
        return ("num", float(value))
    if isinstance(value, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.isoformat())
    if isinstance(value, list | tuple | np.ndarray):
        return ("list", tuple(_norm(v, digits) for v in value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v, digits)) for k, v in value.items())))
    return ("str", str(value))


def normalized_rows(rows, digits: int = 6) -> list:
    """Rows as comparable tuples, sorted; floats rounded to ``digits`` decimals, NaN equal to NaN."""
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, folder: str) -> tuple[list, list]:
    """Run SQL over the tables of ``folder`` registered as views; returns (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(r) for r in result.fetchall()]


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    a, e = normalized_rows(actual, digits), normalized_rows(expected, digits)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(
            f"{len(a)} rows, expected {len(e)}; missing e.g. {missing}; unexpected e.g. {extra}"
        )
