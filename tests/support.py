"""Helpers to compare a job's DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

# Table sets checked against the reference SQL: a mid-size generated set and a
# small set with extra nulls, repeated rows and repeated keys.
CHECKED_SETS = ("sf0.01", "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(v):
    if v is None:
        return (0, 0, "")
    if isinstance(v, (bool, int)):
        return (1, int(v), "")
    if isinstance(v, float):
        return (1, round(v, 4), "")
    return (2, 0, str(v))


def _sort_key(row):
    return tuple(_key(v) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(_plain(v) for v in r) for r in cur.fetchall()]
    finally:
        con.close()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset of rows (floats within 1e-9)."""
    names, expected = sql_rows(folder, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = rows_of(df)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), f"row {g} != {e}"


def schema_of(df: DataFrame) -> str:
    """Compact "name type, ..." form of a DataFrame's schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
