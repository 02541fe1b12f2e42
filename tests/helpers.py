"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import os

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v) for v in row)


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(normalise(v) for v in r) for r in df.select(*cols).collect()), key=_sort_key)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    res = con.sql(sql)
    return res.columns, sorted((tuple(normalise(v) for v in r) for r in res.fetchall()), key=_sort_key)
