"""Invariants of the cleansed layers, on landed tables and generated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lakeward.functions.dates import day_or_null
from lakeward.operators.cleanse import dedup_latest, quarantine


DATES = st.sampled_from(["2024-01-01", "2024-01-01 09:00:00", "2024-1-2", "2023-12-31", "2024-02-30", "junk", "", None, "2024"])
ROWS = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), DATES, st.integers(min_value=0, max_value=5)),
    min_size=1,
    max_size=25,
)
T0 = dt.datetime(2024, 6, 1)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_dedup_keeps_each_keys_latest_valid_day(spark, rows):
    data = [(k, d, f"f{i % 3}.csv", i, T0 + dt.timedelta(hours=h)) for i, (k, d, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "k bigint, d string, _src_file string, _src_line bigint, _ingest_ts timestamp")
    out = dedup_latest(df, "k", "d").withColumn("day", day_or_null("d")).collect()
    keys = {k for k, _, _ in rows}
    assert sorted(keys, key=lambda x: (x is None, x)) == sorted((r.k for r in out), key=lambda x: (x is None, x))
    days = {r.k: r.day for r in df.withColumn("day", day_or_null("d")).groupBy("k").agg(F.max("day").alias("day")).collect()}
    for r in out:
        assert r.day == days[r.k]
        if r.day is None:
            continue
        # Among the rows of that day the one delivered last was kept.
        same_day = [x for x in data if x[0] == r.k and x[1] is not None and day_of(x[1]) == r.day]
        best = max(same_day, key=lambda x: (x[4], x[2], x[3]))
        assert (r._ingest_ts, r._src_file, r._src_line) == (best[4], best[2], best[3])


def day_of(text: str):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    parts = text.split("-")
    try:
        if len(parts) == 1 and len(parts[0]) == 4:
            return dt.date(int(parts[0]), 1, 1)
        if len(parts) == 3:
            return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None
    return None
