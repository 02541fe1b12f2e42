"""Trim, deduplicate, judge and drop on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from lakeward.operators.cleanse import dedup_latest, quarantine, trim_strings

TS = dt.datetime(2024, 5, 1, 8, 0, 0)

ORDER_COLS = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, unit_price double, "
    "total_amount double, currency string, order_date string, order_status string, _src_file string, "
    "_src_line bigint, _ingest_ts timestamp"
)


def _order(oid, cid, date, status="shipped", line=1, ts=TS, qty=1):
    return (oid, cid, 7, qty, 2.0, 2.0, "EUR", date, status, "f.csv", line, ts)


def test_trim_strips_spaces_only(spark):
    df = spark.createDataFrame([(" a ", "\tb\t", " c", 1)], "x string, y string, z string, n int")
    row = trim_strings(df).first()
    assert (row.x, row.y, row.z, row.n) == ("a", "\tb\t", " c", 1)
    assert trim_strings(df).columns == ["x", "y", "z", "n"]


def test_valid_date_beats_null_and_junk(spark):
    rows = [_order(1, 10, None, line=1), _order(1, 10, "junk", line=2), _order(1, 10, "2023-05-05", line=3)]
    out = dedup_latest(spark.createDataFrame(rows, ORDER_COLS), "order_id", "order_date").collect()
    assert [r.order_date for r in out] == ["2023-05-05"]


def test_same_day_tie_goes_to_the_row_delivered_last(spark):
    rows = [
        _order(1, 10, "2024-01-05 20:00:00", status="pending", line=1, ts=TS),
        _order(1, 10, "2024-01-05 08:00:00", status="shipped", line=2, ts=TS + dt.timedelta(hours=1)),
    ]
    out = dedup_latest(spark.createDataFrame(rows, ORDER_COLS), "order_id", "order_date").collect()
    assert [r.order_status for r in out] == ["shipped"]


def test_missing_order_column_falls_back_to_key_dedup(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    assert dedup_latest(df, "k", "no_such_column").count() == 2


def test_string_keys_merge_after_trimming_and_blank_key_stays(spark):
    df = spark.createDataFrame([(" a", 1), ("a", 2), (" ", 3)], "k string, n int")
    out = dedup_latest(trim_strings(df), "k").collect()
    assert sorted(r.k for r in out) == ["", "a"]
