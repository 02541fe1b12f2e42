"""Customer history rebuilds and upserts into silver customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lakeward.operators.history import customer_history, update_customer_history
from tests.helpers import rows_of

COLS = (
    "customer_id bigint, first_name string, last_name string, email string, phone string, country string, "
    "status string, created_date string, _src_file string, _src_line bigint, _ingest_ts timestamp"
)
T0 = dt.datetime(2024, 1, 1)


def _c(cid, day, status, ts_hours, name="Ann"):
    # Made-up customer rows.
    return (cid, name, "L", "ann@x.io", None, "PL", status, day, "f.csv", ts_hours, T0 + dt.timedelta(hours=ts_hours))


def test_versions_merge_and_close(spark):
    rows = [
        _c(1, "2024-01-01", "active", 1),
        _c(1, "2024-01-01", "inactive", 2),
        _c(1, "2024-01-02", "inactive", 3),
        _c(1, "2024-01-05", "active", 4),
        _c(1, "junk", "closed", 5),
    ]
    h = customer_history(spark.createDataFrame(rows, COLS)).orderBy("valid_from").collect()
    assert [(r.status, str(r.valid_from), str(r.valid_to), r.is_current) for r in h] == [
        ("inactive", "2024-01-01", "2024-01-05", False),
        ("active", "2024-01-05", "None", True),
    ]


def test_incremental_update_equals_rebuild(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/bronze_customers.parquet")
    cut = F.lit("2025-01-01T00:00:00Z").cast("timestamp")
    before = customers.where(F.col("_ingest_ts") < cut)
    later = customers.where(F.col("_ingest_ts") >= cut)
    updated = update_customer_history(customer_history(before), customers, later)
    assert rows_of(updated) == rows_of(customer_history(customers))
