"""Incidents, repairs, reconciliation, merged customers and catalog fixes on rows worked out by hand.

All rows are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest
from lakeward.operators import catalog
from lakeward.operators.audits import audit_stored_keys
from lakeward.operators.reconcile import reconcile_order_payments
from lakeward.plans import refresh
from lakeward.sources.schemas import bronze_schema
from lakeward.sources.tables import Warehouse

AS_OF = "2026-01-01"
DAY = lambda n, month=1: dt.datetime(2025, month, n, 12, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    """Rows given as dicts; columns left out are NULL, the delivery is numbered."""
    schema = bronze_schema(name)
    base = {"_src_file": "f", "source_file": "f", "_ingest_ts": DAY(1), "extracted_at": DAY(1)}
    full = [base | {"_src_line": i, "source_line": i} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in full], schema)


@pytest.fixture
def payments_warehouse(spark):
    rows = [
        {"payment_method": "Bank - Transfer\xa0", "payment_status": "completed", "payment_date": "31/12/2024"},
        {"payment_method": "\tcredit card\n", "payment_status": "lost", "payment_date": "2024/01/05"},
        {"payment_method": "bank transfer", "payment_status": "in progress", "amount": -1.0, "payment_date": "31/02/2024"},
        {"payment_method": "cash", "payment_status": "pending", "payment_date": "2024-01-05"},
        {"payment_method": "cash", "payment_status": "pending\t", "payment_date": "2024-01-05", "amount": -2.0},
    ]
    wh = Warehouse.fresh(spark)
    bronze = table(spark, "bronze_payments", [r | {"payment_id": i, "order_id": 1} for i, r in enumerate(rows)])
    refresh.refresh_silver(wh, {"bronze_payments": bronze}, AS_OF)
    return wh


def test_payments_are_matched_to_the_cent(spark):
    nan = float("nan")
    orders = [
        (1, "eur", 0.3), (2, "EUR", 10.0), (3, "EUR", 10.0), (4, "EUR", 10.0), (5, None, 10.0), (6, "EUR", nan), (7, "EUR", 0.0), (8, "EUR", 1.0),
    ]
    payments = [(1, "EUR", 0.1, "Completed")] * 3 + [
        (1, "USD", 5.0, "completed"), (2, "EUR", 4.0, "successful"), (2, "EUR", 6.0, "pending"), (3, "EUR", 11.0, "completed"), (3, None, 1.0, "completed"),
        (4, "EUR", nan, "completed"), (5, None, 10.0, "completed"), (6, "EUR", 3.0, "completed"), (9, "EUR", 3.0, "completed"), (None, "EUR", 3.0, "completed"),
    ]
    got = reconcile_order_payments(
        spark.createDataFrame(orders, "order_id long, currency string, total_amount double"),
        spark.createDataFrame(payments, "order_id long, currency string, amount double, payment_status string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "EUR", 0.3, 3, 0.3, 1, 0.0, "settled"),
        (2, "EUR", 10.0, 1, 4.0, 1, 6.0, "partial"),
        (3, "EUR", 10.0, 1, 11.0, 1, -1.0, "overpaid"),
        (4, "EUR", 10.0, 0, 0.0, 1, 10.0, "unpaid"),
        (5, None, 10.0, 0, 0.0, 1, 10.0, "unknown"),
        (6, "EUR", None, 1, 3.0, 0, None, "unknown"),
        (7, "EUR", 0.0, 0, 0.0, 0, 0.0, "settled"),
        (8, "EUR", 1.0, 0, 0.0, 0, 1.0, "unpaid"),
    ]


CATALOG = [
    # Column 1 lost its steward; its term comes from columns of that name, ties by value.
    {"column_id": 1, "table_id": 1, "column_name": "Email", "table_desc": "T", "data_steward": "old", "extracted_at": DAY(1)},
    {"column_id": 1, "table_id": 1, "column_name": "Email", "table_desc": "T", "data_steward": " ", "extracted_at": DAY(2)},
    {"column_id": 2, "table_id": 1, "column_name": "email ", "table_desc": " ", "data_steward": "new", "term_name": "b"},
    {"column_id": 3, "table_id": 2, "column_name": "EMAIL", "table_desc": "U", "data_steward": "x", "term_name": "a"},
    {"column_id": 4, "table_id": 3, "column_name": None, "table_desc": "U", "data_steward": "x", "term_name": None},
]
FILLED = {"column_desc": "d", "security_classification": "Public", "tag_name": "t", "pii_flag": "false"}


def test_fixes_come_from_history_then_from_peers(spark):
    got = catalog.propose_fixes(table(spark, "bronze_metadata", [FILLED | r for r in CATALOG]))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "data_steward", "old", "history"),
        (1, "term_name", "a", "peers"),
        (2, "table_desc", "T", "peers"),
        (4, "term_name", None, "none"),
    ]


def test_measured_counts_decide_compliance_anew(spark):
    full = FILLED | {"table_desc": "T", "data_steward": "s", "term_name": "n", "total_record_count": 100, "invalid_record_count": 50}
    rows = [
        full | {"column_id": 1, "table_name": " Customers", "column_name": "EMAIL "},
        full | {"column_id": 2, "table_name": "customers", "column_name": "phone"},
        full | {"column_id": 3, "table_name": "customers", "column_name": "status", "invalid_record_count": 0},
        full | {"column_id": 4, "table_name": None, "column_name": "email"},
    ]
    profile = spark.createDataFrame(
        [("bronze_customers", "email", 10, 0), ("bronze_customers", "status", 10, 1)],
        "table_name string, column_name string, total_record_count long, invalid_record_count long",
    )
    got = catalog.recertify(table(spark, "bronze_metadata", rows), profile)
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, True, 10, 0, 0.0, 1, 1, 0), (2, False, 100, 50, 0.5, 0, 0, 0), (3, True, 10, 1, 0.1, 0, 0, 1), (4, False, 100, 50, 0.5, 0, 0, 0),
    ]


def test_stored_keys_are_compared_with_quarantine(spark):
    silver = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1), (4, 1), (None, 1)], "k long, _dq_passed int")
    quarantined = spark.createDataFrame([(2,), (8,)], "k long")
    got = audit_stored_keys("things", "k", silver, quarantined).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [("things", 3, 1, 1, 0, False, True), ("things", 4, 2, 0, 0, True, False), ("things", 8, 0, 0, 1, False, True), ("things", None, 1, 0, 0, False, False)],
        key=str,
    )
    assert audit_stored_keys("things", "k", silver.where("k < 3"), quarantined.where("k = 2")).count() == 0
