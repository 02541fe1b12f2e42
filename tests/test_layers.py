"""CSV deliveries to every layer, erasure over all tables, and one run at a time.

All rows are made up.
"""

from __future__ import annotations


import pytest

from lakeward.plans import erasure, refresh
from lakeward.sources.runs import AlreadyRunning, only_run
from lakeward.sources.schemas import BRONZE_SCHEMAS, bronze_schema
from lakeward.sources.tables import Warehouse
from tests.test_repairs import AS_OF, DAY, table


def _deliver(spark, folder, customers):
    paths = {}
    for name in BRONZE_SCHEMAS:
        rows = [{"customer_id": i, "first_name": "A", "_ingest_ts": DAY(i)} for i in customers] if name == "bronze_customers" else []
        paths[name] = f"{folder}/{name}"
        frame = table(spark, name, rows) if rows else spark.createDataFrame([], bronze_schema(name))
        frame.coalesce(1).write.option("header", "true").csv(paths[name])
    return paths


@pytest.fixture
def shop(spark):
    """Customer 1 shares an e-mail with 2; order 10 changed hands from 2 to 3."""
    wh = Warehouse.fresh(spark)
    bronze = {
        "bronze_customers": [{"customer_id": i, "email": e} for i, e in ((1, "a@x.io"), (2, "A@x.io"), (3, "c@x.io"), (None, "a@x.io"))],
        "bronze_orders": [{"order_id": o, "customer_id": c} for o, c in ((10, 2), (10, 3), (11, 3), (12, 1), (None, 1), (13, None))],
        "bronze_payments": [{"payment_id": i, "order_id": o} for i, o in enumerate((10, 11, 12, 12, None))],
        "bronze_billing_transactions": [{"transaction_id": i, "customer_id": c} for i, c in enumerate((1, 2, 3, None))],
    }
    stored = {name: wh.publish(table(spark, name, rows), name) for name, rows in bronze.items()}
    refresh.refresh_silver(wh, stored, AS_OF)
    return wh


BRONZE_ERASED = {"bronze_customers": (4, 2, 2), "bronze_orders": (6, 4, 2), "bronze_payments": (5, 3, 2), "bronze_billing_transactions": (4, 2, 2)}


def _report(df):
    return {r.table_name: (r.rows_before, r.rows_erased, r.rows_after) for r in df.collect()}


def test_erasure_reaches_duplicates_and_orders(spark, shop):
    asked = spark.createDataFrame([(1,), (None,), (99,)], "customer_id long")
    report = _report(erasure.erase_customers(shop, asked))
    assert len(report) == 11
    assert {t: n for t, n in report.items() if t in BRONZE_ERASED} == BRONZE_ERASED
    assert sorted(r.order_id or 0 for r in shop.stored("bronze_orders").collect()) == [11, 13]
    assert all(erased == 0 for _, erased, _ in _report(erasure.erase_customers(shop, asked)).values())


def test_only_one_run_at_a_time(spark, tmp_path):
    folder = f"{tmp_path}/runs"
    with only_run(spark, folder, beat=0.2):
        with pytest.raises(AlreadyRunning):
            with only_run(spark, folder, beat=0.4):
                pass
    with only_run(spark, folder, beat=0.2):
        pass


def test_a_rerun_after_a_stop_goes_ahead(spark, tmp_path):
    (tmp_path / "000000004").write_text("left by a run that was stopped")
    with only_run(spark, str(tmp_path), beat=0.2):
        assert sorted(p.name for p in tmp_path.iterdir() if not p.name.startswith(".")) == ["000000004", "000000005"]
