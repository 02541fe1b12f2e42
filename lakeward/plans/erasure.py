"""Erase customers from all stored business tables.

What is to go is settled before the first table changes, and stored as a plan:
the customers, the orders that name them, and the size of every table.  The
tables are then replaced one by one.  After a stop, the next call finds the
unfinished plan and completes it, although some tables no longer show what was
asked for.

Superseded versions of the tables stay in storage, under
``<root>/<namespace>/<table>``, until the store's retention rule removes them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.audits import union_all
from lakeward.operators.identity import duplicate_clusters
from lakeward.sources.tables import Warehouse

# Tables that hold customer data, and the columns that lead to a customer.
CUSTOMER_TABLES = {
    "bronze_customers": ("customer_id",),
    "bronze_orders": ("customer_id", "order_id"),
    "bronze_payments": ("order_id",),
    "bronze_billing_transactions": ("customer_id",),
    "silver_customers": ("customer_id",),
    "silver_orders": ("customer_id", "order_id"),
    "silver_payments": ("order_id",),
    "silver_billing_transactions": ("customer_id",),
    "quarantine_customers": ("customer_id",),
    "quarantine_orders": ("customer_id", "order_id"),
    "quarantine_payments": ("order_id",),
}
# The parts of a plan; the last one written makes it valid, and an empty one ends it.
PLAN = {"customer_id": "erasure_customers", "order_id": "erasure_orders"}
SIZES = "erasure_sizes"


def _count(df: DataFrame, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")


def unfinished(wh: Warehouse) -> bool:
    """Whether a plan was stored and not completed."""
    return wh.exists(wh.work, SIZES) and not wh.table(wh.work, SIZES).isEmpty()


def plan_erasure(wh: Warehouse, requested: DataFrame) -> None:
    """Store which customers and orders go: the ``customer_id`` values of ``requested`` and their duplicates."""
    bronze = wh.stored("bronze_customers")
    asked = requested.select("customer_id").where("customer_id IS NOT NULL").distinct()
    clusters = duplicate_clusters(bronze)
    same = clusters.join(clusters.join(asked, "customer_id", "left_semi").select("cluster_id").distinct(), "cluster_id", "left_semi")
    customers = wh.publish(asked.unionByName(same.select("customer_id")).distinct(), PLAN["customer_id"], wh.work)
    orders = wh.stored("bronze_orders").where("order_id IS NOT NULL").join(customers, "customer_id", "left_semi").select("order_id").distinct()
    wh.publish(orders, PLAN["order_id"], wh.work)
    wh.publish(union_all([_count(wh.stored(t), t) for t in CUSTOMER_TABLES]), SIZES, wh.work)


def complete_erasure(wh: Warehouse, parallel_writes: int = 4) -> DataFrame:
    """Carry out the stored plan and report ``(table_name, rows_before, rows_erased, rows_after)``.

    Rows without a customer or an order match nothing and stay.  Tables that an
    earlier, stopped run has replaced already come out the same.
    """

    def erase(table: str) -> None:
        rows = left = wh.stored(table)
        for column in CUSTOMER_TABLES[table]:
            left = left.join(wh.table(wh.work, PLAN[column]), column, "left_anti")
        wh.publish(left.select(*rows.columns), table)

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(pool.map(erase, CUSTOMER_TABLES))
    sizes = wh.table(wh.work, SIZES)
    after = union_all([_count(wh.stored(t), t) for t in CUSTOMER_TABLES]).withColumnRenamed("row_count", "rows_after")
    report = sizes.withColumnRenamed("row_count", "rows_before").join(after, "table_name")
    report = wh.publish(
        report.selectExpr("table_name", "rows_before", "rows_before - rows_after AS rows_erased", "rows_after"), "erasure_report", wh.work
    )
    wh.publish(sizes.limit(0), SIZES, wh.work)
    return report


def erase_customers(wh: Warehouse, requested: DataFrame) -> DataFrame:
    """Erase ``requested(customer_id)``, the customers' duplicate ids included, and report the rows erased per table.

    An unfinished erasure is completed first.  If it covers all of
    ``requested``, its report is returned; otherwise the rest follows as an
    erasure of its own.  Asking again for erased customers erases nothing.
    """
    if unfinished(wh):
        # Requests may come from a table that is about to change.
        rest = requested.select("customer_id").distinct().join(wh.table(wh.work, PLAN["customer_id"]), "customer_id", "left_anti")
        rest = wh.publish(rest.where("customer_id IS NOT NULL"), "erasure_requests", wh.work)
        report = complete_erasure(wh)
        if rest.isEmpty():
            return report
        requested = rest
    plan_erasure(wh, requested)
    return complete_erasure(wh)
