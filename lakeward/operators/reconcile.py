"""Orders against the money received for them, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payment statuses, in lower case, that mean the money has arrived.
RECEIVED = ("completed", "successful")
_EXACT = "decimal(38,8)"


def money(c: str) -> Column:
    """The amount as a decimal; NULL for NULL, NaN, infinite amounts and those of 10^22 or more."""
    return F.when(F.abs(c) < F.lit(1e22), F.col(c).cast(_EXACT))


def reconcile_order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order: what was paid in its currency, what else was booked on it, and the balance.

    A payment counts if it was received, its amount is known and its currency
    is the order's; case does not matter, and NULL equals nothing.  Amounts
    are added as decimals, so rounding errors cannot leave a balance open.
    Payments of one order and currency are added up before they meet the
    order.  Payments of other orders are left out.
    """
    received = F.lower("payment_status").isin(*RECEIVED) & money("amount").isNotNull()
    booked = payments.groupBy("order_id", F.upper("currency").alias("paid_in")).agg(
        F.count(F.lit(1)).alias("booked"),
        F.count_if(received).alias("received"),
        F.sum(F.when(received, money("amount"))).alias("amount"),
    )
    own = orders.select("order_id", F.upper("currency").alias("currency"), "total_amount", money("total_amount").alias("total"))
    fits = F.col("paid_in") == F.col("currency")
    counted = F.coalesce(F.sum(F.when(fits, F.col("received"))), F.lit(0))
    sums = (
        own.join(booked, "order_id", "left")
        .groupBy("order_id", "currency", "total_amount", "total")
        .agg(
            counted.alias("counted_payments"),
            F.coalesce(F.sum(F.when(fits, F.col("amount"))), F.lit(0).cast(_EXACT)).alias("paid"),
            (F.coalesce(F.sum("booked"), F.lit(0)) - counted).alias("other_payments"),
        )
        .withColumn("balance", F.round(F.col("total") - F.col("paid"), 2))
    )
    state = (
        F.when(F.col("total").isNull() | F.col("currency").isNull(), "unknown")
        .when(F.col("balance") == 0, "settled")
        .when(F.col("counted_payments") == 0, "unpaid")
        .when(F.col("balance") > 0, "partial")
        .otherwise("overpaid")
    )
    return sums.select(
        "order_id", "currency", F.when(F.col("total").isNotNull(), F.col("total_amount")).alias("total_amount"), "counted_payments",
        F.round("paid", 2).cast("double").alias("paid_amount"), "other_payments", F.col("balance").cast("double").alias("balance"), state.alias("state"),
    )
