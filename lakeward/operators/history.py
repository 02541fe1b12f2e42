"""Customer history (type-2 versions) and upserts into silver customers.

Neither needs a transactional table format: both are expressed as per-key
window computations and the result replaces the stored table atomically
(see ``lakeward.sources.tables.Warehouse.publish``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.dates import day_or_null
from lakeward.operators.cleanse import DELIVERY_ORDER, EntitySpec, stamp_loaded_at, trim_strings
from lakeward.operators.rules import dq_verdict, drop_invalid
from lakeward.operators.sequence import hot_keys, with_neighbour

HISTORY_ATTRIBUTES = ("first_name", "email", "country", "status")


def customer_history(
    customers: DataFrame,
    key: str = "customer_id",
    day_col: str = "created_date",
    attributes: Sequence[str] = HISTORY_ATTRIBUTES,
) -> DataFrame:
    """Versioned history with ``valid_from``/``valid_to`` and ``is_current``.

    Per key and valid day the version is the row delivered last that day;
    consecutive versions with equal attributes (NULL equals NULL) merge into
    the earlier one; ``valid_to`` is the next version's ``valid_from``.
    Neighbouring versions come from ``with_neighbour``, so a customer with
    very many versions is spread over several tasks.
    """
    rows = trim_strings(customers).withColumn("__day", day_or_null(day_col))
    rows = rows.where(F.col(key).isNotNull() & F.col("__day").isNotNull())
    per_day = Window.partitionBy(key, "__day").orderBy(*[F.col(c).desc_nulls_last() for c in DELIVERY_ORDER])
    daily = (
        rows.withColumn("__rn", F.row_number().over(per_day))
        .where(F.col("__rn") == 1)
        .select(key, F.col("__day").alias("valid_from"), *attributes)
    )
    # Hot keys are found once, on the key column of the dated rows (a superset
    # of the daily versions), and shared by both neighbour passes.
    n = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(rows.select(key), key, 1.0 / n)
    prev = with_neighbour(daily, key, ["valid_from"], list(attributes), prefix="__prev_", hot=hot)
    same: Column = F.col("__prev_exists")
    for a in attributes:
        same = same & F.col(a).eqNullSafe(F.col(f"__prev_{a}"))
    kept = prev.where(~same).select(key, "valid_from", *attributes)
    nxt = with_neighbour(kept, key, ["valid_from"], ["valid_from"], prefix="__next_", descending=True, hot=hot)
    return nxt.select(
        key,
        *attributes,
        "valid_from",
        F.col("__next_valid_from").alias("valid_to"),
        F.col("__next_valid_from").isNull().alias("is_current"),
    )


def update_customer_history(
    history: DataFrame,
    all_customers: DataFrame,
    new_rows: DataFrame,
    key: str = "customer_id",
) -> DataFrame:
    """History after a delivery: keys touched by ``new_rows`` are rebuilt.

    Untouched keys keep their stored versions; touched keys are recomputed
    from every landed row of theirs, which closes and opens versions exactly
    as a full rebuild would.
    """
    touched = new_rows.where(F.col(key).isNotNull()).select(key).distinct()
    rebuilt = customer_history(all_customers.join(touched, key, "left_semi"), key)
    kept = history.join(touched, key, "left_anti")
    return kept.unionByName(rebuilt)


def rank_struct(day_col: str | None) -> Column:
    """Version rank as one comparable struct: a valid day beats none, later
    days win, then the row delivered last (``_ingest_ts``, ``_src_file``,
    ``_src_line``)."""
    parts: list[Column] = []
    if day_col:
        day = day_or_null(day_col)
        parts += [day.isNotNull(), day]
    return F.struct(*parts, *[F.col(c) for c in DELIVERY_ORDER])


def merge_latest(
    existing: DataFrame,
    batch: DataFrame,
    spec: EntitySpec,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Upsert ``batch`` (bronze rows) into ``existing`` (a silver table) by key.

    A key's row is replaced when the batch holds a row with a later valid day,
    or the same rank delivered later; new keys are inserted.  Equal rows keep
    the stored one, so repeating a merge changes nothing.  Replaced and
    inserted rows get a new load stamp.

    Only the batch is ranked: its best row per key (a per-key top-1) is
    compared with the stored row's rank, and the stored table is rewritten as
    an anti-join on the winning keys plus the winners, with no sort of the
    stored rows.  Drop rules judge each winner; the result is exact when they
    test only the key (as for customers), because the stored table keeps no
    rows that failed them.
    """
    key = spec.key
    rank = rank_struct(spec.order_col)
    incoming = trim_strings(batch).withColumn("__rank", rank)
    w = Window.partitionBy(key).orderBy(F.col("__rank").desc())
    best = incoming.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
    stored_rank = existing.select(key, rank.alias("__old_rank"))
    wins = best.join(stored_rank, key, "left").where(
        F.col("__old_rank").isNull() | (F.col("__rank") > F.col("__old_rank"))
    )
    winners = stamp_loaded_at(dq_verdict(wins.drop("__rank", "__old_rank"), spec.warn), loaded_at)
    kept = existing.join(winners.select(key), key, "left_anti")
    return kept.unionByName(drop_invalid(winners, spec.drop).select(*existing.columns))
