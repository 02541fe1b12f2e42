"""Neighbouring rows in key order, without sending a whole key to one task.

``with_previous`` adds, to every row, columns of the row just before it in
``(key, order...)`` order, and says whether that row has the same key.  A
per-key window would send every row of a key to one task; here the rows are
range-partitioned on ``(key, order...)`` instead.  Spark samples the
boundaries, so a key holding a large share of the rows is split over many
tasks.  Each range partition then computes its own ``lag`` (a second,
balanced shuffle on the partition number), and the first row of every
partition takes its predecessor from a table of partition-last rows.  That
table holds one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

The numbered rows are checkpointed once into the session's checkpoint
folder, so both uses of them (the per-partition ``lag`` and the
partition-last table) read the same partitions even if a task is retried
or an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.config import ensure_checkpoint_dir


def _order_cols(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]


def _window_neighbour(df: DataFrame, key: str, sort: list[Column], carry: Sequence[str], prefix: str) -> DataFrame:
    """Per-key window version, for keys that each fit comfortably in one task."""
    w = Window.partitionBy(key).orderBy(*sort)
    out = df.withColumn(f"{prefix}exists", F.lag(F.lit(True)).over(w).isNotNull() & F.col(key).isNotNull())
    return out.withColumns({f"{prefix}{c}": F.when(F.col(key).isNotNull(), F.lag(c).over(w)) for c in carry})


def _split_neighbour(df: DataFrame, key: str, sort: list[Column], carry: Sequence[str], prefix: str, n: int) -> DataFrame:
    """Range-partitioned version: a key's rows may span many tasks."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    carried = list(dict.fromkeys([key, *carry]))
    ordered = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    w = Window.partitionBy("__pid").orderBy("__pos")
    within = ordered.withColumns({f"__n_{c}": F.lag(c).over(w) for c in carried}).withColumn(
        "__first", F.row_number().over(w) == 1
    )
    last = ordered.groupBy("__pid").agg(F.max_by(F.struct(*[F.col(c) for c in carried]), "__pos").alias("__last"))
    # One row per partition: a broadcast bounded by the partition count.
    boundary = last.withColumn("__before", F.lag("__last").over(Window.orderBy("__pid"))).select("__pid", "__before")
    joined = within.join(F.broadcast(boundary), "__pid", "left")
    values = {c: F.when(F.col("__first"), F.col(f"__before.{c}")).otherwise(F.col(f"__n_{c}")) for c in carried}
    same_key = F.coalesce(values[key].eqNullSafe(F.col(key)) & values[key].isNotNull(), F.lit(False))
    out = joined.withColumn(f"{prefix}exists", same_key)
    out = out.withColumns({f"{prefix}{c}": F.when(F.col(f"{prefix}exists"), values[c]) for c in carry})
    return out.drop("__pid", "__pos", "__first", "__before", *[f"__n_{c}" for c in carried])


def hot_keys(df: DataFrame, key: str, share: float) -> tuple[list, bool]:
    """Keys holding more than ``share`` of the rows (at most ``1 / share`` of them).

    Returns the non-NULL hot keys and whether the NULL key is hot.  One
    grouped count with map-side combining; only the few hot keys reach the
    driver.
    """
    total = df.count()
    if total == 0:
        return [], False
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    rows = counts.where(F.col("__n") > F.lit(share * total)).select(key).collect()
    values = [r[0] for r in rows]
    return [v for v in values if v is not None], any(v is None for v in values)


def with_neighbour(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    descending: bool = False,
    partitions: int | None = None,
    hot: tuple[list, bool] | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for ``c`` in ``carry`` from the neighbouring row of the same key.

    With ``descending=False`` the neighbour is the previous row in ascending
    order; with ``descending=True`` it is the next one.  ``<prefix>exists``
    is true when the neighbour exists and has the same key; otherwise the
    carried columns are NULL.  Rows without a key have no neighbours.

    Keys holding more than ``1 / partitions`` of the rows take the
    range-partitioned path; all other keys use a per-key window.  ``hot``
    may pass keys found earlier by ``hot_keys`` (for instance on a cheaper
    superset of the rows); listing a key that is not hot is harmless.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = _order_cols([key, *order], descending)
    within_key = _order_cols(list(order), descending)
    hot, hot_null = hot if hot is not None else hot_keys(df, key, 1.0 / n)
    if not hot and not hot_null:
        return _window_neighbour(df, key, within_key, carry, prefix)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    if hot_null:
        is_hot = is_hot | F.col(key).isNull()
    is_hot = F.coalesce(is_hot, F.lit(False))
    cold = _window_neighbour(df.where(~is_hot), key, within_key, carry, prefix)
    split = _split_neighbour(df.where(is_hot), key, sort, carry, prefix, n)
    return cold.unionByName(split.select(*cold.columns))
