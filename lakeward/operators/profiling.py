"""Profiles of the landed business tables.

* ``profile_source_columns``: rows and rule-failing rows per ruled column.
* ``dedup_tie_report``: keys whose latest day holds several distinct rows.
* ``orphan_references``: child rows pointing at no landed parent.
* ``approx_*``: sketches (HyperLogLog, quantile summaries) and frequent values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import trim_spaces
from lakeward.functions.dates import day_or_null
from lakeward.operators.audits import union_all
from lakeward.operators.cleanse import DELIVERY_ORDER, EntitySpec, trim_strings


def profile_columns(df: DataFrame, spec: EntitySpec, table_name: str, threshold: float) -> DataFrame:
    """Per ruled column of one table: total rows, rows failing any of its rules."""
    trimmed = trim_strings(df)
    columns: dict[str, list[Column]] = {}
    for r in spec.rules:
        columns.setdefault(r.column, []).append(r.holds())
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, (col, holds) in enumerate(columns.items()):
        ok = holds[0]
        for h in holds[1:]:
            ok = ok & h
        aggs.append(F.count_if(~ok).alias(f"__bad{i}"))
    wide = trimmed.agg(*aggs)
    pieces = ", ".join(f"'{col}', `__bad{i}`" for i, col in enumerate(columns))
    long = wide.selectExpr("__total", f"stack({len(columns)}, {pieces}) as (column_name, invalid_record_count)")
    rate = F.try_divide("invalid_record_count", "total_record_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("__total").cast("bigint").alias("total_record_count"),
        F.col("invalid_record_count").cast("bigint").alias("invalid_record_count"),
    ).withColumns(
        {
            "dq_invalid_rate": rate.cast("double"),
            "flag_dq_pass": F.when(rate < F.lit(threshold), 1).otherwise(0).cast("int"),
        }
    )


def profile_source_columns(
    tables: Sequence[tuple[str, DataFrame, EntitySpec]], threshold: float
) -> DataFrame:
    """Catalog-style counts for every ruled column of the landed tables."""
    return union_all([profile_columns(df, spec, name, threshold) for name, df, spec in tables])


def dedup_ties(df: DataFrame, key: str, order_col: str | None, entity: str) -> DataFrame:
    """Keys whose candidate rows (those at the latest valid day) differ.

    Computed as three aggregations, each with map-side partial aggregation, so
    a key holding a large share of the rows never lands in one task whole:
    distinct (key, day, row) triples, then distinct rows per (key, day), then
    per key the count at its latest day (NULL day only when no day is valid).
    """
    trimmed = trim_strings(df).where(F.col(key).isNotNull())
    compared = [c for c in trimmed.columns if c not in DELIVERY_ORDER and c != key]
    day = day_or_null(order_col) if order_col else F.lit(None).cast("date")
    rows = trimmed.select(F.col(key).alias("__key"), day.alias("__day"), F.struct(*compared).alias("__row"))
    per_day = rows.distinct().groupBy("__key", "__day").agg(F.count(F.lit(1)).alias("__n"))
    rank = F.struct(F.col("__day").isNotNull(), F.col("__day"))
    per_key = per_day.groupBy("__key").agg(F.max_by("__n", rank).alias("__n"))
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_keys"),
        F.count_if(F.col("__n") >= 2).cast("bigint").alias("tied_keys"),
    ).select(F.lit(entity).alias("entity"), "total_keys", "tied_keys")


def dedup_tie_report(tables: Sequence[tuple[str, DataFrame, str, str | None]]) -> DataFrame:
    """One row per entity: non-NULL keys and tied keys."""
    return union_all([dedup_ties(df, key, order_col, entity) for entity, df, key, order_col in tables])


def orphans(
    child: DataFrame,
    child_table: str,
    child_key: str,
    ref: str,
    parent: DataFrame,
    parent_table: str,
    parent_key: str,
) -> DataFrame:
    """Distinct (child key, reference) pairs whose reference matches no parent key.

    Both sides are reduced to distinct keys before the anti-join, whose
    strategy is left to Spark.
    """
    pairs = (
        child.where(F.col(child_key).isNotNull() & F.col(ref).isNotNull())
        .select(F.col(child_key).alias("child_id"), F.col(ref).alias("parent_id"))
        .distinct()
    )
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("parent_id")).distinct()
    missing = pairs.join(keys, "parent_id", "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"),
        "child_id",
        F.lit(parent_table).alias("parent_table"),
        "parent_id",
    )


def approx_distinct_keys(tables: Sequence[tuple[str, str, DataFrame]], lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL keys per table.

    Uses Spark's DataSketches HLL aggregate: each task builds a compact
    sketch (2^lg_k four-bit buckets, 32 KB at lg_k 16) and sketches merge in
    the final aggregate, so no key is shuffled.  At lg_k 16 the relative
    standard error is about 0.4%, which keeps a 2% bound at five standard
    errors.  The sketches are mergeable, so daily sketches can be unioned.
    """
    return union_all(
        [
            df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("bigint").alias("approx_distinct_keys")).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "approx_distinct_keys"
            )
            for name, key, df in tables
        ]
    )


def approx_rate_quantiles(
    scored: DataFrame,
    group: str = "system_name",
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: exact count of rated rows and approximate quantiles of the rate.

    ``percentile_approx`` merges per-task quantile summaries; ``accuracy``
    10000 bounds the rank error at 0.01% of the rows.
    """
    rated = scored.where(F.col("dq_invalid_rate").isNotNull())
    q = F.percentile_approx("dq_invalid_rate", list(quantiles), accuracy)
    out = rated.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("rated_rows"), q.alias("__q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(group, "rated_rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def frequent_bad_values(
    tables: Sequence[tuple[str, DataFrame, Mapping[str, Sequence[str]]]],
    min_share: float = 0.001,
) -> DataFrame:
    """Values failing allowed-value rules that hold at least ``min_share`` of rows.

    Counts are exact (grouped with map-side combining), so every value at or
    above the share is reported and none below it.
    """
    parts = []
    for name, df, rules in tables:
        total = df.agg(F.count(F.lit(1)).alias("__rows")).select(F.lit(name).alias("table_name"), "__rows")
        cols = []
        for col, allowed in rules.items():
            v = F.lower(trim_spaces(col))
            bad = F.when(v.isNotNull() & ~v.isin(list(allowed)), v)
            cols.append(F.struct(F.lit(col).alias("column_name"), bad.alias("bad_value")))
        vals = df.select(F.explode(F.array(*cols)).alias("v")).select("v.column_name", "v.bad_value")
        counts = (
            vals.where(F.col("bad_value").isNotNull())
            .groupBy("column_name", "bad_value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("approx_count"))
            .withColumn("table_name", F.lit(name))
        )
        # ``total`` is one row per table: a bounded broadcast.
        parts.append(
            counts.join(F.broadcast(total), "table_name")
            .where(F.col("approx_count") >= F.col("__rows") * F.lit(min_share))
            .select("table_name", "column_name", "bad_value", "approx_count")
        )
    return union_all(parts)


# Delivery delay buckets, in days between the business day and the delivery day.
LAG_BUCKETS = (
    ("before_business_date", None, -1),
    ("same_day", 0, 0),
    ("1_to_7_days", 1, 7),
    ("8_to_30_days", 8, 30),
    ("31_to_90_days", 31, 90),
    ("91_to_180_days", 91, 180),
    ("over_180_days", 181, None),
)


def delivery_lag(df: DataFrame, day_col: str, entity: str) -> DataFrame:
    """Rows per delay bucket between a row's valid business day and its delivery day.

    The delivery day is the UTC calendar day of ``_ingest_ts``.  Rows without
    a valid day form the bucket ``no_valid_date``.  One pass and
    a grouped count with map-side combining.
    """
    delivered = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("_ingest_ts")) / 86400).cast("int"))
    lag = F.datediff(delivered, day_or_null(trim_spaces(day_col)))
    bucket = F.when(lag.isNull(), F.lit("no_valid_date"))
    for name, low, high in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lag >= low)
        if high is not None:
            cond = cond & (lag <= high)
        bucket = bucket.when(cond, F.lit(name))
    return df.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(entity).alias("entity"), "lag_bucket", "rows"
    )


def delivery_lag_report(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Delivery delay distribution of every dated business table."""
    return union_all([delivery_lag(df, day_col, entity) for entity, df, day_col in tables])


def duplicate_deliveries(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Source files whose lines landed more than once, per bronze table.

    A line is identified by (``_src_file``, ``_src_line``); copies are whole
    repeated rows.  Two grouped counts, both with map-side combining.
    """
    parts = []
    for name, df in tables:
        per_line = df.groupBy("_src_file", "_src_line").agg(F.count(F.lit(1)).alias("__n"))
        per_file = per_line.groupBy("_src_file").agg(
            F.max("__n").cast("bigint").alias("copies"),
            F.sum(F.col("__n") - 1).cast("bigint").alias("repeated_rows"),
        )
        parts.append(
            per_file.where(F.col("repeated_rows") > 0).select(
                F.lit(name).alias("table_name"), F.col("_src_file").alias("source_file"), "copies", "repeated_rows"
            )
        )
    return union_all(parts)
