"""Streaming jobs over landed deliveries.

Upserts keep the winning row of every key in Spark's state store: a
streaming ``max_by`` aggregate over a rank struct, in update mode, so each
micro-batch emits only the keys whose state it touched.  A ``foreachBatch``
handler then replaces those keys in the published tables.  Applying the same
winners twice changes nothing, so a micro-batch replayed after a failure
gives the same tables.  Aggregating jobs keep their running counts in the
state store too; everything lives under the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeward import presets
from lakeward.config import checkpoint_root
from lakeward.functions.dates import day_or_null
from lakeward.operators import catalog as catalog_ops
from lakeward.operators.cleanse import DELIVERY_ORDER, EntitySpec, quarantine, stamp_loaded_at, trim_strings
from lakeward.operators.governance import score_metadata
from lakeward.operators.rules import Rule, dq_verdict, drop_invalid
from lakeward.sources.csv import CSV_OPTIONS, typed
from lakeward.sources.schemas import bronze_schema
from lakeward.sources.tables import Warehouse

# Deliveries may land long after the files they follow; never skip old files.
MAX_FILE_AGE = "36500d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Have each task list many files, unless the session has its own setting.

    Otherwise Spark starts a task for every file, up to 10,000, each time that
    a stream looks for new files or reads a batch of them.
    """
    unset = spark.conf.get(LISTING_TASKS, None) is None
    if unset:
        spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(LISTING_TASKS)


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def csv_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Header CSV files as a typed stream (NA tokens as NULL, strict casts)."""
    text_schema = StructType.fromDDL(", ".join(f"`{f.name}` STRING" for f in schema.fields))
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "enforceSchema"}
    reader = spark.readStream.schema(text_schema).options(**opts).option("multiLine", "true")
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return typed(reader.csv(folder), schema)


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- landing ---------------------------------------------------------------------


def land_stream(
    stream: DataFrame,
    wh: Warehouse,
    table: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append a stream to a catalog table (exactly once through the checkpoint)."""
    ns = wh.ensure(wh.work)
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", f"{wh.root}/{wh.work}/{table}/stream")
        .trigger(availableNow=True)
        .toTable(f"`{ns}`.`{table}`")
    )


# --- latest row per key -------------------------------------------------------------


def delivery_rank(day_col: str | None) -> Column:
    """Rank struct: a valid day beats none, later days win, then the row delivered last."""
    parts: list[Column] = []
    if day_col:
        day = day_or_null(day_col)
        parts += [day.isNotNull(), day]
    return F.struct(*parts, *[F.col(c) for c in DELIVERY_ORDER])


def latest_rows(stream: DataFrame, key: str, rank: Column) -> DataFrame:
    """The winning row of every key so far, as a streaming aggregate.

    ``max_by`` keeps one row per key in the state store; in update mode a
    micro-batch emits only the keys it touched.  A late row that loses to the
    stored winner leaves the result unchanged.
    """
    cols = stream.columns
    return (
        stream.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("__w"))
        .select(*[F.col(f"__w.{c}").alias(c) for c in cols])
    )


def replace_keys(stored: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """``stored`` with the keys of ``rows`` replaced by ``rows``."""
    if stored is None:
        return rows
    kept = stored.join(rows.select(key), key, "left_anti")
    return kept.unionByName(rows.select(*stored.columns))


class LatestUpsert:
    """``foreachBatch`` handler applying changed winners to silver (and quarantine).

    The winners come from ``latest_rows`` and are cleansed here (verdict,
    load stamp).  A winner whose delivery equals the stored row is not
    rewritten, so rows keep their load stamp until their key's winner
    changes.  A winner failing a drop rule removes its key from silver, even
    when an earlier version was present.
    """

    def __init__(self, wh: Warehouse, spec: EntitySpec, silver_name: str, quarantine_name: str | None = None):
        self.wh, self.spec = wh, spec
        self.silver_name, self.quarantine_name = silver_name, quarantine_name

    def __call__(self, winners: DataFrame, batch_id: int) -> None:
        spec, wh = self.spec, self.wh
        fresh = stamp_loaded_at(dq_verdict(winners, spec.warn))
        stored = wh.table(wh.work, self.silver_name) if wh.exists(wh.work, self.silver_name) else None
        if stored is not None:
            same = F.lit(True)
            for c in DELIVERY_ORDER:
                same = same & F.col(c).eqNullSafe(F.col(f"__old_{c}"))
            old = stored.select(spec.key, *[F.col(c).alias(f"__old_{c}") for c in DELIVERY_ORDER])
            fresh = fresh.join(old, spec.key, "left").where(~F.coalesce(same, F.lit(False))).select(*fresh.columns)
        passing = drop_invalid(fresh, spec.drop)
        if stored is None:
            silver = passing
        else:
            # Every changed key leaves; those whose new winner passes come back.
            silver = stored.join(fresh.select(spec.key), spec.key, "left_anti").unionByName(
                passing.select(*stored.columns)
            )
        silver = wh.publish(silver, self.silver_name, comment=spec.comment, properties={"layer": "silver"})
        if self.quarantine_name:
            wh.publish(quarantine(silver), self.quarantine_name, properties={"layer": "silver"})


def stream_upsert(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> StreamingQuery:
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --- running rule counts ---------------------------------------------------------------


def stream_rule_counts(stream: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Running passed/failed counts of every rule over all delivered rows.

    A global streaming aggregate: the running sums live in the state store,
    one row per rule after the unpivot.
    """
    trimmed = trim_strings(stream)
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(r.holds()).alias(f"p{i}") for i, r in enumerate(rules)]
    wide = trimmed.agg(*aggs)
    pieces = ", ".join(f"'{r.name}', '{r.action}', `p{i}`" for i, r in enumerate(rules))
    return wide.selectExpr("rows", f"stack({len(rules)}, {pieces}) as (rule_name, action, passed)").select(
        "rule_name",
        "action",
        F.col("passed").cast("bigint").alias("passed"),
        (F.col("rows") - F.col("passed")).cast("bigint").alias("failed"),
    )


def publish_each_batch(wh: Warehouse, table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler replacing ``table`` with a complete-mode result."""

    def handler(result: DataFrame, batch_id: int) -> None:
        wh.publish(result, table)

    return handler


def stream_complete(stream: DataFrame, wh: Warehouse, table: str, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(wh, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --- catalog ---------------------------------------------------------------------------


def utc_month_start(ts: Column) -> Column:
    """The first instant of ``ts``'s calendar month in UTC, whatever the session time zone."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    month_day = F.trunc(utc_day, "month")
    return F.timestamp_seconds(F.unix_date(month_day).cast("long") * 86400)


def monthly_compliance(stream: DataFrame) -> DataFrame:
    """Extract rows and compliant rows per calendar month of ``extracted_at`` (UTC).

    No watermark: a late extract still counts in its own month.  The state is
    one row per month.
    """
    scored = score_metadata(stream, stamp=False)
    month = utc_month_start(F.col("extracted_at")).alias("month_start")
    return (
        scored.groupBy(month)
        .agg(F.count(F.lit(1)).cast("bigint").alias("extract_rows"), F.sum("is_compliant").cast("bigint").alias("compliant_rows"))
        .withColumn("compliance_rate", F.col("compliant_rows") / F.col("extract_rows"))
    )


class CatalogCompliance:
    """``foreachBatch`` handler: apply changed current extracts, republish compliance.

    The winners (the newest extract per column) come from ``latest_rows``;
    the stored current catalog has those columns replaced, and compliance per
    table is recomputed from it.
    """

    def __init__(self, wh: Warehouse, state_name: str = "catalog_current", table: str = "catalog_compliance_by_table"):
        self.wh, self.state_name, self.table = wh, state_name, table

    def __call__(self, winners: DataFrame, batch_id: int) -> None:
        wh = self.wh
        stored = wh.table(wh.work, self.state_name) if wh.exists(wh.work, self.state_name) else None
        current = wh.publish(replace_keys(stored, winners, "column_id"), self.state_name)
        wh.publish(catalog_ops.compliance_by_table(catalog_ops.score_current(current)), self.table)


# --- end-to-end jobs ------------------------------------------------------------------------


def _checkpoint(wh: Warehouse, name: str) -> str:
    return f"{checkpoint_root(wh.spark)}/lakeward/{wh.prefix or 'main_'}{name}"


def stream_land_orders(wh: Warehouse, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Land order CSV files arriving in ``source_dir`` into ``bronze_orders``."""
    with few_listing_tasks(wh.spark):
        stream = csv_stream(wh.spark, source_dir, bronze_schema("bronze_orders"), files_per_batch)
        run_until_idle(land_stream(stream, wh, "bronze_orders", _checkpoint(wh, "land_orders")))
    return wh.table(wh.work, "bronze_orders")


def stream_silver(
    wh: Warehouse,
    source_dir: str,
    spec: EntitySpec,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    stream = trim_strings(parquet_stream(wh.spark, source_dir, bronze_schema(spec.bronze_name), files_per_batch))
    winners = latest_rows(stream, spec.key, delivery_rank(spec.order_col))
    handler = LatestUpsert(wh, spec, spec.silver_name, spec.quarantine_name if spec.quarantine else None)
    return stream_upsert(winners, handler, _checkpoint(wh, f"{spec.silver_name}_upsert"))


def stream_silver_orders(wh: Warehouse, source_dir: str, as_of=None, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``silver_orders`` current from order deliveries landing in ``source_dir``."""
    run_until_idle(stream_silver(wh, source_dir, presets.orders_spec(as_of), files_per_batch))
    return wh.table(wh.work, "silver_orders")


def stream_quarantine_payments(wh: Warehouse, source_dir: str, as_of=None, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``silver_payments`` and ``quarantine_payments`` current from payment deliveries."""
    run_until_idle(stream_silver(wh, source_dir, presets.payments_spec(as_of), files_per_batch))
    return wh.table(wh.work, "quarantine_payments")


def stream_rule_metrics(wh: Warehouse, source_dir: str, as_of=None, files_per_batch: int | None = None) -> DataFrame:
    """Running pass/fail counts of every order rule over every delivered row."""
    spec = presets.orders_spec(as_of)
    stream = parquet_stream(wh.spark, source_dir, bronze_schema("bronze_orders"), files_per_batch)
    counts = stream_rule_counts(stream, list(spec.rules))
    run_until_idle(stream_complete(counts, wh, "order_rule_metrics", _checkpoint(wh, "order_rule_metrics")))
    return wh.table(wh.work, "order_rule_metrics")


def stream_catalog_compliance(wh: Warehouse, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-table compliance of the current catalog, kept up to date from extracts."""
    stream = parquet_stream(wh.spark, source_dir, bronze_schema("bronze_metadata"), files_per_batch)
    rank = F.struct(*[F.col(c) for c in catalog_ops.EXTRACT_ORDER])
    handler = CatalogCompliance(wh)
    run_until_idle(stream_upsert(latest_rows(stream, "column_id", rank), handler, _checkpoint(wh, "catalog_compliance")))
    return wh.table(wh.work, handler.table)


def compliance_trend_monthly(wh: Warehouse, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Compliance of catalog extracts per calendar month of extraction."""
    stream = parquet_stream(wh.spark, source_dir, bronze_schema("bronze_metadata"), files_per_batch)
    run_until_idle(
        stream_complete(monthly_compliance(stream), wh, "compliance_trend_monthly", _checkpoint(wh, "compliance_trend"))
    )
    return wh.table(wh.work, "compliance_trend_monthly")
