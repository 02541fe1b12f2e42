"""Silver, gold and daily refresh jobs.

``refresh_silver`` cleanses the five business tables and scores the catalog,
writing six silver and four quarantine tables and recording per-rule pass and
fail counts while the tables are written (``DataFrame.observe``: no extra
pass over the data).  ``refresh_gold`` reads the stored silver catalog and
writes the ten gold tables.  ``daily_refresh`` runs silver, then gold only if
silver succeeded, retrying each step.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeward import presets
from lakeward.operators.cleanse import EntitySpec, cleanse, quarantine
from lakeward.operators.governance import GOLD_BUILDERS, score_metadata
from lakeward.operators.rules import metrics_from_observed, new_observation, rule_counts
from lakeward.sources.runs import only_run
from lakeward.sources.tables import ROW_COUNTS_SCHEMA, Warehouse

METRICS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rule_name", StringType()),
        StructField("action", StringType()),
        StructField("passed", LongType()),
        StructField("failed", LongType()),
    ]
)
COUNTS_SCHEMA = ROW_COUNTS_SCHEMA
LAYER_COUNTS_SCHEMA = StructType(
    [StructField("layer", StringType()), StructField("table_name", StringType()), StructField("row_count", LongType())]
)

SILVER_PROPERTIES = {"layer": "silver"}
METRICS_TABLE = "dq_rule_metrics"


@dataclass
class SilverResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    metrics: list[tuple[str, str, str, int, int]] = field(default_factory=list)

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.row_counts.items()), COUNTS_SCHEMA)

    def metrics_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.metrics, METRICS_SCHEMA)


def _observed(obs: Observation | None) -> dict:
    return dict(obs.get) if obs is not None else {}


def publish_entity(
    wh: Warehouse,
    bronze: DataFrame,
    spec: EntitySpec,
    result: SilverResult,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Cleanse one business table, write it and (if any) its quarantine."""
    c = cleanse(bronze, spec, loaded_at=loaded_at, observe=True)
    out_obs = c.warn_observation
    frame = c.silver
    if out_obs is None:
        out_obs = new_observation(f"{spec.silver_name}__rows")
        frame = frame.observe(out_obs, *rule_counts([]))
    stored = wh.publish(frame, spec.silver_name, comment=spec.comment, properties=SILVER_PROPERTIES)
    drop_vals, out_vals = _observed(c.drop_observation), _observed(out_obs)
    result.tables[spec.silver_name] = stored
    result.row_counts[spec.silver_name] = int(out_vals.get("rows", 0) or 0)
    for name, action, passed, failed in metrics_from_observed(drop_vals, spec.drop) + metrics_from_observed(
        out_vals, spec.warn
    ):
        result.metrics.append((spec.silver_name, name, action, passed, failed))
    if spec.quarantine:
        q_obs = new_observation(f"{spec.quarantine_name}__rows")
        q = quarantine(stored).observe(q_obs, *rule_counts([]))
        result.tables[spec.quarantine_name] = wh.publish(
            q,
            spec.quarantine_name,
            comment=presets.QUARANTINE_COMMENTS.get(spec.entity, ""),
            properties=SILVER_PROPERTIES,
        )
        result.row_counts[spec.quarantine_name] = int(_observed(q_obs).get("rows", 0) or 0)
    return stored


def publish_silver_metadata(
    wh: Warehouse,
    bronze_metadata: DataFrame,
    result: SilverResult,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Score the catalog, write ``silver_metadata`` and count its warn rules."""
    rules = presets.metadata_rules()
    obs = new_observation("silver_metadata")
    scored = score_metadata(bronze_metadata, loaded_at=loaded_at)
    stored = wh.publish(
        scored.observe(obs, *rule_counts(rules)),
        "silver_metadata",
        comment=presets.SILVER_COMMENTS["metadata"],
        properties=SILVER_PROPERTIES,
    )
    vals = _observed(obs)
    result.tables["silver_metadata"] = stored
    result.row_counts["silver_metadata"] = int(vals.get("rows", 0) or 0)
    for name, action, passed, failed in metrics_from_observed(vals, rules):
        result.metrics.append(("silver_metadata", name, action, passed, failed))
    return stored


SILVER_ORDER = (
    "silver_customers",
    "silver_orders",
    "silver_products",
    "silver_payments",
    "silver_billing_transactions",
    "silver_metadata",
    "quarantine_customers",
    "quarantine_orders",
    "quarantine_products",
    "quarantine_payments",
)


def _merge(parts: list[SilverResult]) -> SilverResult:
    out = SilverResult()
    for part in parts:
        out.tables.update(part.tables)
        out.row_counts.update(part.row_counts)
        out.metrics.extend(part.metrics)
    out.row_counts = {n: out.row_counts[n] for n in SILVER_ORDER if n in out.row_counts}
    return out


def refresh_silver(
    wh: Warehouse,
    bronze: Mapping[str, DataFrame],
    as_of: dt.date | str | None = None,
    loaded_at: dt.datetime | str | None = None,
    parallel_writes: int = 4,
) -> SilverResult:
    """Rebuild the silver and quarantine tables of ``bronze``: six and four of all its tables.

    ``bronze`` maps ``bronze_<entity>`` names to frames.  The entities are
    independent, so up to ``parallel_writes`` of them are written as
    concurrent Spark jobs.  The per-rule counts observed during the writes
    are stored as ``dq_rule_metrics``.  A rerun replaces every table.
    """
    entities = [e for e in presets.ENTITIES if f"bronze_{e}" in bronze]

    def entity_job(entity: str) -> SilverResult:
        part = SilverResult()
        publish_entity(wh, bronze[f"bronze_{entity}"], presets.entity_spec(entity, as_of), part, loaded_at)
        return part

    def metadata_job() -> SilverResult:
        part = SilverResult()
        publish_silver_metadata(wh, bronze["bronze_metadata"], part, loaded_at)
        return part

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        futures = [pool.submit(entity_job, e) for e in entities]
        if "bronze_metadata" in bronze:
            futures.append(pool.submit(metadata_job))
        result = _merge([f.result() for f in futures])
    wh.publish(
        result.metrics_frame(wh.spark).coalesce(1),
        METRICS_TABLE,
        comment="Passed and failed rows per rule of the latest silver refresh.",
        properties=SILVER_PROPERTIES,
    )
    return result


@dataclass
class GoldResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.row_counts.items()), COUNTS_SCHEMA)


def refresh_gold(wh: Warehouse, silver_metadata: DataFrame | None = None, parallel_writes: int = 4) -> GoldResult:
    """Write the ten gold tables from the stored ``silver_metadata`` table.

    The tables are independent projections and filters of one stored table,
    written as up to ``parallel_writes`` concurrent Spark jobs.
    """
    silver = silver_metadata if silver_metadata is not None else wh.stored("silver_metadata")

    def job(name: str) -> tuple[str, DataFrame, int]:
        obs = new_observation(f"{name}__rows")
        frame = GOLD_BUILDERS[name](silver).observe(obs, F.count(F.lit(1)).alias("rows"))
        stored = wh.publish(frame, name, comment=presets.GOLD_COMMENTS[name])
        return name, stored, int(dict(obs.get).get("rows", 0) or 0)

    result = GoldResult()
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for name, stored, rows in pool.map(job, presets.GOLD_TABLES):
            result.tables[name] = stored
            result.row_counts[name] = rows
    return result


class RefreshFailed(RuntimeError):
    """The silver step failed; gold was not touched."""


def _with_retries(step, retries: int, wait_seconds: float):
    attempt = 0
    while True:
        try:
            return step()
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            time.sleep(wait_seconds)


def daily_refresh(
    wh: Warehouse,
    bronze: Mapping[str, DataFrame],
    as_of: dt.date | str | None = None,
    retries: int = 2,
    retry_wait_seconds: float = 0.0,
) -> DataFrame:
    """Silver then gold, gold only after silver succeeded; one run at a time.

    Every table is replaced atomically, so a rerun after a stop at any point
    yields the same tables as one uninterrupted run.  Returns twenty rows of
    ``(layer, table_name, row_count)``.  A second run of the same warehouse,
    also from another process, fails with ``AlreadyRunning``.
    """
    with only_run(wh.spark, f"{wh.root}/_refreshes"):
        try:
            silver = _with_retries(lambda: refresh_silver(wh, bronze, as_of), retries, retry_wait_seconds)
        except Exception as exc:
            raise RefreshFailed("silver refresh failed; gold tables left unchanged") from exc
        gold = _with_retries(lambda: refresh_gold(wh), retries, retry_wait_seconds)
    rows = [("silver", n, c) for n, c in silver.row_counts.items()]
    rows += [("gold", n, c) for n, c in gold.row_counts.items()]
    return wh.spark.createDataFrame(rows, LAYER_COUNTS_SCHEMA)
