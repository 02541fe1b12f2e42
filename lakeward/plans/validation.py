"""Inspection reports over the tables of one refresh, and layer promotion."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward import presets
from lakeward.operators import governance
from lakeward.operators.audits import union_all, untrimmed
from lakeward.operators.cleanse import VERDICT
from lakeward.functions.columns import contains_any
from lakeward.functions.dates import is_valid_date
from lakeward.sources.tables import Warehouse, layer_of


def _check(df: DataFrame, check: str, table: str, value: Column, verdict: Column | None = None) -> DataFrame:
    out = df.agg(value.cast("bigint").alias("check_value")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "check_value"
    )
    v = verdict if verdict is not None else F.lit(None).cast("string")
    return out.withColumn("verdict", v)


def silver_validation_report(bronze: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every silver inspection check as ``(check_name, table_name, check_value, verdict)``.

    ``tables`` are the stored silver and quarantine tables of one refresh.
    """
    n = F.count(F.lit(1))
    sc = tables["silver_customers"]
    parts = [
        _check(sc, "untrimmed", "silver_customers", F.count_if(untrimmed(["first_name", "email"]))),
        _check(sc, "null_keys", "silver_customers", F.count_if(F.col("customer_id").isNull())),
    ]
    loss = bronze["bronze_customers"].agg(n.alias("b")).unionByName(sc.agg((-n).alias("b")))
    parts.append(_check(loss, "row_loss", "silver_customers", F.sum("b")))
    pm = F.col("payment_method")
    parts.append(
        _check(
            tables["silver_payments"],
            "bad_payment_methods",
            "silver_payments",
            F.count_if(pm.isNotNull() & ~F.lower(pm).isin(list(presets.PAYMENT_METHODS))),
        )
    )
    od = F.col("order_date")
    parts.append(
        _check(tables["silver_orders"], "bad_order_dates", "silver_orders", F.count_if(od.isNotNull() & ~is_valid_date(od)))
    )
    for entity in presets.ENTITIES:
        name = f"silver_{entity}"
        key = presets.KEY_COLUMNS[entity]
        per_key = tables[name].groupBy(key).agg(n.alias("k"))
        diff = F.sum("k") - F.count(F.lit(1))
        parts.append(
            _check(per_key, "key_uniqueness", name, F.coalesce(diff, F.lit(0))).withColumn(
                "verdict", F.when(F.col("check_value") == 0, "OK").otherwise("DUPLICATES!")
            )
        )
    for entity in presets.QUARANTINED:
        q = tables[f"quarantine_{entity}"]
        s = tables[f"silver_{entity}"]
        both = q.select(F.lit(1).alias("d")).unionByName(s.where(F.col(VERDICT) == 0).select(F.lit(-1).alias("d")))
        parts.append(
            _check(both, "quarantine_parity", f"quarantine_{entity}", F.coalesce(F.sum("d"), F.lit(0))).withColumn(
                "verdict", F.when(F.col("check_value") == 0, "OK").otherwise("MISMATCH!")
            )
        )
    for entity in presets.QUARANTINED:
        parts.append(_check(tables[f"quarantine_{entity}"], "quarantine_rows", f"quarantine_{entity}", n))
    return union_all(parts)


def gold_validation_report(silver: DataFrame) -> DataFrame:
    """All gold inspection counts from one pass over the scored catalog.

    Every row contributes one weighted ``(report, group_value)`` entry per
    report; a single grouped sum with map-side combining produces them all,
    and totals appear even when zero.
    """
    cls = governance.data_classification()
    sensitive = contains_any("column_name", presets.SENSITIVE_NAME_WORDS)
    pii = governance.is_pii()
    compliant = F.col("is_compliant") == 1
    enriched = governance.gold_enriched_metadata(silver)
    tagged = governance.gold_metadata_tags(enriched)
    score = F.format_string("%.1f", governance.quality_score())

    def entry(report: str, group: Column | None, weight: Column) -> Column:
        g = group.cast("string") if group is not None else F.lit(None).cast("string")
        return F.struct(F.lit(report).alias("report"), g.alias("group_value"), weight.cast("long").alias("w"))

    one = F.lit(1)
    entries = F.array(
        entry("classification", cls, one),
        entry("sensitive_total", None, sensitive.cast("int")),
        entry("non_compliant_total", None, (~compliant).cast("int")),
        entry("classified_total", None, one),
        entry("compliant_total", None, compliant.cast("int")),
        entry("sensitive_by_table", F.col("table_name"), sensitive.cast("int")),
        entry("pii_total", None, pii.cast("int")),
        entry("pii_by_security", F.col("security_classification"), pii.cast("int")),
        entry("pii_unclassified", None, (pii & F.col("security_classification").isNull()).cast("int")),
        entry("definitions", governance.business_definition(), one),
        entry("owners", governance.data_owner(), one),
        entry("priorities", F.col("metadata_priority"), one),
        entry("tags", F.col("metadata_tag"), one),
        entry("quality_scores", score, one),
    )
    grouped_reports = ("sensitive_by_table", "pii_by_security")
    exploded = tagged.select(F.explode(entries).alias("e")).select("e.report", "e.group_value", "e.w")
    counted = exploded.groupBy("report", "group_value").agg(F.sum("w").cast("bigint").alias("record_count"))
    return counted.where(~F.col("report").isin(list(grouped_reports)) | (F.col("record_count") > 0))


def promote_layers(wh: Warehouse, names: list[str], parallel_writes: int = 4) -> DataFrame:
    """Copy working-namespace tables to their layer namespaces when absent, up to ``parallel_writes`` at a time.

    Returns ``(layer, table_name, action, row_count)``, the count taken from
    the destination after the copy.  A kept destination is left unchanged.
    """
    wh.ensure_layers()

    def promote(name: str) -> tuple[str, str, str]:
        layer = layer_of(name)
        return layer, name, wh.copy_if_absent(wh.table(wh.work, name), name, layer)

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        actions = list(pool.map(promote, names))
    counts = union_all(
        [
            wh.table(layer, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(action).alias("action"), "row_count"
            )
            for layer, name, action in actions
        ]
    )
    return counts
