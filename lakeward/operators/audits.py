"""Audits of the cleansed layers and reports over the gold tables.

Each audit returns a small DataFrame.  Counts over one table are fused into a
single aggregate (one scan, partial aggregation per task); results over
several tables are tagged and combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward import presets
from lakeward.functions.columns import contains_any, lower_equals, trim_spaces
from lakeward.functions.dates import is_valid_date
from lakeward.operators.cleanse import VERDICT


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_rows(df: DataFrame) -> Column:
    return F.count(F.lit(1)).cast("bigint")


# --- silver audits ------------------------------------------------------------


def untrimmed(cols: Sequence[str]) -> Column:
    """Rows where any listed column differs from its space-trimmed value."""
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) != trim_spaces(c), F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond


def audit_untrimmed(layers: Mapping[str, DataFrame], cols: Sequence[str] = ("first_name", "email")) -> DataFrame:
    """Per layer: rows whose listed columns still carry outer spaces."""
    return union_all(
        [
            df.agg(F.count_if(untrimmed(cols)).cast("bigint").alias("untrimmed_rows")).select(
                F.lit(layer).alias("layer"), "untrimmed_rows"
            )
            for layer, df in layers.items()
        ]
    )


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """``total_rows`` and ``distinct_keys`` (NULL counts as one key).

    Grouping by the key first (a partial aggregate per task) keeps the
    computation distributed; a hot key collapses on the map side.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    ).select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        "distinct_keys",
    )


def audit_key_uniqueness(tables: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Rows versus distinct keys per (layer, table, key, frame): OK or DUPLICATES!."""
    parts = []
    for layer, name, key, df in tables:
        p = key_profile(df, key).select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            "total_rows",
            "distinct_keys",
        )
        parts.append(p)
    out = union_all(parts)
    return out.withColumn(
        "verdict", F.when(F.col("total_rows") == F.col("distinct_keys"), "OK").otherwise("DUPLICATES!")
    )


def audit_null_keys(tables: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """NULL keys per (layer, table)."""
    return union_all(
        [
            df.agg(F.count_if(F.col(key).isNull()).cast("bigint").alias("null_keys")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "null_keys"
            )
            for layer, name, key, df in tables
        ]
    )


def _tagged_counts(
    pairs: Sequence[tuple[str, DataFrame, DataFrame]],
    left: tuple[str, Column],
    right: tuple[str, Column],
    key_name: str,
) -> DataFrame:
    """Count two conditions over two tables per tag with one tagged union.

    Each side contributes only a tag and two 0/1 columns, so the union scans
    every table once and a single grouped aggregate produces the counts.
    """
    (lname, lcond), (rname, rcond) = left, right
    spark = pairs[0][1].sparkSession
    # One zero row per tag (bounded by the number of tags) keeps every tag in
    # the result even when both of its tables are empty.
    parts = [
        spark.createDataFrame([(t, 0, 0) for t, _, _ in pairs], f"{key_name} string, {lname} int, {rname} int")
    ]
    for tag, a, b in pairs:
        parts.append(a.select(F.lit(tag).alias(key_name), lcond.cast("int").alias(lname), F.lit(0).alias(rname)))
        parts.append(b.select(F.lit(tag).alias(key_name), F.lit(0).alias(lname), rcond.cast("int").alias(rname)))
    return union_all(parts).groupBy(key_name).agg(
        F.sum(lname).cast("bigint").alias(lname), F.sum(rname).cast("bigint").alias(rname)
    )


def audit_layer_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per entity: rows before (bronze) and after (silver) cleansing."""
    return _tagged_counts(pairs, ("bronze_rows", F.lit(True)), ("silver_rows", F.lit(True)), "entity")


def audit_domain(df: DataFrame, col: str, values: Sequence[str], name: str = "bad_values") -> DataFrame:
    """Non-NULL values whose lower-cased text is outside ``values``."""
    bad = F.col(col).isNotNull() & ~F.lower(F.col(col)).isin(list(values))
    return df.agg(F.count_if(bad).cast("bigint").alias(name))


def audit_bad_dates(df: DataFrame, col: str, name: str = "bad_dates") -> DataFrame:
    """Non-NULL date text that is not a valid date."""
    bad = F.col(col).isNotNull() & ~is_valid_date(col)
    return df.agg(F.count_if(bad).cast("bigint").alias(name))


def audit_quarantine(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per entity: failing silver rows versus quarantine rows, OK or MISMATCH!."""
    out = _tagged_counts(
        pairs, ("silver_failed", F.col(VERDICT) == 0), ("quarantine_rows", F.lit(True)), "entity"
    )
    return out.withColumn(
        "verdict", F.when(F.col("silver_failed") == F.col("quarantine_rows"), "OK").otherwise("MISMATCH!")
    )


def table_row_counts(tables: Mapping[str, DataFrame], count_name: str = "row_count") -> DataFrame:
    """One ``(table_name, row_count)`` row per table (UNION ALL of counts)."""
    return union_all(
        [
            df.agg(count_rows(df).alias(count_name)).select(F.lit(name).alias("table_name"), count_name)
            for name, df in tables.items()
        ]
    )


def audit_stored_keys(entity: str, key: str, silver: DataFrame, quarantined: DataFrame | None = None) -> DataFrame:
    """Faulty keys of a stored silver table and its quarantine, whoever wrote them.

    A key is faulty if it is NULL, if silver holds it more than once, or if
    quarantine does not hold as many rows as fail in silver.  NULL keys are
    one key.  Both tables are reduced to counts per key in one grouping.
    """
    rows = silver.select(F.col(key).alias("key_value"), F.lit(1).alias("s"), (F.col(VERDICT) == 0).cast("int").alias("f"), F.lit(0).alias("q"))
    if quarantined is not None:
        rows = rows.unionByName(quarantined.select(F.col(key).alias("key_value"), F.lit(0).alias("s"), F.lit(0).alias("f"), F.lit(1).alias("q")))
    counts = rows.groupBy("key_value").agg(
        F.sum("s").alias("silver_rows"), F.coalesce(F.sum("f"), F.lit(0)).alias("silver_failed"), F.sum("q").alias("quarantine_rows")
    )
    # Tables without a quarantine have nothing to match.
    mismatch = F.col("silver_failed") != F.col("quarantine_rows")
    flagged = counts.withColumns({"duplicate_key": F.col("silver_rows") > 1, "quarantine_mismatch": mismatch})
    return flagged.where("key_value IS NULL OR duplicate_key OR quarantine_mismatch").select(F.lit(entity).alias("entity"), "*")


# --- gold reports -------------------------------------------------------------


def report_gold_counts(scored: DataFrame) -> DataFrame:
    """``(table_name, row_count)`` of the main gold tables, counted in one pass over the scored catalog."""
    compliant = F.col("is_compliant") == 1
    tables = {
        "gold_sensitive_metadata": contains_any("column_name", presets.SENSITIVE_NAME_WORDS),
        "gold_non_compliant_metadata": ~compliant,
        "gold_classified_metadata": F.lit(True),
        "gold_compliant_metadata": compliant,
        "gold_pii_metadata": lower_equals("pii_flag", presets.PII_TRUE),
    }
    counts = scored.agg(*[F.count_if(c).alias(name) for name, c in tables.items()])
    each = ", ".join(f"'{name}', {name}" for name in tables)
    return counts.selectExpr(f"stack({len(tables)}, {each}) AS (table_name, row_count)")


def count_by(df: DataFrame, col: str | Column, name: str | None = None, count_name: str = "record_count") -> DataFrame:
    """Rows per distinct value (NULL is a group), as ``(value, record_count)``."""
    c = F.col(col) if isinstance(col, str) else col
    alias = name or (col if isinstance(col, str) else "value")
    return df.groupBy(c.alias(alias)).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


def report_compliance_gaps(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("is_compliant") == 0).select("table_name", "column_name", "missing_elements")


def report_classification(classified: DataFrame) -> DataFrame:
    return count_by(classified, "data_classification")


def report_sensitive_tables(sensitive: DataFrame) -> DataFrame:
    return count_by(sensitive, "table_name").orderBy(F.col("record_count").desc())


def report_pii_by_security(pii: DataFrame) -> DataFrame:
    return count_by(pii, "security_classification")


def report_pii_unclassified(pii: DataFrame) -> DataFrame:
    return pii.agg(
        F.count_if(F.col("security_classification").isNull()).cast("bigint").alias("pii_missing_security_classification")
    )


def report_definitions(glossary: DataFrame) -> DataFrame:
    return count_by(glossary, "business_definition")


def report_glossary_lookup(glossary: DataFrame, word: str = "email") -> DataFrame:
    return glossary.where(contains_any("column_name", [word])).select("column_name", "business_definition")


def report_owners(registry: DataFrame) -> DataFrame:
    return count_by(registry, "data_owner")


def report_priorities(enriched: DataFrame) -> DataFrame:
    return count_by(enriched, "metadata_priority")


def report_tags(tags: DataFrame) -> DataFrame:
    return count_by(tags, "metadata_tag")


def report_quality_scores(metrics: DataFrame) -> DataFrame:
    return count_by(metrics, "quality_score").orderBy(F.col("quality_score").desc())


def preview(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    n: int = 10,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """A repeatable top-n projection (sorted before the limit when ordered)."""
    out = df
    if order_by:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    out = out.limit(n)
    if cols:
        out = out.select(*cols)
    return out


def missing_element_counts(silver: DataFrame, labels: Sequence[tuple[str, str]]) -> DataFrame:
    """Per governance element: rows whose flag is 0 (one pass, then unpivot)."""
    wide = silver.agg(*[F.count_if(F.col(flag) == 0).alias(flag) for flag, _ in labels])
    pieces = ", ".join(f"'{label}', `{flag}`" for flag, label in labels)
    return wide.selectExpr(f"stack({len(labels)}, {pieces}) as (element, record_count)").select(
        "element", F.col("record_count").cast("bigint").alias("record_count")
    )


def quarantine_reasons(entity: str, silver: DataFrame, warn_rules) -> DataFrame:
    """Per warn rule: silver rows failing it, and rows for which it is the only failure.

    Every failing row is quarantined, so ``failing_rows`` counts quarantined
    rows per rule and ``sole_reason_rows`` shows which rules alone send rows
    to quarantine.  One aggregate pass, then an unpivot.
    """
    fails = [~r.holds() for r in warn_rules]
    n_failed = None
    for f in fails:
        n_failed = f.cast("int") if n_failed is None else n_failed + f.cast("int")
    aggs = []
    for i, f in enumerate(fails):
        aggs += [F.count_if(f).alias(f"f{i}"), F.count_if(f & (n_failed == 1)).alias(f"s{i}")]
    wide = silver.agg(*aggs)
    pieces = ", ".join(f"'{r.name}', `f{i}`, `s{i}`" for i, r in enumerate(warn_rules))
    return wide.selectExpr(f"stack({len(warn_rules)}, {pieces}) as (rule_name, failing_rows, sole_reason_rows)").select(
        F.lit(entity).alias("entity"),
        "rule_name",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.col("sole_reason_rows").cast("bigint").alias("sole_reason_rows"),
    )
