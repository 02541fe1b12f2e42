"""Governance scoring of the column-level metadata catalog and gold derivations.

``score_metadata`` turns catalog rows into silver rows with presence flags,
the profiled invalid rate, a threshold flag, a compliance flag and the list of
missing elements.  The ``gold_*`` functions derive the governance tables from
those scored rows.  Everything here is a projection or a filter: no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward import presets
from lakeward.functions.columns import contains_any, first_match, is_present, lower_equals
from lakeward.operators.cleanse import stamp_loaded_at, trim_strings


def standard_metadata(df: DataFrame, fields: Sequence[str] = presets.STANDARD_METADATA_FIELDS) -> DataFrame:
    """Exactly the standard catalog fields, in order; a missing field is an error."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"catalog extract lacks standard fields: {', '.join(missing)}")
    return df.select(*[F.col(f) for f in fields])


def presence_flags(df: DataFrame) -> DataFrame:
    """Add flags 1-7 as 0/1 ints, never NULL."""
    flags = {flag: is_present(src).cast("int") for flag, src in presets.PRESENCE_SOURCES}
    flags["flag_pii_flag"] = F.col("pii_flag").isNotNull().cast("int")
    return df.withColumns(flags)


def invalid_rate(df: DataFrame) -> DataFrame:
    """``dq_invalid_rate`` = invalid / total, NULL unless both known and total > 0."""
    total = F.col("total_record_count")
    invalid = F.col("invalid_record_count")
    rate = F.when(total.isNotNull() & invalid.isNotNull() & (total > 0), invalid.cast("double") / total.cast("double"))
    return df.withColumn("dq_invalid_rate", rate.cast("double"))


def dq_threshold_flag(df: DataFrame, threshold: float = presets.DQ_INVALID_THRESHOLD) -> DataFrame:
    """``flag_dq_pass`` = 1 only if the rate is known and strictly below ``threshold``."""
    rate = F.col("dq_invalid_rate")
    return df.withColumn("flag_dq_pass", F.when(rate.isNotNull() & (rate < F.lit(threshold)), 1).otherwise(0).cast("int"))


def compliance_flag(df: DataFrame, flags: Sequence[str] | None = None) -> DataFrame:
    """``is_compliant`` = 1 if every flag is 1, else 0."""
    names = list(flags) if flags is not None else [f for f, _ in presets.FLAG_LABELS]
    return df.withColumn("is_compliant", F.least(*[F.col(f) for f in names]).cast("int"))


def missing_elements(df: DataFrame, labels: Sequence[tuple[str, str]] = presets.FLAG_LABELS) -> DataFrame:
    """Labels of the zero flags, in order, joined by ", " (empty when none)."""
    parts = [F.when(F.col(flag) == 0, F.lit(label)) for flag, label in labels]
    return df.withColumn("missing_elements", F.concat_ws(", ", *parts))


def score_metadata(
    df: DataFrame,
    threshold: float = presets.DQ_INVALID_THRESHOLD,
    loaded_at: dt.datetime | str | None = None,
    stamp: bool = True,
) -> DataFrame:
    """Silver catalog rows: trimmed strings plus all governance columns.

    One row per input row (no dedup, no drops).  Appends flags 1-7,
    ``dq_invalid_rate``, ``flag_dq_pass``, ``is_compliant``,
    ``missing_elements`` and, with ``stamp``, ``_silver_loaded_at``.
    """
    out = trim_strings(df)
    out = presence_flags(out)
    out = invalid_rate(out)
    out = dq_threshold_flag(out, threshold)
    out = compliance_flag(out)
    out = missing_elements(out)
    if stamp:
        out = stamp_loaded_at(out, loaded_at)
    return out


# --- gold ---------------------------------------------------------------------


def keyword_filter(df: DataFrame, col: str, words: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` contains any of ``words``, case-insensitively (NULL never matches)."""
    return df.where(contains_any(col, words))


def first_match_label(
    df: DataFrame, out: str, cases: Sequence[tuple[Column | str, str]], default: str
) -> DataFrame:
    """Add ``out``: the label of the first true condition (SQL strings allowed), else ``default``."""
    conds = [(F.expr(c) if isinstance(c, str) else c, label) for c, label in cases]
    return df.withColumn(out, first_match(conds, default))


def is_pii(c: str | Column = "pii_flag") -> Column:
    """PII when the flag, as lower-cased text, equals ``true``."""
    return lower_equals(c, presets.PII_TRUE)


def data_classification(c: str | Column = "column_name") -> Column:
    cases = [(contains_any(c, words), label) for words, label in presets.CLASSIFICATION_CASES]
    return first_match(cases, presets.CLASSIFICATION_DEFAULT)


def business_definition(c: str | Column = "column_name") -> Column:
    cases = [(contains_any(c, [word]), label) for word, label in presets.GLOSSARY_CASES]
    return first_match(cases, presets.GLOSSARY_DEFAULT)


def data_owner(c: str | Column = "table_name") -> Column:
    cases = [(contains_any(c, [word]), label) for word, label in presets.OWNER_CASES]
    return first_match(cases, presets.OWNER_DEFAULT)


def quality_score() -> Column:
    """Sum of the eight flags x 100 / 8: a double from 0 to 100 in steps of 12.5."""
    total = None
    for flag, _ in presets.FLAG_LABELS:
        total = F.col(flag) if total is None else total + F.col(flag)
    return (total * F.lit(100)).cast("double") / F.lit(len(presets.FLAG_LABELS))


def gold_compliant_metadata(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("is_compliant") == 1)


def gold_non_compliant_metadata(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("is_compliant") == 0)


def gold_sensitive_metadata(silver: DataFrame, words: Sequence[str] = presets.SENSITIVE_NAME_WORDS) -> DataFrame:
    return keyword_filter(silver, "column_name", words)


def gold_classified_metadata(silver: DataFrame) -> DataFrame:
    return silver.withColumn("data_classification", data_classification())


def gold_pii_metadata(silver: DataFrame) -> DataFrame:
    return silver.where(is_pii())


def gold_business_glossary(silver: DataFrame) -> DataFrame:
    return silver.withColumn("business_definition", business_definition())


def gold_data_ownership_registry(silver: DataFrame) -> DataFrame:
    return silver.withColumn("data_owner", data_owner())


def gold_enriched_metadata(silver: DataFrame) -> DataFrame:
    compliant = F.col("is_compliant") == 1
    return silver.withColumns(
        {
            "governance_status": F.when(compliant, "Approved").otherwise("Needs Review"),
            "metadata_priority": first_match([(is_pii(), "High"), (F.col("is_compliant") == 0, "Medium")], "Low"),
        }
    )


def gold_metadata_tags(silver: DataFrame) -> DataFrame:
    tag = first_match(
        [
            (contains_any("column_name", ["email"]), "PII"),
            (contains_any("column_name", ["phone"]), "Sensitive"),
            (F.col("is_compliant") == 0, "Needs Review"),
        ],
        "Standard",
    )
    return silver.withColumn("metadata_tag", tag)


def gold_quality_metrics(silver: DataFrame) -> DataFrame:
    return silver.withColumn("quality_score", quality_score())


GOLD_BUILDERS = {
    "gold_compliant_metadata": gold_compliant_metadata,
    "gold_non_compliant_metadata": gold_non_compliant_metadata,
    "gold_sensitive_metadata": gold_sensitive_metadata,
    "gold_classified_metadata": gold_classified_metadata,
    "gold_pii_metadata": gold_pii_metadata,
    "gold_business_glossary": gold_business_glossary,
    "gold_data_ownership_registry": gold_data_ownership_registry,
    "gold_enriched_metadata": gold_enriched_metadata,
    "gold_metadata_tags": gold_metadata_tags,
    "gold_quality_metrics": gold_quality_metrics,
}
