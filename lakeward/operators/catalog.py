"""Analytics over the metadata catalog: current snapshot, rollups and history.

The *current* catalog holds, per ``column_id``, the extract with the greatest
``extracted_at`` (ties: greatest ``source_file``, then ``source_line``).  A late
extract carrying an older time never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.columns import trim_spaces
from lakeward.operators.sequence import with_neighbour
from lakeward.operators.governance import data_classification, is_pii, quality_score, score_metadata

EXTRACT_ORDER = ("extracted_at", "source_file", "source_line")

# Catalog fields whose changes between consecutive extracts are logged.
TRACKED_FIELDS = (
    "column_desc",
    "term_name",
    "security_classification",
    "pii_flag",
    "data_steward",
    "tag_name",
    "certification_level",
    "table_name",
)


def latest_snapshot(catalog: DataFrame, key: str = "column_id", order: Sequence[str] = EXTRACT_ORDER) -> DataFrame:
    """One row per key: the most recent extract, values unchanged.

    A per-key top-1 (``row_number() == 1``): Spark keeps only each task's best
    row per key before the shuffle, so repeated extracts of a hot column cost
    one row per task on the network.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return catalog.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def score_current(current: DataFrame) -> DataFrame:
    """Catalog rows scored as silver rows, with ``quality_score`` and ``is_pii``."""
    scored = score_metadata(current, stamp=False)
    return scored.withColumns({"quality_score": quality_score(), "is_pii": is_pii()})


def scored_snapshot(catalog: DataFrame) -> DataFrame:
    """The current catalog, scored."""
    return score_current(latest_snapshot(catalog))


def _counts(extra: Sequence[Column] = ()) -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("column_count"),
        F.sum("is_compliant").cast("bigint").alias("compliant_columns"),
        *extra,
    ]


def compliance_by_table(scored: DataFrame) -> DataFrame:
    """Per ``table_id``: columns, compliant columns and rate, mean score, PII columns."""
    return (
        scored.groupBy("table_id")
        .agg(
            *_counts(
                [
                    F.avg("quality_score").alias("avg_quality_score"),
                    F.count_if(F.col("is_pii")).cast("bigint").alias("pii_columns"),
                ]
            )
        )
        .select(
            "table_id",
            "column_count",
            "compliant_columns",
            (F.col("compliant_columns") / F.col("column_count")).alias("compliance_rate"),
            "avg_quality_score",
            "pii_columns",
        )
    )


def compliance_rollup(scored: DataFrame) -> DataFrame:
    """Compliance rolled up over system, database and schema, plus a grand total."""
    g = scored.rollup("system_id", "database_id", "schema_id").agg(
        *_counts(), F.grouping_id().alias("__gid")
    )
    level = (
        F.when(F.col("__gid") == 0, "schema")
        .when(F.col("__gid") == 1, "database")
        .when(F.col("__gid") == 3, "system")
        .otherwise("overall")
    )
    return g.select(
        level.alias("rollup_level"),
        "system_id",
        "database_id",
        "schema_id",
        "column_count",
        "compliant_columns",
        (F.col("compliant_columns") / F.col("column_count")).alias("compliance_rate"),
    )


def blank_to_null(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    t = trim_spaces(c)
    return F.when(F.length(t) > 0, t)


def steward_scorecard(scored: DataFrame) -> DataFrame:
    """Per data steward (blank and NULL together as NULL): ownership and compliance."""
    unclassified = F.col("is_pii") & blank_to_null("security_classification").isNull()
    return scored.groupBy(blank_to_null("data_steward").alias("data_steward")).agg(
        *_counts(
            [
                F.count_if(F.col("is_pii")).cast("bigint").alias("pii_columns"),
                F.count_if(unclassified).cast("bigint").alias("unclassified_pii"),
                F.avg("quality_score").alias("avg_quality_score"),
            ]
        )
    )


def pii_exposure_by_table(scored: DataFrame) -> DataFrame:
    """Per table with current PII columns: unclassified, public and uncertified ones."""
    pii = scored.where(F.col("is_pii"))
    sec = F.lower(trim_spaces("security_classification"))
    cert = F.lower(trim_spaces("certification_level"))
    return pii.groupBy("table_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pii_columns"),
        F.count_if(blank_to_null("security_classification").isNull()).cast("bigint").alias("unclassified"),
        F.count_if(F.coalesce(sec == "public", F.lit(False))).cast("bigint").alias("public_pii"),
        F.count_if(cert.isNull() | (cert != "certified")).cast("bigint").alias("not_certified"),
    )


def sensitive_name_pii_mismatch(scored: DataFrame) -> DataFrame:
    """Current columns whose name-based class disagrees with the PII flag."""
    cls = scored.withColumn("data_classification", data_classification())
    mismatch = (
        F.when((F.col("data_classification") == "Sensitive") & ~F.col("is_pii"), "sensitive_name_not_pii")
        .when(F.col("is_pii") & (F.col("data_classification") == "Public"), "pii_public_name")
    )
    return (
        cls.withColumn("mismatch", mismatch)
        .where(F.col("mismatch").isNotNull())
        .select("column_id", "column_name", "pii_flag", "data_classification", "mismatch")
    )


def catalog_change_log(
    catalog: DataFrame,
    fields: Sequence[str] = TRACKED_FIELDS,
    key: str = "column_id",
) -> DataFrame:
    """Field-level changes between consecutive distinct extracts of each column.

    Values compare after trimming outer spaces; NULL differs from any text and
    two NULLs are equal.  One output row per changed field of a later extract.
    The predecessor of each extract comes from ``with_neighbour``, which
    splits a column with very many extracts over several tasks.
    """
    rows = catalog.select(key, *EXTRACT_ORDER, *[trim_spaces(F.col(f).cast("string")).alias(f) for f in fields])
    # Copies (same source file and line) are identical rows and sort next to
    # each other, so comparing each row with its immediate predecessor gives
    # the same field changes as comparing with the previous distinct row; a
    # row that is a copy of its predecessor is skipped.
    prev = with_neighbour(rows, key, list(EXTRACT_ORDER), ["source_file", "source_line", *fields], prefix="__prev_")
    copy = F.col("source_file").eqNullSafe(F.col("__prev_source_file")) & F.col("source_line").eqNullSafe(
        F.col("__prev_source_line")
    )
    prev = prev.withColumn("__has_prev", F.col("__prev_exists") & ~copy)
    changes = F.array(
        *[
            F.when(
                ~F.col(f).eqNullSafe(F.col(f"__prev_{f}")),
                F.struct(F.lit(f).alias("field_name"), F.col(f"__prev_{f}").alias("old_value"), F.col(f).alias("new_value")),
            )
            for f in fields
        ]
    )
    exploded = prev.where(F.col("__has_prev")).select(
        key, *EXTRACT_ORDER, F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c")
    )
    return exploded.select(
        key,
        "extracted_at",
        "source_file",
        "source_line",
        F.col("c.field_name").alias("field_name"),
        F.col("c.old_value").alias("old_value"),
        F.col("c.new_value").alias("new_value"),
    )


# Governance fields that can be proposed: those that columns of one table share, and those that columns of one name share.
TABLE_FIELDS = ("table_desc", "data_steward", "tag_name")
NAME_FIELDS = ("column_desc", "term_name", "security_classification", "pii_flag")


def propose_fixes(catalog: DataFrame) -> DataFrame:
    """A value for every governance field that the current catalog lacks.

    Returns ``(column_id, field_name, proposed_value, evidence)``, one row per
    current column and missing field.  ``history`` is the latest value that an
    extract of the same column has.  ``peers`` is the most frequent value among
    the current columns of the same table or, for fields that describe a
    column, of the same name in any case; ties go to the smallest value.
    Otherwise the evidence is ``none`` and the value NULL.
    """
    fields = TABLE_FIELDS + NAME_FIELDS
    value = {c: F.when(F.length(trim_spaces(c)) > 0, trim_spaces(c)) for c in fields}
    order = F.struct(*EXTRACT_ORDER)
    history = catalog.groupBy("column_id").agg(*[F.max_by(value[c], F.when(value[c].isNotNull(), order)).alias(f"last_{c}") for c in fields])
    name = F.lower(trim_spaces("column_name"))
    current = latest_snapshot(catalog).select(
        "column_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field_name"), value[c].alias("value"),
                        (F.col("table_id").cast("string") if c in TABLE_FIELDS else F.when(F.length(name) > 0, name)).alias("peers"),
                    )
                    for c in fields
                ]
            )
        ).alias("f"),
    ).select("column_id", "f.*")
    peers = (
        current.where("value IS NOT NULL AND peers IS NOT NULL")
        .groupBy("field_name", "peers", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("field_name", "peers")
        .agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("usual"))
    )
    last = F.create_map(*[x for c in fields for x in (F.lit(c), F.col(f"last_{c}"))])
    return (
        current.where("value IS NULL")
        .join(history.select("column_id", last.alias("last")), "column_id")
        .join(peers, ["field_name", "peers"], "left")
        .withColumn("past", F.col("last")[F.col("field_name")])
        .select(
            "column_id", "field_name", F.coalesce("past", "usual").alias("proposed_value"),
            F.when(F.col("past").isNotNull(), "history").when(F.col("usual").isNotNull(), "peers").otherwise("none").alias("evidence"),
        )
    )


def recertify(catalog: DataFrame, profile: DataFrame) -> DataFrame:
    """Compliance of the current catalog with measured record counts in place of reported ones.

    ``profile`` holds ``(table_name, column_name, total_record_count,
    invalid_record_count)`` of the landed columns.  A catalog row takes the
    counts of the landed column it names, whatever the case and outer spaces and
    without ``bronze_``; ``measured`` says so.  Rows that name none keep their
    own counts and their verdict, ``was_compliant``.
    """
    reported = score_metadata(latest_snapshot(catalog), stamp=False).withColumnRenamed("is_compliant", "was_compliant")
    # One row per ruled column of the landed tables.
    found = F.broadcast(
        profile.select(
            F.regexp_replace("table_name", "^bronze_", "").alias("__table"), F.col("column_name").alias("__column"),
            F.col("total_record_count").alias("__total"), F.col("invalid_record_count").alias("__invalid"),
        )
    )
    names = (F.lower("table_name") == F.col("__table")) & (F.lower("column_name") == F.col("__column"))
    measured = F.col("__table").isNotNull()
    counted = reported.join(found, names, "left").withColumns(
        {
            "measured": measured,
            "total_record_count": F.when(measured, F.col("__total")).otherwise(F.col("total_record_count")),
            "invalid_record_count": F.when(measured, F.col("__invalid")).otherwise(F.col("invalid_record_count")),
        }
    )
    return score_metadata(counted, stamp=False).select(
        "column_id", "measured", "total_record_count", "invalid_record_count", "dq_invalid_rate", "flag_dq_pass", "is_compliant", "was_compliant"
    )
