"""Entry points: one function of ``(spark, folder)`` per job or report.

``folder`` holds the landed tables as ``<name>.parquet``.  Jobs that write
tables do so in a fresh, isolated ``Warehouse`` under the session's warehouse
directory, so repeated calls never collide.  The run date comes from
``lakeward.config.run_as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lakeward.config import run_as_of
from lakeward.operators import audits, governance
from lakeward.operators.cleanse import cleanse
from lakeward.plans import refresh
from lakeward.sources.tables import Warehouse, read_tables

# Deliveries before this instant form the initial tables of the incremental
# jobs (history update, silver upsert); later ones arrive as the new batch.
MERGE_CUTOFF = "2025-01-01T00:00:00Z"


def _scored_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return governance.score_metadata(spark.read.parquet(f"{folder.rstrip('/')}/bronze_metadata.parquet"))


# --- silver and quarantine ---------------------------------------------------


def silver_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog scored for governance (flags, invalid rate, compliance, missing elements), written as silver."""
    wh = Warehouse.fresh(spark)
    result = refresh.SilverResult()
    bronze = spark.read.parquet(f"{folder.rstrip('/')}/bronze_metadata.parquet")
    return refresh.publish_silver_metadata(wh, bronze, result)


# --- gold ---------------------------------------------------------------------


# --- gold reports (lazy plans over the scored catalog) --------------------------


def report_gold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of five gold tables from one pass over the scored catalog."""
    return audits.report_gold_counts(_scored_catalog(spark, folder))


def report_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per data classification."""
    return audits.report_classification(governance.gold_classified_metadata(_scored_catalog(spark, folder)))


def report_sensitive_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables ranked by sensitive-named catalog rows."""
    return audits.report_sensitive_tables(governance.gold_sensitive_metadata(_scored_catalog(spark, folder)))


def report_pii_by_security(spark: SparkSession, folder: str) -> DataFrame:
    """PII catalog rows per security classification."""
    return audits.report_pii_by_security(governance.gold_pii_metadata(_scored_catalog(spark, folder)))


def report_pii_unclassified(spark: SparkSession, folder: str) -> DataFrame:
    """PII catalog rows without a security classification."""
    return audits.report_pii_unclassified(governance.gold_pii_metadata(_scored_catalog(spark, folder)))


def report_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per business definition."""
    return audits.report_definitions(governance.gold_business_glossary(_scored_catalog(spark, folder)))


def report_glossary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Glossary entries of columns whose name mentions email."""
    return audits.report_glossary_lookup(governance.gold_business_glossary(_scored_catalog(spark, folder)), "email")


def report_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per data owner."""
    return audits.report_owners(governance.gold_data_ownership_registry(_scored_catalog(spark, folder)))


def report_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per review priority."""
    return audits.report_priorities(governance.gold_enriched_metadata(_scored_catalog(spark, folder)))


def report_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per governance tag."""
    return audits.report_tags(governance.gold_metadata_tags(_scored_catalog(spark, folder)))


def report_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness-score distribution of the catalog, highest score first."""
    return audits.report_quality_scores(governance.gold_quality_metrics(_scored_catalog(spark, folder)))


def report_compliance_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Non-compliant catalog rows and what each one is missing."""
    return audits.report_compliance_gaps(_scored_catalog(spark, folder))


def preview_compliant(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten compliant catalog rows in a fixed order."""
    compliant = governance.gold_compliant_metadata(_scored_catalog(spark, folder))
    return audits.preview(
        compliant,
        cols=["column_id", "table_name", "column_name", "security_classification", "extracted_at", "source_file", "source_line"],
        n=10,
        order_by=["column_id", "extracted_at", "source_file", "source_line"],
    )


# --- silver audits (of stored tables) ---------------------------------------------


# --- refresh jobs ------------------------------------------------------------------


# --- validation reports and promotion --------------------------------------------


def gold_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every gold inspection count and distribution from one scan of the scored catalog."""
    from lakeward.plans.validation import gold_validation_report as report

    return report(_scored_catalog(spark, folder))


def extract_standard_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw extract as ``table_metadata`` and the 26 fields as ``column_metadata``."""
    raw = spark.read.parquet(f"{folder.rstrip('/')}/bronze_metadata.parquet")
    fields = governance.standard_metadata(raw)
    wh = Warehouse.fresh(spark)
    wh.publish(raw, "table_metadata")
    return wh.publish(fields, "column_metadata")


# --- catalog analytics -----------------------------------------------------------------


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/bronze_metadata.parquet")


def latest_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalog: the most recent extract of every column."""
    from lakeward.operators.catalog import latest_snapshot

    return latest_snapshot(_catalog(spark, folder))


def compliance_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance, completeness and PII columns per catalog table, on the current catalog."""
    from lakeward.operators import catalog

    return catalog.compliance_by_table(catalog.scored_snapshot(_catalog(spark, folder)))


def compliance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance of the current catalog rolled up over system, database and schema."""
    from lakeward.operators import catalog

    return catalog.compliance_rollup(catalog.scored_snapshot(_catalog(spark, folder)))


def steward_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per data steward: current columns, compliance, PII and unclassified PII."""
    from lakeward.operators import catalog

    return catalog.steward_scorecard(catalog.scored_snapshot(_catalog(spark, folder)))


def pii_exposure_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: current PII columns unclassified, marked public or not certified."""
    from lakeward.operators import catalog

    return catalog.pii_exposure_by_table(catalog.scored_snapshot(_catalog(spark, folder)))


def sensitive_name_pii_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current columns whose name-based class disagrees with their PII flag."""
    from lakeward.operators import catalog

    return catalog.sensitive_name_pii_mismatch(catalog.scored_snapshot(_catalog(spark, folder)))


def catalog_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Field-level governance changes between consecutive extracts of each column."""
    from lakeward.operators import catalog

    return catalog.catalog_change_log(_catalog(spark, folder))


def pii_column_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every current catalog column for PII with a model trained on recorded flags."""
    from lakeward.operators.classifier import pii_column_scores

    return pii_column_scores(_catalog(spark, folder))


def propose_catalog_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """A value for every governance field missing in the current catalog, with its evidence."""
    from lakeward.operators.catalog import propose_fixes

    return propose_fixes(_catalog(spark, folder))


# --- profiles of the landed tables ------------------------------------------------------


def approx_invalid_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail of the profiled invalid rate per source system."""
    from lakeward.operators.profiling import approx_rate_quantiles

    return approx_rate_quantiles(_scored_catalog(spark, folder))


# --- customers: identity, history and upserts ---------------------------------------------


def customer_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked by shared e-mails, following chains."""
    from lakeward.operators.identity import duplicate_clusters

    return duplicate_clusters(spark.read.parquet(f"{folder.rstrip('/')}/bronze_customers.parquet"))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Store ``customer_history`` from deliveries before the cut-off, then update it with the rest.

    The update rebuilds only the customers touched by the later deliveries,
    closing and opening their versions; the result equals a full rebuild.
    """
    from lakeward.operators.history import customer_history, update_customer_history

    wh = Warehouse.fresh(spark)
    customers = spark.read.parquet(f"{folder.rstrip('/')}/bronze_customers.parquet")
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp")
    stored = wh.publish(customer_history(customers.where(F.col("_ingest_ts") < cutoff)), "customer_history")
    later = customers.where(F.col("_ingest_ts") >= cutoff)
    return wh.publish(update_customer_history(stored, customers, later), "customer_history")


# --- rules and repairs ----------------------------------------------------------------------


# --- any table -----------------------------------------------------------------------------


# --- delivery and quarantine profiles ------------------------------------------------------
