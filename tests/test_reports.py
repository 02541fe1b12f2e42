"""Catalog reports over a small catalog whose rows and results are worked out by hand."""

from __future__ import annotations

import pytest

from lakeward.plans import queries as q

# column_id, column_name, table_name, security_classification, pii_flag, column_desc, invalid rows of 1,000.
# Every other governance field is filled, so only these decide.
ROWS = [
    (1, "email", "customers", "Confidential", "TRUE", "d", 0),  # compliant
    (2, "Home_Phone", "customers", None, "yes", "d", 0),  # no classification
    (3, "ssn", "payments", "Restricted", "true", None, 500),  # no description, too many invalid rows
    (4, "order_amount", "orders", "Internal", "false", "d", 99),  # compliant: just under a tenth invalid
    (5, "city", None, "Internal", None, "d", 0),  # no table name, no PII flag
    (6, "backup_email", "orders", None, "true", "d", 100),  # no classification, a tenth invalid
    (7, " customer_id ", "customers", " ", "True", "d", 0),  # blank classification
]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The rows above as a landed catalog with the columns of the given one."""
    schema = spark.read.parquet(f"{data_dir}/sf0.001/bronze_metadata.parquet").schema
    known = ["column_id", "column_name", "table_name", "security_classification", "pii_flag", "column_desc", "invalid_record_count"]
    rows = []
    for values in ROWS:
        row = {f.name: "filled" if f.dataType.typeName() == "string" else None for f in schema}
        row |= dict(zip(known, values, strict=True)) | {"total_record_count": 1000, "source_line": values[0]}
        rows.append(tuple(row[f.name] for f in schema))
    path = str(tmp_path_factory.mktemp("catalog"))
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/bronze_metadata.parquet")
    return path


SSN_GAPS = "column_description, data_quality_below_threshold"
EMAIL_GAPS = "security_classification, data_quality_below_threshold"


def test_rankings_start_with_the_highest(spark, folder):
    assert [r.record_count for r in q.report_sensitive_tables(spark, folder).collect()] == [2, 1, 1]
    assert [r.quality_score for r in q.report_quality_scores(spark, folder).collect()] == [100.0, 87.5, 75.0]


def test_preview_shows_compliant_rows_in_order(spark, folder):
    assert [(r.column_id, r.column_name) for r in q.preview_compliant(spark, folder).collect()] == [(1, "email"), (4, "order_amount")]
