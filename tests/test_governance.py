"""Catalog scoring and gold labels on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeward.operators import governance as g

CATALOG = (
    "column_id bigint, column_name string, column_desc string, term_name string, security_classification string, "
    "pii_flag string, data_steward string, table_name string, table_desc string, total_record_count bigint, "
    "invalid_record_count bigint, tag_name string"
)


def _row(cid, name="city", sec="Internal", pii="false", total=1000, invalid=0, table="orders", desc="d", tag="source_system"):
    return (cid, name, desc, "term", sec, pii, "steward", table, "table", total, invalid, tag)


def _scored(spark, rows):
    return g.score_metadata(spark.createDataFrame(rows, CATALOG))


def test_invalid_rate_threshold(spark):
    rows = [_row(1, invalid=99), _row(2, invalid=100), _row(3, total=0, invalid=0), _row(4, invalid=None), _row(5, invalid=-1)]
    got = {r.column_id: r.flag_dq_pass for r in _scored(spark, rows).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1}


def test_blank_classification_zeroes_flag_but_null_pii_only(spark):
    rows = [_row(1, sec=" "), _row(2, pii="TRUE"), _row(3, pii="Y"), _row(4, pii=None), _row(5, pii="")]
    s = {r.column_id: r for r in _scored(spark, rows).collect()}
    assert s[1].flag_security_classification == 0
    assert s[1].missing_elements == "security_classification"
    assert [s[i].flag_pii_flag for i in (2, 3, 4, 5)] == [1, 1, 0, 1]
    pii = {r.column_id for r in g.gold_pii_metadata(_scored(spark, rows)).collect()}
    assert pii == {2}


def test_compliant_rows_score_100_with_empty_missing_list(spark):
    rows = [_row(1), _row(2, desc=None, tag=None, invalid=500)]
    s = {r.column_id: r for r in g.gold_quality_metrics(_scored(spark, rows)).collect()}
    assert (s[1].is_compliant, s[1].missing_elements, s[1].quality_score) == (1, "", 100.0)
    assert s[2].missing_elements == "column_description, source_system_tag, data_quality_below_threshold"
    assert s[2].quality_score == 62.5


def test_name_labels(spark):
    names = ["account_id", "paid_amount", "classname", None, " SSN ", "phone_or_email", "birth_date"]
    rows = [_row(i, name=n) for i, n in enumerate(names)]
    scored = _scored(spark, rows)
    cls = {r.column_id: r.data_classification for r in g.gold_classified_metadata(scored).collect()}
    assert cls == {0: "Sensitive", 1: "Internal", 2: "Sensitive", 3: "Public", 4: "Sensitive", 5: "Sensitive", 6: "Sensitive"}
    defs = {r.column_id: r.business_definition for r in g.gold_business_glossary(scored).collect()}
    assert defs[5] == "Customer email address" and defs[6] == "General business attribute"
    sensitive = {r.column_id for r in g.gold_sensitive_metadata(scored).collect()}
    assert sensitive == {2, 4, 5}


def test_compliant_ssn_is_standard_and_owners_follow_table_names(spark):
    rows = [_row(1, name="ssn", table="customer_orders"), _row(2, name="x", table="order_payments"), _row(3, table=None)]
    scored = _scored(spark, rows)
    tags = {r.column_id: r.metadata_tag for r in g.gold_metadata_tags(scored).collect()}
    owners = {r.column_id: r.data_owner for r in g.gold_data_ownership_registry(scored).collect()}
    assert tags[1] == "Standard"
    assert owners == {1: "Customer Data Owner", 2: "Finance Data Owner", 3: "General Data Owner"}


def test_priority_and_status(spark):
    rows = [_row(1, pii="true"), _row(2, desc=None), _row(3)]
    e = {r.column_id: (r.governance_status, r.metadata_priority) for r in g.gold_enriched_metadata(_scored(spark, rows)).collect()}
    assert e == {1: ("Approved", "High"), 2: ("Needs Review", "Medium"), 3: ("Approved", "Low")}


def test_standard_metadata_requires_every_field(spark):
    import pytest

    df = spark.createDataFrame([(1,)], "column_id bigint")
    with pytest.raises(ValueError):
        g.standard_metadata(df)


def test_gold_partitions_silver(spark, sf001):
    scored = g.score_metadata(spark.read.parquet(f"{sf001}/bronze_metadata.parquet"))
    total = scored.count()
    assert g.gold_compliant_metadata(scored).count() + g.gold_non_compliant_metadata(scored).count() == total
    hundred = g.gold_quality_metrics(scored).where(F.col("quality_score") == 100.0)
    assert hundred.count() == g.gold_compliant_metadata(scored).count()
    assert hundred.where(F.col("missing_elements") != "").count() == 0
    sens = g.gold_sensitive_metadata(scored).select("source_file", "source_line")
    cls = g.gold_classified_metadata(scored).where(F.col("data_classification") == "Sensitive").select("source_file", "source_line")
    assert sens.subtract(cls).count() == 0


def test_keyword_filter_and_first_match_label(spark):
    df = spark.createDataFrame([("Email_Address",), (None,), ("city",)], "column_name string")
    assert [r.column_name for r in g.keyword_filter(df, "column_name", ["EMAIL"]).collect()] == ["Email_Address"]
    labelled = g.first_match_label(df, "kind", [("column_name IS NULL", "missing"), (F.col("column_name") == "city", "place")], "other")
    assert [r.kind for r in labelled.collect()] == ["other", "missing", "place"]
