"""Rule predicates and date validation on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lakeward.functions.dates import day_or_null
from lakeward.operators.rules import (
    Rule,
    all_hold,
    rule_email,
    rule_metrics,
    rule_non_negative,
    rule_not_future,
    rule_positive,
    rule_present,
    rule_valid_date,
)


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_valid_dates(spark):
    values = [
        "2024", "2024-3", "2024-03-05", "2024-3-5", "2024-01-05 10:00:00", "2024-01-05T10:00", "2024-01-05 junk",
        "2024-02-30", "2024-1-5x", "05/01/2024", "2024/01/05", "NaT", "", "not-a-date", "12024-01-01",
        "+2024-01-01", "2024-01 x", "\t2024-01-05", "2024-01-05\t", None, "2999-01-01",
    ]
    got = _eval(spark, values, day_or_null(F.col("c")))
    expected = [
        dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 1, 5),
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, None, None, None,
        None, None, None, None, None, dt.date(2999, 1, 1),
    ]
    assert got == expected


def test_valid_date_rule_passes_null_and_fails_bad_text(spark):
    got = _eval(spark, [None, "2024-01-05", "2024-02-30", ""], rule_valid_date("c"))
    assert got == [True, True, False, False]


def test_not_future_against_as_of(spark):
    rule = rule_not_future("c", dt.date(2026, 1, 1))
    got = _eval(spark, ["2026-01-01", "2026-01-02", "2024-02-30", None], F.coalesce(rule, F.lit(False)))
    assert got == [True, False, False, True]


def test_email_rule(spark):
    # Trimmed values as silver sees them; made-up addresses.
    got = _eval(spark, [None, "a@b.c", "", "a@b", "a b@c.d", "x@localhost", "a@b.c\t", "A@B.CO"], rule_email("c"))
    assert got == [True, True, False, False, False, False, False, True]


def test_numeric_rules(spark):
    assert _eval(spark, [0, 1, -1, None], rule_positive("c"), "bigint") == [False, True, False, True]
    assert _eval(spark, [0.0, -0.5, None], rule_non_negative("c"), "double") == [True, False, True]


def test_present_rule(spark):
    got = _eval(spark, [None, "", "  ", "\t", "x", " "], rule_present("c"))
    assert got == [False, False, False, True, True, True]


def test_conjunction_reads_null_as_failed(spark):
    rules = [Rule("a", F.col("c") > 0), Rule("b", "c < 10")]
    assert _eval(spark, [5, 20, None], all_hold(rules), "int") == [True, False, False]


def test_rule_metrics_counts_null_as_failed(spark):
    df = spark.createDataFrame([(1,), (None,), (-2,)], "q int")
    rules = [Rule("q_positive", F.col("q") > 0), Rule("q_present", F.col("q").isNotNull(), "drop")]
    got = {r["rule_name"]: (r["action"], r["passed"], r["failed"]) for r in rule_metrics(df, rules).collect()}
    assert got == {"q_positive": ("warn", 1, 2), "q_present": ("drop", 2, 1)}


def test_layer_counts_keep_empty_entities(spark):
    from lakeward.operators.audits import audit_layer_counts, audit_quarantine

    empty = spark.createDataFrame([], "_dq_passed int")
    some = spark.createDataFrame([(1,), (0,)], "_dq_passed int")
    got = {r.entity: (r.bronze_rows, r.silver_rows) for r in audit_layer_counts([("a", empty, empty), ("b", some, some)]).collect()}
    assert got == {"a": (0, 0), "b": (2, 2)}
    q = {r.entity: (r.silver_failed, r.quarantine_rows, r.verdict) for r in audit_quarantine([("a", empty, empty), ("b", some, some.where("_dq_passed = 0"))]).collect()}
    assert q == {"a": (0, 0, "OK"), "b": (1, 1, "OK")}


def test_audits_report_faulty_tables(spark):
    from lakeward.operators.audits import audit_key_uniqueness, audit_null_keys, audit_quarantine

    silver = spark.createDataFrame([(1, 0), (1, 1), (None, 0)], "id int, _dq_passed int")
    lost = silver.where("id = 1 AND _dq_passed = 0")
    assert [tuple(r) for r in audit_quarantine([("a", silver, lost)]).collect()] == [("a", 2, 1, "MISMATCH!")]
    tables = [("silver", "a", "id", silver)]
    assert [tuple(r) for r in audit_key_uniqueness(tables).collect()] == [("silver", "a", "id", 3, 2, "DUPLICATES!")]
    assert [tuple(r) for r in audit_null_keys(tables).collect()] == [("silver", "a", 1)]


def test_email_ends_with_its_domain(spark):
    assert _eval(spark, ["a@b.c\n", "a@b.c"], rule_email("c")) == [False, True]
