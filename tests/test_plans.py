"""Physical plans: shuffles, pruning and JVM-side evaluation."""

from __future__ import annotations

import re

import pytest
from lakeward.plans import queries

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def exchanges(df) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan_text(df)))


def test_column_pruning_reaches_the_scan(spark, sf001):
    text = formatted(queries.report_pii_unclassified(spark, sf001))
    assert "ReadSchema: struct<security_classification:string,pii_flag:string>" in text


def test_reports_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan_text(queries.report_classification(spark, sf001))
    assert text.count("HashAggregate") == 2
    assert exchanges(queries.report_classification(spark, sf001)) == 1
