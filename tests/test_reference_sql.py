"""Every deterministic job against its independent DuckDB formulation."""

from __future__ import annotations

import pytest

from lakeward.plans import queries, reference_sql
from tests.helpers import duckdb_rows, rows_of

STAND_IN_JOBS = {
    "land_bronze",
    "ingest_metadata_catalog",
    "infer_csv_schema",
    "stream_land_orders",
    "stream_catalog_compliance",
    "compliance_trend_monthly",
    "stream_rule_metrics",
}
BATCH = sorted(n for n in reference_sql.QUERIES if n not in STAND_IN_JOBS)


def _check(spark, folder, name):
    got = getattr(queries, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql.QUERIES[name])
    assert len(cols) == len(got.columns)
    assert rows_of(got) == expected


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)
