"""The command-line runner on the smallest landed tables."""

from __future__ import annotations

import os
import tempfile

from lakeward import cli


def test_run_writes_a_report(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="lakeward-cli-"), "scores")
    assert cli.main(["run", "report_quality_scores", "--tables", sf0001, "--as-of", "2026-01-01", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
