"""Sketch-based profiles stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from lakeward.operators.governance import score_metadata
from lakeward.operators.profiling import approx_rate_quantiles


def test_quantile_ranks_within_one_percent(spark, sf001):
    scored = score_metadata(spark.read.parquet(f"{sf001}/bronze_metadata.parquet"))
    out = {r.system_name: r for r in approx_rate_quantiles(scored).collect()}
    for system, row in out.items():
        rates = sorted(
            r[0]
            for r in scored.where((F.col("system_name").eqNullSafe(system)) & F.col("dq_invalid_rate").isNotNull())
            .select("dq_invalid_rate")
            .collect()
        )
        assert row.rated_rows == len(rates)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(rates))
            ranks = [i + 1 for i, v in enumerate(rates) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(rates)
