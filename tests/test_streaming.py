"""Streaming jobs: restart from the checkpoint without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from lakeward.operators import catalog
from lakeward.sources.tables import Warehouse
from lakeward.streaming import jobs
from tests.helpers import rows_of


def _deliver(df, folder, order_col, parts=3):
    """Write ``df`` as two waves of files, in delivery order; yield between them."""
    cut = df.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    for i, wave in enumerate([df.where(F.col(order_col) < cut), df.where(F.col(order_col) >= cut)]):
        wave.repartitionByRange(parts, order_col).write.parquet(os.path.join(folder, f"wave{i}"))
        yield os.path.join(folder, "wave*")


def test_catalog_compliance_stream_ignores_late_older_extracts(spark, sf001):
    meta = spark.read.parquet(f"{sf001}/bronze_metadata.parquet")
    wh = Warehouse.fresh(spark)
    folder = tempfile.mkdtemp(prefix="lakeward-deliveries-")
    # Waves split on source_line, so newer and older extracts of a column
    # arrive in either order.
    for glob in _deliver(meta, folder, "source_line"):
        streamed = jobs.stream_catalog_compliance(wh, glob, files_per_batch=1)
    expected = catalog.compliance_by_table(catalog.scored_snapshot(meta))
    assert rows_of(streamed) == rows_of(expected)


def test_monthly_trend_keeps_late_rows(spark, sf001):
    meta = spark.read.parquet(f"{sf001}/bronze_metadata.parquet")
    wh = Warehouse.fresh(spark)
    folder = tempfile.mkdtemp(prefix="lakeward-deliveries-")
    for glob in _deliver(meta, folder, "source_line"):
        streamed = jobs.compliance_trend_monthly(wh, glob, files_per_batch=1)
    assert streamed.agg(F.sum("extract_rows")).first()[0] == meta.count()
