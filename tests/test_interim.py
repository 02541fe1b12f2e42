"""Intermediate tables leave no shuffle files behind."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from lakeward.sources.interim import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files in the session's block folders."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {p.name for folder in folders for p in Path(folder).rglob("shuffle_*")}


def test_storing_a_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    sums = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).agg(F.sum("id").alias("n"))
    table = stored(sums)
    until = time.monotonic() + 10  # Spark removes them in the background
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert {r.k: r.n for r in table.collect()} == {k: 49500 + 100 * k for k in range(10)}
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None
