"""Intermediate tables of jobs that work in rounds."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeward.config import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a query's shuffle files when it ends, unless the session has its own setting.

    Otherwise they stay until the driver happens to collect its garbage, so a
    job of many steps would hold the shuffles of all of them on disk.
    """
    unset = spark.conf.get(SHUFFLE_CLEANUP, None) is None
    if unset:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(SHUFFLE_CLEANUP)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    This cuts the plan as ``DataFrame.checkpoint`` does, and any executor can
    read the rows again.  Spark also measures the table's size anew.  Across a
    checkpoint it keeps its estimate instead, which every join multiplies, so
    after some rounds the number itself takes all of the planner's time.
    """
    return stored_until_dropped(df)[0]


def stored_until_dropped(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """``stored(df)``, and a function that removes its folder once nothing reads it any more."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/interim/{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.parquet(path)

    def drop() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), drop
