"""Run parameters resolved from the Spark session or the environment.

``as_of`` is the run date that the not-in-the-future rule compares against.
It is read, in order, from an explicit argument, the session setting
``lakeward.as_of``, the environment variable ``LAKEWARD_AS_OF`` and finally
today's date, so scheduled runs can be replayed for a fixed day.

``checkpoint_root`` is where jobs cut long lineages and keep streaming state:
the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

AS_OF_SETTING = "lakeward.as_of"
AS_OF_ENV = "LAKEWARD_AS_OF"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


def run_as_of(spark: SparkSession | None = None, as_of: dt.date | str | None = None) -> dt.date:
    if as_of is not None:
        return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    text = None
    if spark is not None:
        text = spark.conf.get(AS_OF_SETTING, None)
    text = text or os.environ.get(AS_OF_ENV)
    if text:
        return dt.date.fromisoformat(text.strip())
    return dt.datetime.now(dt.timezone.utc).date()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` when set.

    Otherwise the context's checkpoint folder, and failing that a folder
    under the session's warehouse directory (shared storage on a cluster).
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the session's checkpoint folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root
