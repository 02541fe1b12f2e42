"""Layered tables in Spark's session catalog, stored as Parquet.

A ``Warehouse`` owns a working namespace and the three layer namespaces
(bronze, silver, gold).  ``publish`` replaces a table by writing its rows to a
new version folder and then pointing the catalog entry at it, so a failed or
interrupted write never leaves a half-written table behind: readers keep
seeing the previous version until the new one is complete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LAYERS = ("bronze", "silver", "gold")

# ``(table_name, row_count)``: the size report of jobs that write tables.
ROW_COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def layer_of(table_name: str) -> str:
    """Destination layer of a table by its name."""
    if table_name.startswith("bronze_"):
        return "bronze"
    if table_name.startswith(("silver_", "quarantine_", "dq_")):
        return "silver"
    if table_name.startswith("gold_"):
        return "gold"
    raise ValueError(f"no layer for table {table_name!r}")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.parquet`` for every name."""
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}


@dataclass
class Warehouse:
    """Namespaces and storage root of one deployment (or one isolated run).

    ``prefix`` is prepended to every namespace name, so several runs can share
    a session catalog without touching each other's tables.  Jobs write to the
    working namespace or, with ``layered``, to the one of each table's layer.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    work: str = "work"
    layered: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """An isolated warehouse with its own namespaces under the session's warehouse dir."""
        run = new_version().replace("-", "_").lower()
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{base.rstrip('/')}/lakeward_{run}", prefix=f"r{run}_")

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def ensure(self, layer: str) -> str:
        ns = self.namespace(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION {_quote(f'{self.root}/{layer}.db')}")
        return ns

    def ensure_layers(self) -> None:
        for layer in LAYERS:
            self.ensure(layer)

    def home(self, name: str) -> str:
        """The layer whose namespace holds the jobs' table ``name``."""
        return layer_of(name) if self.layered else self.work

    def stored(self, name: str) -> DataFrame:
        """The table ``name`` as a job stored it."""
        return self.table(self.home(name), name)

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.namespace(layer)}`.`{name}`"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def publish(
        self,
        df: DataFrame,
        name: str,
        layer: str | None = None,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace table ``name`` with the rows of ``df``; return the stored table.

        The rows go to a new version folder; the catalog entry, an external
        table, is then pointed at it in one step, so a stop at any moment
        leaves the old or the new version.  Only a change of columns drops the
        entry and creates it anew; that deletes no files.  A managed table of the same name is never replaced.
        """
        layer = layer or self.home(name)
        ns = self.ensure(layer)
        path = f"{self.root}/{layer}/{name}/v={new_version()}"
        # Tables are read more often than written, and every layer holds a copy: smaller files are worth the time.
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        fqn = f"`{ns}`.`{name}`"
        if self.spark.catalog.tableExists(f"{ns}.{name}"):
            kind = self.spark.catalog.getTable(f"{ns}.{name}").tableType
            if kind != "EXTERNAL":
                # Dropping a managed table would delete files this job did not write.
                raise ValueError(f"{ns}.{name} is a {kind.lower()} table; refusing to replace it")
            if self.spark.table(fqn).schema == self.spark.read.parquet(path).schema:
                return self._repoint(fqn, path, comment, properties)
        self.spark.sql(f"DROP TABLE IF EXISTS {fqn}")
        ddl = f"CREATE TABLE {fqn} USING parquet LOCATION {_quote(path)}"
        if comment:
            ddl += f" COMMENT {_quote(comment)}"
        if properties:
            props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
            ddl += f" TBLPROPERTIES ({props})"
        self.spark.sql(ddl)
        return self.spark.table(fqn)

    def _repoint(self, fqn: str, path: str, comment: str | None, properties: Mapping[str, str] | None) -> DataFrame:
        settings = dict(properties or {}) | ({"comment": comment} if comment else {})
        if settings:
            props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in settings.items())
            self.spark.sql(f"ALTER TABLE {fqn} SET TBLPROPERTIES ({props})")
        self.spark.sql(f"ALTER TABLE {fqn} SET LOCATION {_quote(path)}")
        self.spark.catalog.refreshTable(fqn)
        return self.spark.table(fqn)

    def copy_if_absent(self, df: DataFrame, name: str, layer: str) -> str:
        """Copy into ``layer`` only when the destination does not exist yet."""
        if self.exists(layer, name):
            return "kept"
        self.publish(df, name, layer)
        return "copied"

    def publish_all(self, tables: Mapping[str, DataFrame], parallel_writes: int = 4) -> dict[str, DataFrame]:
        """``publish`` every ``name -> rows``, up to ``parallel_writes`` at a time."""
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            return dict(zip(tables, pool.map(lambda name: self.publish(tables[name], name), tables), strict=True))

    def list_tables(self, layer: str | None = None) -> DataFrame:
        """The namespace's tables, as ``(namespace, table_name)``."""
        ns = self.namespace(layer or self.work)
        return self.spark.sql(f"SHOW TABLES IN `{ns}`").select(
            F.col("namespace").alias("namespace"), F.col("tableName").alias("table_name")
        )

    def inventory(self, layer: str | None = None) -> DataFrame:
        """The namespace's tables with their row counts, ``(table_name, row_count)``.

        One count aggregate per table, combined with ``UNION ALL``; only the
        table names (catalog metadata) pass through the driver.
        """
        ns_layer = layer or self.work
        names = [r.table_name for r in self.list_tables(ns_layer).collect()]
        if not names:
            return self.spark.createDataFrame([], ROW_COUNTS_SCHEMA)
        parts = [
            self.table(ns_layer, n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table_properties(self, layer: str, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def table_comment(self, layer: str, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").collect()
        for r in rows:
            if r["col_name"] == "Comment":
                return r["data_type"]
        return None
