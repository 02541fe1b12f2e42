"""Landing jobs: CSV extracts into bronze tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakeward.sources.csv import land_csv, read_csv_typed
from lakeward.sources.schemas import bronze_schema
from lakeward.sources.tables import Warehouse


def land_bronze(wh: Warehouse, sources: Mapping[str, str], multiline: bool = True) -> DataFrame:
    """Replace each ``bronze_<name>`` from its CSV extract; return landed row counts."""
    return land_csv(wh, sources, {name: bronze_schema(name) for name in sources}, multiline)


def ingest_metadata_catalog(wh: Warehouse, path: str, multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """Replace ``bronze_metadata`` from the catalog extract; also list the namespace."""
    landed = wh.publish(read_csv_typed(wh.spark, path, bronze_schema("bronze_metadata"), multiline), "bronze_metadata")
    return landed, wh.list_tables()
