"""From CSV deliveries to the readers of every layer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward import presets
from lakeward.operators.audits import union_all
from lakeward.plans.ingest import land_bronze
from lakeward.plans.refresh import SILVER_ORDER, daily_refresh
from lakeward.sources.tables import Warehouse, layer_of

DELIVERED_AT = ("_ingest_ts", "extracted_at")


def csv_to_gold(wh: Warehouse, sources: Mapping[str, str], as_of: dt.date | str | None = None) -> DataFrame:
    """Land the six CSV extracts and rebuild all tables in their layers' namespaces.

    ``sources`` maps ``bronze_<name>`` to a path.  Silver and quarantine tables
    are built from the bronze tables as stored, gold tables from the stored
    ``silver_metadata``, and only after silver succeeded.  Each table replaces
    that of the last delivery in one step.  Returns ``(layer, table_name,
    row_count, last_delivery)``, read from the namespaces; ``last_delivery`` is
    the latest delivery time in the table, NULL if it is empty.
    """
    wh = replace(wh, layered=True)
    land_bronze(wh, sources)
    daily_refresh(wh, {name: wh.stored(name) for name in sources}, as_of)
    return layer_report(wh, [*sources, *SILVER_ORDER, *presets.GOLD_TABLES])


def layer_report(wh: Warehouse, names: list[str]) -> DataFrame:
    """``(layer, table_name, row_count, last_delivery)`` of the tables in their layers' namespaces."""

    def size(name: str) -> DataFrame:
        layer = layer_of(name)
        table = wh.table(layer, name)
        at = next((c for c in DELIVERED_AT if c in table.columns), None)
        last = F.max(at) if at else F.lit(None).cast("timestamp")
        return table.agg(F.count(F.lit(1)).alias("row_count"), last.alias("last_delivery")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "last_delivery"
        )

    return union_all([size(name) for name in names])
