"""Release quarantined rows once their formatting is repaired."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward import presets
from lakeward.operators.audits import union_all
from lakeward.operators.cleanse import VERDICT
from lakeward.operators.repair import repair_rows
from lakeward.plans.refresh import SILVER_PROPERTIES
from lakeward.sources.interim import stored
from lakeward.sources.tables import Warehouse


def repair_quarantine(wh: Warehouse, as_of: dt.date | str | None = None, entities: Sequence[str] = presets.QUARANTINED) -> DataFrame:
    """Repair the quarantined rows, update silver with those that pass, and keep the others in quarantine.

    Returns ``(entity, key_value, repaired_fields, remaining_rules, outcome)``,
    one row per quarantined row.  Rows that are kept stay as they were in both
    tables, so quarantine still equals the failing silver rows.  Silver is
    replaced first: after a stop in between, a rerun releases the same rows.
    """
    reports = []
    for entity in entities:
        spec = presets.entity_spec(entity, as_of)
        key = spec.key_columns[0]
        quarantined, silver = wh.stored(spec.quarantine_name), wh.stored(spec.silver_name)
        judged = stored(repair_rows(quarantined, spec))
        released = judged.where(F.col(VERDICT) == 1).select(*silver.columns)
        keys = released.select(key)
        updated = silver.join(keys, key, "left_anti").select(*silver.columns).unionByName(released)
        wh.publish(updated, spec.silver_name, comment=spec.comment, properties=SILVER_PROPERTIES)
        kept = quarantined.join(keys, key, "left_anti").select(*quarantined.columns)
        wh.publish(kept, spec.quarantine_name, comment=presets.QUARANTINE_COMMENTS[entity], properties=SILVER_PROPERTIES)
        outcome = F.when(F.col(VERDICT) == 1, "released").otherwise("kept")
        reports.append(
            judged.select(F.lit(entity).alias("entity"), F.col(key).alias("key_value"), "repaired_fields", "remaining_rules", outcome.alias("outcome"))
        )
    return union_all(reports)
