"""Validate any table with a user-supplied rule set.

A ``RuleSet`` names the key, the recency column and SQL boolean strings for
drop and warn rules.  ``validate_table`` runs the full cleansing chain (trim,
deduplicate, verdict, stamp, drop), writes the validated table and its
quarantine and records per-rule metrics during the writes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lakeward.operators.cleanse import EntitySpec
from lakeward.operators.rules import DROP, WARN, Rule
from lakeward.plans.refresh import SilverResult, publish_entity
from lakeward.sources.tables import Warehouse


@dataclass(frozen=True)
class RuleSet:
    entity: str
    key: str
    order_col: str | None = None
    drop: Mapping[str, str] = field(default_factory=dict)
    warn: Mapping[str, str] = field(default_factory=dict)
    quarantine: bool = True

    def spec(self) -> EntitySpec:
        rules = [Rule(n, sql, DROP) for n, sql in self.drop.items()]
        rules += [Rule(n, sql, WARN) for n, sql in self.warn.items()]
        return EntitySpec(self.entity, self.key, self.order_col, tuple(rules), self.quarantine)


def validate_table(wh: Warehouse, df: DataFrame, rules: RuleSet) -> SilverResult:
    result = SilverResult()
    publish_entity(wh, df, rules.spec(), result)
    return result
