"""Cleansing of business tables: trim, deduplicate, judge, stamp, drop.

``cleanse`` runs the steps in that order.  Deduplication comes before the drop
rules on purpose: if the newest version of a key fails a drop rule the key
disappears, even when an older version would have passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lakeward.functions.columns import trim_spaces
from lakeward.functions.dates import day_or_null
from lakeward.operators.rules import (
    Rule,
    drop_invalid,
    dq_verdict,
    drop_rules,
    new_observation,
    rule_counts,
    warn_rules,
)

# Landing-record columns that order versions by delivery: the row delivered
# last has the greatest ingest time, then source file name, then line.
DELIVERY_ORDER = ("_ingest_ts", "_src_file", "_src_line")

VERDICT = "_dq_passed"
LOADED_AT = "_silver_loaded_at"


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer spaces from every string column; other columns and order stay."""
    return df.select(
        *[
            trim_spaces(F.col(f"`{name}`")).alias(name) if dtype == "string" else F.col(f"`{name}`")
            for name, dtype in df.dtypes
        ]
    )


def delivered_last(df: DataFrame) -> list[Column]:
    """Sort expressions putting the most recently delivered row first.

    Uses the landing-record columns when present; otherwise every column
    ascending with NULLs last, which is arbitrary but repeatable.
    """
    present = [c for c in DELIVERY_ORDER if c in df.columns]
    if present:
        return [F.col(c).desc_nulls_last() for c in present]
    return [F.col(f"`{c}`").asc_nulls_last() for c in df.columns]


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def dedup_latest(
    df: DataFrame,
    key: str | Sequence[str],
    order_col: str | None = None,
    tiebreak: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per key: the latest valid ``order_col`` day first.

    Days compare at calendar precision; NULL or invalid dates sort last.  Rows
    tied on the day are resolved by ``tiebreak`` (default: delivered last).
    A NULL key is one group.  Without ``order_col`` (or when the column is not
    in the frame) one row per key is kept, chosen by the tie-break alone.

    The ``row_number() == 1`` shape lets Spark apply a partial per-key top-1
    before the shuffle, so a key holding many rows (such as the NULL key)
    sends at most one row per map task across the network.
    """
    keys = _keys(key)
    order: list[Column] = []
    if order_col is not None and order_col in df.columns:
        order.append(day_or_null(F.col(order_col)).desc_nulls_last())
    order += list(tiebreak) if tiebreak is not None else delivered_last(df)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedup_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, chosen repeatably (most recently delivered)."""
    return dedup_latest(df, key, None)


def stamp_loaded_at(df: DataFrame, at: dt.datetime | str | None = None, name: str = LOADED_AT) -> DataFrame:
    """Append the load time: the query's current timestamp, or ``at``."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


@dataclass(frozen=True)
class EntitySpec:
    """How one business table is cleansed into silver.

    ``rules`` hold both drop and warn rules; ``order_col`` is the recency
    column for deduplication (None: one arbitrary row per key);
    ``quarantine`` says whether failing rows are copied out.
    """

    entity: str
    key: str | tuple[str, ...]
    order_col: str | None
    rules: tuple[Rule, ...] = field(default_factory=tuple)
    quarantine: bool = True
    comment: str = ""

    @property
    def silver_name(self) -> str:
        return f"silver_{self.entity}"

    @property
    def bronze_name(self) -> str:
        return f"bronze_{self.entity}"

    @property
    def quarantine_name(self) -> str:
        return f"quarantine_{self.entity}"

    @property
    def drop(self) -> list[Rule]:
        return drop_rules(self.rules)

    @property
    def warn(self) -> list[Rule]:
        return warn_rules(self.rules)

    @property
    def key_columns(self) -> list[str]:
        return _keys(self.key)


@dataclass
class Cleansed:
    """Result of ``cleanse``: the silver frame and, if asked, its observations.

    ``drop_observation`` counts drop rules over the deduplicated rows and
    ``warn_observation`` counts warn rules over the rows that survive the drop
    rules.  Both fill in during the first action on ``silver`` (its write).
    """

    silver: DataFrame
    drop_observation: Observation | None = None
    warn_observation: Observation | None = None


def cleanse(
    df: DataFrame,
    spec: EntitySpec,
    loaded_at: dt.datetime | str | None = None,
    observe: bool = False,
) -> Cleansed:
    """Trim, deduplicate, judge, stamp and drop, as ``spec`` says.

    Output columns: the input ones in order, then ``_dq_passed`` and
    ``_silver_loaded_at``.
    """
    out = trim_strings(df)
    out = dedup_latest(out, spec.key, spec.order_col)
    drop_obs = warn_obs = None
    if observe and spec.drop:
        drop_obs = new_observation(f"{spec.silver_name}__drop")
        out = out.observe(drop_obs, *rule_counts(spec.drop))
    out = dq_verdict(out, spec.warn)
    out = stamp_loaded_at(out, loaded_at)
    out = drop_invalid(out, spec.drop)
    if observe and spec.warn:
        warn_obs = new_observation(f"{spec.silver_name}__warn")
        out = out.observe(warn_obs, *rule_counts(spec.warn))
    return Cleansed(out, drop_obs, warn_obs)


def quarantine(silver: DataFrame) -> DataFrame:
    """The silver rows whose verdict failed, same columns and values."""
    return silver.where(F.col(VERDICT) == 0)
