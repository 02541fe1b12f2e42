"""Row rules: named boolean conditions with a drop or warn action.

A *drop* rule removes the rows it fails; a *warn* rule keeps every row and is
only counted and folded into the row verdict ``_dq_passed``.  A condition may
be a ``Column`` or a SQL boolean string.  An unknown (NULL) outcome counts as a
failure everywhere.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeward.functions.columns import col_of, is_present
from lakeward.functions.dates import day_or_null

DROP = "drop"
WARN = "warn"

# Outer-space-free pattern of a plausible e-mail address: something, one @,
# something, a dot, something, with no @ or whitespace anywhere, a line break
# at the end included.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


@dataclass(frozen=True)
class Rule:
    """A named row condition. ``condition`` is a Column or a SQL string.

    ``column`` names the column the rule tests, when there is one.
    """

    name: str
    condition: Column | str
    action: str = WARN
    column: str | None = None

    def expr(self) -> Column:
        """The condition as a Column (SQL strings are parsed by Spark)."""
        return F.expr(self.condition) if isinstance(self.condition, str) else self.condition

    def holds(self) -> Column:
        """The condition with NULL read as failed: never NULL."""
        return F.coalesce(self.expr(), F.lit(False))


def drop_rules(rules: Iterable[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == DROP]


def warn_rules(rules: Iterable[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == WARN]


# --- predicates --------------------------------------------------------------


def rule_not_null(c: str | Column) -> Column:
    return col_of(c).isNotNull()


def rule_present(c: str | Column) -> Column:
    """Not NULL and non-empty after trimming outer spaces."""
    return is_present(c)


def rule_positive(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNull() | (c > 0)


def rule_non_negative(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNull() | (c >= 0)


def rule_allowed(c: str | Column, values: Sequence[str]) -> Column:
    """NULL, or the lower-cased value is one of ``values``."""
    c = col_of(c)
    return c.isNull() | F.lower(c).isin(list(values))


def rule_email(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNull() | c.rlike(EMAIL_PATTERN)


def rule_valid_date(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNull() | day_or_null(c).isNotNull()


def rule_not_future(c: str | Column, as_of: dt.date | str | Column | None = None) -> Column:
    """NULL, or a valid day on or before ``as_of``; invalid text is unknown."""
    c = col_of(c)
    if as_of is None:
        limit = F.current_date()
    elif isinstance(as_of, Column):
        limit = as_of
    else:
        limit = F.lit(str(as_of)).cast("date")
    return c.isNull() | (day_or_null(c) <= limit)


# --- applying rules ----------------------------------------------------------


def all_hold(rules: Sequence[Rule]) -> Column:
    """Conjunction of the rules with NULL read as false (true with no rules)."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.expr()
    return F.coalesce(cond, F.lit(False))


def drop_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows passing every rule given (drop rules)."""
    if not rules:
        return df
    return df.where(all_hold(rules))


def dq_verdict(df: DataFrame, rules: Sequence[Rule], name: str = "_dq_passed") -> DataFrame:
    """Add an int verdict: 1 when every warn rule holds, else 0 (NULL gives 0)."""
    return df.withColumn(name, all_hold(rules).cast("int"))


def rule_counts(rules: Sequence[Rule]) -> list[Column]:
    """Aggregate expressions ``passed__<name>`` per rule, plus ``rows``."""
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [F.count_if(r.holds()).alias(f"passed__{r.name}") for r in rules]
    return exprs


def rule_metrics(df: DataFrame, rules: Sequence[Rule], table_name: str | None = None) -> DataFrame:
    """One row per rule: ``rule_name, action, passed, failed`` in one pass.

    All counts come from a single aggregate (one partial aggregate per task,
    one tiny final aggregate), then the wide row is unpivoted with ``stack``.
    """
    if not rules:
        raise ValueError("rule_metrics needs at least one rule")
    wide = df.agg(*rule_counts(rules))
    pieces = ", ".join(
        f"'{r.name}', '{r.action}', `passed__{r.name}`" for r in rules
    )
    long = wide.selectExpr(
        "rows",
        f"stack({len(rules)}, {pieces}) as (rule_name, action, passed)",
    ).select(
        "rule_name",
        "action",
        F.col("passed").cast("bigint").alias("passed"),
        (F.col("rows") - F.col("passed")).cast("bigint").alias("failed"),
    )
    if table_name is not None:
        long = long.select(F.lit(table_name).alias("table_name"), "*")
    return long


def metrics_from_observed(observed: dict, rules: Sequence[Rule]) -> list[tuple[str, str, int, int]]:
    """Turn values collected by ``DataFrame.observe`` into metric tuples."""
    rows = int(observed.get("rows", 0) or 0)
    out = []
    for r in rules:
        passed = int(observed.get(f"passed__{r.name}", 0) or 0)
        out.append((r.name, r.action, passed, rows - passed))
    return out


def new_observation(label: str) -> Observation:
    """An ``Observation`` with a name unique to this call."""
    return Observation(f"{label}__{uuid.uuid4().hex[:12]}")
