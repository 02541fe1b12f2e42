"""When data-quality rules broke in the deliveries, and for how long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.audits import union_all
from lakeward.operators.cleanse import EntitySpec, trim_strings

# Share of a day's rows that must fail a rule to make the day a bad one.
BAD_SHARE = 0.10


def daily_failures(df: DataFrame, spec: EntitySpec, delivered: str = "_ingest_ts") -> DataFrame:
    """``(table_name, rule_name, day, delivered_rows, failed_rows)``: every rule on every day with deliveries.

    All rows count, repeats too.  One aggregate serves all rules; its result
    has a row per day, whatever the size of the deliveries.
    """
    names = [r.name for r in spec.rules]
    failed = [F.count_if(~r.holds()).alias(f"failed{i}") for i, r in enumerate(spec.rules)]
    days = trim_strings(df).groupBy(F.to_date(delivered).alias("day")).agg(F.count(F.lit(1)).alias("delivered_rows"), *failed)
    each = ", ".join(f"'{name}', failed{i}" for i, name in enumerate(names))
    return days.selectExpr(
        f"'{spec.bronze_name}' AS table_name", "day", "delivered_rows", f"stack({len(names)}, {each}) AS (rule_name, failed_rows)"
    )


def rule_incidents(tables: Sequence[tuple[DataFrame, EntitySpec]], bad_share: float = BAD_SHARE) -> DataFrame:
    """Unbroken runs of bad days per table and rule.

    A day is bad for a rule if at least ``bad_share`` of the rows delivered on
    it fail.  Days without deliveries do not break a run.  ``is_open`` says that
    the run lasts until the table's last delivery day.
    """
    days = union_all([daily_failures(df, spec) for df, spec in tables])
    rule = Window.partitionBy("table_name", "rule_name").orderBy("day")
    numbered = days.withColumns(
        {"turn": F.row_number().over(rule), "last": F.max("day").over(rule.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))}
    )
    bad = numbered.where(F.col("failed_rows") >= F.col("delivered_rows") * F.lit(bad_share))
    # Consecutive bad days keep the same distance between their two numbers.
    runs = bad.withColumn("run", F.col("turn") - F.row_number().over(rule))
    return runs.groupBy("table_name", "rule_name", "run").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count(F.lit(1)).alias("bad_days"),
        F.sum("delivered_rows").alias("delivered_rows"),
        F.sum("failed_rows").alias("failed_rows"),
        (F.max("day") == F.max("last")).alias("is_open"),
    ).drop("run")
