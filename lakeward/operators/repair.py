"""Repair text whose faults are only a matter of formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward import presets
from lakeward.operators.cleanse import VERDICT, EntitySpec
from lakeward.operators.rules import all_hold

# White space around a value: spaces, tabs, line breaks and non-breaking spaces.
_OUTER = r"^[ \t\r\n\xA0]+|[ \t\r\n\xA0]+\z"


def reformatted(c: str) -> Column:
    """The text of field ``c`` without outer white space, with dates and codes in their usual form."""
    text = F.regexp_replace(F.col(c), _OUTER, "")
    if c in presets.DATE_FIELDS:
        text = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
        text = F.regexp_replace(text, r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3")
    if c in presets.CODE_FIELDS:
        text = F.regexp_replace(text, "[ -]+", "_")
    return text


def repair_rows(failing: DataFrame, spec: EntitySpec) -> DataFrame:
    """``failing`` with new text where that makes a field pass all its rules.

    Adds ``repaired_fields`` and ``remaining_rules`` (lists joined by ", ", in
    the order of the table and of the rules) and sets the verdict anew.  Fields
    that pass already or still fail keep their text, and so do numbers.
    """
    own = {c: [r for r in spec.warn if r.column == c] for c, kind in failing.dtypes if kind == "string"}
    own = {c: rules for c, rules in own.items() if rules}
    out = failing.withColumns({f"__old_{c}": F.col(c) for c in own} | {f"__bad_{c}": ~all_hold(rules) for c, rules in own.items()})
    out = out.withColumns({c: reformatted(c) for c in own})
    out = out.withColumns({f"__new_{c}": F.col(f"__bad_{c}") & all_hold(rules) for c, rules in own.items()})
    out = out.withColumns({c: F.when(F.col(f"__new_{c}"), F.col(c)).otherwise(F.col(f"__old_{c}")) for c in own})
    return out.withColumns(
        {
            "repaired_fields": F.concat_ws(", ", *[F.when(F.col(f"__new_{c}"), F.lit(c)) for c in own]),
            "remaining_rules": F.concat_ws(", ", *[F.when(~r.holds(), F.lit(r.name)) for r in spec.warn]),
            VERDICT: all_hold(spec.warn).cast("int"),
        }
    ).select(*failing.columns, "repaired_fields", "remaining_rules")
