"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from lakeward.functions.columns import (
    contains_any,
    first_match,
    is_present,
    lower_equals,
    trim_spaces,
)
from lakeward.functions.dates import DATE_SHAPE, day_or_null, is_valid_date

__all__ = [
    "DATE_SHAPE",
    "contains_any",
    "day_or_null",
    "first_match",
    "is_present",
    "is_valid_date",
    "lower_equals",
    "trim_spaces",
]
