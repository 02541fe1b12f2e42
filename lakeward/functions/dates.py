"""Date text validation.

A valid date is ``yyyy``, ``yyyy-m[m]`` or ``yyyy-m[m]-d[d]`` naming a real
calendar day (missing month and day default to 1), where the full form may be
followed by a space or ``T`` and anything (a time part).  ``DD/MM/YYYY``,
``YYYY/MM/DD``, ``2024-02-30`` and junk are invalid.  Spark's own string to
date cast does the calendar check; the shape pattern in front of it rejects
what the cast would also accept (signs, years longer than four digits, tabs
around the text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.columns import col_of

# Accepted shape of date text: four-digit year, optional month, optional day,
# and after a full date an optional space- or T-separated remainder.
DATE_SHAPE = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"


def day_or_null(c: str | Column) -> Column:
    """The calendar day named by the text, or NULL when it is not a valid date."""
    c = col_of(c)
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def is_valid_date(c: str | Column) -> Column:
    """True for valid date text; false for NULL and invalid text."""
    return day_or_null(c).isNotNull()
