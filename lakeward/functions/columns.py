"""String and labelling expressions.

All helpers return plain ``Column`` expressions so that Catalyst can fold them
into whole-stage generated code; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip outer U+0020 spaces only; tabs and non-breaking spaces stay."""
    return F.trim(col_of(c))


def is_present(c: str | Column) -> Column:
    """True when the value is not NULL and not empty after trimming spaces.

    The value is cast to text first so booleans and numbers work too.  Never
    NULL: a NULL input gives false.
    """
    c = col_of(c)
    return c.isNotNull() & (F.length(trim_spaces(c.cast("string"))) > 0)


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    """Case-insensitive substring match on any of ``words``.

    A NULL value matches nothing (the result is false, not NULL).
    """
    low = F.lower(col_of(c))
    cond = None
    for w in words:
        term = low.contains(w.lower())
        cond = term if cond is None else (cond | term)
    if cond is None:
        return F.lit(False)
    return F.coalesce(cond, F.lit(False))


def lower_equals(c: str | Column, value: str) -> Column:
    """``lower(cast(c as string)) == value``, false for NULL."""
    return F.coalesce(F.lower(col_of(c).cast("string")) == F.lit(value), F.lit(False))


def first_match(cases: Sequence[tuple[Column, str]], default: str) -> Column:
    """Ordered conditions to a label: the first true condition wins."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
