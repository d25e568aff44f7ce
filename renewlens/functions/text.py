"""Text predicates and cleaning for the raw exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim surrounding white space; empty text becomes null. Case and inner text are kept."""
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t != "", t)


def is_digit_id(c: str | Column) -> Column:
    """True when the id is one or more ASCII digits only; false (never null) otherwise."""
    return F.coalesce(_col(c).rlike(r"\A[0-9]+\z"), F.lit(False))


def not_in_keep_null(c: str | Column, values: Iterable[str]) -> Column:
    """Exclude the listed values but keep nulls (an exclusion list, not SQL ``NOT IN``)."""
    return ~F.coalesce(_col(c).isin(list(values)), F.lit(False))
