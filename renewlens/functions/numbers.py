"""Exact rates and percent labels.

Rates are printed as a percentage with one decimal, with exact halves rounded to even
(1 of 16 prints ``6.2%``). Rounding is done on whole numbers: the share ``k / n`` is
turned into tenths of a percent with integer division and remainder, so no floating
point or decimal scale limit can move a value across a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewlens.functions.text import _col


def round_half_even_tenths(k: str | Column, n: str | Column) -> Column:
    """``1000 * k / n`` rounded half to even, as a long (tenths of a percent).

    Null when ``n`` is null or zero, or ``k`` is null.
    """
    k, n = _col(k).cast("long"), _col(n).cast("long")
    num = k * 1000
    r = F.pmod(num, n)
    # num - r is an exact multiple of n, so this division is exact below 2**53
    q = ((num - r) / n).cast("long")
    twice = r * 2
    rounded = (
        F.when(twice > n, q + 1)
        .when(twice < n, q)
        .otherwise(q + F.pmod(q, F.lit(2)))
    )
    return F.when(n > 0, rounded)


def tenths_to_double(tenths: Column) -> Column:
    """Tenths of a percent as a double percentage (``62`` becomes ``6.2``)."""
    return tenths.cast("double") / 10.0


def percent_label(tenths: Column) -> Column:
    """Tenths of a percent as text with one decimal and ``%``; null stays null."""
    t = tenths.cast("long")
    return F.when(
        t.isNotNull(),
        F.concat(
            F.when(t < 0, F.lit("-")).otherwise(F.lit("")),
            (F.abs(t) / 10).cast("long").cast("string"),
            F.lit("."),
            F.pmod(F.abs(t), F.lit(10)).cast("string"),
            F.lit("%"),
        ),
    )
