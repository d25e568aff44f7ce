"""Date parsing and calendar arithmetic.

The exports carry dates as text. A value is read from its leading date prefix only, so
``7/5/2019 0:00`` and ``07/05/2019`` both give 2019-07-05, while impossible dates such as
``2/30/2019`` and non-dates such as ``N/A`` or ISO text give null instead of failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewlens.functions.text import _col

_START = r"(?s)\A(?:[ \t\n\r\f\x0B]*(\d{1,2})/(\d{1,2})/"
_YEAR4 = _START + r"(\d{4}).*|.*)"
_YEAR2 = _START + r"(\d{2})(?!\d).*|.*)"


def _parse(c: str | Column, pattern: str, iso: str) -> Column:
    """One match per value puts its numbers in ISO order; text that is no date leaves none."""
    return F.regexp_replace(_col(c), pattern, iso).try_cast("date")


def parse_mdy(c: str | Column) -> Column:
    """Month-first ``M/d/yyyy`` text (one- or two-digit month and day); trailing text ignored."""
    return _parse(c, _YEAR4, "$3-$1-$2")


def parse_dmy(c: str | Column) -> Column:
    """Day-first ``d/M/yyyy`` text, as in the archived exports."""
    return _parse(c, _YEAR4, "$3-$2-$1")


def parse_mdyy(c: str | Column) -> Column:
    """Two-digit-year ``M/d/yy`` text: 00-68 is 2000-2068 and 69-99 is 1969-1999.

    A year of any other width is invalid and gives null.
    """
    date = _parse(c, _YEAR2, "20$3-$1-$2")
    return F.when(F.year(date) > 2068, F.add_months(date, -1200)).otherwise(date)


def month_label(c: str | Column) -> Column:
    """English three-letter month, hyphen, four-digit year, e.g. ``Oct-2018``."""
    return F.date_format(_col(c), "MMM-yyyy")


def last_day_of_prior_month(as_of: dt.date) -> dt.date:
    """The report cutoff: the last day of the month before ``as_of``."""
    return as_of.replace(day=1) - dt.timedelta(days=1)


def maturity_limit(as_of: dt.date, months: int = 6) -> dt.date:
    """First day of the month ``months`` before the month holding ``as_of``.

    Terms expiring strictly before this date are mature. Truncating to the month first
    keeps the limit defined for run dates such as 31 August.
    """
    y, m = as_of.year, as_of.month - months
    while m <= 0:
        m += 12
        y -= 1
    return dt.date(y, m, 1)


def to_date(value: dt.date | str) -> dt.date:
    """Accept a date or ISO text for date parameters."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
