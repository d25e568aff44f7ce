"""Declared schemas of the raw exports.

Reading with a declared schema keeps member ids as text (``007`` never becomes 7) and makes a
retyped column fail at read time. The readers also refuse tables that lack a declared column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, DATE = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEMBERSHIP_HISTORY = _schema(
    ("export_row", L),
    ("member_id", S),
    ("joined_on", S),
    ("renewed_on", S),
    ("current_expires_on", S),
    ("current_category", S),
    ("history_category", S),
    ("expires_on", S),
    ("gift_reference", S),
    ("gift_recipient", S),
    ("exported_at", TS),
)

DONATIONS = _schema(
    ("gift_id", L),
    ("member_id", S),
    ("gift_date", DATE),
    ("fund", S),
    ("amount", T.DecimalType(18, 2)),
    ("payment_method", S),
    ("recorded_at", TS),
)

MEMBER_ADDRESSES = _schema(("member_id", S), ("city", S), ("state", S), ("zip", S))

POSTAL_AREAS = _schema(("zip", S), ("county", S), ("latitude", D), ("longitude", D))

ADDRESS_FIXES = _schema(
    ("member_id", S),
    ("zip", S),
    ("city", S),
    ("state", S),
    ("county", S),
    ("country", S),
    ("latitude", D),
    ("longitude", D),
)

SCHOLARSHIP_AWARDS = _schema(("member_id", S), ("award_year", I), ("award_type", S))

PROGRAM_ATTENDANCE = _schema(
    ("attendance_id", L),
    ("member_id", S),
    ("program", S),
    ("year_label", S),
    ("recorded_at", TS),
)

HOUSEHOLD_CHILDREN = _schema(
    ("member_id", S), ("expires_on", S), ("child_age", D), ("child_seq", I)
)

EXHIBIT_CALENDAR = _schema(("exhibit", S), ("starts_on", DATE), ("ends_on", DATE), ("gallery", S))

TABLES: dict[str, T.StructType] = {
    "membership_history": MEMBERSHIP_HISTORY,
    "donations": DONATIONS,
    "member_addresses": MEMBER_ADDRESSES,
    "postal_areas": POSTAL_AREAS,
    "address_fixes": ADDRESS_FIXES,
    "scholarship_awards": SCHOLARSHIP_AWARDS,
    "program_attendance": PROGRAM_ATTENDANCE,
    "household_children": HOUSEHOLD_CHILDREN,
    "exhibit_calendar": EXHIBIT_CALENDAR,
}
