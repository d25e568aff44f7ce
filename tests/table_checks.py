"""Compare jobs with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLE_NAMES = [
    "membership_history",
    "donations",
    "member_addresses",
    "postal_areas",
    "address_fixes",
    "scholarship_awards",
    "program_attendance",
    "household_children",
    "exhibit_calendar",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    """Folder of tables for a scale name such as ``sf0.001``, or ``odd`` for the dirty copy."""
    return os.path.join(data_root(), scale)


def duck(scale: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    d = tables_dir(scale)
    for t in TABLE_NAMES:
        p = os.path.join(d, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return int(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    """Multiset equality of rows, with a readable difference on failure."""
    key = repr
    a, e = sorted(actual, key=key), sorted(expected, key=key)
    if a == e:
        return
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    missing = list((ce - ca).elements())[:10]
    extra = list((ca - ce).elements())[:10]
    raise AssertionError(
        f"{context}: {len(a)} rows vs {len(e)} expected\nmissing: {missing}\nunexpected: {extra}"
    )
