"""Loading membership exports, CSV or Parquet, into the typed terms table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from renewlens.functions import parse_dmy, parse_mdy
from renewlens.operators.quality import HISTORY_DATE_COLUMNS, date_parse_audit
from renewlens.operators.terms import clean_history
from renewlens.sources import TABLES, read_csv_export, write_table

EXPORT_HEADERS = {c: c for c in TABLES["membership_history"].names}

# The archived exports have fewer columns, under other headers, and day-first dates.
ARCHIVE_HEADERS = {
    "export_row": "export_row",
    "member_id": "Constituent ID",
    "renewed_on": "History All Renewed On Dates",
    "expires_on": "History Expires On",
    "history_category": "History Membership Category",
}


def load_terms(raw: DataFrame, out_dir: str, day_first: bool = False) -> dict[str, DataFrame]:
    """Write the typed terms of a raw export and a report on its dates to a new folder.

    ``terms`` has one row per export row. ``date_report`` counts, per date column, the texts
    that are missing, unreadable or valid. Returns both as written.
    """
    dates = [c for c in HISTORY_DATE_COLUMNS if c in raw.columns]
    results = {
        "terms": clean_history(raw, day_first),
        "date_report": date_parse_audit(raw, dates, parse_dmy if day_first else parse_mdy),
    }
    read = raw.sparkSession.read
    return {n: read.schema(df.schema).parquet(write_table(df, os.path.join(out_dir, n))) for n, df in results.items()}


def load_csv_export(spark: SparkSession, path: str, out_dir: str, day_first: bool = False) -> dict[str, DataFrame]:
    """``load_terms`` for the current export as a CSV file."""
    return load_terms(read_csv_export(spark, path, EXPORT_HEADERS), out_dir, day_first)


def load_archive_export(spark: SparkSession, path: str, out_dir: str, day_first: bool = True) -> dict[str, DataFrame]:
    """``load_terms`` for an archived CSV export, whose terms can then join the current ones."""
    return load_terms(read_csv_export(spark, path, ARCHIVE_HEADERS, missing=""), out_dir, day_first)
