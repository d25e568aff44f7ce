"""Sinks: dated CSV reports and typed Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Column headers of the printed detailed report, in print order.
REPORT_HEADERS = {
    "member_category": "Member Category",
    "exp_month": "Exp. Date",
    "members": "Members",
    "on_time": "On Time",
    "less_than_1_month": "Less than 1 Month",
    "late_within_6_mos": "Late (w/in 6 mos)",
    "overall_rate": "Overall Rate",
}


def report_csv_path(out_dir: str, as_of: dt.date, stem: str = "detailed_renewal_rate") -> str:
    """Folder of the CSV written for one run date, named after that date."""
    return os.path.join(out_dir, f"{stem}_{as_of.isoformat()}.csv")


def write_report_csv(report: DataFrame, out_dir: str, as_of: dt.date) -> str:
    """Write the detailed report as one CSV named after ``as_of``.

    Rows are sorted by category, then newest expiry first. Blank cells are written as
    empty fields. The report has one row per cohort, so a single output file is small.
    A report that exists already is not replaced: the write fails.
    """
    path = report_csv_path(out_dir, as_of)
    ordered = report.orderBy(
        report["member_category"].asc_nulls_last(), report["expiration_date"].desc()
    )
    printed = ordered.select(
        *[ordered[c].cast("string").alias(h) for c, h in REPORT_HEADERS.items()]
    )
    (
        printed.coalesce(1)
        .write
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a typed table as Parquet to a new folder (ids stay text, so leading zeros survive)."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


@contextmanager
def split_table(df: DataFrame, by: str, folder: str) -> Iterator[Callable[[str], DataFrame]]:
    """Split ``df`` once by a text column of few values; gives a function from a value to its rows.

    The rows, without that column, lie in the new ``folder`` until the block ends.
    """
    spark = df.sparkSession
    df.write.partitionBy(by).parquet(folder)
    schema = df.drop(by).schema
    try:
        yield lambda value: spark.read.schema(schema).parquet(f"{folder}/{by}={value}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
