"""Readers for the membership exports.

Columns are matched by name. A table or file that lacks a declared column, as after a rename,
is refused before any row is read. CSV exports are read with every column as text and cast by
the cleaning operators, never with type inference.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from renewlens.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _require(columns: Iterable[str], found: Iterable[str], path: str) -> None:
    missing = sorted(set(columns) - set(found))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}; it has {', '.join(found)}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one export table from ``tables_dir`` with its declared schema."""
    path = table_path(tables_dir, name)
    _require(TABLES[name].names, spark.read.parquet(path).columns, path)
    return spark.read.schema(TABLES[name]).parquet(path)


def read_csv_export(spark: SparkSession, path: str, headers: Mapping[str, str], missing: str = "NA") -> DataFrame:
    """Read a CSV export with a header line, every column as text.

    ``headers`` gives the header of each column wanted; columns may stand in any order, and
    all files of a folder must agree on it. Fields keep their white space, commas and line
    breaks, and empty fields stay empty, so the cleaning operators see the export exactly as
    delivered; ``missing`` marks a missing value.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": missing, "emptyValue": ""}
    options |= {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    found = spark.read.options(**options).csv(path).columns
    _require(headers.values(), found, path)
    schema = StructType([StructField(c, StringType()) for c in found])
    rows = spark.read.schema(schema).options(**options, enforceSchema=False).csv(path)
    return rows.select(*[F.col(f"`{header}`").alias(name) for name, header in headers.items()])
