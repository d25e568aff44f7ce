"""Shared inputs of the term jobs: the cleaned export and its hot members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from renewlens.functions.dates import to_date
from renewlens.operators.sequencing import HotKeys, find_hot_keys
from renewlens.operators.terms import clean_history, normalize_history
from renewlens.sources import read_table

# Run date used when a job is not given one: the date of the main membership export.
DEFAULT_AS_OF = dt.date(2020, 1, 15)


def run_date(as_of: dt.date | str | None) -> dt.date:
    return DEFAULT_AS_OF if as_of is None else to_date(as_of)


def cleaned_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The membership export, read with its declared schema, cleaned and typed."""
    return clean_history(read_table(spark, tables_dir, "membership_history"))


def history_hot_keys(clean: DataFrame) -> HotKeys:
    """Members with very many export rows, from a scan of the member id column only.

    Raw row counts bound the counts after de-duplication, so every member that is large
    after normalisation is found.
    """
    return find_hot_keys(clean.select("member_id"), "member_id")


def normalized_history(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, HotKeys]:
    clean = cleaned_history(spark, tables_dir)
    return normalize_history(clean), history_hot_keys(clean)
