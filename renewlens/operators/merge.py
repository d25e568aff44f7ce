"""Incremental upkeep of stored tables: term batches merged in, member profiles upserted."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.operators.terms import TERM_KEY, normalize_history


def merge_term_batch(stored: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """Stored normalized terms with one cleaned export batch merged in.

    A term keeps the lowest export row of all its copies, so batches may come in any order
    and more than once. Keys match with nulls equal to nulls.
    """
    both = stored.select("row_id", *TERM_KEY).unionByName(normalize_history(batch_clean))
    return both.groupBy(*TERM_KEY).agg(F.min("row_id").alias("row_id")).select("row_id", *TERM_KEY)


def export_day() -> Column:
    """The batch a row belongs to: its export date as text, or ``undated``."""
    return F.coalesce(F.to_date("exported_at").cast("string"), F.lit("undated"))


def batch_fingerprints(clean: DataFrame) -> dict[str, str]:
    """Row count and order-independent hash of each export date's rows (a short list).

    Rows without an export date are a batch of their own, named ``undated``.
    """
    terms = F.xxhash64("export_row", "gift_reference", *TERM_KEY).cast("decimal(38,0)")
    rows = clean.groupBy(export_day().alias("day")).agg(F.count("*").alias("n"), F.sum(terms).alias("h"))
    return {r["day"]: f"{r['n']}:{r['h']}" for r in rows.collect()}


def member_fingerprints(parts: Mapping[str, DataFrame]) -> DataFrame:
    """One order-independent fingerprint per member over its rows in every input.

    It is made of the number of a member's rows and the sum of a 64-bit hash of each whole row
    (summed as a wide decimal, so repeated rows count and nothing overflows). Hashes of all
    inputs are shuffled together, once, and summed before that, so a member with very many rows
    is never gathered in one task.
    """
    hashes = [
        df.select("member_id", F.xxhash64(F.lit(name), *df.columns).cast("decimal(38,0)").alias("_h"))
        for name, df in parts.items()
    ]
    marks = reduce(DataFrame.unionByName, hashes).groupBy("member_id").agg(F.sum("_h").alias("_h"), F.count("*").alias("_n"))
    return marks.select("member_id", F.concat_ws(":", F.col("_h").cast("string"), F.col("_n").cast("string")).alias("fingerprint"))


def changed_members(before: DataFrame, after: DataFrame) -> DataFrame:
    """Members whose fingerprint differs, including members added or gone."""
    b, a = before.alias("b"), after.alias("a")
    joined = b.join(a, F.col("b.member_id").eqNullSafe(F.col("a.member_id")), "full_outer")
    differs = ~F.col("b.fingerprint").eqNullSafe(F.col("a.fingerprint"))
    return joined.filter(differs).select(F.coalesce(F.col("b.member_id"), F.col("a.member_id")).alias("member_id"))
