"""What was known of a member when a term expired: gifts, programme use and household.

Each term may only see records up to its own expiry. Instead of comparing every term with
every record, records are first reduced to one row per member and day, the days on which a
member's terms expire are added, and running totals per member are read off on those days. A
member's rows are bounded by the days of the calendar, however many gifts there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import parse_mdyy
from renewlens.operators.model import Design
from renewlens.operators.profile import with_member_id

ENGAGEMENT_COLUMNS = ["gifts_to_date", "given_to_date", "programs_to_date", "children", "youngest_age"]
TERM_COLUMNS = ["row_id", "member_id", "expiration_date", "member_category", "membership_year", "renewed"]


def gift_days(donations: DataFrame) -> DataFrame:
    """Gifts and their total per member and day; copies of a gift count once."""
    gifts = with_member_id(donations).groupBy("member_id", "gift_id").agg(
        F.min("gift_date").alias("day"), F.max("amount").alias("amount")
    )
    return gifts.groupBy("member_id", "day").agg(F.count("*").alias("gifts"), F.sum("amount").alias("given"))


def programme_days(attendance: DataFrame) -> DataFrame:
    """Programme sign-ups per member and day of entry."""
    rows = with_member_id(attendance).withColumn("day", F.to_date("recorded_at"))
    return rows.groupBy("member_id", "day").agg(F.count("*").alias("programs"))


def household_days(children: DataFrame) -> DataFrame:
    """Number of children and lowest age per member and listed term."""
    rows = with_member_id(children).withColumn("day", parse_mdyy("expires_on"))
    each = rows.groupBy("member_id", "day", "child_seq").agg(F.min("child_age").alias("age"))
    listed = each.groupBy("member_id", "day").agg(F.count("child_seq").alias("children"), F.min("age").alias("youngest_age"))
    return listed.select("member_id", "day", F.struct("children", "youngest_age").alias("household"))


def term_engagement(terms: DataFrame, donations: DataFrame, attendance: DataFrame, children: DataFrame) -> DataFrame:
    """Each term with its member's gifts, sign-ups and household as known on the expiry date.

    The household is the one listed with the latest term up to that date. Every term is kept;
    without records, counts and totals are 0 and ``youngest_age`` is null.
    """
    asked = terms.select("member_id", F.col("expiration_date").alias("day"), F.lit(True).alias("asked")).distinct()
    parts = [asked, gift_days(donations), programme_days(attendance), household_days(children)]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = every.filter(F.col("member_id").isNotNull() & F.col("day").isNotNull()).groupBy("member_id", "day").agg(
        F.sum("gifts").alias("gifts"),
        F.sum("given").alias("given"),
        F.sum("programs").alias("programs"),
        F.max("household").alias("household"),
        F.max("asked").alias("asked"),
    )
    so_far = Window.partitionBy("member_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    household = F.last("household", ignorenulls=True).over(so_far)
    known = days.select(
        "member_id",
        F.col("day").alias("expiration_date"),
        "asked",
        F.sum("gifts").over(so_far).alias("gifts_to_date"),
        F.sum("given").over(so_far).alias("given_to_date"),
        F.sum("programs").over(so_far).alias("programs_to_date"),
        household["children"].alias("children"),
        household["youngest_age"].alias("youngest_age"),
    )
    joined = terms.join(known.filter("asked").drop("asked"), ["member_id", "expiration_date"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gifts_to_date", "programs_to_date", "children")]
    given = F.coalesce("given_to_date", F.lit(0)).cast("decimal(28,2)").alias("given_to_date")
    return joined.select(*TERM_COLUMNS, counts[0], given, *counts[1:], "youngest_age")


def engagement_design(engagement: DataFrame) -> Design:
    """Predictors of renewal: gave, attended, has children, first term, and category.

    Terms without a category are left out. Equal rows are grouped with their count, which
    leaves few rows however many terms there are.
    """
    known = engagement.filter(F.col("member_category").isNotNull())
    flags = {
        "gave": F.col("gifts_to_date") > 0,
        "attended": F.col("programs_to_date") > 0,
        "has_children": F.col("children") > 0,
        "first_term": F.col("membership_year") == 1,
    }
    grouped = known.groupBy(*(c.cast("double").alias(n) for n, c in flags.items()), "member_category", "renewed")
    grouped = grouped.agg(F.count("*").cast("double").alias("w")).checkpoint(eager=True)
    levels = sorted(r[0] for r in grouped.select("member_category").distinct().collect())
    columns = [F.col(n) for n in flags] + [(F.col("member_category") == c).cast("double") for c in levels[1:]]
    used = int(grouped.agg(F.coalesce(F.sum("w"), F.lit(0.0))).first()[0])
    return Design(
        names=["(Intercept)", *flags, *(f"member_category{c}" for c in levels[1:])],
        columns=[f"x{i}" for i in range(len(columns))],
        rows=grouped.select(*(c.alias(f"x{i}") for i, c in enumerate(columns)), F.col("renewed").cast("double").alias("renewed"), "w"),
        feature_rows=used,
        used_rows=used,
    )
