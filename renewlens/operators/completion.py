"""How renewals of an expiry cohort build up, where part of them is still to come or to be entered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.operators.terms import RENEWAL_WINDOW_DAYS, TERM_KEY, relabel_gifts

CORRECTED_WEEKS = 26
"""Purchases older than this are taken to be in the export."""


def censored_renewal_curve(eligible: DataFrame, as_of: dt.date) -> DataFrame:
    """Share renewed by each day after expiry, per category (product-limit estimate).

    A term leaves the risk set on the day it renews, or after the last day it was observed.
    Terms are first counted per category and day of leaving; the curve is made from these few
    rows. Only days on which a term renewed are returned.
    """
    timing = F.greatest(F.col("renewal_timing"), F.lit(0))
    in_time = (F.col("renewal_timing") <= RENEWAL_WINDOW_DAYS) & (F.col("next_renewal") <= F.lit(as_of))
    renewed_on = F.when(in_time, timing)
    last_seen = F.datediff(F.lit(as_of), "expiration_date")
    left = eligible.groupBy("member_category", F.coalesce(renewed_on, last_seen).alias("day")).agg(
        F.count("*").alias("left"), F.count(renewed_on).alias("renewed_terms")
    )
    by_day = Window.partitionBy("member_category").orderBy("day")
    risk = left.withColumn("at_risk", F.sum("left").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    stayed = F.product(1 - F.col("renewed_terms") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    curve = risk.withColumn("renewed_share", 1 - stayed).filter(F.col("renewed_terms") > 0)
    return curve.select("member_category", F.col("day").cast("int").alias("day"), "at_risk", "renewed_terms", "renewed_share")


def entered_terms(clean: DataFrame) -> DataFrame:
    """Normalized terms with ``known_on``, the date of the first export that has them."""
    first = F.min(F.to_date("exported_at")).alias("known_on")
    return relabel_gifts(clean).groupBy(*TERM_KEY).agg(F.min("export_row").alias("row_id"), first)


def completion_factors(entered: DataFrame, export_dates: DataFrame) -> DataFrame:
    """By how much the count of purchases of an ``age`` in weeks is still going to grow.

    Growth from one week to the next is measured over all past exports: purchases of that age
    known by the following export, against those known by then. ``export_dates`` has one
    ``day`` per export. Purchases are counted by their date and first export before they meet
    the exports, so this table is bounded by the calendar.
    """
    following = F.lead("day").over(Window.orderBy("day"))
    exports = export_dates.withColumn("following", following).filter(F.col("following").isNotNull())
    bought = entered.filter(F.col("renewal_date").isNotNull()).groupBy("renewal_date", "known_on").agg(F.count("*").alias("n"))
    until = F.date_add("renewal_date", 7 * CORRECTED_WEEKS - 1)
    seen = bought.withColumn("day", F.explode(F.sequence("renewal_date", until))).join(exports, "day")
    growth = seen.groupBy(F.floor(F.datediff("day", "renewal_date") / 7).cast("int").alias("age")).agg(
        F.sum(F.when(F.col("known_on") <= F.col("following"), F.col("n"))).alias("later"),
        F.sum(F.when(F.col("known_on") <= F.col("day"), F.col("n"))).alias("then"),
    )
    ages = entered.sparkSession.range(CORRECTED_WEEKS).select(F.col("id").cast("int").alias("age"))
    rate = F.when(F.col("then") > 0, F.col("later") / F.col("then")).otherwise(1.0)
    onward = Window.orderBy("age").rowsBetween(0, Window.unboundedFollowing)
    return ages.join(growth, "age", "left").select("age", F.product(rate).over(onward).alias("factor"))


def late_entry_correction(eligible: DataFrame, factors: DataFrame, as_of: dt.date) -> DataFrame:
    """Renewals per cohort so far, and as many as are expected once late entries are in."""
    age = F.greatest(F.floor(F.datediff(F.lit(as_of), "next_renewal") / 7).cast("int"), F.lit(0))
    keys = ["member_category", "expiration_date"]
    counts = eligible.groupBy(*keys, F.when(F.col("renewed") == 1, age).alias("age")).agg(
        F.count("*").alias("members"), F.sum("renewed").alias("renewed")
    )
    joined = counts.join(F.broadcast(factors), "age", "left")
    expected = F.col("renewed") * F.coalesce("factor", F.lit(1.0))
    return joined.groupBy(*keys).agg(
        F.sum("members").alias("members"), F.sum("renewed").alias("renewed_so_far"), F.sum(expected).alias("expected_renewals")
    )
