"""Renewal timing distributions and seasonality of expiries and outcomes.

Distributions are computed on aggregated rows: counts per category and distinct timing
first (a partial aggregate), then running sums over that small table. No window ever
spans a whole category of raw terms, so a large category never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.operators.terms import REPORT_START

DEFAULT_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
EARLIEST_TIMING_DAYS = -31


def timing_points(
    eligible: DataFrame,
    start: dt.date = REPORT_START,
    min_days: int = EARLIEST_TIMING_DAYS,
    excluded: Sequence[str] = ("SED",),
) -> DataFrame:
    """Known renewal timings of at least ``min_days`` days, by known category.

    No upper bound on the timing; categories in ``excluded`` and missing ones are dropped.
    """
    t, cat = F.col("renewal_timing"), F.col("member_category")
    return eligible.filter(
        t.isNotNull()
        & (t >= min_days)
        & (F.col("expiration_date") >= F.lit(start))
        & cat.isNotNull()
        & ~cat.isin(list(excluded))
    ).select("row_id", "member_category", "renewal_timing")


def timing_ecdf(points: DataFrame) -> DataFrame:
    """Per category and distinct timing, the share of the category's rows at or below it."""
    counts = points.groupBy("member_category", "renewal_timing").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy("member_category").orderBy("renewal_timing").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = counts.withColumns(
        {
            "rows_at_or_below": F.sum("_n").over(run),
            "category_rows": F.sum("_n").over(Window.partitionBy("member_category")),
        }
    )
    return out.select(
        "member_category",
        "renewal_timing",
        "rows_at_or_below",
        "category_rows",
        (F.col("rows_at_or_below") / F.col("category_rows")).alias("ecdf"),
    )


def timing_percentiles_approx(
    points: DataFrame, percentiles: Sequence[float] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Timing percentiles per category, chosen from the distinct-timing counts.

    Timings are whole days in a bounded range, so the table of counts per category and
    distinct timing stays small however long the history is; it is built with one partial
    aggregate. For each percentile ``p`` the answer is the occurring timing whose count of
    rows at or below it is nearest to ``p`` times the category's rows (ties to the smaller
    timing). Unlike a rank sketch, this never lands on the wrong side of a large tie group.
    """
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    cdf = timing_ecdf(points)
    target = F.col("_p") * F.col("category_rows")
    dist = F.abs(F.col("rows_at_or_below") - target)
    return (
        cdf.withColumn("_p", F.explode(ps))
        .groupBy("member_category", F.col("_p").alias("percentile"))
        .agg(F.min_by("renewal_timing", F.struct(dist, F.col("renewal_timing"))).alias("renewal_timing"))
    )


def expirations_by_month(overview: DataFrame) -> DataFrame:
    """Distinct members expiring in each calendar month (any year), per category."""
    return overview.groupBy("renew_month", "member_category").agg(
        F.count_distinct("member_id").alias("members")
    )


def expirations_by_month_approx(overview: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct members per calendar month and category from HLL sketches.

    Sketches merge across partitions, so no member-level shuffle is needed. With
    ``lg_config_k`` 14 the relative standard error is under 1%; small groups are counted in
    the sketch's exact list mode.
    """
    return overview.groupBy("renew_month", "member_category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).cast("double").alias(
            "approx_members"
        )
    )


def closed_terms(overview: DataFrame) -> DataFrame:
    return overview.filter(F.col("future_expir") == 0)


def outcome_counts(overview: DataFrame) -> DataFrame:
    """Closed terms (not members) per seasonality outcome."""
    return closed_terms(overview).groupBy("renew_type").agg(F.count(F.lit(1)).alias("terms"))


def outcomes_by_month(overview: DataFrame) -> DataFrame:
    """Distinct members per expiry month and outcome, with the outcome's share of the month."""
    counts = closed_terms(overview).groupBy("renew_month", "renew_type").agg(
        F.count_distinct("member_id").alias("members")
    )
    share = F.col("members") / F.sum("members").over(Window.partitionBy("renew_month"))
    return counts.withColumn("share", share)


def outcomes_by_month_year(overview: DataFrame, before_year: int = 2019) -> DataFrame:
    """As ``outcomes_by_month`` per expiry month and year, for years before ``before_year``."""
    closed = closed_terms(overview).withColumn("renew_year", F.year("expiration_date"))
    counts = (
        closed.filter(F.col("renew_year") < before_year)
        .groupBy("renew_month", "renew_year", "renew_type")
        .agg(F.count_distinct("member_id").alias("members"))
    )
    share = F.col("members") / F.sum("members").over(Window.partitionBy("renew_month", "renew_year"))
    return counts.withColumn("share", share).select(
        "renew_month", "renew_year", "renew_type", "members", "share"
    )
