"""Renewal rates and the detailed cohort report.

A cohort is a category and an exact expiry date. Counts per cohort and renewal type do
not depend on the run date; the run date only decides which cohorts are in range (expiry
up to the cutoff) and which buckets are still too young to be final. So every report is
built from one small cohort-count table: a single run, a zero-filled run, a backfill over
many past run dates and a restatement between two dates all reuse it.

Hiding rules for a run date ``as_of``: every bucket of a cohort expiring after ``as_of``;
the within-a-month bucket while expiry is later than ``as_of`` minus 31 days; the late
bucket while expiry is later than ``as_of`` minus 183 days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import (
    clean_text,
    last_day_of_prior_month,
    maturity_limit,
    month_label,
    percent_label,
    round_half_even_tenths,
    tenths_to_double,
)
from renewlens.operators.terms import (
    LATE,
    NEVER,
    ON_TIME,
    WITHIN_MONTH,
    legacy_renew_type,
)

WITHIN_MONTH_HIDE_DAYS = 31
LATE_HIDE_DAYS = 183

REPORT_COLUMNS = [
    "member_category",
    "expiration_date",
    "exp_month",
    "members",
    "on_time",
    "less_than_1_month",
    "late_within_6_mos",
    "overall_rate",
]
LABEL_COLUMNS = ["members", "on_time", "less_than_1_month", "late_within_6_mos", "overall_rate"]


def _rate(k: str | Column, n: str | Column) -> Column:
    return tenths_to_double(round_half_even_tenths(k, n))


def mature_terms(eligible: DataFrame, as_of: dt.date) -> DataFrame:
    """Terms whose outcome is final: expiry before the month six months before ``as_of``'s."""
    return eligible.filter(F.col("expiration_date") < F.lit(maturity_limit(as_of)))


def renewal_rate_by_category(eligible: DataFrame, as_of: dt.date) -> DataFrame:
    """Headline per category over mature terms: rate, term count and latest expiry month."""
    agg = mature_terms(eligible, as_of).groupBy("member_category").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sum("renewed").alias("_renewed"),
        F.max("expiration_date").alias("_last"),
    )
    return agg.select(
        "member_category",
        _rate("_renewed", "member_count").alias("renewal_rate"),
        "member_count",
        month_label("_last").alias("last_exp_month"),
    )


def overall_renewal_rate(eligible: DataFrame, as_of: dt.date) -> DataFrame:
    """One rate over all mature terms, weighted by term; null rate when there are none."""
    agg = mature_terms(eligible, as_of).agg(
        F.count(F.lit(1)).alias("member_count"),
        F.coalesce(F.sum("renewed"), F.lit(0)).alias("_renewed"),
    )
    return agg.select(_rate("_renewed", "member_count").alias("renewal_rate"), "member_count")


def first_term_renewal_rate(eligible: DataFrame, as_of: dt.date) -> DataFrame:
    """Renewal of first terms against later terms, per category, over mature terms."""
    first = F.when(F.col("membership_year") == 1, 1).otherwise(0).cast("int")
    agg = (
        mature_terms(eligible, as_of)
        .groupBy("member_category", first.alias("first_term"))
        .agg(F.count(F.lit(1)).alias("member_count"), F.sum("renewed").alias("renewed_count"))
    )
    return agg.select(
        "member_category",
        "first_term",
        "member_count",
        "renewed_count",
        _rate("renewed_count", "member_count").alias("renewal_rate"),
    )


# Tenure bands of the tenure table: terms 1, 2 and 3 stand alone, later terms share band 4.
TOP_TENURE_BAND = 4


def tenure_renewal_rates(eligible: DataFrame, as_of: dt.date) -> DataFrame:
    """Renewal rate of mature terms per category and tenure band (term ordinal, 4 = 4th on)."""
    band = F.least(F.col("membership_year"), F.lit(TOP_TENURE_BAND)).cast("int")
    agg = (
        mature_terms(eligible, as_of)
        .groupBy("member_category", band.alias("tenure_band"))
        .agg(F.count(F.lit(1)).alias("member_count"), F.sum("renewed").alias("renewed_count"))
    )
    return agg.select(
        "member_category",
        "tenure_band",
        "member_count",
        "renewed_count",
        _rate("renewed_count", "member_count").alias("renewal_rate"),
    )


def county_renewal_rates(eligible: DataFrame, as_of: dt.date, addresses: DataFrame) -> DataFrame:
    """Renewal rate of mature terms per county of the member's address and category.

    ``addresses`` has ``member_id`` and ``county`` (one row per address). A member listed in
    several counties counts in each; terms of members without an address, or whose address
    has no county, count under a null county. Terms are first reduced to counts per member
    and category, so a member with very many terms is one row before the join.
    """
    per_member = (
        mature_terms(eligible, as_of)
        .groupBy("member_id", "member_category")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("renewed").alias("_r"))
    )
    counties = addresses.filter(F.col("member_id").isNotNull()).select("member_id", "county").distinct()
    agg = (
        per_member.join(counties, "member_id", "left")
        .groupBy("county", "member_category")
        .agg(F.sum("_n").alias("member_count"), F.sum("_r").alias("renewed_count"))
    )
    return agg.select(
        "county",
        "member_category",
        "member_count",
        "renewed_count",
        _rate("renewed_count", "member_count").alias("renewal_rate"),
    )


# Calendar months before the expiry month in which a gift marks the term as a donor's.
GIFT_LOOKBACK_MONTHS = 12


def donor_renewal_rates(eligible: DataFrame, as_of: dt.date, donations: DataFrame) -> DataFrame:
    """Renewal rate of mature terms per category, for members who gave before expiry or not.

    ``gift_before`` is 1 when the member has a gift dated in the expiry month or in the
    twelve calendar months before it, else 0. Gifts are reduced to distinct months per member
    and each month is spread over the thirteen expiry months it covers, so the terms meet a
    distinct (member, month) set in an equi-join: no range join and no pairs of terms and
    gifts. Terms are counted per member, category and expiry month before the join, so a
    member with very many terms is a few rows there.
    """
    gift_months = (
        donations.select(clean_text("member_id").alias("member_id"), F.trunc("gift_date", "month").alias("_gm"))
        .filter(F.col("member_id").isNotNull() & F.col("_gm").isNotNull())
        .distinct()
    )
    covered = (
        gift_months.select(
            "member_id",
            F.explode(
                F.transform(F.sequence(F.lit(0), F.lit(GIFT_LOOKBACK_MONTHS)), lambda k: F.add_months("_gm", k))
            ).alias("_em"),
        )
        .distinct()
        .withColumn("_gave", F.lit(1))
    )
    per_month = (
        mature_terms(eligible, as_of)
        .groupBy("member_id", "member_category", F.trunc("expiration_date", "month").alias("_em"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("renewed").alias("_r"))
    )
    agg = (
        per_month.join(covered, ["member_id", "_em"], "left")
        .groupBy("member_category", F.coalesce("_gave", F.lit(0)).cast("int").alias("gift_before"))
        .agg(F.sum("_n").alias("member_count"), F.sum("_r").alias("renewed_count"))
    )
    return agg.select(
        "member_category",
        "gift_before",
        "member_count",
        "renewed_count",
        _rate("renewed_count", "member_count").alias("renewal_rate"),
    )


def seasonal_renewal_rates(eligible: DataFrame, as_of: dt.date) -> DataFrame:
    """Renewal rate of mature terms by calendar month of expiry and category."""
    agg = (
        mature_terms(eligible, as_of)
        .groupBy(F.month("expiration_date").alias("exp_month"), "member_category")
        .agg(F.count(F.lit(1)).alias("member_count"), F.sum("renewed").alias("renewed_count"))
    )
    return agg.select(
        "exp_month",
        "member_category",
        "member_count",
        "renewed_count",
        _rate("renewed_count", "member_count").alias("renewal_rate"),
    )


def cohort_counts(classified: DataFrame) -> DataFrame:
    """Terms per category and expiry with a count per report renewal type; nothing hidden.

    One aggregate with partial (map-side) combining, so large cohorts never gather in one task.
    """
    t = F.col("renew_type")
    return classified.groupBy("member_category", "expiration_date").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(t == ON_TIME).alias("on_time"),
        F.count_if(t == WITHIN_MONTH).alias("less_than_1_month"),
        F.count_if(t == LATE).alias("late_within_6_mos"),
        F.count_if(t == NEVER).alias("never_renewed"),
    )


def _hidden(exp: Column, as_of: Column) -> tuple[Column, Column, Column]:
    future = exp > as_of
    return (
        future,
        future | (exp > F.date_sub(as_of, WITHIN_MONTH_HIDE_DAYS)),
        future | (exp > F.date_sub(as_of, LATE_HIDE_DAYS)),
    )


def label_cohorts(
    counts: DataFrame, as_of: Column, zero_fill: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Turn cohort counts into printed report rows for the run date column ``as_of``.

    A share is blank when its bucket is hidden by age, or (unless ``zero_fill``) when it has
    no terms. The overall rate adds the unrounded shares and is blank when any share is blank.
    """
    exp = F.col("expiration_date")
    n = F.col("members")
    h_on, h_lt, h_late = _hidden(exp, as_of)
    pairs = [("on_time", h_on), ("less_than_1_month", h_lt), ("late_within_6_mos", h_late)]

    def shown(name: str, hidden: Column) -> Column:
        return ~hidden if zero_fill else (~hidden & (F.col(name) > 0))

    shares = {name: F.when(shown(name, h), round_half_even_tenths(name, n)) for name, h in pairs}
    all_shown = shown(*pairs[0]) & shown(*pairs[1]) & shown(*pairs[2])
    total = F.col("on_time") + F.col("less_than_1_month") + F.col("late_within_6_mos")
    overall = F.when(all_shown, round_half_even_tenths(total, n))

    def text(c: Column) -> Column:
        return F.coalesce(percent_label(c), F.lit(""))

    return counts.select(
        *keep,
        "member_category",
        "expiration_date",
        month_label(exp).alias("exp_month"),
        n.alias("members"),
        *[text(shares[name]).alias(name) for name, _ in pairs],
        text(overall).alias("overall_rate"),
    )


def detailed_renewal_report(classified: DataFrame, as_of: dt.date, zero_fill: bool = False) -> DataFrame:
    """One row per category and expiry cohort with timing shares as percent labels."""
    return label_cohorts(cohort_counts(classified), F.lit(as_of), zero_fill=zero_fill)


def cohort_timing_rates(classified: DataFrame, as_of: dt.date) -> DataFrame:
    """Per category, expiry and renewal type: count, cohort total and share.

    The count and share are null while the bucket is hidden by age; the cohort total never is.
    The total is a window over the already aggregated rows (at most four per cohort).
    """
    counts = classified.groupBy("member_category", "expiration_date", "renew_type").agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = F.sum("_n").over(Window.partitionBy("member_category", "expiration_date"))
    exp, t = F.col("expiration_date"), F.col("renew_type")
    h_on, h_lt, h_late = _hidden(exp, F.lit(as_of))
    hidden = h_on | ((t == WITHIN_MONTH) & h_lt) | ((t == LATE) & h_late)
    with_total = counts.withColumn("cohort_total", total)
    return with_total.select(
        "member_category",
        "expiration_date",
        "renew_type",
        F.when(~hidden, F.col("_n")).alias("member_count"),
        "cohort_total",
        F.when(~hidden, F.col("_n") / F.col("cohort_total")).alias("rate"),
    )


def report_for_dates(
    classified_to_last: DataFrame, run_dates: Sequence[dt.date], zero_fill: bool = False
) -> DataFrame:
    """The detailed report as printed on each run date, with an ``as_of`` column.

    ``classified_to_last`` holds the classified eligible terms up to the latest run date's
    cutoff. Cohort counts are computed once; each cohort row is then repeated for the run
    dates whose cutoff it falls under (a generator over a short parameter list, not a join).
    """
    dates = sorted(set(run_dates))
    counts = cohort_counts(classified_to_last)
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("as_of"), F.lit(last_day_of_prior_month(d)).alias("cutoff"))
            for d in dates
        ]
    )
    exp = F.col("expiration_date")
    runs = counts.withColumn(
        "_run", F.explode(F.filter(pairs, lambda p: exp <= p["cutoff"]))
    ).withColumn("as_of", F.col("_run")["as_of"])
    return label_cohorts(runs, F.col("as_of"), zero_fill=zero_fill, keep=["as_of"])


def cohort_label_cells(report_rows: DataFrame) -> DataFrame:
    """One row per cohort, run date and label column with the printed text."""
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("label_column"),
                    F.col(c).cast("string").alias("label"),
                )
                for c in LABEL_COLUMNS
            ]
        )
    )
    return report_rows.select("as_of", "member_category", "expiration_date", stack.alias("_c")).select(
        "as_of", "member_category", "expiration_date", "_c.label_column", "_c.label"
    )


def ever_renewed_rate(legacy: DataFrame) -> DataFrame:
    """Archived basic rate per open-term flag and category; the flag is then dropped."""
    agg = legacy.groupBy("future_expir", "member_category").agg(
        F.count(F.lit(1)).alias("member_count"), F.sum("renewed").alias("_renewed")
    )
    return agg.select(
        "member_category", _rate("_renewed", "member_count").alias("renewal_rate"), "member_count"
    )


def legacy_timing_shares(legacy: DataFrame) -> DataFrame:
    """Archived timing breakdown of closed terms: count and share per category and type."""
    closed = legacy.filter(F.col("future_expir") == 0)
    counts = closed.groupBy(
        "member_category", legacy_renew_type(F.col("renewal_timing")).alias("renew_type")
    ).agg(F.count(F.lit(1)).alias("occur"))
    total = F.sum("occur").over(Window.partitionBy("member_category"))
    return counts.withColumn("total", total).select(
        "member_category",
        "renew_type",
        "occur",
        "total",
        _rate("occur", "total").alias("renewal_rate"),
    )
