"""Membership terms: cleaning, normalisation, sequencing, eligibility and classification.

A term is one purchased membership period. A member's terms are ordered by expiry; the
next term's purchase date against this term's expiry gives the renewal timing in days
(negative means the member renewed early). Three rule sets exist for what counts as a
renewal and an open term:

* ``report`` (the monthly report, the model and the member profile): renewed when the next
  purchase came at most 183 days after expiry; open when the term expires after the run date.
* ``legacy`` (the archived first report): renewed when any later purchase exists; open when
  there is no later purchase and the term expires within 30 days before the run date or later.
* ``overview`` (the seasonality study): as ``legacy`` for open terms, but open is unknown
  when both the later purchase and the expiry are missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.functions import (
    clean_text,
    is_digit_id,
    last_day_of_prior_month,
    not_in_keep_null,
    parse_dmy,
    parse_mdy,
)
from renewlens.operators.sequencing import NEXT, POS, SIZE, HotKeys, sequence_within_groups

TERM_KEY = [
    "member_id",
    "joined_date",
    "renewal_date",
    "curr_expiration_date",
    "expiration_date",
    "member_category",
]

SEQUENCE_COLUMNS = [
    "next_renewal",
    "renewal_timing",
    "renewed",
    "membership_year",
    "term_count",
    "future_expir",
]

# Report renewal types, in print order.
ON_TIME = "On Time"
WITHIN_MONTH = "Less than 1 Month"
LATE = "Late (w/in 6 mos)"
NEVER = "Never Renewed"
# Archived report's extra type for renewals after six months.
REJOINED = "Re-joined (after 6 mos)"

REPORT_EXCLUDED = ("Corporate", "SED")
MODEL_EXCLUDED = ("Corporate", "SED", "SED - 2018")
REPORT_START = dt.date(2018, 10, 31)
MODEL_START = dt.date(2016, 10, 31)
LEGACY_RANGE = (dt.date(2018, 10, 31), dt.date(2018, 12, 31))
RENEWAL_WINDOW_DAYS = 183
OPEN_TERM_GRACE_DAYS = 30
GIFT_CATEGORY = "CEAP"


def clean_history(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Typed terms from the raw export: trimmed text (empty is null) and parsed dates.

    One row per export row; repeated rows are kept. Dates are month-first unless ``day_first``
    is set. An export with fewer columns gives fewer; the readers check which must be there.
    """
    date = parse_dmy if day_first else parse_mdy
    typed = {
        "export_row": F.col("export_row").try_cast("long").alias("export_row"),
        "member_id": clean_text("member_id").alias("member_id"),
        "joined_on": date("joined_on").alias("joined_date"),
        "renewed_on": date("renewed_on").alias("renewal_date"),
        "current_expires_on": date("current_expires_on").alias("curr_expiration_date"),
        "expires_on": date("expires_on").alias("expiration_date"),
        "current_category": clean_text("current_category").alias("curr_member_category"),
        "history_category": clean_text("history_category").alias("member_category"),
        "gift_reference": clean_text("gift_reference").alias("gift_reference"),
        "gift_recipient": clean_text("gift_recipient").alias("gift_recipient"),
        "exported_at": F.col("exported_at").try_cast("timestamp").alias("exported_at"),
    }
    return raw.select(*[typed[c] for c in typed if c in raw.columns])


def relabel_gifts(clean: DataFrame) -> DataFrame:
    """Terms bought as a gift take the category ``CEAP``."""
    return clean.withColumn(
        "member_category",
        F.when(F.col("gift_reference").isNotNull(), F.lit(GIFT_CATEGORY)).otherwise(
            F.col("member_category")
        ),
    )


def normalize_history(clean: DataFrame) -> DataFrame:
    """Relabel gifted terms, then keep one row per distinct term.

    Terms are compared on the six term-key columns with nulls equal to nulls; ``row_id`` is
    the lowest ``export_row`` of a term's copies. A term exported once with and once without
    a gift reference differs in category after the relabel, so it stays as two terms.
    """
    return (
        relabel_gifts(clean)
        .groupBy(*TERM_KEY)
        .agg(F.min("export_row").alias("row_id"))
        .select("row_id", *TERM_KEY)
    )


def raw_terms(clean: DataFrame) -> DataFrame:
    """Terms without relabel or de-duplication, ``row_id`` being the export row."""
    return clean.select(F.col("export_row").alias("row_id"), *TERM_KEY)


def sequence_terms(
    terms: DataFrame,
    as_of: dt.date,
    rules: str = "report",
    hot: HotKeys | None = None,
    next_category: bool = False,
) -> DataFrame:
    """Order each member's terms and add the sequence columns under ``rules``.

    Columns added: ``next_renewal``, ``renewal_timing`` (days, next purchase minus this
    expiry), ``renewed``, ``membership_year`` (1-based position), ``term_count`` and
    ``future_expir``. Null member ids form one group. Order is expiry ascending with nulls
    last, then ``row_id``. ``next_category`` adds the following term's category under that name.
    """
    carried = "renewal_date"
    if next_category:
        carried = "_carried"
        terms = terms.withColumn(carried, F.struct("renewal_date", "member_category"))
    seq = sequence_within_groups(terms, "member_id", "expiration_date", "row_id", carried, hot=hot)
    exp = F.col("expiration_date")
    nxt = F.col(NEXT)
    if next_category:
        seq = seq.withColumn("next_category", nxt["member_category"]).drop(carried)
        nxt = nxt["renewal_date"]
    timing = F.datediff(nxt, exp)
    as_of_lit = F.lit(as_of)
    if rules == "report":
        renewed = F.when(timing <= RENEWAL_WINDOW_DAYS, 1).otherwise(0)
        future = F.when(exp > as_of_lit, 1).when(exp <= as_of_lit, 0)
    elif rules == "legacy":
        renewed = F.when(nxt.isNotNull(), 1).otherwise(0)
        future = F.when(
            nxt.isNull() & (exp > F.date_sub(as_of_lit, OPEN_TERM_GRACE_DAYS)), 1
        ).otherwise(0)
    elif rules == "overview":
        renewed = F.when(nxt.isNotNull(), 1).otherwise(0)
        future = (
            F.when(nxt.isNull() & (exp > F.date_sub(as_of_lit, OPEN_TERM_GRACE_DAYS)), 1)
            .when(nxt.isNull() & exp.isNull(), F.lit(None))
            .otherwise(0)
        )
    else:
        raise ValueError(f"unknown rules: {rules!r}")
    out = seq.withColumns(
        {
            "next_renewal": nxt,
            "renewal_timing": timing.cast("int"),
            "renewed": renewed.cast("int"),
            "membership_year": F.col(POS),
            "term_count": F.col(SIZE),
            "future_expir": future.cast("int"),
        }
    )
    return out.drop(POS, SIZE, NEXT)


def term_sequence_columns(df: DataFrame) -> DataFrame:
    """Project the term-sequence columns in their published order."""
    return df.select("row_id", *TERM_KEY, *SEQUENCE_COLUMNS)


def eligible_report_terms(
    seq: DataFrame,
    as_of: dt.date,
    start: dt.date = REPORT_START,
    excluded: tuple[str, ...] = REPORT_EXCLUDED,
) -> DataFrame:
    """Terms the monthly report covers.

    Digit-only member ids, category not exactly one of ``excluded`` (null and other spellings
    kept), expiry from ``start`` to the cutoff (last day of the month before ``as_of``).
    Filtering runs after sequencing, so excluded terms still count as renewals of kept ones.
    """
    cutoff = last_day_of_prior_month(as_of)
    return seq.filter(
        is_digit_id("member_id")
        & not_in_keep_null("member_category", excluded)
        & F.col("expiration_date").between(F.lit(start), F.lit(cutoff))
    )


def report_renew_type(timing: Column) -> Column:
    """Report renewal type: on time (<= 0 days), within a month (1-31), late (32-183), never."""
    return (
        F.when(timing <= 0, ON_TIME)
        .when(timing <= 31, WITHIN_MONTH)
        .when(timing <= RENEWAL_WINDOW_DAYS, LATE)
        .otherwise(NEVER)
    )


def classify_report(eligible: DataFrame) -> DataFrame:
    """Add the report's ``renew_type`` from ``renewal_timing``."""
    return eligible.withColumn("renew_type", report_renew_type(F.col("renewal_timing")))


def legacy_renew_type(timing: Column) -> Column:
    """Archived report's type: on time within 30 days, late to 180, re-joined after."""
    return (
        F.when(timing.isNull(), NEVER)
        .when(timing <= 30, ON_TIME)
        .when(timing <= 180, LATE)
        .otherwise(REJOINED)
    )


def legacy_terms(clean: DataFrame, as_of: dt.date, hot: HotKeys | None = None,
                 start: dt.date = LEGACY_RANGE[0], end: dt.date = LEGACY_RANGE[1]) -> DataFrame:
    """Terms under the archived first report's rules.

    No relabel or de-duplication; sequenced with the legacy rules, then digit-only ids,
    known non-Corporate categories and expiry from ``start`` to ``end``.
    """
    seq = sequence_terms(raw_terms(clean), as_of, rules="legacy", hot=hot)
    cat = F.col("member_category")
    return seq.filter(
        is_digit_id("member_id")
        & cat.isNotNull()
        & (cat != "Corporate")
        & F.col("expiration_date").between(F.lit(start), F.lit(end))
    ).select(
        "row_id",
        "member_id",
        "renewal_date",
        "expiration_date",
        "member_category",
        *SEQUENCE_COLUMNS,
    )


def overview_terms(clean: DataFrame, as_of: dt.date, hot: HotKeys | None = None) -> DataFrame:
    """Seasonality study's terms: filter first, then sequence, then classify closed terms.

    Keeps digit-only ids and known non-Corporate categories before ordering, so excluded
    terms do not act as renewals here. ``renew_type`` is set on closed terms only
    (``future_expir = 0``): ``NeverRenew`` for a first term never renewed, ``OnTime`` within
    30 days, ``Late`` to 180 days, else ``RenewTooLate_Didnt``.
    """
    cat = F.col("member_category")
    kept = raw_terms(clean).filter(is_digit_id("member_id") & cat.isNotNull() & (cat != "Corporate"))
    seq = sequence_terms(kept, as_of, rules="overview", hot=hot)
    timing = F.col("renewal_timing")
    renew_type = F.when(
        F.col("future_expir") == 0,
        F.when(timing.isNull() & (F.col("membership_year") == 1), "NeverRenew")
        .when(timing <= 30, "OnTime")
        .when(timing <= 180, "Late")
        .otherwise("RenewTooLate_Didnt"),
    )
    return seq.select(
        "row_id",
        "member_id",
        "renewal_date",
        "expiration_date",
        "member_category",
        "membership_year",
        "term_count",
        "next_renewal",
        "renewal_timing",
        "future_expir",
        F.month("expiration_date").alias("renew_month"),
        renew_type.alias("renew_type"),
    )


def model_terms(
    clean: DataFrame,
    as_of: dt.date,
    hot: HotKeys | None = None,
    start: dt.date = MODEL_START,
    excluded: tuple[str, ...] = MODEL_EXCLUDED,
) -> DataFrame:
    """Terms for the renewal model: report rules on unrelabelled, undeduplicated rows."""
    seq = sequence_terms(raw_terms(clean), as_of, rules="report", hot=hot)
    return term_sequence_columns(eligible_report_terms(seq, as_of, start=start, excluded=excluded))
