"""Monthly renewal report jobs.

Each job reads the membership export from a folder of tables, builds the report terms and
returns a DataFrame. ``as_of`` (the run date) is always an argument; nothing reads the clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.functions import last_day_of_prior_month
from renewlens.operators import rates
from renewlens.operators.terms import (
    REPORT_START,
    classify_report,
    eligible_report_terms,
    normalize_history,
    sequence_terms,
    term_sequence_columns,
)
from renewlens.plans.history import cleaned_history, normalized_history, run_date
from renewlens.plans.ingest import load_terms
from renewlens.plans.streams import new_state_dir
from renewlens.sources import read_table
from renewlens.sources.writers import write_report_csv

# Default run dates of a backfill: the 16th of each month from August 2019 to January 2020.
DEFAULT_BACKFILL_DATES = tuple(
    dt.date(y, m, 16) for y, m in [(2019, 8), (2019, 9), (2019, 10), (2019, 11), (2019, 12), (2020, 1)]
)


def history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export into the typed terms table, with a report on unreadable dates beside it.

    Both are written to a new folder under the shared checkpoint folder; returns the terms, one
    row per export row.
    """
    raw = read_table(spark, tables_dir, "membership_history")
    return load_terms(raw, new_state_dir(spark, "history-ingest"))["terms"]


def history_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gifted terms relabelled ``CEAP`` and repeated terms dropped."""
    return normalize_history(cleaned_history(spark, tables_dir))


def term_sequence(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Every normalized term with next purchase, timing, renewed flag, ordinal and count."""
    normalized, hot = normalized_history(spark, tables_dir)
    return term_sequence_columns(sequence_terms(normalized, run_date(as_of), "report", hot))


def eligible_terms(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Report terms: digit ids, non-corporate categories, expiry from October 2018 to the cutoff."""
    d = run_date(as_of)
    return eligible_report_terms(term_sequence(spark, tables_dir, d), d)


def renewal_classification(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Eligible report terms with their renewal type."""
    return classify_report(eligible_terms(spark, tables_dir, as_of))


def renewal_rate_by_category(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    d = run_date(as_of)
    return rates.renewal_rate_by_category(eligible_terms(spark, tables_dir, d), d)


def overall_renewal_rate(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    d = run_date(as_of)
    return rates.overall_renewal_rate(eligible_terms(spark, tables_dir, d), d)


def first_term_renewal_rate(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    d = run_date(as_of)
    return rates.first_term_renewal_rate(eligible_terms(spark, tables_dir, d), d)


def tenure_renewal_rates(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Renewal rate of mature report terms by tenure band and category."""
    d = run_date(as_of)
    return rates.tenure_renewal_rates(eligible_terms(spark, tables_dir, d), d)


def seasonal_renewal_rates(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    d = run_date(as_of)
    return rates.seasonal_renewal_rates(eligible_terms(spark, tables_dir, d), d)


def cohort_timing_rates(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    d = run_date(as_of)
    return rates.cohort_timing_rates(renewal_classification(spark, tables_dir, d), d)


def cohort_count_matrix(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Terms per cohort with a count per renewal type, nothing hidden."""
    return rates.cohort_counts(renewal_classification(spark, tables_dir, as_of))


def detailed_renewal_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """The monthly report: one row per category and expiry cohort with percent labels."""
    d = run_date(as_of)
    return rates.detailed_renewal_report(renewal_classification(spark, tables_dir, d), d)


def detailed_report_zero_filled(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """The monthly report with mature empty buckets printed as ``0.0%``."""
    d = run_date(as_of)
    return rates.detailed_renewal_report(renewal_classification(spark, tables_dir, d), d, zero_fill=True)


def run_detailed_report(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date | str
) -> str:
    """Build the monthly report for ``as_of`` and write it as a CSV named after that date."""
    d = run_date(as_of)
    return write_report_csv(detailed_renewal_report(spark, tables_dir, d), out_dir, d)


def _classified_up_to(spark: SparkSession, tables_dir: str, dates: Sequence[dt.date]) -> DataFrame:
    last = max(dates)
    normalized, hot = normalized_history(spark, tables_dir)
    seq = sequence_terms(normalized, last, "report", hot)
    return classify_report(eligible_report_terms(seq, last, start=REPORT_START))


def report_backfill(
    spark: SparkSession,
    tables_dir: str,
    run_dates: Sequence[dt.date | str] = DEFAULT_BACKFILL_DATES,
) -> DataFrame:
    """The detailed report as it would have printed on each past run date.

    The terms are sequenced once: only the range cutoff and the age masks depend on the run
    date, and both are applied to the small cohort-count table.
    """
    dates = [run_date(d) for d in run_dates]
    return rates.report_for_dates(_classified_up_to(spark, tables_dir, dates), dates)


def run_report_backfill(
    spark: SparkSession, tables_dir: str, out_dir: str, run_dates: Sequence[dt.date | str]
) -> list[str]:
    """Write one dated CSV per run date of a backfill."""
    dates = [run_date(d) for d in run_dates]
    all_runs = report_backfill(spark, tables_dir, dates).persist()
    try:
        return [
            write_report_csv(all_runs.filter(F.col("as_of") == F.lit(d)).drop("as_of"), out_dir, d)
            for d in dates
        ]
    finally:
        all_runs.unpersist()


def report_restatement(
    spark: SparkSession,
    tables_dir: str,
    old_as_of: dt.date | str = dt.date(2019, 11, 16),
    new_as_of: dt.date | str = DEFAULT_BACKFILL_DATES[-1],
) -> DataFrame:
    """Report cells whose printed value changed between two run dates.

    Both runs come from one cohort-count table; the comparison is one aggregate per cohort
    and label column, so no self-join of the report is needed.
    """
    old, new = run_date(old_as_of), run_date(new_as_of)
    if not old < new:
        raise ValueError("old_as_of must be before new_as_of")
    both = rates.report_for_dates(_classified_up_to(spark, tables_dir, [old, new]), [old, new])
    cells = rates.cohort_label_cells(both)
    keyed = cells.groupBy("member_category", "expiration_date", "label_column").agg(
        F.max(F.when(F.col("as_of") == F.lit(old), F.col("label"))).alias("old_label"),
        F.max(F.when(F.col("as_of") == F.lit(new), F.col("label"))).alias("new_label"),
    )
    return keyed.filter(
        F.col("old_label").isNotNull()
        & F.col("new_label").isNotNull()
        & (F.col("old_label") != F.col("new_label"))
    )


def report_cutoff(as_of: dt.date | str | None = None) -> dt.date:
    """Cutoff of a run date: the last day of the month before it."""
    return last_day_of_prior_month(run_date(as_of))
