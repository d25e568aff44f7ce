"""Timing, seasonality and archived-report jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from renewlens.operators import distributions, rates
from renewlens.operators import terms as T
from renewlens.plans.history import cleaned_history, history_hot_keys, run_date
from renewlens.plans.report import eligible_terms


def legacy_term_sequence(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Archived first report's terms: any later purchase renews, late-2018 expiries only."""
    clean = cleaned_history(spark, tables_dir)
    return T.legacy_terms(clean, run_date(as_of), history_hot_keys(clean))


def ever_renewed_rate(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return rates.ever_renewed_rate(legacy_term_sequence(spark, tables_dir, as_of))


def legacy_timing_shares(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    return rates.legacy_timing_shares(legacy_term_sequence(spark, tables_dir, as_of))


def timing_points(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Report terms renewed no earlier than 31 days before expiry, with their timing."""
    return distributions.timing_points(eligible_terms(spark, tables_dir, as_of))


def timing_ecdf(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return distributions.timing_ecdf(timing_points(spark, tables_dir, as_of))


def timing_percentiles_approx(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    percentiles: Sequence[float] = distributions.DEFAULT_PERCENTILES,
) -> DataFrame:
    return distributions.timing_percentiles_approx(
        timing_points(spark, tables_dir, as_of), percentiles
    )


def overview_terms(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Seasonality study's terms: filtered, then sequenced, closed terms given an outcome."""
    clean = cleaned_history(spark, tables_dir)
    return T.overview_terms(clean, run_date(as_of), history_hot_keys(clean))


def expirations_by_month(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return distributions.expirations_by_month(overview_terms(spark, tables_dir, as_of))


def expirations_by_month_approx(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    return distributions.expirations_by_month_approx(overview_terms(spark, tables_dir, as_of))


def outcome_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return distributions.outcome_counts(overview_terms(spark, tables_dir, as_of))


def outcomes_by_month(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return distributions.outcomes_by_month(overview_terms(spark, tables_dir, as_of))


def outcomes_by_month_year(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, before_year: int = 2019
) -> DataFrame:
    return distributions.outcomes_by_month_year(overview_terms(spark, tables_dir, as_of), before_year)
