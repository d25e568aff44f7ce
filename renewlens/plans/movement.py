"""Jobs on membership movement, from the sequenced terms of a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from renewlens.operators import movement
from renewlens.operators.rates import mature_terms
from renewlens.operators.terms import eligible_report_terms, sequence_terms
from renewlens.plans.history import normalized_history, run_date
from renewlens.plans.report import term_sequence


def membership_roll_forward(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Monthly movement from opening to closing members."""
    return movement.membership_roll_forward(term_sequence(spark, tables_dir, as_of), run_date(as_of))


def cohort_survival(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Share of each join cohort that is still a member after each full year."""
    return movement.cohort_survival(term_sequence(spark, tables_dir, as_of), run_date(as_of))


def category_transitions(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Category of the term that follows each mature report term, or none."""
    d = run_date(as_of)
    normalized, hot = normalized_history(spark, tables_dir)
    seq = sequence_terms(normalized, d, "report", hot, next_category=True)
    return movement.category_transitions(mature_terms(eligible_report_terms(seq, d), d))


def membership_spells(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Unbroken membership periods per member with their length in days."""
    return movement.membership_spells(term_sequence(spark, tables_dir, as_of), run_date(as_of))
