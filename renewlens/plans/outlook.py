"""Jobs that look ahead: whom to remind, how far recent cohorts still have to go, what goes with renewal."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.operators import completion as C
from renewlens.operators import engagement as E
from renewlens.operators import limits as L
from renewlens.operators import scoring as S
from renewlens.operators.links import link_accuracy, propose_members
from renewlens.operators.model import TRAIN_END, build_design
from renewlens.operators.rates import mature_terms
from renewlens.operators.terms import eligible_report_terms, raw_terms, sequence_terms
from renewlens.plans.history import cleaned_history, history_hot_keys, run_date
from renewlens.plans.model import exhibit_names, model_terms, renewal_model_features
from renewlens.plans.report import eligible_terms
from renewlens.sources import read_table
from renewlens.sources.writers import write_table


def _score(spark: SparkSession, tables_dir: str, terms: DataFrame, as_of: dt.date) -> DataFrame:
    """Terms with their chance of renewal, by the model fitted as of a run date."""
    design = build_design(renewal_model_features(spark, tables_dir, as_of), exhibit_names(spark, tables_dir))
    calendar = read_table(spark, tables_dir, "exhibit_calendar")  # a short list that does not grow
    runs = [(r["exhibit"], r["starts_on"], r["ends_on"]) for r in calendar.collect() if r["exhibit"] is not None]
    return S.score_terms(terms, L.fit_limits(design), runs, design.category_levels)


def renewal_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Every open, not yet renewed term with its chance of renewal, to choose whom to remind."""
    d = run_date(as_of)
    clean = cleaned_history(spark, tables_dir)
    terms = S.open_terms(sequence_terms(raw_terms(clean), d, "report", history_hot_keys(clean)), d)
    columns = ["row_id", "member_id", "expiration_date", "member_category2", "membership_year", "renewal_probability"]
    return _score(spark, tables_dir, terms, d).select(*columns)


def run_renewal_scores(spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date | str) -> str:
    """Write the scored terms to a new folder named after ``as_of``; ids stay text."""
    d = run_date(as_of)
    return write_table(renewal_scores(spark, tables_dir, d), os.path.join(out_dir, f"renewal_scores_{d.isoformat()}"))


def renewal_model_backtest(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The model's chances against what became of terms that expired after those it was fitted on."""
    d = run_date(as_of)
    later = mature_terms(model_terms(spark, tables_dir, d), d).filter(F.col("expiration_date") > F.lit(TRAIN_END))
    return S.backtest(_score(spark, tables_dir, later, d))


def censored_renewal_curve(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """How renewals build up after expiry, with recent cohorts counted as far as they were seen."""
    d = run_date(as_of)
    return C.censored_renewal_curve(eligible_terms(spark, tables_dir, d), d)


def late_entry_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewals per cohort at the last export, corrected for purchases that are entered late."""
    clean = cleaned_history(spark, tables_dir)
    exports = clean.select(F.to_date("exported_at").alias("day")).distinct()
    last = exports.agg(F.max("day")).first()[0] or run_date(None)
    entered = C.entered_terms(clean)
    seq = sequence_terms(entered.drop("known_on"), last, "report", history_hot_keys(clean))
    return C.late_entry_correction(eligible_report_terms(seq, last), C.completion_factors(entered, exports), last)


def term_engagement_features(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Mature report terms with giving, programme use and household as known at their expiry."""
    d = run_date(as_of)
    tables = (read_table(spark, tables_dir, n) for n in ("donations", "program_attendance", "household_children"))
    return E.term_engagement(mature_terms(eligible_terms(spark, tables_dir, d), d), *tables)


def engagement_odds_ratios(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Odds ratios of renewal for members who gave, took part, have children or are new."""
    design = E.engagement_design(term_engagement_features(spark, tables_dir, as_of))
    return L.finite_odds_ratios(spark, L.fit_limits(design))


def run_missing_id_links(clean: DataFrame, out_dir: str, known: DataFrame | None = None) -> DataFrame:
    """Write the links proposed for terms without an id to a new folder, and return them.

    With ``known`` ids of some of these rows, a report on how many of them were linked, and how
    many rightly, is written beside the links.
    """
    links = propose_members(clean)
    path = write_table(links, os.path.join(out_dir, "links"))
    links = clean.sparkSession.read.schema(links.schema).parquet(path)
    if known is not None:
        write_table(link_accuracy(links, known), os.path.join(out_dir, "accuracy"))
    return links
