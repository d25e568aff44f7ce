"""Chances of renewal from the fitted model, and how they hold up on later terms."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import is_digit_id, not_in_keep_null
from renewlens.operators.limits import LimitFit
from renewlens.operators.model import MONTH_LEVELS, design_columns, term_predictors
from renewlens.operators.terms import MODEL_EXCLUDED

Run = tuple[str, dt.date, dt.date | None]
"""One run of an exhibit: its name, first and last day (none while it is still on show)."""


def open_terms(seq: DataFrame, as_of: dt.date) -> DataFrame:
    """Terms that the model covers, expire after ``as_of`` and have no later purchase yet."""
    return seq.filter(
        is_digit_id("member_id")
        & not_in_keep_null("member_category", MODEL_EXCLUDED)
        & (F.col("expiration_date") > F.lit(as_of))
        & F.col("next_renewal").isNull()
    )


def _on_show(exhibit: str, runs: Sequence[Run]) -> Column:
    """1 if a run of the exhibit covers the expiry date, which may be any day."""
    exp = F.col("expiration_date")
    spans = [(exp >= F.lit(a)) & (exp <= F.lit(b) if b else F.lit(True)) for name, a, b in runs if name == exhibit]
    return F.when(reduce(or_, spans, F.lit(False)), 1).otherwise(0)


def score_terms(terms: DataFrame, fit: LimitFit, runs: Sequence[Run], category_levels: Sequence[str]) -> DataFrame:
    """Add ``member_category2`` and ``renewal_probability`` (four decimals) to terms.

    The probability is null where the category is missing or none of the fitted terms had it.
    Predictors without a finite estimate count by their limit, which gives 0 or 1.
    """
    exhibits = sorted({name for name, _, _ in runs})
    named = terms.withColumns(term_predictors()).withColumns({f"_ex{i}": _on_show(e, runs) for i, e in enumerate(exhibits)})
    spec = design_columns(exhibits, sorted(MONTH_LEVELS), sorted(category_levels))
    if [n for n, _ in spec] != fit.names[1:]:
        raise ValueError("the model was fitted on other exhibits or categories")
    scores = fit.scores()
    score = reduce(add, (F.lit(b) * x for b, (_, x) in zip(scores[1:], spec, strict=True) if b), F.lit(scores[0]))
    chance = F.when(F.col("member_category2").isin(list(category_levels)), F.round(1 / (1 + F.exp(-score)), 4))
    return named.select(*terms.columns, "member_category2", chance.alias("renewal_probability"))


def backtest(scored: DataFrame) -> DataFrame:
    """Expected against actual renewals per month of expiry, for terms whose outcome is final.

    ``auc`` is the share of pairs of a renewed and another term in which the renewed one has
    the higher probability, equal ones counting half. It comes from counts per distinct
    probability, of which four decimals allow few, so no pairs are formed.
    """
    month = F.trunc("expiration_date", "month").alias("exp_month")
    p = F.col("renewal_probability")
    counts = scored.filter(p.isNotNull()).groupBy(month, p).agg(
        F.count("*").alias("terms"), F.sum("renewed").cast("long").alias("renewed")
    )
    lost = F.col("terms") - F.col("renewed")
    lower = Window.partitionBy("exp_month").orderBy("renewal_probability").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("beaten", F.coalesce(F.sum(lost).over(lower), F.lit(0)) + lost / 2)
    pairs = F.sum("renewed").cast("double") * F.sum(lost)
    return ranked.groupBy("exp_month").agg(
        F.sum("terms").alias("terms"),
        F.sum("renewed").alias("renewed_count"),
        F.sum(F.col("terms") * p).alias("expected_renewals"),
        (F.sum(F.col("renewed") * (1 - p) * (1 - p) + lost * p * p) / F.sum("terms")).alias("brier_score"),
        F.when(pairs > 0, F.sum(F.col("renewed") * F.col("beaten")) / pairs).alias("auc"),
    )
