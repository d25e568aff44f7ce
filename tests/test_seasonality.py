"""Timing, seasonality and archived-report jobs against reference SQL and exact counterparts."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, duck, duck_rows, spark_rows, tables_dir
from pyspark.sql import functions as F

from renewlens.plans import seasonality as S
from renewlens.plans import seasonality_sql as Q

CASES = [
    ("legacy_term_sequence", S.legacy_term_sequence, Q.LEGACY_TERM_SEQUENCE_SQL),
    ("ever_renewed_rate", S.ever_renewed_rate, Q.EVER_RENEWED_RATE_SQL),
    ("legacy_timing_shares", S.legacy_timing_shares, Q.LEGACY_TIMING_SHARES_SQL),
    ("timing_points", S.timing_points, Q.TIMING_POINTS_SQL),
    ("timing_ecdf", S.timing_ecdf, Q.TIMING_ECDF_SQL),
    ("overview_terms", S.overview_terms, Q.OVERVIEW_TERMS_SQL),
    ("expirations_by_month", S.expirations_by_month, Q.EXPIRATIONS_BY_MONTH_SQL),
    ("outcome_counts", S.outcome_counts, Q.OUTCOME_COUNTS_SQL),
    ("outcomes_by_month", S.outcomes_by_month, Q.OUTCOMES_BY_MONTH_SQL),
    ("outcomes_by_month_year", S.outcomes_by_month_year, Q.OUTCOMES_BY_MONTH_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_seasonality_job_matches_sql(spark, scale, name, job, sql):
    d = tables_dir(scale)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(scale), sql), f"{name}@{scale}")


def test_ecdf_rises_to_one(spark):
    e = S.timing_ecdf(spark, tables_dir("sf0.01"))
    last = e.groupBy("member_category").agg(F.max("ecdf").alias("m")).collect()
    assert last and all(abs(r["m"] - 1.0) < 1e-12 for r in last)


def test_percentiles_within_rank_tolerance(spark):
    d = tables_dir("sf0.01")
    points = S.timing_points(spark, d).toPandas()
    got = S.timing_percentiles_approx(spark, d).toPandas()
    assert len(got) == 5 * points["member_category"].nunique()
    for _, r in got.iterrows():
        t = points.loc[points.member_category == r.member_category, "renewal_timing"]
        n = len(t)
        assert r.renewal_timing in set(t)
        n_le = int((t <= r.renewal_timing).sum())
        assert abs(n_le - r.percentile * n) <= 0.01 * n + 1


def test_approx_distinct_close_to_exact(spark):
    d = tables_dir("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in S.expirations_by_month(spark, d).collect()}
    approx = {(r[0], r[1]): r[2] for r in S.expirations_by_month_approx(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v < 100:
            assert approx[k] == v, k
        else:
            assert abs(approx[k] - v) <= 0.05 * v, k
