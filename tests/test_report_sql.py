"""The report jobs against their reference SQL, at two scales and on the dirty copy."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

from renewlens.plans import report, report_sql

CASES = [
    ("history_ingest", report.history_ingest, report_sql.HISTORY_INGEST_SQL),
    ("history_normalize", report.history_normalize, report_sql.HISTORY_NORMALIZE_SQL),
    ("term_sequence", report.term_sequence, report_sql.TERM_SEQUENCE_SQL),
    ("eligible_report_terms", report.eligible_terms, report_sql.ELIGIBLE_REPORT_TERMS_SQL),
    ("renewal_classification", report.renewal_classification, report_sql.RENEWAL_CLASSIFICATION_SQL),
    ("renewal_rate_by_category", report.renewal_rate_by_category, report_sql.RENEWAL_RATE_BY_CATEGORY_SQL),
    ("overall_renewal_rate", report.overall_renewal_rate, report_sql.OVERALL_RENEWAL_RATE_SQL),
    ("first_term_renewal_rate", report.first_term_renewal_rate, report_sql.FIRST_TERM_RENEWAL_RATE_SQL),
    ("tenure_renewal_rates", report.tenure_renewal_rates, report_sql.TENURE_RENEWAL_RATES_SQL),
    ("seasonal_renewal_rates", report.seasonal_renewal_rates, report_sql.SEASONAL_RENEWAL_RATES_SQL),
    ("cohort_timing_rates", report.cohort_timing_rates, report_sql.COHORT_TIMING_RATES_SQL),
    ("cohort_count_matrix", report.cohort_count_matrix, report_sql.COHORT_COUNT_MATRIX_SQL),
    ("detailed_renewal_report", report.detailed_renewal_report, report_sql.DETAILED_RENEWAL_REPORT_SQL),
    (
        "detailed_report_zero_filled",
        report.detailed_report_zero_filled,
        report_sql.DETAILED_REPORT_ZERO_FILLED_SQL,
    ),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_job_matches_sql(spark, scale, name, job, sql):
    d = tables_dir(scale)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(scale), sql), f"{name}@{scale}")
