"""Reference SQL (DuckDB dialect) for the timing, seasonality and archived-report jobs.

All statements use the default run date 2020-01-15 and before-year 2019.
"""

from __future__ import annotations

from renewlens.plans.report_sql import (
    CLASSIFIED_CTE,
    CLEAN_HISTORY_CTE,
    ELIGIBLE_CTE,
    NORMALIZED_CTE,
    sequenced_cte,
)


def _tenths(k: str, n: str) -> str:
    return f"CAST(round_even(1000.0 * ({k}) / ({n}), 0) AS BIGINT)"


_WINDOW = "WINDOW w AS (PARTITION BY member_id ORDER BY expiration_date ASC NULLS LAST, row_id)"

# Archived report: no relabel or de-duplication; any later purchase renews.
LEGACY_CTE = f"""
legacy_src AS (
  SELECT export_row AS row_id, member_id, renewal_date, expiration_date, member_category FROM clean),
legacy_w AS (
  SELECT *, lead(renewal_date) OVER w AS next_renewal, row_number() OVER w AS membership_year,
         count(*) OVER (PARTITION BY member_id) AS term_count
  FROM legacy_src {_WINDOW}),
legacy AS (
  SELECT row_id, member_id, renewal_date, expiration_date, member_category, next_renewal,
         CAST(date_diff('day', expiration_date, next_renewal) AS INTEGER) AS renewal_timing,
         CAST(CASE WHEN next_renewal IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS renewed,
         CAST(membership_year AS BIGINT) AS membership_year, CAST(term_count AS BIGINT) AS term_count,
         CAST(CASE WHEN next_renewal IS NULL AND expiration_date > DATE '2020-01-15' - 30 THEN 1 ELSE 0 END
              AS INTEGER) AS future_expir
  FROM legacy_w
  WHERE regexp_full_match(member_id, '[0-9]+') AND member_category IS NOT NULL
    AND member_category <> 'Corporate'
    AND expiration_date BETWEEN DATE '2018-10-31' AND DATE '2018-12-31')"""

LEGACY_TERM_SEQUENCE_SQL = f"WITH {CLEAN_HISTORY_CTE}, {LEGACY_CTE} SELECT * FROM legacy"

EVER_RENEWED_RATE_SQL = f"""
WITH {CLEAN_HISTORY_CTE}, {LEGACY_CTE}
SELECT member_category, {_tenths('sum(renewed)', 'count(*)')} / 10.0 AS renewal_rate,
       count(*) AS member_count
FROM legacy GROUP BY future_expir, member_category"""

LEGACY_TIMING_SHARES_SQL = f"""
WITH {CLEAN_HISTORY_CTE}, {LEGACY_CTE},
typed AS (
  SELECT member_category,
         CASE WHEN renewal_timing IS NULL THEN 'Never Renewed'
              WHEN renewal_timing <= 30 THEN 'On Time'
              WHEN renewal_timing <= 180 THEN 'Late (w/in 6 mos)'
              ELSE 'Re-joined (after 6 mos)' END AS renew_type
  FROM legacy WHERE future_expir = 0),
c AS (SELECT member_category, renew_type, count(*) AS occur FROM typed GROUP BY ALL),
t AS (SELECT *, sum(occur) OVER (PARTITION BY member_category) AS total FROM c)
SELECT member_category, renew_type, occur, CAST(total AS BIGINT) AS total,
       {_tenths('occur', 'total')} / 10.0 AS renewal_rate
FROM t"""

_REPORT_BASE = ",".join(
    [CLEAN_HISTORY_CTE, NORMALIZED_CTE, sequenced_cte("normalized"), ELIGIBLE_CTE, CLASSIFIED_CTE]
)

POINTS_CTE = """
points AS (
  SELECT row_id, member_category, renewal_timing FROM eligible
  WHERE renewal_timing IS NOT NULL AND renewal_timing >= -31
    AND expiration_date >= DATE '2018-10-31'
    AND member_category IS NOT NULL AND member_category <> 'SED')"""

TIMING_POINTS_SQL = f"WITH {_REPORT_BASE}, {POINTS_CTE} SELECT * FROM points"

TIMING_ECDF_SQL = f"""
WITH {_REPORT_BASE}, {POINTS_CTE},
c AS (SELECT member_category, renewal_timing, count(*) AS n FROM points GROUP BY ALL),
r AS (SELECT member_category, renewal_timing,
             sum(n) OVER (PARTITION BY member_category ORDER BY renewal_timing
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_at_or_below,
             sum(n) OVER (PARTITION BY member_category) AS category_rows
      FROM c)
SELECT member_category, renewal_timing, CAST(rows_at_or_below AS BIGINT) AS rows_at_or_below,
       CAST(category_rows AS BIGINT) AS category_rows, rows_at_or_below / category_rows AS ecdf
FROM r"""

# Seasonality study: filter first, then sequence; outcomes on closed terms only.
OVERVIEW_CTE = f"""
ov_src AS (
  SELECT export_row AS row_id, member_id, renewal_date, expiration_date, member_category FROM clean
  WHERE regexp_full_match(member_id, '[0-9]+') AND member_category IS NOT NULL
    AND member_category <> 'Corporate'),
ov_w AS (
  SELECT *, row_number() OVER w AS membership_year, count(*) OVER (PARTITION BY member_id) AS term_count,
         lead(renewal_date) OVER w AS next_renewal
  FROM ov_src {_WINDOW}),
ov_t AS (
  SELECT *, CAST(date_diff('day', expiration_date, next_renewal) AS INTEGER) AS renewal_timing,
         CAST(CASE WHEN next_renewal IS NULL AND expiration_date > DATE '2020-01-15' - 30 THEN 1
                   WHEN next_renewal IS NULL AND expiration_date IS NULL THEN NULL
                   ELSE 0 END AS INTEGER) AS future_expir
  FROM ov_w),
ov AS (
  SELECT row_id, member_id, renewal_date, expiration_date, member_category,
         CAST(membership_year AS BIGINT) AS membership_year, CAST(term_count AS BIGINT) AS term_count,
         next_renewal, renewal_timing, future_expir,
         CAST(month(expiration_date) AS INTEGER) AS renew_month,
         CASE WHEN future_expir = 0 THEN
           CASE WHEN renewal_timing IS NULL AND membership_year = 1 THEN 'NeverRenew'
                WHEN renewal_timing <= 30 THEN 'OnTime'
                WHEN renewal_timing <= 180 THEN 'Late'
                ELSE 'RenewTooLate_Didnt' END END AS renew_type
  FROM ov_t)"""

OVERVIEW_TERMS_SQL = f"WITH {CLEAN_HISTORY_CTE}, {OVERVIEW_CTE} SELECT * FROM ov"

EXPIRATIONS_BY_MONTH_SQL = f"""
WITH {CLEAN_HISTORY_CTE}, {OVERVIEW_CTE}
SELECT renew_month, member_category, count(DISTINCT member_id) AS members FROM ov GROUP BY ALL"""

OUTCOME_COUNTS_SQL = f"""
WITH {CLEAN_HISTORY_CTE}, {OVERVIEW_CTE}
SELECT renew_type, count(*) AS terms FROM ov WHERE future_expir = 0 GROUP BY ALL"""

OUTCOMES_BY_MONTH_SQL = f"""
WITH {CLEAN_HISTORY_CTE}, {OVERVIEW_CTE},
c AS (SELECT renew_month, renew_type, count(DISTINCT member_id) AS members
      FROM ov WHERE future_expir = 0 GROUP BY ALL)
SELECT renew_month, renew_type, members, members / sum(members) OVER (PARTITION BY renew_month) AS share
FROM c"""

OUTCOMES_BY_MONTH_YEAR_SQL = f"""
WITH {CLEAN_HISTORY_CTE}, {OVERVIEW_CTE},
c AS (SELECT renew_month, CAST(year(expiration_date) AS INTEGER) AS renew_year, renew_type,
             count(DISTINCT member_id) AS members
      FROM ov WHERE future_expir = 0 AND year(expiration_date) < 2019 GROUP BY ALL)
SELECT renew_month, renew_year, renew_type, members,
       members / sum(members) OVER (PARTITION BY renew_month, renew_year) AS share
FROM c"""
