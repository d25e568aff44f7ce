"""Reference SQL (DuckDB dialect) for the report jobs at their default run date, 2020-01-15.

Each statement reads the raw tables under their own names and states, independently of
the Spark code, what the matching job returns. The tests run them with DuckDB over the
same Parquet files and compare results row by row.
"""

from __future__ import annotations

_DATE = r"try_strptime(nullif(regexp_extract(trim({c}), '^(\d{{1,2}}/\d{{1,2}}/\d{{4}})', 1), ''), '%m/%d/%Y')::DATE"


def _d(c: str) -> str:
    return _DATE.format(c=c)


# The export cleaned and typed: trimmed text, empty text null, leading M/d/yyyy dates.
CLEAN_HISTORY_CTE = f"""
clean AS (
  SELECT export_row,
         nullif(trim(member_id), '') AS member_id,
         {_d("joined_on")} AS joined_date,
         {_d("renewed_on")} AS renewal_date,
         {_d("current_expires_on")} AS curr_expiration_date,
         {_d("expires_on")} AS expiration_date,
         nullif(trim(current_category), '') AS curr_member_category,
         nullif(trim(history_category), '') AS member_category,
         nullif(trim(gift_reference), '') AS gift_reference,
         nullif(trim(gift_recipient), '') AS gift_recipient,
         CAST(exported_at AS TIMESTAMP) AS exported_at
  FROM membership_history
)"""

# Gifted terms relabelled CEAP; one row per distinct six-column term, lowest export row.
NORMALIZED_CTE = """
normalized AS (
  SELECT min(export_row) AS row_id, member_id, joined_date, renewal_date,
         curr_expiration_date, expiration_date, member_category
  FROM (SELECT export_row, member_id, joined_date, renewal_date, curr_expiration_date,
               expiration_date,
               CASE WHEN gift_reference IS NOT NULL THEN 'CEAP' ELSE member_category END
                 AS member_category
        FROM clean)
  GROUP BY member_id, joined_date, renewal_date, curr_expiration_date, expiration_date,
           member_category
)"""


def sequenced_cte(source: str, as_of: str = "2020-01-15", name: str = "terms") -> str:
    """Report-rule sequence columns over ``source`` (a CTE with row_id and the term key)."""
    return f"""
{name}_w AS (
  SELECT *, lead(renewal_date) OVER w AS next_renewal,
         row_number() OVER w AS membership_year,
         count(*) OVER (PARTITION BY member_id) AS term_count
  FROM {source}
  WINDOW w AS (PARTITION BY member_id ORDER BY expiration_date ASC NULLS LAST, row_id)
),
{name} AS (
  SELECT row_id, member_id, joined_date, renewal_date, curr_expiration_date, expiration_date,
         member_category, next_renewal,
         CAST(date_diff('day', expiration_date, next_renewal) AS INTEGER) AS renewal_timing,
         CAST(CASE WHEN date_diff('day', expiration_date, next_renewal) <= 183 THEN 1 ELSE 0 END
              AS INTEGER) AS renewed,
         CAST(membership_year AS BIGINT) AS membership_year,
         CAST(term_count AS BIGINT) AS term_count,
         CAST(CASE WHEN expiration_date > DATE '{as_of}' THEN 1
                   WHEN expiration_date <= DATE '{as_of}' THEN 0 END AS INTEGER) AS future_expir
  FROM {name}_w
)"""


ELIGIBLE_CTE = """
eligible AS (
  SELECT * FROM terms
  WHERE regexp_full_match(member_id, '[0-9]+')
    AND coalesce(member_category NOT IN ('Corporate', 'SED'), TRUE)
    AND expiration_date BETWEEN DATE '2018-10-31' AND DATE '2019-12-31'
)"""

CLASSIFIED_CTE = """
classified AS (
  SELECT *, CASE WHEN renewal_timing <= 0 THEN 'On Time'
                 WHEN renewal_timing <= 31 THEN 'Less than 1 Month'
                 WHEN renewal_timing <= 183 THEN 'Late (w/in 6 mos)'
                 ELSE 'Never Renewed' END AS renew_type
  FROM eligible
)"""

MATURE_CTE = """
mature AS (SELECT * FROM eligible WHERE expiration_date < DATE '2019-07-01')"""

_REPORT_BASE = ",".join(
    [CLEAN_HISTORY_CTE, NORMALIZED_CTE, sequenced_cte("normalized"), ELIGIBLE_CTE, CLASSIFIED_CTE]
)

HISTORY_INGEST_SQL = f"WITH {CLEAN_HISTORY_CTE} SELECT * FROM clean"

HISTORY_NORMALIZE_SQL = f"WITH {CLEAN_HISTORY_CTE}, {NORMALIZED_CTE} SELECT * FROM normalized"

TERM_SEQUENCE_SQL = f"WITH {CLEAN_HISTORY_CTE}, {NORMALIZED_CTE}, {sequenced_cte('normalized')} SELECT * FROM terms"

ELIGIBLE_REPORT_TERMS_SQL = f"WITH {_REPORT_BASE} SELECT * EXCLUDE (renew_type) FROM classified"

RENEWAL_CLASSIFICATION_SQL = f"WITH {_REPORT_BASE} SELECT * FROM classified"


def _tenths(k: str, n: str) -> str:
    return f"CAST(round_even(1000.0 * ({k}) / ({n}), 0) AS BIGINT)"


def _label(k: str, n: str) -> str:
    t = _tenths(k, n)
    return f"(CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR) || '%')"


RENEWAL_RATE_BY_CATEGORY_SQL = f"""
WITH {_REPORT_BASE}, {MATURE_CTE}
SELECT member_category,
       {_tenths('sum(renewed)', 'count(*)')} / 10.0 AS renewal_rate,
       count(*) AS member_count,
       strftime(max(expiration_date), '%b-%Y') AS last_exp_month
FROM mature GROUP BY member_category"""

OVERALL_RENEWAL_RATE_SQL = f"""
WITH {_REPORT_BASE}, {MATURE_CTE}
SELECT CASE WHEN count(*) > 0 THEN {_tenths('sum(renewed)', 'count(*)')} / 10.0 END AS renewal_rate,
       count(*) AS member_count
FROM mature"""

FIRST_TERM_RENEWAL_RATE_SQL = f"""
WITH {_REPORT_BASE}, {MATURE_CTE}
SELECT member_category, CAST(CASE WHEN membership_year = 1 THEN 1 ELSE 0 END AS INTEGER) AS first_term,
       count(*) AS member_count, sum(renewed) AS renewed_count,
       {_tenths('sum(renewed)', 'count(*)')} / 10.0 AS renewal_rate
FROM mature GROUP BY 1, 2"""

TENURE_RENEWAL_RATES_SQL = f"""
WITH {_REPORT_BASE}, {MATURE_CTE}
SELECT member_category, CAST(least(membership_year, 4) AS INTEGER) AS tenure_band,
       count(*) AS member_count, sum(renewed) AS renewed_count,
       {_tenths('sum(renewed)', 'count(*)')} / 10.0 AS renewal_rate
FROM mature GROUP BY 1, 2"""

SEASONAL_RENEWAL_RATES_SQL = f"""
WITH {_REPORT_BASE}, {MATURE_CTE}
SELECT CAST(month(expiration_date) AS INTEGER) AS exp_month, member_category,
       count(*) AS member_count, sum(renewed) AS renewed_count,
       {_tenths('sum(renewed)', 'count(*)')} / 10.0 AS renewal_rate
FROM mature GROUP BY 1, 2"""

COHORT_TIMING_RATES_SQL = f"""
WITH {_REPORT_BASE},
c AS (SELECT member_category, expiration_date, renew_type, count(*) AS n
      FROM classified GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY member_category, expiration_date) AS cohort_total FROM c),
h AS (SELECT *, expiration_date > DATE '2020-01-15'
                OR (renew_type = 'Less than 1 Month' AND expiration_date > DATE '2020-01-15' - 31)
                OR (renew_type = 'Late (w/in 6 mos)' AND expiration_date > DATE '2020-01-15' - 183)
                AS hidden FROM t)
SELECT member_category, expiration_date, renew_type,
       CASE WHEN NOT hidden THEN n END AS member_count,
       CAST(cohort_total AS BIGINT) AS cohort_total,
       CASE WHEN NOT hidden THEN n / cohort_total END AS rate
FROM h"""

COHORT_COUNT_MATRIX_SQL = f"""
WITH {_REPORT_BASE}
SELECT member_category, expiration_date, count(*) AS members,
       count(*) FILTER (WHERE renew_type = 'On Time') AS on_time,
       count(*) FILTER (WHERE renew_type = 'Less than 1 Month') AS less_than_1_month,
       count(*) FILTER (WHERE renew_type = 'Late (w/in 6 mos)') AS late_within_6_mos,
       count(*) FILTER (WHERE renew_type = 'Never Renewed') AS never_renewed
FROM classified GROUP BY ALL"""


def detailed_report_sql(zero_fill: bool = False, as_of: str = "2020-01-15") -> str:
    """The printed report at ``as_of`` over classified terms up to that run date's cutoff."""
    shown_on = "NOT h_on" + ("" if zero_fill else " AND k_on > 0")
    shown_lt = "NOT h_lt" + ("" if zero_fill else " AND k_lt > 0")
    shown_late = "NOT h_late" + ("" if zero_fill else " AND k_late > 0")
    return f"""
WITH {_REPORT_BASE},
counts AS (
  SELECT member_category, expiration_date, count(*) AS members,
         count(*) FILTER (WHERE renew_type = 'On Time') AS k_on,
         count(*) FILTER (WHERE renew_type = 'Less than 1 Month') AS k_lt,
         count(*) FILTER (WHERE renew_type = 'Late (w/in 6 mos)') AS k_late
  FROM classified GROUP BY ALL),
flags AS (
  SELECT *, expiration_date > DATE '{as_of}' AS h_on,
         expiration_date > DATE '{as_of}' OR expiration_date > DATE '{as_of}' - 31 AS h_lt,
         expiration_date > DATE '{as_of}' OR expiration_date > DATE '{as_of}' - 183 AS h_late
  FROM counts)
SELECT member_category, expiration_date, strftime(expiration_date, '%b-%Y') AS exp_month, members,
       CASE WHEN {shown_on} THEN {_label('k_on', 'members')} ELSE '' END AS on_time,
       CASE WHEN {shown_lt} THEN {_label('k_lt', 'members')} ELSE '' END AS less_than_1_month,
       CASE WHEN {shown_late} THEN {_label('k_late', 'members')} ELSE '' END AS late_within_6_mos,
       CASE WHEN ({shown_on}) AND ({shown_lt}) AND ({shown_late})
            THEN {_label('k_on + k_lt + k_late', 'members')} ELSE '' END AS overall_rate
FROM flags"""


DETAILED_RENEWAL_REPORT_SQL = detailed_report_sql(zero_fill=False)
DETAILED_REPORT_ZERO_FILLED_SQL = detailed_report_sql(zero_fill=True)
