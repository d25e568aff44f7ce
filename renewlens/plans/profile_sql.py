"""Reference SQL (DuckDB dialect) for the member profile and data-quality jobs.

The profile statement is written as a chain of outer joins over the per-member summaries,
a different shape from the Spark job, so the two check each other. Run date 2020-01-15.
"""

from __future__ import annotations

from renewlens.plans.report_sql import (
    _REPORT_BASE,
    CLEAN_HISTORY_CTE,
    MATURE_CTE,
    NORMALIZED_CTE,
    _tenths,
    sequenced_cte,
)


def _c(col: str) -> str:
    return f"nullif(trim({col}), '')"


DONATIONS_CTE = f"""
gifts AS (
  SELECT {_c('member_id')} AS member_id, gift_id, max(amount) AS amount FROM donations
  WHERE {_c('member_id')} IS NOT NULL GROUP BY 1, 2),
don AS (
  SELECT member_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_lifetime_donations,
         count(gift_id) AS number_of_donations
  FROM gifts GROUP BY 1)"""

DONATION_SUMMARY_SQL = f"WITH {DONATIONS_CTE} SELECT * FROM don"

ADDRESSES_CTE = f"""
addr AS (SELECT {_c('member_id')} AS member_id, {_c('city')} AS city, {_c('state')} AS state,
                {_c('zip')} AS zip FROM member_addresses),
postal AS (SELECT {_c('zip')} AS zip, {_c('county')} AS county, latitude, longitude FROM postal_areas
           WHERE {_c('zip')} IS NOT NULL),
enriched AS (
  SELECT a.member_id, a.city, a.state, a.zip, p.county, p.latitude, p.longitude
  FROM addr a LEFT JOIN postal p ON a.zip = p.zip),
fixes AS (SELECT {_c('member_id')} AS member_id, {_c('zip')} AS zip, {_c('city')} AS city,
                 {_c('state')} AS state, {_c('county')} AS county, {_c('country')} AS country,
                 latitude, longitude FROM address_fixes),
fixed AS (
  SELECT e.member_id, coalesce(f.city, e.city) AS city, coalesce(f.state, e.state) AS state,
         coalesce(f.zip, e.zip) AS zip, coalesce(f.county, e.county) AS county,
         coalesce(f.latitude, e.latitude) AS latitude, coalesce(f.longitude, e.longitude) AS longitude,
         f.country AS country
  FROM enriched e LEFT JOIN fixes f ON e.member_id = f.member_id),
corrected AS (
  SELECT *, CAST(CASE WHEN county IS NULL THEN 1 ELSE 0 END AS INTEGER) AS unmatched FROM fixed
  WHERE NOT (member_id IS NULL AND city IS NULL AND state IS NULL AND zip IS NULL AND county IS NULL
             AND latitude IS NULL AND longitude IS NULL AND country IS NULL))"""

ENRICH_ADDRESSES_SQL = f"WITH {ADDRESSES_CTE} SELECT * FROM enriched"
CORRECT_ADDRESSES_SQL = f"WITH {ADDRESSES_CTE} SELECT * FROM corrected"

SCHOLARSHIPS_CTE = f"""
sch AS (SELECT DISTINCT {_c('member_id')} AS member_id, 1 AS scholarship_member FROM scholarship_awards
        WHERE {_c('member_id')} IS NOT NULL)"""

SCHOLARSHIP_FLAGS_SQL = f"WITH {SCHOLARSHIPS_CTE} SELECT * FROM sch"


def _any(cond: str) -> str:
    return f"CAST(max(CASE WHEN {cond} THEN 1 ELSE 0 END) AS INTEGER)"


PARTICIPATION_CTE = f"""
att AS (SELECT {_c('member_id')} AS member_id, trim(year_label) AS y, trim(program) AS p
        FROM program_attendance),
part AS (
  SELECT member_id,
         {_any("y IN ('17', '17+18', '17+19', '17+18+19')")} AS participate_2017,
         {_any("y IN ('18', '17+18', '18+19', '17+18+19')")} AS participate_2018,
         {_any("y IN ('19', '18+19', '17+19', '17+18+19')")} AS participate_2019,
         {_any("p = 'Birthday Party'")} AS birthday_party,
         {_any("p = 'Science Lab'")} AS labs,
         {_any("p = 'Preschool Program'")} AS preschool_prog,
         {_any("p = 'Homeschool Program'")} AS homeschool_prog
  FROM att WHERE member_id IS NOT NULL GROUP BY 1)"""

PARTICIPATION_FLAGS_SQL = f"WITH {PARTICIPATION_CTE} SELECT * FROM part"

_YY = r"'^(\d{1,2})/(\d{1,2})/(\d{2})(\D|$)'"

HOUSEHOLD_CTE = f"""
kids_raw AS (
  SELECT {_c('member_id')} AS member_id, child_age,
         nullif(regexp_extract(trim(expires_on), {_YY}, 1), '') AS m,
         regexp_extract(trim(expires_on), {_YY}, 2) AS dd,
         TRY_CAST(nullif(regexp_extract(trim(expires_on), {_YY}, 3), '') AS INTEGER) AS yy
  FROM household_children),
kids AS (
  SELECT member_id, child_age,
         CASE WHEN m IS NOT NULL THEN try_strptime(
           m || '/' || dd || '/' || CAST(CASE WHEN yy <= 68 THEN 2000 + yy ELSE 1900 + yy END AS VARCHAR),
           '%m/%d/%Y')::DATE END AS d
  FROM kids_raw WHERE member_id IS NOT NULL),
latest_kid_date AS (SELECT member_id, max(d) AS d FROM kids WHERE d IS NOT NULL GROUP BY 1),
hh AS (
  SELECT k.member_id,
         count(*) FILTER (WHERE child_age BETWEEN -1 AND 4) AS age_group1,
         count(*) FILTER (WHERE child_age BETWEEN 5 AND 10) AS age_group2,
         count(*) FILTER (WHERE child_age BETWEEN 11 AND 13) AS age_group3,
         count(*) FILTER (WHERE child_age BETWEEN 14 AND 18) AS age_group4,
         count(*) FILTER (WHERE child_age >= 19) AS age_group5,
         count(*) AS total_kids
  FROM kids k JOIN latest_kid_date l ON k.member_id = l.member_id AND k.d = l.d
  GROUP BY 1)"""

HOUSEHOLD_AGE_BANDS_SQL = f"WITH {HOUSEHOLD_CTE} SELECT * FROM hh"

SURROGATE_CTE = """
na_dates AS (
  SELECT joined_date, row_number() OVER (ORDER BY joined_date) AS n
  FROM (SELECT DISTINCT joined_date FROM normalized
        WHERE member_id IS NULL AND joined_date IS NOT NULL)),
surrogated AS (
  SELECT t.row_id,
         CASE WHEN t.member_id IS NULL AND nd.n IS NOT NULL THEN printf('NA-%03d', nd.n)
              ELSE t.member_id END AS member_id,
         t.joined_date, t.renewal_date, t.curr_expiration_date, t.expiration_date, t.member_category
  FROM normalized t LEFT JOIN na_dates nd
    ON t.member_id IS NULL AND t.joined_date = nd.joined_date)"""

_PROFILE_TERMS = ",".join([CLEAN_HISTORY_CTE, NORMALIZED_CTE, SURROGATE_CTE, sequenced_cte("surrogated", name="pterms")])

SURROGATE_MEMBER_IDS_SQL = f"WITH {CLEAN_HISTORY_CTE}, {NORMALIZED_CTE}, {SURROGATE_CTE} SELECT * FROM surrogated"

PROFILE_TERM_SEQUENCE_SQL = f"WITH {_PROFILE_TERMS} SELECT * FROM pterms"

LATEST_CTE = """
pk AS (SELECT * FROM pterms WHERE member_id IS NOT NULL),
pm AS (SELECT member_id, max(membership_year) AS my, max(expiration_date) AS me FROM pk GROUP BY 1),
pcat AS (
  SELECT pk.member_id, pk.member_category,
         row_number() OVER (PARTITION BY pk.member_id ORDER BY pk.membership_year) AS rn
  FROM pk JOIN pm ON pk.member_id = pm.member_id AND pk.expiration_date = pm.me),
lm AS (
  SELECT pm.member_id, pm.my AS membership_year, j.joined_date, pm.me AS expiration_date,
         c.member_category
  FROM pm LEFT JOIN pk j ON j.member_id = pm.member_id AND j.membership_year = pm.my
  LEFT JOIN pcat c ON c.member_id = pm.member_id AND c.rn = 1)"""

BEHAVIOUR_CTE = """
rb0 AS (
  SELECT member_id, count(renewal_timing) AS known_time_renewed,
         count(*) FILTER (WHERE renewal_timing IS NULL) - 1 AS unknown_renewal_time,
         count(*) FILTER (WHERE renewal_timing <= 0) AS times_ontime,
         count(*) FILTER (WHERE renewal_timing > 0) AS times_late
  FROM pterms WHERE member_id IS NOT NULL GROUP BY 1),
rb AS (
  SELECT member_id, known_time_renewed, unknown_renewal_time,
         known_time_renewed + unknown_renewal_time AS total_renewed_times, times_ontime, times_late,
         CASE WHEN times_ontime + times_late > 0 THEN times_ontime / (times_ontime + times_late) ELSE 0.0 END
           AS percent_ontime,
         CASE WHEN times_ontime + times_late > 0 THEN times_late / (times_ontime + times_late) ELSE 0.0 END
           AS percent_late
  FROM rb0)"""

LATEST_MEMBERSHIP_SQL = f"WITH {_PROFILE_TERMS}, {LATEST_CTE} SELECT * FROM lm"
RENEWAL_BEHAVIOUR_SQL = f"WITH {_PROFILE_TERMS}, {BEHAVIOUR_CTE} SELECT * FROM rb"


def _z(expr: str) -> str:
    return f"coalesce({expr}, 0)"


PROFILE_CTE = f"""
{_PROFILE_TERMS}, {LATEST_CTE}, {BEHAVIOUR_CTE}, {DONATIONS_CTE}, {ADDRESSES_CTE},
{SCHOLARSHIPS_CTE}, {PARTICIPATION_CTE}, {HOUSEHOLD_CTE},
roster AS (SELECT member_id FROM corrected WHERE member_id IS NOT NULL
           UNION SELECT member_id FROM don),
ids AS (SELECT member_id FROM roster UNION SELECT member_id FROM hh
        UNION SELECT member_id FROM lm UNION SELECT member_id FROM rb),
profile AS (
  SELECT ids.member_id, a.zip, a.city, a.state, a.county, a.country, a.latitude, a.longitude,
         coalesce(d.total_lifetime_donations, CAST(0 AS DECIMAL(28, 2))) AS total_lifetime_donations,
         {_z('d.number_of_donations')} AS number_of_donations,
         CASE WHEN r.member_id IS NOT NULL THEN {_z('s.scholarship_member')} END AS scholarship_member,
         {", ".join(f"CASE WHEN r.member_id IS NOT NULL THEN {_z('p.' + c)} ELSE 0 END AS {c}" for c in
                    ["participate_2017", "participate_2018", "participate_2019", "birthday_party", "labs",
                     "preschool_prog", "homeschool_prog"])},
         {", ".join(f"{_z('h.' + c)} AS {c}" for c in
                    ["age_group1", "age_group2", "age_group3", "age_group4", "age_group5", "total_kids"])},
         lm.membership_year, lm.joined_date, lm.expiration_date, lm.member_category,
         rb.known_time_renewed, rb.unknown_renewal_time, rb.total_renewed_times, rb.times_ontime,
         rb.times_late, coalesce(rb.percent_ontime, 0.0) AS percent_ontime,
         coalesce(rb.percent_late, 0.0) AS percent_late
  FROM ids
  LEFT JOIN roster r ON r.member_id = ids.member_id
  LEFT JOIN (SELECT * FROM corrected WHERE member_id IS NOT NULL) a ON a.member_id = ids.member_id
  LEFT JOIN don d ON d.member_id = ids.member_id
  LEFT JOIN sch s ON s.member_id = ids.member_id
  LEFT JOIN part p ON p.member_id = ids.member_id
  LEFT JOIN hh h ON h.member_id = ids.member_id
  LEFT JOIN lm ON lm.member_id = ids.member_id
  LEFT JOIN rb ON rb.member_id = ids.member_id)"""

MEMBER_PROFILE_SQL = f"WITH {PROFILE_CTE} SELECT * FROM profile"

COUNTY_MEMBER_COUNTS_SQL = f"""
WITH {PROFILE_CTE}
SELECT county, count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (WHERE number_of_donations > 0) AS donors
FROM profile GROUP BY county"""


def key_audit_sql(table: str, column: str) -> str:
    return f"""
WITH k AS (SELECT {_c(column)} AS k FROM {table}),
c AS (SELECT k, count(*) AS n FROM k GROUP BY k)
SELECT CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS repeated_key_rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS missing_key_rows
FROM c"""


ADDRESS_KEY_AUDIT_SQL = key_audit_sql("member_addresses", "member_id")
POSTAL_KEY_AUDIT_SQL = key_audit_sql("postal_areas", "zip")
CHILDREN_KEY_AUDIT_SQL = key_audit_sql("household_children", "member_id")

HISTORY_TERM_KEY_AUDIT_SQL = f"""
WITH {CLEAN_HISTORY_CTE}, {NORMALIZED_CTE},
c AS (SELECT member_id, expiration_date, count(*) AS n,
             bool_or(member_id IS NULL OR expiration_date IS NULL) AS missing
      FROM normalized GROUP BY 1, 2)
SELECT CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS repeated_key_rows,
       CAST(coalesce(sum(n) FILTER (WHERE missing), 0) AS BIGINT) AS missing_key_rows
FROM c"""

DUPLICATE_TERM_PAIRS_SQL = f"""
WITH {CLEAN_HISTORY_CTE}, {NORMALIZED_CTE}
SELECT member_id, expiration_date, count(*) AS term_rows,
       count(*) FILTER (WHERE member_category = 'CEAP') AS ceap_rows,
       list_sort(list_distinct(list(member_category))) AS categories
FROM normalized WHERE member_id IS NOT NULL AND expiration_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""

ID_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT member_id,
         CASE WHEN member_id IS NULL THEN 'null'
              WHEN trim(member_id) = '' THEN 'blank'
              WHEN trim(member_id) <> member_id AND regexp_full_match(trim(member_id), '[0-9]+') THEN 'padded'
              WHEN regexp_full_match(member_id, '[0-9]+') AND length(member_id) = 9 THEN 'digits'
              WHEN regexp_full_match(member_id, '[0-9]+') THEN 'short_digits'
              ELSE 'other' END AS id_class
  FROM membership_history)
SELECT id_class, count(*) AS rows,
       count(DISTINCT member_id) + max(CASE WHEN member_id IS NULL THEN 1 ELSE 0 END) AS distinct_ids
FROM c GROUP BY id_class"""


def _date_audit(col: str) -> str:
    d = (
        rf"try_strptime(nullif(regexp_extract(trim({col}), '^(\d{{1,2}}/\d{{1,2}}/\d{{4}})', 1), ''),"
        r" '%m/%d/%Y')::DATE"
    )
    return f"""
SELECT '{col}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {_c(col)} IS NULL) AS null_text,
       count(*) FILTER (WHERE {_c(col)} IS NOT NULL AND {d} IS NULL) AS unparsed,
       count(*) FILTER (WHERE {d} IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE {d} IS NOT NULL AND {d} <> last_day({d})) AS not_month_end
FROM membership_history"""


DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    _date_audit(c) for c in ["joined_on", "renewed_on", "current_expires_on", "expires_on"]
)

DONATION_VALIDATION_SQL = f"""
SELECT 'missing_member' AS check_name, count(*) FILTER (WHERE {_c('member_id')} IS NULL) AS failing_rows,
       count(*) AS rows FROM donations
UNION ALL
SELECT 'missing_amount', count(*) FILTER (WHERE amount IS NULL), count(*) FROM donations
UNION ALL
SELECT 'negative_amount', count(*) FILTER (WHERE amount < 0), count(*) FROM donations
UNION ALL
SELECT 'repeated_gift', count(*) - count(DISTINCT gift_id), count(*) FROM donations"""


def _ids(table: str) -> str:
    return f"SELECT '{table}' AS source, {_c('member_id')} AS id FROM {table}"


ROSTER_COVERAGE_SQL = f"""
WITH all_ids AS (
  {" UNION ALL ".join(_ids(t) for t in ["membership_history", "donations", "member_addresses",
                                         "scholarship_awards", "program_attendance", "household_children"])}),
hist AS (SELECT DISTINCT {_c('member_id')} AS id FROM membership_history WHERE {_c('member_id')} IS NOT NULL)
SELECT source, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT id) FILTER (WHERE id IN (SELECT id FROM hist)) AS in_history,
       count(*) FILTER (WHERE id IS NULL) AS rows_without_id
FROM all_ids GROUP BY source"""

COUNTY_RENEWAL_RATES_SQL = f"""
WITH {_REPORT_BASE}, {MATURE_CTE}, {ADDRESSES_CTE},
counties AS (SELECT DISTINCT member_id, county FROM corrected WHERE member_id IS NOT NULL)
SELECT c.county, m.member_category, count(*) AS member_count, sum(m.renewed) AS renewed_count,
       {_tenths('sum(m.renewed)', 'count(*)')} / 10.0 AS renewal_rate
FROM mature m LEFT JOIN counties c ON m.member_id = c.member_id
GROUP BY 1, 2"""

DONOR_RENEWAL_RATES_SQL = f"""
WITH {_REPORT_BASE}, {MATURE_CTE},
gift_months AS (
  SELECT DISTINCT {_c('member_id')} AS member_id, CAST(date_trunc('month', gift_date) AS DATE) AS gm
  FROM donations WHERE {_c('member_id')} IS NOT NULL AND gift_date IS NOT NULL),
flagged AS (
  SELECT m.member_category, m.renewed,
         CASE WHEN EXISTS (
           SELECT 1 FROM gift_months g
           WHERE g.member_id = m.member_id
             AND g.gm BETWEEN CAST(date_trunc('month', m.expiration_date) - INTERVAL 12 MONTH AS DATE)
                          AND CAST(date_trunc('month', m.expiration_date) AS DATE)) THEN 1 ELSE 0 END AS gift_before
  FROM mature m)
SELECT member_category, CAST(gift_before AS INTEGER) AS gift_before, count(*) AS member_count,
       sum(renewed) AS renewed_count, {_tenths('sum(renewed)', 'count(*)')} / 10.0 AS renewal_rate
FROM flagged GROUP BY 1, 2"""
