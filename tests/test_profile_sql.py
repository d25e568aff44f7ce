"""Member profile and data-quality jobs against their reference SQL."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

from renewlens.plans import profile as P
from renewlens.plans import profile_sql as Q

CASES = [
    ("donation_summary", P.donation_summary, Q.DONATION_SUMMARY_SQL),
    ("enrich_addresses", P.enrich_addresses, Q.ENRICH_ADDRESSES_SQL),
    ("correct_addresses", P.correct_addresses, Q.CORRECT_ADDRESSES_SQL),
    ("scholarship_flags", P.scholarship_flags, Q.SCHOLARSHIP_FLAGS_SQL),
    ("participation_flags", P.participation_flags, Q.PARTICIPATION_FLAGS_SQL),
    ("household_age_bands", P.household_age_bands, Q.HOUSEHOLD_AGE_BANDS_SQL),
    ("surrogate_member_ids", P.surrogate_member_ids, Q.SURROGATE_MEMBER_IDS_SQL),
    ("profile_term_sequence", P.profile_term_sequence, Q.PROFILE_TERM_SEQUENCE_SQL),
    ("latest_membership", P.latest_membership, Q.LATEST_MEMBERSHIP_SQL),
    ("renewal_behaviour", P.renewal_behaviour, Q.RENEWAL_BEHAVIOUR_SQL),
    ("member_profile", P.member_profile, Q.MEMBER_PROFILE_SQL),
    ("county_member_counts", P.county_member_counts, Q.COUNTY_MEMBER_COUNTS_SQL),
    ("county_renewal_rates", P.county_renewal_rates, Q.COUNTY_RENEWAL_RATES_SQL),
    ("donor_renewal_rates", P.donor_renewal_rates, Q.DONOR_RENEWAL_RATES_SQL),
    ("address_key_audit", P.address_key_audit, Q.ADDRESS_KEY_AUDIT_SQL),
    ("postal_key_audit", P.postal_key_audit, Q.POSTAL_KEY_AUDIT_SQL),
    ("children_key_audit", P.children_key_audit, Q.CHILDREN_KEY_AUDIT_SQL),
    ("history_term_key_audit", P.history_term_key_audit, Q.HISTORY_TERM_KEY_AUDIT_SQL),
    ("duplicate_term_pairs", P.duplicate_term_pairs, Q.DUPLICATE_TERM_PAIRS_SQL),
    ("id_quality_report", P.id_quality_report, Q.ID_QUALITY_REPORT_SQL),
    ("date_parse_audit", P.date_parse_audit, Q.DATE_PARSE_AUDIT_SQL),
    ("donation_validation", P.donation_validation, Q.DONATION_VALIDATION_SQL),
    ("roster_coverage", P.roster_coverage, Q.ROSTER_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_job_matches_sql(spark, scale, name, job, sql):
    d = tables_dir(scale)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(scale), sql), f"{name}@{scale}")
