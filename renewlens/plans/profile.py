"""Member profile and data-quality jobs."""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from renewlens.operators import profile as P
from renewlens.operators import quality as Q
from renewlens.operators import sharing
from renewlens.operators.addresses import repair_addresses
from renewlens.operators.sequencing import HotKeys
from renewlens.operators.terms import normalize_history
from renewlens.plans.history import cleaned_history, history_hot_keys, run_date
from renewlens.sources import read_table
from renewlens.sources.writers import write_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def donation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime donation total and number of gifts per member."""
    return P.donation_summary(_read(spark, tables_dir, "donations"))


def enrich_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member addresses with county and coordinates by postal code."""
    return P.enrich_addresses(_read(spark, tables_dir, "member_addresses"), _read(spark, tables_dir, "postal_areas"))


def correct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses after per-member corrections, with country and an unmatched flag."""
    return P.correct_addresses(enrich_addresses(spark, tables_dir), _read(spark, tables_dir, "address_fixes"))


def county_renewal_rates(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Renewal rate of mature report terms per county of the member's corrected address."""
    from renewlens.operators import rates
    from renewlens.plans.report import eligible_terms

    d = run_date(as_of)
    return rates.county_renewal_rates(eligible_terms(spark, tables_dir, d), d, correct_addresses(spark, tables_dir))


def donor_renewal_rates(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Renewal rate of mature report terms for members with and without a recent gift."""
    from renewlens.operators import rates
    from renewlens.plans.report import eligible_terms

    d = run_date(as_of)
    return rates.donor_renewal_rates(eligible_terms(spark, tables_dir, d), d, _read(spark, tables_dir, "donations"))


def scholarship_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.scholarship_flags(_read(spark, tables_dir, "scholarship_awards"))


def participation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.participation_flags(_read(spark, tables_dir, "program_attendance"))


def household_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.household_age_bands(_read(spark, tables_dir, "household_children"))


def surrogate_member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized terms with stand-in ids for terms lacking a member id."""
    return _terms_with_ids(cleaned_history(spark, tables_dir))[0]


def _terms_with_ids(clean: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Normalized terms with stand-in ids, and the members with very many of them."""
    stand_ins, hot = P.stand_in_ids(clean)
    return P.surrogate_member_ids(normalize_history(clean), stand_ins), hot


def sequenced_profile_terms(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """The sequenced terms of the profile, from the cleaned export, which is read twice."""
    terms, hot = _terms_with_ids(clean)
    return P.profile_term_sequence(terms, as_of, hot)


def profile_term_sequence(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Every normalized term with stand-in ids, sequenced for the profile."""
    return sequenced_profile_terms(cleaned_history(spark, tables_dir), run_date(as_of))


def latest_membership(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return P.latest_membership(profile_term_sequence(spark, tables_dir, as_of))


def renewal_behaviour(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return P.renewal_behaviour(profile_term_sequence(spark, tables_dir, as_of))


def member_profile(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One record per member from the eight exports (per address row for several addresses)."""
    return P.member_profile(
        correct_addresses(spark, tables_dir),
        donation_summary(spark, tables_dir),
        scholarship_flags(spark, tables_dir),
        participation_flags(spark, tables_dir),
        household_age_bands(spark, tables_dir),
        P.term_summary(profile_term_sequence(spark, tables_dir, as_of)),
    )


def run_member_profile(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date | str
) -> dict[str, str]:
    """Write the profile table and the key audits of address ids and postal zips.

    Ids stay text in Parquet, so leading zeros survive. Returns the written paths.
    """
    d = run_date(as_of)
    paths = {
        "member_profile": os.path.join(out_dir, f"member_profile_{d.isoformat()}"),
        "address_key_audit": os.path.join(out_dir, f"address_key_audit_{d.isoformat()}"),
        "postal_key_audit": os.path.join(out_dir, f"postal_key_audit_{d.isoformat()}"),
    }
    write_table(address_key_audit(spark, tables_dir).coalesce(1), paths["address_key_audit"])
    write_table(postal_key_audit(spark, tables_dir).coalesce(1), paths["postal_key_audit"])
    write_table(member_profile(spark, tables_dir, d), paths["member_profile"])
    return paths


def county_member_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return P.county_member_counts(member_profile(spark, tables_dir, as_of))


def address_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with postal codes, city names and counties mended by rule."""
    return repair_addresses(_read(spark, tables_dir, "member_addresses"), _read(spark, tables_dir, "postal_areas"))


def deidentified_profile(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, secret: str | None = None
) -> DataFrame:
    """Member profiles for outside analysts; with a new ``secret`` each time, tables can't be linked."""
    return sharing.deidentified_profile(member_profile(spark, tables_dir, as_of), secret or secrets.token_hex(32))


def run_deidentified_profile(spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date | str) -> str:
    """Write the profiles to be shared to a new folder of their own, in an order that tells nothing."""
    shared = deidentified_profile(spark, tables_dir, as_of).repartition("share_id").sortWithinPartitions("share_id")
    return write_table(shared, os.path.join(out_dir, f"shared_profile_{run_date(as_of).isoformat()}"))


def member_segments(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, k: int = sharing.SEGMENTS
) -> DataFrame:
    """Members divided into segments to address each in its own way."""
    return sharing.member_segments(member_profile(spark, tables_dir, as_of), k)


def address_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.column_key_audit(_read(spark, tables_dir, "member_addresses"), "member_id")


def postal_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.column_key_audit(_read(spark, tables_dir, "postal_areas"), "zip")


def children_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.column_key_audit(_read(spark, tables_dir, "household_children"), "member_id")


def history_term_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = normalize_history(cleaned_history(spark, tables_dir))
    return Q.term_key_audit(normalized)


def duplicate_term_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = normalize_history(cleaned_history(spark, tables_dir))
    return Q.duplicate_term_pairs(normalized)


def id_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.id_quality_report(_read(spark, tables_dir, "membership_history"))


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.date_parse_audit(_read(spark, tables_dir, "membership_history"))


def donation_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.donation_checks(_read(spark, tables_dir, "donations"))


def run_donation_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the donation checks and set aside rows lacking a member id as a quarantine table."""
    donations = _read(spark, tables_dir, "donations")
    paths = {
        "donation_validation": os.path.join(out_dir, "donation_validation"),
        "donation_quarantine": os.path.join(out_dir, "donation_quarantine"),
    }
    write_table(Q.donation_checks(donations).coalesce(1), paths["donation_validation"])
    write_table(Q.quarantine_donations(donations), paths["donation_quarantine"])
    return paths


ROSTER_SOURCES = (
    "donations",
    "member_addresses",
    "scholarship_awards",
    "program_attendance",
    "household_children",
)


def roster_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of each export, how many the membership history knows, rows without id."""
    history = _read(spark, tables_dir, "membership_history")
    sources = {"membership_history": history}
    sources.update({name: _read(spark, tables_dir, name) for name in ROSTER_SOURCES})
    return Q.roster_coverage(history, sources)


def history_hot_members(spark: SparkSession, tables_dir: str):
    """Members whose term histories are split across tasks when sequenced."""
    return history_hot_keys(cleaned_history(spark, tables_dir))
