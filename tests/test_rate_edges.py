"""County and donor renewal rates on small hand-built rows with edge cases.

The member ids, categories, gifts and addresses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from renewlens.operators import rates

AS_OF = dt.date(2020, 1, 15)  # terms expiring before 2019-07-01 are mature
D = dt.date

TERMS = [
    # member_id, member_category, expiration_date, renewed
    ("m1", "Family", D(2019, 3, 31), 1),
    ("m2", "Family", D(2019, 3, 31), 0),
    ("m3", "Family", D(2019, 3, 31), 1),
    ("m4", "Elemental", D(2019, 3, 31), 0),
    ("m5", None, D(2019, 3, 31), 1),
    ("m6", "Family", D(2019, 8, 31), 1),  # not mature yet: left out everywhere
]

GIFTS = [
    # gift_id, member_id, gift_date
    (1, "m1", D(2018, 3, 5)),  # twelve months before the expiry month: counts
    (2, "m1", D(2018, 3, 20)),  # a second gift in the same month: no double count
    (3, "m2", D(2018, 2, 28)),  # thirteen months before: does not count
    (4, "m3", D(2019, 3, 31)),  # in the expiry month: counts
    (5, " m4 ", D(2019, 1, 2)),  # padded id still matches
    (6, None, D(2019, 3, 1)),  # no member: ignored
    (7, "m6", D(2019, 8, 1)),
]

ADDRESSES = [
    # member_id, county
    ("m1", "Ada"),
    ("m1", "Ada"),  # repeated address row: no double count
    ("m1", "Bay"),  # a member in two counties counts in each
    ("m2", None),  # address without a county
    (None, "Ada"),  # address without a member: ignored
]


def _terms(spark):
    return spark.createDataFrame(
        TERMS, "member_id string, member_category string, expiration_date date, renewed int"
    )


def test_donor_rates_flag_gifts_in_the_thirteen_months_to_expiry(spark):
    gifts = spark.createDataFrame(GIFTS, "gift_id long, member_id string, gift_date date")
    got = {
        (r["member_category"], r["gift_before"]): (r["member_count"], r["renewed_count"], r["renewal_rate"])
        for r in rates.donor_renewal_rates(_terms(spark), AS_OF, gifts).collect()
    }
    assert got == {
        ("Family", 1): (2, 2, 100.0),
        ("Family", 0): (1, 0, 0.0),
        ("Elemental", 1): (1, 0, 0.0),
        (None, 0): (1, 1, 100.0),
    }


def test_county_rates_count_each_county_once_per_member(spark):
    addresses = spark.createDataFrame(ADDRESSES, "member_id string, county string")
    got = {
        (r["county"], r["member_category"]): (r["member_count"], r["renewed_count"], r["renewal_rate"])
        for r in rates.county_renewal_rates(_terms(spark), AS_OF, addresses).collect()
    }
    assert got == {
        ("Ada", "Family"): (1, 1, 100.0),
        ("Bay", "Family"): (1, 1, 100.0),
        (None, "Family"): (2, 1, 50.0),
        (None, "Elemental"): (1, 0, 0.0),
        (None, None): (1, 1, 100.0),
    }


def test_tenure_bands_gather_fourth_and_later_terms(spark):
    eligible = spark.createDataFrame(
        [
            ("a", "Family", D(2019, 1, 31), 1, 1),
            ("a", "Family", D(2019, 2, 28), 1, 4),
            ("b", "Family", D(2019, 2, 28), 0, 9),
            ("c", "Family", D(2019, 12, 31), 1, 2),  # not mature
        ],
        "member_id string, member_category string, expiration_date date, renewed int, membership_year long",
    )
    got = {
        r["tenure_band"]: (r["member_count"], r["renewed_count"], r["renewal_rate"])
        for r in rates.tenure_renewal_rates(eligible, AS_OF).collect()
    }
    assert got == {1: (1, 1, 100.0), 4: (2, 1, 50.0)}
