"""Member profile: one record per member from addresses, gifts, programmes, households and terms.

Every side table is reduced to one row per member with an aggregate (partial, map-side
combining, so a very frequent donor or a large household never gathers in one task). The
profile is then assembled from a union of those per-member rows with a single ``groupBy``,
instead of a chain of outer joins that would each re-shuffle the growing result, and joined
once to the address rows, since a member with several addresses appears once per address.

Member ids are trimmed text; empty ids are missing. Ids are compared as text, so ``007`` and
``7`` are different members.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.functions import clean_text, parse_mdyy
from renewlens.operators.joins import broadcast_if_small
from renewlens.operators.sequencing import DEFAULT_HOT_THRESHOLD, DEFAULT_MAX_HOT_KEYS, HotKeys, uneven_size
from renewlens.operators.terms import TERM_KEY, sequence_terms, term_sequence_columns

# Attendance year labels and the programme years each one names.
YEAR_LABELS = {
    "17": (2017,),
    "18": (2018,),
    "19": (2019,),
    "17+18": (2017, 2018),
    "18+19": (2018, 2019),
    "17+19": (2017, 2019),
    "17+18+19": (2017, 2018, 2019),
}
PARTICIPATION_YEARS = (2017, 2018, 2019)

# Programme names and the flag column each one sets.
PROGRAMS = {
    "Birthday Party": "birthday_party",
    "Science Lab": "labs",
    "Preschool Program": "preschool_prog",
    "Homeschool Program": "homeschool_prog",
}

# Closed child-age bands, in years; -1 marks an expected child.
AGE_BANDS = {
    "age_group1": (-1.0, 4.0),
    "age_group2": (5.0, 10.0),
    "age_group3": (11.0, 13.0),
    "age_group4": (14.0, 18.0),
    "age_group5": (19.0, None),
}

ADDRESS_COLUMNS = ["zip", "city", "state", "county", "country", "latitude", "longitude"]
DONATION_COLUMNS = ["total_lifetime_donations", "number_of_donations"]
PARTICIPATION_COLUMNS = [f"participate_{y}" for y in PARTICIPATION_YEARS] + list(PROGRAMS.values())
HOUSEHOLD_COLUMNS = list(AGE_BANDS) + ["total_kids"]
LATEST_COLUMNS = ["membership_year", "joined_date", "expiration_date", "member_category"]
BEHAVIOUR_COLUMNS = [
    "known_time_renewed",
    "unknown_renewal_time",
    "total_renewed_times",
    "times_ontime",
    "times_late",
    "percent_ontime",
    "percent_late",
]
PROFILE_COLUMNS = (
    ["member_id", "zip", "city", "state", "county", "country", "latitude", "longitude"]
    + DONATION_COLUMNS
    + ["scholarship_member"]
    + PARTICIPATION_COLUMNS
    + HOUSEHOLD_COLUMNS
    + LATEST_COLUMNS
    + BEHAVIOUR_COLUMNS
)


def with_member_id(df: DataFrame) -> DataFrame:
    """Rows with a cleaned, present member id."""
    return df.withColumn("member_id", clean_text("member_id")).filter(F.col("member_id").isNotNull())


def donation_summary(donations: DataFrame) -> DataFrame:
    """Lifetime total (non-null amounts, refunds included) and number of distinct gifts.

    Copies of a gift share its ``gift_id``; each gift counts once.
    """
    gifts = with_member_id(donations).groupBy("member_id", "gift_id").agg(F.max("amount").alias("amount"))
    return gift_totals(gifts)


def gift_totals(gifts: DataFrame) -> DataFrame:
    """Per member, the sum of amounts and the number of gifts, one row per gift given."""
    return with_member_id(gifts).groupBy("member_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total_lifetime_donations"),
        F.count("gift_id").alias("number_of_donations"),
    )


def _clean_all(df: DataFrame, text_cols: list[str]) -> DataFrame:
    return df.withColumns({c: clean_text(c) for c in text_cols})


def enrich_addresses(addresses: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Add county and coordinates by exact zip; unmatched and id-less rows are kept.

    The postal lookup does not grow with the membership, so it is broadcast after a row
    count check; a zip listed twice yields two rows, as the lookup says.
    """
    a = _clean_all(addresses, ["member_id", "city", "state", "zip"])
    p = _clean_all(postal_areas, ["zip", "county"]).filter(F.col("zip").isNotNull())
    p = broadcast_if_small(p.select("zip", "county", "latitude", "longitude"))
    joined = a.join(p, on="zip", how="left")
    return joined.select("member_id", "city", "state", "zip", "county", "latitude", "longitude")


def correct_addresses(enriched: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply per-member fixes (a null field means no change), add country, flag no county.

    Rows whose eight value columns are all null are dropped.
    """
    f = _clean_all(fixes, ["member_id", "zip", "city", "state", "county", "country"]).select(
        F.col("member_id"),
        *[F.col(c).alias(f"_fix_{c}") for c in ["zip", "city", "state", "county", "country", "latitude", "longitude"]],
    )
    joined = enriched.join(f, on="member_id", how="left")
    fixed = joined.select(
        "member_id",
        *[
            F.coalesce(F.col(f"_fix_{c}"), F.col(c)).alias(c)
            for c in ["city", "state", "zip", "county", "latitude", "longitude"]
        ],
        F.col("_fix_country").alias("country"),
    )
    value_cols = ["member_id", "city", "state", "zip", "county", "latitude", "longitude", "country"]
    kept = fixed.filter(F.greatest(*[F.col(c).isNotNull() for c in value_cols]))
    return kept.withColumn("unmatched", F.when(F.col("county").isNull(), 1).otherwise(0).cast("int"))


def scholarship_flags(awards: DataFrame) -> DataFrame:
    """``scholarship_member = 1`` once per listed member."""
    return with_member_id(awards).select("member_id").distinct().withColumn("scholarship_member", F.lit(1))


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0)).cast("int")


def participation_flags(attendance: DataFrame) -> DataFrame:
    """Per member: took part in each programme year, and used each programme.

    Every row counts, however many a member has. Labels are trimmed; unknown labels name
    no year; programme names match exactly.
    """
    rows = with_member_id(attendance).withColumns(
        {"year_label": clean_text("year_label"), "program": clean_text("program")}
    )
    label, program = F.col("year_label"), F.col("program")
    year_flags = [
        _flag(label.isin([lbl for lbl, ys in YEAR_LABELS.items() if y in ys])).alias(f"participate_{y}")
        for y in PARTICIPATION_YEARS
    ]
    program_flags = [_flag(program == name).alias(col) for name, col in PROGRAMS.items()]
    return rows.groupBy("member_id").agg(*year_flags, *program_flags)


def _band(age: Column, lo: float, hi: float | None) -> Column:
    return (age >= lo) if hi is None else age.between(lo, hi)


def household_age_bands(children: DataFrame) -> DataFrame:
    """Children per age band at each member's latest listed term (rows repeated count again).

    Counts per member and term date come first (a partial aggregate); the latest date's
    counts are then picked per member with ``max_by``, so no window spans a household. It passes
    over null dates; members with no other are dropped last, so that each date is parsed once.
    """
    rows = with_member_id(children).withColumn("_d", parse_mdyy("expires_on"))
    age = F.col("child_age")
    per_date = rows.groupBy("member_id", "_d").agg(
        *[F.count_if(_band(age, lo, hi)).alias(name) for name, (lo, hi) in AGE_BANDS.items()],
        F.count(F.lit(1)).alias("total_kids"),
    )
    picked = per_date.groupBy("member_id").agg(
        F.max_by(F.struct(*HOUSEHOLD_COLUMNS), F.col("_d")).alias("_c")
    ).filter(F.col("_c").isNotNull())
    return picked.select("member_id", *[F.col(f"_c.{c}").cast("long").alias(c) for c in HOUSEHOLD_COLUMNS])


def stand_in_ids(
    clean: DataFrame, hot_threshold: int = DEFAULT_HOT_THRESHOLD, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS
) -> tuple[DataFrame, HotKeys]:
    """Stand-in ids ``NA-001``, ``NA-002``, ... by join date, and the members that are then hot.

    The join dates of id-less terms are numbered in date order. Both results come from one scan
    of two columns. What reaches the driver is one row per calendar day at most, and the hot
    members, which are fewer than ``max_hot_keys``.
    """
    day = F.when(F.col("member_id").isNull(), F.col("joined_date")).alias("joined_date")
    least = uneven_size(clean, hot_threshold, max_hot_keys)
    groups = clean.groupBy("member_id", day).count()
    found = groups.filter(F.col("member_id").isNull() | (F.col("count") > least)).collect()
    days = sorted(r["joined_date"] for r in found if r["joined_date"] is not None)
    ids = {d: f"NA-{i:03d}" for i, d in enumerate(days, 1)}
    hot = {r["member_id"] or ids.get(r["joined_date"]) for r in found if r["count"] > least}
    spark, schema = clean.sparkSession, pa.schema({"_na_date": pa.date32(), "_na_id": pa.string()})
    table = pa.table([list(ids), list(ids.values())], schema=schema)
    lookup = spark.createDataFrame(table) if ids else spark.createDataFrame([], "_na_date date, _na_id string")
    return lookup, HotKeys(tuple(sorted(hot - {None})), null_hot=None in hot)


def surrogate_member_ids(normalized: DataFrame, stand_ins: DataFrame) -> DataFrame:
    """Terms with the ids from ``stand_in_ids`` where they have none.

    Id-less terms without a join date keep a null id. The lookup has one row per calendar day at
    most, so it is broadcast.
    """
    lookup = F.broadcast(stand_ins)
    joined = normalized.join(
        lookup,
        (normalized["member_id"].isNull()) & (normalized["joined_date"] == lookup["_na_date"]),
        "left",
    )
    return joined.select(
        "row_id",
        F.coalesce(F.col("member_id"), F.col("_na_id")).alias("member_id"),
        *TERM_KEY[1:],
    )


def profile_term_sequence(surrogated: DataFrame, as_of: dt.date, hot: HotKeys | None = None) -> DataFrame:
    """Every term sequenced under the report rules with stand-in ids; nothing filtered."""
    return term_sequence_columns(sequence_terms(surrogated, as_of, "report", hot))


def _latest_aggs() -> list[Column]:
    exp, year = F.col("expiration_date"), F.col("membership_year")
    return [
        F.max(year).alias("membership_year"),
        F.max_by(F.col("joined_date"), year).alias("joined_date"),
        F.max(exp).alias("expiration_date"),
        # first row in sequence order among those with the latest expiry
        F.max_by(F.col("member_category"), F.when(exp.isNotNull(), F.struct(exp, -year))).alias(
            "member_category"
        ),
    ]


def _behaviour_aggs() -> list[Column]:
    t = F.col("renewal_timing")
    return [
        F.count(t).alias("known_time_renewed"),
        (F.count_if(t.isNull()) - 1).alias("unknown_renewal_time"),
        F.count_if(t <= 0).alias("times_ontime"),
        F.count_if(t > 0).alias("times_late"),
    ]


def _behaviour_columns(df: DataFrame) -> DataFrame:
    on, late = F.col("times_ontime"), F.col("times_late")
    both = on + late
    return df.withColumns(
        {
            "total_renewed_times": F.col("known_time_renewed") + F.col("unknown_renewal_time"),
            "percent_ontime": F.when(both > 0, on / both).otherwise(F.lit(0.0)),
            "percent_late": F.when(both > 0, late / both).otherwise(F.lit(0.0)),
        }
    )


def latest_membership(profile_seq: DataFrame) -> DataFrame:
    """Per member: tenure in terms with its join date, and the latest expiry with its category."""
    keyed = profile_seq.filter(F.col("member_id").isNotNull())
    return keyed.groupBy("member_id").agg(*_latest_aggs())


def renewal_behaviour(profile_seq: DataFrame) -> DataFrame:
    """Per member: renewals with known and unknown timing, on-time and late counts and shares."""
    keyed = profile_seq.filter(F.col("member_id").isNotNull())
    agg = keyed.groupBy("member_id").agg(*_behaviour_aggs())
    return _behaviour_columns(agg).select("member_id", *BEHAVIOUR_COLUMNS)


def term_summary(profile_seq: DataFrame) -> DataFrame:
    """Latest membership and renewal behaviour in one aggregate per member."""
    keyed = profile_seq.filter(F.col("member_id").isNotNull())
    agg = keyed.groupBy("member_id").agg(*_latest_aggs(), *_behaviour_aggs())
    return _behaviour_columns(agg).select("member_id", *LATEST_COLUMNS, *BEHAVIOUR_COLUMNS)


def member_profile(
    addresses: DataFrame,
    donations: DataFrame,
    scholarships: DataFrame,
    participation: DataFrame,
    households: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """One record per member (per address row when a member has several addresses).

    Inputs are the per-member results of ``correct_addresses``, ``donation_summary``,
    ``scholarship_flags``, ``participation_flags``, ``household_age_bands`` and
    ``term_summary``. The roster is the members with an address or a gift. Members appear
    when in the roster, a household or the term history. Scholarship is 1 when listed, 0
    for other roster members and null outside it; programme flags count for roster members
    only; donations, programme flags, age bands and shares fill with 0; latest-term and
    renewal counts stay null when absent.
    """
    addr = addresses.filter(F.col("member_id").isNotNull())

    def part(df: DataFrame, cols: list[str], roster: bool, listed: bool) -> DataFrame:
        return df.select(
            "member_id",
            F.lit(1 if roster else 0).alias("_roster"),
            F.lit(1 if listed else 0).alias("_listed"),
            *cols,
        )

    parts = [
        part(addr.select("member_id").distinct(), [], roster=True, listed=True),
        part(donations, DONATION_COLUMNS, roster=True, listed=True),
        part(scholarships, ["scholarship_member"], roster=False, listed=False),
        part(participation, PARTICIPATION_COLUMNS, roster=False, listed=False),
        part(households, HOUSEHOLD_COLUMNS, roster=False, listed=True),
        part(terms, LATEST_COLUMNS + BEHAVIOUR_COLUMNS, roster=False, listed=True),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    value_cols = DONATION_COLUMNS + ["scholarship_member"] + PARTICIPATION_COLUMNS + HOUSEHOLD_COLUMNS
    value_cols += LATEST_COLUMNS + BEHAVIOUR_COLUMNS
    per_member = (
        union.groupBy("member_id")
        .agg(
            F.max("_roster").alias("_roster"),
            F.max("_listed").alias("_listed"),
            *[F.max(c).alias(c) for c in value_cols],
        )
        .filter(F.col("_listed") == 1)
    )
    roster = F.col("_roster") == 1
    zero = F.lit(0)
    filled = per_member.withColumns(
        {
            "total_lifetime_donations": F.coalesce("total_lifetime_donations", F.lit(0).cast("decimal(28,2)")),
            "number_of_donations": F.coalesce("number_of_donations", zero.cast("long")),
            "scholarship_member": F.when(roster, F.coalesce("scholarship_member", zero)).cast("int"),
            **{
                c: F.when(roster, F.coalesce(c, zero)).otherwise(zero).cast("int")
                for c in PARTICIPATION_COLUMNS
            },
            **{c: F.coalesce(c, zero.cast("long")) for c in HOUSEHOLD_COLUMNS},
            "percent_ontime": F.coalesce("percent_ontime", F.lit(0.0)),
            "percent_late": F.coalesce("percent_late", F.lit(0.0)),
        }
    )
    addr_rows = addr.select("member_id", *ADDRESS_COLUMNS)
    return filled.join(addr_rows, on="member_id", how="left").select(*PROFILE_COLUMNS)


def county_member_counts(profile: DataFrame) -> DataFrame:
    """Members and donors per county (null county included), for mapping."""
    donor = F.when(F.col("number_of_donations") > 0, F.col("member_id"))
    return profile.groupBy("county").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(donor).alias("donors"),
    )
