"""How membership moves: monthly roll-forward, survival of join cohorts, category changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import last_day_of_prior_month
from renewlens.operators.terms import RENEWAL_WINDOW_DAYS

SPELL_BLOCK = 100_000
"""Terms of one member that are numbered together."""


def membership_roll_forward(seq: DataFrame, as_of: dt.date) -> DataFrame:
    """Members at each month's start and end, and those who joined, returned or lapsed.

    A member is paid up on a month-end that lies between a term's purchase and its expiry.
    Months are counted from the first and last of each unbroken run of them, so the months within
    a term are never listed for a member. Of terms with the same first month the longest is kept,
    so a member with very many terms is combined before the shuffle.
    """
    last = F.lit(last_day_of_prior_month(as_of))
    terms = seq.filter(F.col("member_id").isNotNull() & F.col("expiration_date").isNotNull()).select(
        "member_id",
        F.trunc("renewal_date", "month").alias("month"),
        F.add_months(F.trunc(F.date_add(F.least("expiration_date", last), 1), "month"), -1).alias("until"),
    )
    paid = terms.filter("month <= until").groupBy("member_id", "month").agg(F.max("until").alias("until"))
    by_member = Window.partitionBy("member_id").orderBy("month")
    runs = paid.select(
        "month",
        F.add_months(F.max("until").over(by_member.rowsBetween(Window.unboundedPreceding, -1)), 1).alias("free_before"),
        F.add_months(F.max("until").over(by_member.rowsBetween(Window.unboundedPreceding, 0)), 1).alias("free"),
        F.lead("month").over(by_member).alias("after"),
    )
    edges = runs.select(
        F.when(F.col("free_before").isNull(), F.col("month")).alias("joined"),
        F.when(F.col("month") > F.col("free_before"), F.col("month")).alias("returned"),
        F.when(F.col("after").isNull() | (F.col("after") > F.col("free")), F.col("free")).alias("lapsed"),
    )
    names = ["joined", "returned", "lapsed"]
    moves = edges.unpivot([], names, "move", "month").filter(F.col("month") <= last)
    changes = moves.groupBy("month").agg(*[F.count_if(F.col("move") == n).alias(n) for n in names])

    # one row per month from here on
    by_month = Window.orderBy("month")
    closing = F.sum(F.col("joined") + F.col("returned") - F.col("lapsed")).over(by_month)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.trunc(last, "month"))
    totals = changes.select("*", closing.alias("closing"), until.alias("until"))
    every = totals.select("*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("shown"))
    every = every.withColumns({n: F.when(F.col("shown") == F.col("month"), F.col(n)).otherwise(0) for n in names})
    opening = F.col("closing") - F.col("joined") - F.col("returned") + F.col("lapsed")
    return every.select(F.last_day("shown").alias("month_end"), opening.alias("opening"), *names, "closing")


def cohort_survival(seq: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each join month's members who hold a current term k years on.

    The check falls on the first day of the month after the join month, k years later, and is
    only made where a late renewal would be known by now. A renewal within the renewal window
    covers the gap after the expired term.
    """
    terms = seq.filter(F.col("member_id").isNotNull())
    first = terms.groupBy("member_id").agg(F.trunc(F.min("joined_date"), "month").alias("cohort_month"))
    first = first.filter(F.col("cohort_month").isNotNull())
    latest = F.date_sub(F.lit(as_of), RENEWAL_WINDOW_DAYS)
    most = F.floor((F.months_between(F.trunc(latest, "month"), "cohort_month") - 1) / 12).cast("int")
    years = F.when(most >= 1, F.sequence(F.lit(1), most))

    def check(k):
        return F.add_months("cohort_month", k * 12 + 1)

    cohorts = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_members"))
    grid = cohorts.select("cohort_month", "cohort_members", F.explode(years).alias("years"))
    gap_closed = F.when(F.col("renewed") == 1, F.date_sub("next_renewal", 1))
    spans = terms.select("member_id", "renewal_date", F.greatest("expiration_date", gap_closed).alias("until")).distinct()
    held = spans.join(first, "member_id").select(
        "member_id",
        "cohort_month",
        F.explode(F.filter(years, lambda k: check(k).between(F.col("renewal_date"), F.col("until")))).alias("years"),
    )
    current = held.distinct().groupBy("cohort_month", "years").agg(F.count("*").alias("current_members"))
    found = grid.join(current, ["cohort_month", "years"], "left")
    current_members = F.coalesce("current_members", F.lit(0)).cast("long")
    return found.select(
        "cohort_month",
        "years",
        "cohort_members",
        current_members.alias("current_members"),
        (current_members / F.col("cohort_members")).alias("survival_share"),
    )


def category_transitions(mature: DataFrame) -> DataFrame:
    """Where members go when a term ends: counts and shares per category they leave.

    ``mature`` holds finished terms with ``renewed`` and the ``next_category`` of the member's
    following term. A term that was not renewed leads nowhere.
    """
    to = F.when(F.col("renewed") == 1, F.col("next_category"))
    counts = mature.groupBy(F.col("member_category").alias("from_category"), "renewed", to.alias("to_category")).count()
    whole = F.sum("count").over(Window.partitionBy("from_category"))
    return counts.select("from_category", "renewed", "to_category", F.col("count").alias("terms"), (F.col("count") / whole).alias("share"))


def membership_spells(seq: DataFrame, as_of: dt.date) -> DataFrame:
    """Unbroken periods of membership per member, from sequenced terms.

    A term that was not renewed ends a spell. Ends are counted within blocks of a member's
    terms, and the counts of earlier blocks are added, so a member with very many terms is
    spread over tasks.
    """
    terms = seq.filter(F.col("member_id").isNotNull())
    terms = terms.withColumn("block", F.floor((F.col("membership_year") - 1) / SPELL_BLOCK))
    ended = F.sum(1 - F.col("renewed"))
    earlier = Window.partitionBy("member_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = terms.groupBy("member_id", "block").agg(ended.alias("ended"))
    blocks = blocks.select(
        "member_id",
        "block",
        F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("before"),
        F.sum("ended").over(Window.partitionBy("member_id")).alias("spells"),
    )
    within = Window.partitionBy("member_id", "block").orderBy("membership_year").rowsBetween(Window.unboundedPreceding, -1)
    placed = terms.withColumn("own", F.coalesce(ended.over(within), F.lit(0))).join(blocks, ["member_id", "block"])
    spells = placed.groupBy("member_id", (F.col("before") + F.col("own") + 1).alias("spell")).agg(
        F.count("*").alias("terms"),
        F.min("renewal_date").alias("started_on"),
        F.max("expiration_date").alias("ended_on"),
        F.max("spells").alias("spells"),
    )
    over = (F.col("spell") < F.col("spells")) | (F.datediff(F.lit(as_of), "ended_on") > RENEWAL_WINDOW_DAYS)
    days = F.datediff("ended_on", "started_on").alias("days")
    lapsed = F.when(over, 1).otherwise(0).alias("lapsed")
    return spells.select("member_id", "spell", "terms", "started_on", "ended_on", days, lapsed)
