"""The member profile for others: without ids and rare combinations, and divided into segments."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens.operators.profile import PROGRAMS

SMALLEST_GROUP = 5
MOST_YEARS, MOST_KIDS = 10, 5
TRAITS = ["county", "member_category", "membership_year", "total_kids"]
SEGMENTS = 5
RESTARTS = 6


def one_row_per_member(profile: DataFrame) -> DataFrame:
    """Profiles without the repetition per address: the county is the lowest one listed."""
    same = [c for c in profile.columns if c not in ("member_id", "county")]
    return profile.groupBy("member_id").agg(F.min("county").alias("county"), *(F.first(c).alias(c) for c in same))


def _group_size(groups: DataFrame) -> DataFrame:
    """Add ``_size``, the number of members in all groups equal in ``TRAITS``; nulls are equal."""
    return groups.withColumn("_size", F.sum("_members").over(Window.partitionBy(*TRAITS)))


def deidentified_profile(profile: DataFrame, secret: str) -> DataFrame:
    """Profiles that can't be traced to a member, for outside analysts.

    Long tenures and many children are capped. Every combination of county, category, tenure
    and children left covers at least ``SMALLEST_GROUP`` members: in smaller groups the county
    is taken out first, and members still in a small group are left out. ``share_id`` depends on
    ``secret``, so nobody without it can work it out from a member id.

    The members are kept in a checkpoint first, so that ``profile`` is worked out once. They are
    counted per combination, and what becomes of a combination is then decided without them. The
    checkpoint folder holds member ids, so it must not be shared with the analysts.
    """
    members = one_row_per_member(profile).withColumns(
        {
            c: F.when(F.col(c) > most, most).otherwise(F.col(c)).cast("long")
            for c, most in (("membership_year", MOST_YEARS), ("total_kids", MOST_KIDS))
        }
    )
    donor = F.when(F.col("number_of_donations") > 0, 1).otherwise(0).alias("donor")
    members = members.select("member_id", *TRAITS, donor, *PROGRAMS.values(), "percent_ontime").checkpoint(eager=True)
    groups = members.groupBy(*TRAITS).agg(F.count("*").alias("_members")).withColumn("_county", F.col("county"))
    coarse = _group_size(groups).withColumn("county", F.when(F.col("_size") >= SMALLEST_GROUP, F.col("county")))
    safe = _group_size(coarse).filter(F.col("_size") >= SMALLEST_GROUP)
    listed = {"county": "_county"}
    same = reduce(and_, (F.col(f"m.{c}").eqNullSafe(F.col(f"s.{listed.get(c, c)}")) for c in TRAITS))
    inner = F.sha2(F.concat(F.lit(secret), F.col("member_id")), 256)
    return members.alias("m").join(safe.alias("s"), same).select(
        F.sha2(F.concat(F.lit(secret), inner), 256).alias("share_id"),
        *[f"s.{c}" for c in TRAITS],
        "donor",
        *PROGRAMS.values(),
        "percent_ontime",
    )


def _scaled(members: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Values with mean 0 and standard deviation 1; a constant one becomes 0.

    The raw values are kept first, so that ``members`` is worked out once and not again for each use.
    """
    raw = members.select("member_id", *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in values.items()))
    raw = raw.checkpoint(eager=True)
    found = raw.agg(*(f(n).alias(f"{n}_{f.__name__}") for n in values for f in (F.avg, F.stddev_pop))).first()

    def scale(name: str) -> Column:
        mean, spread = found[f"{name}_avg"], found[f"{name}_stddev_pop"]
        return F.round((F.col(name) - mean) / spread, 12) if spread and spread > 1e-12 else F.lit(0.0)

    return raw.select("member_id", *(scale(n).alias(n) for n in values))


def member_segments(profile: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Divide members into ``k`` segments alike in tenure, giving, household, programmes and punctuality.

    k-means over scaled values, on logarithms of counts and amounts. Equal members are one
    weighted point, which leaves far fewer points than members. The best of several starts is
    taken. Segments are numbered by size, the largest first; with fewer than ``k`` distinct
    points, each is a segment.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    programmes = reduce(add, (F.coalesce(c, F.lit(0)) for c in PROGRAMS.values()))
    logs = {
        "tenure": F.col("membership_year"),
        "giving": F.greatest(F.col("total_lifetime_donations").cast("double"), F.lit(0.0)),
        "kids": F.col("total_kids"),
        "programmes": programmes,
    }
    values = {n: F.log1p(c.cast("double")) for n, c in logs.items()} | {"punctual": F.col("percent_ontime")}
    members = _scaled(one_row_per_member(profile), values)
    points = members.groupBy(*values).agg(F.count("*").cast("double").alias("w")).checkpoint(eager=True)
    if len(points.take(k + 1)) <= k:
        placed = points.withColumn("cluster", F.row_number().over(Window.orderBy(*values)))
    else:
        data = VectorAssembler(inputCols=list(values), outputCol="features").transform(points).persist()
        fits = (KMeans(k=k, weightCol="w", maxIter=200, tol=1e-6, seed=s, predictionCol="cluster").fit(data) for s in range(RESTARTS))
        placed = min(fits, key=lambda m: m.summary.trainingCost).transform(data)
        data.unpersist()
    sizes = placed.groupBy("cluster").agg(F.sum("w").alias("size"), F.min(F.struct(*values)).alias("first"))
    ranked = sizes.select("cluster", F.row_number().over(Window.orderBy(F.desc("size"), "first")).alias("segment"))
    named = placed.join(F.broadcast(ranked), "cluster").select(*values, "segment")
    return members.join(named, list(values)).select("member_id", "segment")
