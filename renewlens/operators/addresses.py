"""Mending of member addresses by rule: postal codes, spellings of cities, missing counties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.functions import clean_text


def mended_zip(zip_code: Column) -> Column:
    """Five digits: without the four after a hyphen, and with lost leading zeros again."""
    return (
        F.when(zip_code.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), F.left(zip_code, F.lit(5)))
        .when(zip_code.rlike(r"\A[0-9]{3,4}\z"), F.lpad(zip_code, 5, "0"))
        .otherwise(zip_code)
    )


def _most_frequent(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per key, the value of most rows, on a tie the lowest by code point."""
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("less"), F.col(value).alias("value")))
    return counts.groupBy(*keys).agg(best["value"].alias(name))


def repair_addresses(addresses: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Mend each address row and say where its county comes from.

    ``county_source`` is ``zip`` if the postal code lies in exactly one county, or ``city`` if
    the county is the most frequent one of other rows of that city and state. Lookups are
    reduced to one row per code or city before they are joined, so no row is repeated.
    """
    text = {c: clean_text(c) for c in ("member_id", "city", "state", "zip")}
    rows = addresses.select(*(c.alias(n) for n, c in text.items()))
    rows = rows.withColumns({"zip": mended_zip(F.col("zip")), "_city": F.lower("city")})
    rows = rows.join(_most_frequent(rows.filter("_city is not null"), ["_city"], "city", "_spelling"), "_city", "left")
    rows = rows.withColumn("city", F.col("_spelling")).drop("_city", "_spelling")

    areas = postal_areas.select(clean_text("zip").alias("zip"), clean_text("county").alias("county")).dropna()
    single = areas.groupBy("zip").agg(F.min("county").alias("_by_zip"), F.max("county").alias("_other"))
    rows = rows.join(single.filter("_by_zip = _other").drop("_other"), "zip", "left")
    sure = rows.dropna(subset=["city", "state", "_by_zip"])
    rows = rows.join(_most_frequent(sure, ["city", "state"], "_by_zip", "_by_city"), ["city", "state"], "left")
    source = F.when(F.col("_by_zip").isNotNull(), "zip").when(F.col("_by_city").isNotNull(), "city")
    county = F.coalesce("_by_zip", "_by_city").alias("county")
    return rows.select("member_id", "city", "state", "zip", county, source.alias("county_source"))
