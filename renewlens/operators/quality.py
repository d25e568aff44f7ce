"""Data-quality audits of the exports: keys, id shapes, dates, duplicates and coverage.

Each audit is one or two aggregates; nothing is collected to the driver. Key audits count
rows per key value first (a partial aggregate), then summarise those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.functions import clean_text, parse_mdy
from renewlens.functions.text import WHITE_SPACE

AUDIT_COLUMNS = ["rows", "distinct_keys", "repeated_key_rows", "missing_key_rows"]


def key_audit(df: DataFrame, key: Sequence[Column], missing: Column) -> DataFrame:
    """Rows, distinct key values (a null part is a value), rows sharing a key, rows lacking one.

    ``key`` is a list of key expressions; ``missing`` tells whether a row lacks its key.
    """
    names = [f"_k{i}" for i in range(len(key))]
    counts = df.select(*[k.alias(n) for k, n in zip(key, names)], missing.alias("_missing")).groupBy(
        *names
    ).agg(F.count(F.lit(1)).alias("_n"), F.max("_missing").alias("_missing"))
    n = F.col("_n")
    return counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("long").alias("repeated_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_missing"), n)), F.lit(0)).cast("long").alias("missing_key_rows"),
    )


def column_key_audit(df: DataFrame, column: str) -> DataFrame:
    """Key audit of one text column, trimmed with empty text as null."""
    k = clean_text(column)
    return key_audit(df, [k], k.isNull())


def term_key_audit(normalized: DataFrame) -> DataFrame:
    """Key audit of normalized terms on (member_id, expiration_date)."""
    m, e = F.col("member_id"), F.col("expiration_date")
    return key_audit(normalized, [m, e], m.isNull() | e.isNull())


def duplicate_term_pairs(normalized: DataFrame) -> DataFrame:
    """Member and expiry dates carried by two or more normalized terms.

    The category list is the sorted set of distinct categories, bounded by the number of
    categories however many terms share the key.
    """
    keyed = normalized.filter(F.col("member_id").isNotNull() & F.col("expiration_date").isNotNull())
    agg = keyed.groupBy("member_id", "expiration_date").agg(
        F.count(F.lit(1)).alias("term_rows"),
        F.count_if(F.col("member_category") == "CEAP").alias("ceap_rows"),
        F.sort_array(F.collect_set("member_category")).alias("categories"),
    )
    return agg.filter(F.col("term_rows") >= 2)


def id_class(raw_id: Column) -> Column:
    """Shape of a raw member id: null, blank, padded, digits (nine), short_digits or other."""
    t = F.trim(raw_id, F.lit(WHITE_SPACE))
    digits = raw_id.rlike(r"^[0-9]+$")
    return (
        F.when(raw_id.isNull(), "null")
        .when(t == "", "blank")
        .when((t != raw_id) & t.rlike(r"^[0-9]+$"), "padded")
        .when(digits & (F.length(raw_id) == 9), "digits")
        .when(digits, "short_digits")
        .otherwise("other")
    )


def id_quality_report(raw_history: DataFrame) -> DataFrame:
    """Export rows and distinct raw ids per id shape; null counts as one id."""
    raw = F.col("member_id")
    agg = raw_history.groupBy(id_class(raw).alias("id_class")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(raw) + F.max(F.when(raw.isNull(), 1).otherwise(0))).alias("distinct_ids"),
    )
    return agg.select("id_class", "rows", F.col("distinct_ids").cast("long").alias("distinct_ids"))


HISTORY_DATE_COLUMNS = ["joined_on", "renewed_on", "current_expires_on", "expires_on"]


def date_parse_audit(raw_history: DataFrame, columns: Sequence[str] = HISTORY_DATE_COLUMNS, parse: Callable[[str], Column] = parse_mdy) -> DataFrame:
    """Per raw date column: missing text, unreadable text, parsed dates and non-month-ends.

    One global aggregate computes every count; the single result row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        text = clean_text(c)
        d = parse(c)
        aggs += [
            F.count_if(text.isNull()).alias(f"{c}__null"),
            F.count_if(text.isNotNull() & d.isNull()).alias(f"{c}__unparsed"),
            F.count_if(d.isNotNull()).alias(f"{c}__parsed"),
            F.count_if(d.isNotNull() & (d != F.last_day(d))).alias(f"{c}__nme"),
        ]
    one = raw_history.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_text"),
                F.col(f"{c}__unparsed").alias("unparsed"),
                F.col(f"{c}__parsed").alias("parsed"),
                F.col(f"{c}__nme").alias("not_month_end"),
            )
            for c in columns
        ]
    )
    return one.select("rows", F.explode(rows).alias("_r")).select(
        "_r.column_name",
        "rows",
        "_r.null_text",
        "_r.unparsed",
        "_r.parsed",
        "_r.not_month_end",
    )


def donation_checks(donations: DataFrame) -> DataFrame:
    """Counts of gifts lacking a member or amount, refunds and extra copies of a gift."""
    missing_member = clean_text("member_id").isNull()
    amount = F.col("amount")
    one = donations.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing_member).alias("missing_member"),
        F.count_if(amount.isNull()).alias("missing_amount"),
        F.count_if(amount < 0).alias("negative_amount"),
        F.count_distinct("gift_id").alias("_gifts"),
    )
    checks = ["missing_member", "missing_amount", "negative_amount"]
    rows = F.array(
        *[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failing_rows")) for c in checks],
        F.struct(
            F.lit("repeated_gift").alias("check_name"),
            (F.col("rows") - F.col("_gifts")).alias("failing_rows"),
        ),
    )
    return one.select("rows", F.explode(rows).alias("_r")).select(
        "_r.check_name", F.col("_r.failing_rows").cast("long").alias("failing_rows"), "rows"
    )


def quarantine_donations(donations: DataFrame) -> DataFrame:
    """Gift rows set aside because they carry no member id."""
    return donations.filter(clean_text("member_id").isNull())


def roster_coverage(history_ids: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source: distinct ids, how many are in the history, and rows without an id.

    ``history_ids`` and each source have a raw ``member_id`` column. Ids are counted per
    source and id first (partial aggregate), then matched to the history's distinct ids
    with one join on the id.
    """
    union = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias("source"), clean_text("member_id").alias("member_id"))
        union = part if union is None else union.unionByName(part)
    per_id = union.groupBy("source", "member_id").agg(F.count(F.lit(1)).alias("_n"))
    known = (
        history_ids.select(clean_text("member_id").alias("member_id"))
        .filter(F.col("member_id").isNotNull())
        .distinct()
        .withColumn("_in", F.lit(True))
    )
    matched = per_id.join(known, on="member_id", how="left")
    has_id = F.col("member_id").isNotNull()
    return matched.groupBy("source").agg(
        F.count_if(has_id).cast("long").alias("distinct_ids"),
        F.count_if(has_id & F.coalesce(F.col("_in"), F.lit(False))).cast("long").alias("in_history"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_n"))), F.lit(0)).cast("long").alias("rows_without_id"),
    )
