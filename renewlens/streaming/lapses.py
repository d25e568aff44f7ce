"""Lapsed memberships, kept current while export rows stream in.

A term lapses when its renewal window has passed without a purchase. Two stored tables carry
the state between batches, both in buckets by member: the terms received so far, and the
unrenewed terms with the day they lapse. A batch rewrites only the buckets of its members.

Time is the latest export date seen. As it moves on, lapses of all members fall due, also of
those without new rows: due terms are found by a filter on the stored day. A renewal that is
exported late takes its member's lapse back. So what stands depends only on the rows received,
not on their order or on batches.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from renewlens.operators.merge import merge_term_batch
from renewlens.operators.sequencing import find_hot_keys
from renewlens.operators.terms import RENEWAL_WINDOW_DAYS, clean_history, normalize_history, sequence_terms
from renewlens.sources import versions as V
from renewlens.streaming.exports import read_export_stream

LAPSE_COLUMNS = ["row_id", "member_id", "member_category", "expiration_date", "lapsed_on"]
BEGINNING = dt.date(1900, 1, 1)


def unrenewed_terms(terms: DataFrame) -> DataFrame:
    """Terms that no purchase renewed, with the first day on which none can any more."""
    hot = find_hot_keys(terms.select("member_id"), "member_id")
    seq = sequence_terms(terms, BEGINNING, "report", hot)
    lapsed_on = F.date_add("expiration_date", RENEWAL_WINDOW_DAYS + 1).alias("lapsed_on")
    kept = seq.filter((F.col("renewed") == 0) & F.col("expiration_date").isNotNull() & F.col("member_id").isNotNull())
    return kept.select(*LAPSE_COLUMNS[:-1], lapsed_on)


def _clock(version: V.Version | None) -> dt.date:
    return dt.date.fromisoformat(version.notes["as_of"]) if version else BEGINNING


def _due(spark: SparkSession, folder: str, version: V.Version | None, parts: list[str] | None, after: dt.date | None = None) -> list[DataFrame]:
    """Lapses of a version that have fallen due, of those in ``parts`` and after a day, if given."""
    if version is None:
        return []
    lapses = V.read(spark, folder, version, parts).filter(F.col("lapsed_on") <= F.lit(_clock(version)))
    return [lapses if after is None else lapses.filter(F.col("lapsed_on") > F.lit(after))]


def _events(spark: SparkSession, folder: str, old: V.Version | None, new: V.Version, touched: list[str]) -> DataFrame:
    """Lapses that the new version adds to or takes back from the old one."""
    now = _due(spark, folder, new, touched)[0]
    before = _due(spark, folder, old, touched)
    rest = [b for b in new.folders if b not in touched]
    added = [now.join(before[0], LAPSE_COLUMNS, "left_anti") if before else now, *_due(spark, folder, new, rest, _clock(old))]
    gone = [b.join(now, LAPSE_COLUMNS, "left_anti") for b in before]
    marked = [(df, kind) for kind, dfs in (("lapsed", added), ("withdrawn", gone)) for df in dfs]
    events = reduce(DataFrame.unionByName, [df.withColumn("event", F.lit(kind)) for df, kind in marked])
    return events.withColumn("reported_on", F.lit(_clock(new)))


def start_lapse_report(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow an export and keep the lapses that stand, and a log of their reports.

    Read them with ``standing_lapses`` and ``lapse_events``. A stopped job started again on the
    same folders goes on where it was; a batch that is repeated changes nothing.
    """
    terms_dir, lapses_dir, events_dir = (os.path.join(out_dir, n) for n in ("terms", "lapses", "events"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        known, old, log = (V.newest(spark, d, below=batch_id) for d in (terms_dir, lapses_dir, events_dir))
        batch.persist()
        try:
            last = batch.agg(F.to_date(F.max("exported_at"))).first()[0] or BEGINNING
            rows = batch.filter(F.col("member_id").isNotNull())
            touched = V.buckets_of(rows, "member_id")
            merged = merge_term_batch(V.read(spark, terms_dir, known, touched), rows) if known else normalize_history(rows)
            keep = {b: f for b, f in known.folders.items() if b not in touched} if known else {}
            terms = V.commit(merged, terms_dir, batch_id, keep, "member_id", repeated=True)
        finally:
            batch.unpersist()
        keep = {b: f for b, f in old.folders.items() if b not in touched} if old else {}
        notes = {"as_of": max(last, _clock(old)).isoformat()}
        lapses = V.commit(unrenewed_terms(V.read(spark, terms_dir, terms, touched)), lapses_dir, batch_id, keep, "member_id", notes, repeated=True)
        V.commit(_events(spark, lapses_dir, old, lapses, touched), events_dir, batch_id, log.folders if log else None, repeated=True)

    typed = clean_history(read_export_stream(spark, source, "membership_history", files_per_batch))
    writer = typed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def standing_lapses(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The lapses that stand as of the latest export date; ``None`` before the first batch."""
    folder = os.path.join(out_dir, "lapses")
    found = _due(spark, folder, V.newest(spark, folder), None)
    return found[0] if found else None


def lapse_events(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every report of a lapse and every withdrawal, with the export date it was made on."""
    folder = os.path.join(out_dir, "events")
    version = V.newest(spark, folder)
    return V.read(spark, folder, version) if version else None
