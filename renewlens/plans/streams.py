"""Incremental and streaming jobs: stream ingest, report refresh, gift totals, merges, upserts.

The jobs named after a query take ``(spark, tables_dir)``, run to the end of the input
available now and return the resulting table. Their state (checkpoints, stored versions)
goes to a new folder under the shared folder in ``spark.checkpoint.dir``. The ``run_*`` and
``start_*`` functions take explicit state folders, so a scheduled job keeps reusing the
same folders and resumes after a stop.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.operators import merge as M
from renewlens.operators import profile as P
from renewlens.operators.terms import clean_history, normalize_history
from renewlens.plans.history import run_date
from renewlens.plans.profile import sequenced_profile_terms
from renewlens.session import checkpoint_root
from renewlens.sources import read_table
from renewlens.sources import versions as V
from renewlens.sources.readers import table_path
from renewlens.sources.writers import split_table
from renewlens.streaming import exports as S
from renewlens.streaming.lapses import standing_lapses, start_lapse_report

PROFILE_INPUTS = (
    "membership_history",
    "donations",
    "member_addresses",
    "postal_areas",
    "address_fixes",
    "scholarship_awards",
    "program_attendance",
    "household_children",
)


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's state, under the cluster's shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"renewlens-{job}-{uuid.uuid4().hex}")


def history_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the membership export into the typed terms table and return that table."""
    state = new_state_dir(spark, "history-ingest")
    out = os.path.join(state, "terms")
    q = S.start_history_ingest(
        spark, table_path(tables_dir, "membership_history"), out, os.path.join(state, "checkpoint")
    )
    S.run_to_end(q)
    return spark.read.parquet(out)


def report_refresh_stream(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Stream the export, republishing the detailed report after each batch; return the last."""
    state = new_state_dir(spark, "report-refresh")
    q = S.start_report_refresh(
        spark,
        table_path(tables_dir, "membership_history"),
        os.path.join(state, "out"),
        os.path.join(state, "checkpoint"),
        run_date(as_of),
    )
    S.run_to_end(q)
    return S.published_report(spark, os.path.join(state, "out"))


def donation_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream gift records into per-member lifetime totals; return the newest totals."""
    state = new_state_dir(spark, "donation-totals")
    out = os.path.join(state, "totals")
    q = S.start_donation_totals(
        spark, table_path(tables_dir, "donations"), out, os.path.join(state, "checkpoint")
    )
    S.run_to_end(q)
    return S.latest_version(spark, out)


def lapse_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the export, reporting lapses as they fall due; return those that stand at the end."""
    state = new_state_dir(spark, "lapses")
    out = os.path.join(state, "out")
    source = table_path(tables_dir, "membership_history")
    S.run_to_end(start_lapse_report(spark, source, out, os.path.join(state, "checkpoint")))
    return standing_lapses(spark, out)


def _merge_batch(
    spark: SparkSession, state_dir: str, version: V.Version | None, batch: DataFrame, mark: dict[str, str]
) -> V.Version:
    """Commit the version after ``version``, with the terms of one export batch merged in."""
    if version is None:
        return V.commit(normalize_history(batch), state_dir, 1, key="member_id", notes=mark)
    touched = V.buckets_of(batch, "member_id")
    terms = M.merge_term_batch(V.read(spark, state_dir, version, touched), batch)
    keep = {b: f for b, f in version.folders.items() if b not in touched}
    return V.commit(terms, state_dir, version.number + 1, keep, "member_id", {**version.notes, **mark})


def run_history_batch_merge(spark: SparkSession, clean: DataFrame, state_dir: str) -> DataFrame:
    """Merge the export's batches, in date order, into the stored normalized terms.

    The stored table remembers each merged export date with a fingerprint of its rows. A date
    that is new, came late or has other rows than before is merged; the rest is skipped. The rows
    to merge are first split by date, in a folder that goes with the run, so the export is not
    read again for each date. Terms lie in buckets by member, and a merge reads and rewrites only
    the buckets of its members.
    """
    version = V.newest(spark, state_dir)
    merged = version.notes if version else {}
    fresh = {day: mark for day, mark in sorted(M.batch_fingerprints(clean).items()) if merged.get(day) != mark}
    if fresh:
        batches = clean.withColumn("_day", M.export_day()).filter(F.col("_day").isin(list(fresh)))
        with split_table(batches, "_day", f"{state_dir}/batches-{uuid.uuid4().hex}") as batch_of:
            for day, mark in fresh.items():
                version = _merge_batch(spark, state_dir, version, batch_of(day), {day: mark})
    return V.read(spark, state_dir, version) if version else normalize_history(clean)


def history_batch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized terms table built by merging each weekly export batch in turn."""
    clean = clean_history(read_table(spark, tables_dir, "membership_history"))
    result = run_history_batch_merge(spark, clean, os.path.join(new_state_dir(spark, "batch-merge"), "terms"))
    return result.select("row_id", *[c for c in result.columns if c != "row_id"])


def profile_parts(tables: Mapping[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The per-member inputs of the profile, from the eight raw exports."""
    clean = clean_history(tables["membership_history"])
    seq = sequenced_profile_terms(clean, as_of)
    return {
        "addresses": P.correct_addresses(
            P.enrich_addresses(tables["member_addresses"], tables["postal_areas"]), tables["address_fixes"]
        ),
        "donations": P.donation_summary(tables["donations"]),
        "scholarships": P.scholarship_flags(tables["scholarship_awards"]),
        "participation": P.participation_flags(tables["program_attendance"]),
        "households": P.household_age_bands(tables["household_children"]),
        "terms": P.term_summary(seq),
    }


def run_member_profile_upsert(
    spark: SparkSession, tables: Mapping[str, DataFrame], state_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Bring the stored profile in ``state_dir`` up to date with ``tables``; return it.

    Profiles are assembled only for members whose per-member inputs changed (by fingerprint).
    They replace the stored ones, members no longer produced are removed, and only the buckets
    of changed members are rewritten. Fingerprints are committed after the profile of the same
    version; if they are missing (a run stopped in between), the profile is built anew. With no
    change, nothing is written. The per-member inputs serve both steps, so they are kept on disk
    until the end.
    """
    parts = {n: p.persist(StorageLevel.DISK_ONLY) for n, p in profile_parts(tables, run_date(as_of)).items()}
    try:
        return _upsert_profiles(spark, parts, state_dir)
    finally:
        for part in parts.values():
            part.unpersist()


def _upsert_profiles(spark: SparkSession, parts: Mapping[str, DataFrame], state_dir: str) -> DataFrame:
    fingerprints = M.member_fingerprints(parts).filter(F.col("member_id").isNotNull())
    profile_dir, fp_dir = os.path.join(state_dir, "profile"), os.path.join(state_dir, "fingerprints")
    version, marks = V.newest(spark, profile_dir), V.newest(spark, fp_dir)
    if version is None or marks is None or marks.number != version.number:
        number = version.number + 1 if version else 1
        version = V.commit(P.member_profile(**parts), profile_dir, number, key="member_id")
        V.commit(fingerprints, fp_dir, number, key="member_id")
        return V.read(spark, profile_dir, version)
    fingerprints = fingerprints.persist()
    changed = M.changed_members(V.read(spark, fp_dir, marks), fingerprints).persist()
    try:
        touched = V.buckets_of(changed, "member_id")
        if not touched:
            return V.read(spark, profile_dir, version)

        def rewrite(table_dir: str, old: V.Version, fresh: DataFrame) -> V.Version:
            same = V.read(spark, table_dir, old, touched).join(changed, "member_id", "left_anti")
            keep = {b: f for b, f in old.folders.items() if b not in touched}
            rows = same.unionByName(fresh.select(*same.columns))
            return V.commit(rows, table_dir, old.number + 1, keep, "member_id")

        fresh = {name: part.join(changed, "member_id", "left_semi") for name, part in parts.items()}
        version = rewrite(profile_dir, version, P.member_profile(**fresh))
        rewrite(fp_dir, marks, fingerprints.join(changed, "member_id", "left_semi"))
    finally:
        changed.unpersist()
        fingerprints.unpersist()
    return V.read(spark, profile_dir, version)


def member_profile_upsert_tables(
    spark: SparkSession, tables_dir: str, state_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Upsert the stored profile in ``state_dir`` from the exports in ``tables_dir``."""
    tables = {name: read_table(spark, tables_dir, name) for name in PROFILE_INPUTS}
    return run_member_profile_upsert(spark, tables, state_dir, as_of)
