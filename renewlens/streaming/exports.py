"""Structured Streaming upkeep of the typed terms table, the monthly report and gift totals.

Every stream reads an export folder as a file stream with the export's declared schema, so a
retyped column fails at start instead of silently changing results. Progress lives in a
checkpoint folder; a stopped job restarted on the same folders resumes after the last
committed batch.

* ``start_history_ingest`` cleans and types each row (no state) and appends it through
  Spark's file sink, whose commit log makes the appends exactly-once across restarts.
* ``start_report_refresh`` keeps the received rows and, after each batch, republishes the
  detailed report over all rows received so far. The report sequences each member's whole
  history, which a streaming aggregate cannot express, so each batch runs the batch plan in
  ``foreachBatch``. A replayed batch is recognised by its id and writes nothing twice.
* ``start_donation_totals`` drops gift copies with streaming de-duplication on ``gift_id``
  (state holds the ids seen, in a state store on disk) and keeps per-member totals as a streaming
  aggregate; each batch publishes the full table of totals.

Published tables have a version for each batch id; readers take the newest committed one.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from renewlens.operators import rates
from renewlens.operators.profile import gift_totals
from renewlens.operators.sequencing import find_hot_keys
from renewlens.operators.terms import (
    REPORT_START,
    classify_report,
    clean_history,
    eligible_report_terms,
    normalize_history,
    sequence_terms,
)
from renewlens.sources import versions as V
from renewlens.sources.schemas import TABLES


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the time of a query's start, when the query takes its own copy."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def read_export_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """A file stream over an export's Parquet files, read with the declared schema.

    ``path`` is a folder that export files arrive in, or one Parquet file (then its folder
    is watched for files of that name only).
    """
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest published version of a table, or ``None`` before the first."""
    version = V.newest(spark, table_dir)
    return V.read(spark, table_dir, version) if version else None


def _run(query: StreamingQuery, timeout_s: float | None) -> StreamingQuery:
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def start_history_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean and type streamed export rows and append them to the typed terms table.

    With ``available_now`` the query processes what has arrived and stops; otherwise it
    keeps running. Read the result with ``spark.read.parquet(out_dir)``: the file sink's log
    lists only committed files, so a restart never shows a row twice.
    """
    typed = clean_history(read_export_stream(spark, source, "membership_history", files_per_batch))
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def report_from_rows(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """The detailed report over cleaned export rows: normalise, sequence, classify, label."""
    hot = find_hot_keys(clean.select("member_id"), "member_id")
    seq = sequence_terms(normalize_history(clean), as_of, "report", hot)
    classified = classify_report(eligible_report_terms(seq, as_of, start=REPORT_START))
    return rates.detailed_renewal_report(classified, as_of)


def start_report_refresh(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    as_of: dt.date,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Republish the detailed report for ``as_of`` after each arriving export batch.

    ``out_dir/received`` holds the typed rows received (one version per batch) and
    ``out_dir/report`` the published report versions; ``published_report`` reads the
    newest. Repeated export rows are harmless: normalisation keeps one row per term.
    """
    received_dir = os.path.join(out_dir, "received")
    report_dir = os.path.join(out_dir, "report")

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = V.newest(spark, received_dir)
        received = V.commit(batch, received_dir, batch_id, before.folders if before else None, repeated=True)
        V.commit(report_from_rows(V.read(spark, received_dir, received), as_of), report_dir, batch_id, repeated=True)

    typed = clean_history(read_export_stream(spark, source, "membership_history", files_per_batch))
    writer = typed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_report(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return latest_version(spark, os.path.join(out_dir, "report"))


def start_donation_totals(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep lifetime totals per member as gift records stream in.

    A ``gift_id`` seen in any earlier batch adds nothing. After each batch the full table of
    totals is published as a new version of ``out_dir``. The ids seen grow with the gifts, so the
    state lies in RocksDB; a checkpoint made with another store goes on with that one.
    """
    gifts = read_export_stream(spark, source, "donations", files_per_batch).dropDuplicates(["gift_id"])
    totals = gift_totals(gifts)

    def publish(batch: DataFrame, batch_id: int) -> None:
        V.commit(batch, out_dir, batch_id, repeated=True)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB):
        return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish and raise its failure, if any."""
    return _run(query, timeout_s)
