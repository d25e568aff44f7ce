"""Streaming, merging and backfill jobs against the batch jobs they must agree with.

Restarts are tested by running a stream to the end of a source folder, adding files to the
folder, and running again on the same checkpoint: the result must hold every row once.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from table_checks import assert_same_rows, spark_rows, tables_dir
from pyspark.sql import functions as F

from renewlens.operators.terms import clean_history
from renewlens.plans import profile as P
from renewlens.plans import report as R
from renewlens.plans import streams as S
from renewlens.sources import read_table
from renewlens.sources.readers import table_path
from renewlens.streaming import exports as X

AS_OF = dt.date(2019, 11, 16)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="renewlens-stream-")


def _split_by_date(df, ts: str):
    """Rows before and from the middle date of ``ts``: an earlier and a later export."""
    days = sorted(r[0] for r in df.select(F.to_date(ts)).distinct().collect() if r[0] is not None)
    mid = days[len(days) // 2]
    return df.filter(F.to_date(ts) < F.lit(mid)), df.filter(~(F.to_date(ts) < F.lit(mid)) | F.col(ts).isNull())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_ingest_equals_batch_ingest(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(spark_rows(S.history_stream_ingest(spark, d)), spark_rows(R.history_ingest(spark, d)), scale)


def test_stream_ingest_resumes_after_restart(spark):
    d = tables_dir("sf0.001")
    raw = read_table(spark, d, "membership_history")
    early, late = _split_by_date(raw, "exported_at")
    root = _scratch()
    src, out, ckpt = (os.path.join(root, n) for n in ("src", "out", "ckpt"))
    early.repartition(3).write.parquet(src)
    X.run_to_end(X.start_history_ingest(spark, src, out, ckpt, files_per_batch=1))
    first = spark.read.parquet(out).count()
    assert first == early.count()
    late.repartition(2).write.mode("append").parquet(src)
    X.run_to_end(X.start_history_ingest(spark, src, out, ckpt, files_per_batch=1))
    X.run_to_end(X.start_history_ingest(spark, src, out, ckpt))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(R.history_ingest(spark, d)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_refresh_equals_batch_report(spark, scale):
    d = tables_dir(scale)
    got = S.report_refresh_stream(spark, d, AS_OF)
    assert_same_rows(spark_rows(got), spark_rows(R.detailed_renewal_report(spark, d, AS_OF)), scale)


def test_report_refresh_after_restart_and_repeated_rows(spark):
    d = tables_dir("sf0.001")
    raw = read_table(spark, d, "membership_history")
    early, late = _split_by_date(raw, "exported_at")
    root = _scratch()
    src, out, ckpt = (os.path.join(root, n) for n in ("src", "out", "ckpt"))
    early.repartition(2).write.parquet(src)
    X.run_to_end(X.start_report_refresh(spark, src, out, ckpt, AS_OF, files_per_batch=1))
    partial = X.published_report(spark, out)
    assert partial is not None
    # The later export repeats some earlier rows: a term exported twice counts once.
    late.unionByName(early.limit(20)).repartition(2).write.mode("append").parquet(src)
    X.run_to_end(X.start_report_refresh(spark, src, out, ckpt, AS_OF, files_per_batch=1))
    want = R.detailed_renewal_report(spark, d, AS_OF)
    assert_same_rows(spark_rows(X.published_report(spark, out)), spark_rows(want))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_donation_stream_equals_donation_summary(spark, scale):
    d = tables_dir(scale)
    got = S.donation_stream_totals(spark, d)
    assert_same_rows(spark_rows(got), spark_rows(P.donation_summary(spark, d)), scale)


def test_donation_stream_ignores_gift_seen_in_earlier_batch(spark):
    d = tables_dir("sf0.001")
    gifts = read_table(spark, d, "donations")
    early, late = _split_by_date(gifts, "recorded_at")
    root = _scratch()
    src, out, ckpt = (os.path.join(root, n) for n in ("src", "out", "ckpt"))
    early.repartition(2).write.parquet(src)
    X.run_to_end(X.start_donation_totals(spark, src, out, ckpt, files_per_batch=1))
    # Copies of gifts already counted arrive again with the later records.
    late.unionByName(early.limit(25)).repartition(2).write.mode("append").parquet(src)
    X.run_to_end(X.start_donation_totals(spark, src, out, ckpt, files_per_batch=1))
    assert_same_rows(spark_rows(X.latest_version(spark, out)), spark_rows(P.donation_summary(spark, d)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batch_merge_equals_normalized_history(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(spark_rows(S.history_batch_merge(spark, d)), spark_rows(R.history_normalize(spark, d)), scale)


def test_batch_merge_resumes_and_reruns_without_change(spark):
    d = tables_dir("odd")
    clean = clean_history(read_table(spark, d, "membership_history"))
    early, _ = _split_by_date(clean, "exported_at")
    state = os.path.join(_scratch(), "terms")
    S.run_history_batch_merge(spark, early, state)
    done = S.run_history_batch_merge(spark, clean, state)
    want = spark_rows(R.history_normalize(spark, d))
    assert_same_rows(spark_rows(done), want)
    again = S.run_history_batch_merge(spark, clean, state)
    assert_same_rows(spark_rows(again), want)


def test_merging_a_batch_again_changes_nothing(spark):
    from renewlens.operators.merge import merge_term_batch

    d = tables_dir("odd")
    clean = clean_history(read_table(spark, d, "membership_history"))
    stored = R.history_normalize(spark, d)
    assert_same_rows(spark_rows(merge_term_batch(stored, clean)), spark_rows(stored))


def test_backfill_matches_each_run_date(spark):
    d = tables_dir("sf0.001")
    dates = [dt.date(2019, 8, 16), dt.date(2019, 11, 16), dt.date(2020, 1, 16)]
    got = R.report_backfill(spark, d, dates)
    for day in dates:
        one = got.filter(F.col("as_of") == F.lit(day)).drop("as_of")
        assert_same_rows(spark_rows(one), spark_rows(R.detailed_renewal_report(spark, d, day)), str(day))
    assert got.select("as_of").distinct().count() == len(dates)


def test_backfill_defaults_to_six_monthly_runs(spark):
    assert R.DEFAULT_BACKFILL_DATES[0] == dt.date(2019, 8, 16)
    assert R.DEFAULT_BACKFILL_DATES[-1] == dt.date(2020, 1, 16)
    assert len(R.DEFAULT_BACKFILL_DATES) == 6


def test_backfill_writes_one_csv_per_run_date(spark):
    d = tables_dir("sf0.001")
    dates = [dt.date(2019, 9, 16), dt.date(2019, 12, 16)]
    out = _scratch()
    paths = R.run_report_backfill(spark, d, out, dates)
    assert len(paths) == len(dates)
    for path, day in zip(paths, dates):
        assert day.isoformat() in os.path.basename(path)
        parts = glob.glob(os.path.join(path, "part-*.csv"))
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0].startswith("Member Category,Exp. Date,Members")
        assert len(lines) - 1 == R.detailed_renewal_report(spark, d, day).count()


def _labels(row) -> dict[str, str]:
    return {
        "members": str(row["members"]),
        "on_time": row["on_time"] or "",
        "less_than_1_month": row["less_than_1_month"] or "",
        "late_within_6_mos": row["late_within_6_mos"] or "",
        "overall_rate": row["overall_rate"] or "",
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatement_lists_changed_cells(spark, scale):
    d = tables_dir(scale)
    old, new = dt.date(2019, 8, 16), dt.date(2019, 11, 16)
    a = {(r["member_category"], r["expiration_date"]): _labels(r) for r in R.detailed_renewal_report(spark, d, old).collect()}
    b = {(r["member_category"], r["expiration_date"]): _labels(r) for r in R.detailed_renewal_report(spark, d, new).collect()}
    want = [
        (k[0], k[1].isoformat(), col, a[k][col], b[k][col])
        for k in a.keys() & b.keys()
        for col in a[k]
        if a[k][col] != b[k][col]
    ]
    assert want, "the two run dates should differ somewhere"
    assert_same_rows(spark_rows(R.report_restatement(spark, d, old, new)), want, scale)
