"""Lapses reported from a stream against those of the batch job, in any order and across a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F
from table_checks import assert_same_rows, spark_rows, tables_dir

from renewlens.plans import report
from renewlens.sources import read_table
from renewlens.streaming import lapses
from renewlens.streaming.exports import run_to_end


def _expected(spark, tables):
    last = read_table(spark, tables, "membership_history").agg(F.to_date(F.max("exported_at"))).first()[0]
    seq = report.term_sequence(spark, tables, last).filter("member_id is not null and renewed = 0")
    seq = seq.withColumn("lapsed_on", F.date_add("expiration_date", 184)).filter(F.col("lapsed_on") <= F.lit(last))
    return spark_rows(seq.select(*lapses.LAPSE_COLUMNS))


def test_lapses_do_not_depend_on_batches_or_order(spark, tmp_path):
    tables, arrived = tables_dir("odd"), tmp_path / "arrived"
    raw = read_table(spark, tables, "membership_history")
    # Late deltas arrive first, and a part of the rows comes twice.
    raw.orderBy(F.desc("exported_at")).repartition(4, F.pmod(F.xxhash64("export_row"), F.lit(4))).write.parquet(str(tmp_path / "parts"))
    raw.limit(500).coalesce(1).write.parquet(str(tmp_path / "again"))
    files = sorted([*(tmp_path / "parts").glob("*.parquet"), *(tmp_path / "again").glob("*.parquet")])
    arrived.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for some in (files[:2], files[2:]):
        for file in some:
            shutil.copy(file, arrived / f"{len(os.listdir(arrived))}.parquet")
        run_to_end(lapses.start_lapse_report(spark, str(arrived), out, checkpoint, files_per_batch=1))
    standing = spark_rows(lapses.standing_lapses(spark, out))
    assert_same_rows(standing, _expected(spark, tables))
    balance = Counter()
    for r in spark_rows(lapses.lapse_events(spark, out).select("event", *lapses.LAPSE_COLUMNS)):
        balance[r[1:]] += 1 if r[0] == "lapsed" else -1
    assert sorted(map(repr, +balance)) == sorted(map(repr, standing)) and min(balance.values()) == 0


def test_lapse_falls_due_without_new_rows_and_is_withdrawn(spark, tmp_path):
    def export(number, member, renewed_on, expires_on, exported_at):
        row = (number, member, "1/1/2018", renewed_on, expires_on, "Family", "Family", expires_on, None, None, exported_at)
        schema = read_table(spark, tables_dir("odd"), "membership_history").schema
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(tmp_path / f"one-{number}"))
        (tmp_path / "in").mkdir(exist_ok=True)
        shutil.copy(next((tmp_path / f"one-{number}").glob("*.parquet")), tmp_path / "in" / f"{number}.parquet")
        run_to_end(lapses.start_lapse_report(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")))
        return [r.row_id for r in lapses.standing_lapses(spark, str(tmp_path / "out")).collect()]

    assert export(1, "7", "1/1/2018", "12/31/2018", dt.datetime(2019, 1, 5)) == []
    assert export(2, "8", "7/2/2019", "7/31/2020", dt.datetime(2019, 7, 2)) == []
    assert export(3, "8", "7/3/2019", "7/31/2021", dt.datetime(2019, 7, 3)) == [1]
    assert export(4, "7", "6/1/2019", "6/30/2020", dt.datetime(2019, 7, 4)) == []
    events = lapses.lapse_events(spark, str(tmp_path / "out")).orderBy("reported_on").collect()
    assert [(r.event, r.row_id, r.reported_on.day) for r in events] == [("lapsed", 1, 3), ("withdrawn", 1, 4)]
