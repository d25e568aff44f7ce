"""Stored tables brought up to date: late and repeated exports, and writes that stopped half-way."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, spark_rows, tables_dir

from renewlens.operators.merge import member_fingerprints
from renewlens.operators.terms import clean_history, normalize_history
from renewlens.plans import streams as S
from renewlens.sources import read_table
from renewlens.sources import versions as V


def _state() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="renewlens-versions-"), "terms")


def _clean(spark):
    return clean_history(read_table(spark, tables_dir("odd"), "membership_history"))


def test_late_export_date_and_late_rows_are_merged(spark):
    clean = _clean(spark)
    days = sorted(r[0] for r in clean.select(F.to_date("exported_at")).distinct().collect() if r[0])
    day = F.to_date("exported_at")
    late = day == F.lit(days[0])
    partly = (day == F.lit(days[-1])) & (F.col("export_row") % 2 == 0)
    state = _state()
    S.run_history_batch_merge(spark, clean.filter(~F.coalesce(late | partly, F.lit(False))), state)
    merged = S.run_history_batch_merge(spark, clean, state)
    assert_same_rows(spark_rows(merged), spark_rows(normalize_history(clean)))


def test_rows_without_export_date_are_merged(spark):
    clean = _clean(spark).withColumn("exported_at", F.when(F.col("export_row") % 3 > 0, F.col("exported_at")))
    merged = S.run_history_batch_merge(spark, clean, _state())
    assert_same_rows(spark_rows(merged), spark_rows(normalize_history(clean)))


def test_half_written_version_is_not_read(spark):
    clean, state = _clean(spark), _state()
    S.run_history_batch_merge(spark, clean.filter(F.to_date("exported_at") < "2020-01-16"), state)
    before = V.newest(spark, state)
    # What a writer leaves that was stopped before it committed.
    normalize_history(clean).limit(5).write.parquet(f"{state}/data/stopped")
    with open(f"{state}/commits/_stopped", "w", encoding="utf-8") as file:
        file.write("{")
    assert V.newest(spark, state) == before
    merged = S.run_history_batch_merge(spark, clean, state)
    assert_same_rows(spark_rows(merged), spark_rows(normalize_history(clean)))


def test_a_change_of_one_member_rewrites_one_bucket(spark):
    clean, state = _clean(spark), _state()
    S.run_history_batch_merge(spark, clean, state)
    before = V.newest(spark, state)
    day = F.lit("2020-03-01").cast("timestamp")
    row = clean.filter("member_id is not null").limit(1).withColumns({"exported_at": day, "member_category": F.lit("New")})
    merged = S.run_history_batch_merge(spark, row, state)
    after = V.newest(spark, state)
    assert len({f for f in before.folders.values()} - {f for f in after.folders.values()}) == 1
    assert merged.count() == V.read(spark, state, before).count() + 1


def test_an_empty_version_keeps_its_columns(spark):
    state = _state()
    V.commit(spark.range(3).filter("id > 5"), state, 0, key="id")
    got = V.read(spark, state, V.newest(spark, state))
    assert got.columns == ["id"] and got.count() == 0


def test_a_repeated_version_number_changes_nothing(spark):
    state = _state()
    first = V.commit(spark.range(3), state, 4)
    assert V.commit(spark.range(9), state, 4, repeated=True) == first
    with pytest.raises(RuntimeError, match="another job"):
        V.commit(spark.range(9), state, 4)
    assert V.read(spark, state, V.newest(spark, state)).count() == 3


def test_fingerprints_of_all_inputs_are_shuffled_once(spark):
    one = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "member_id string, x int")
    two = spark.createDataFrame([("b", "y"), ("c", None)], "member_id string, y string")
    marks = member_fingerprints({"one": one, "two": two})
    assert marks._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = dict(map(tuple, marks.collect()))
    assert {m: f.split(":")[1] for m, f in found.items()} == {"a": "2", "b": "2", "c": "1"}
