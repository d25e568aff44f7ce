"""Members split into buckets are sequenced exactly as by one window."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, spark_rows, tables_dir

from renewlens.operators.sequencing import HotKeys, find_hot_keys, sequence_within_groups
from renewlens.operators.profile import stand_in_ids, surrogate_member_ids
from renewlens.operators.terms import normalize_history
from renewlens.plans import report
from renewlens.plans.history import cleaned_history


@pytest.mark.parametrize("block_bits", [2, 20])
def test_split_members_equal_plain_window(spark, block_bits):
    terms = report.history_normalize(spark, tables_dir("odd"))
    hot = find_hot_keys(terms, "member_id", threshold=5)
    assert len(hot.keys) > 1 and hot.null_hot
    columns = ["member_id", "expiration_date", "row_id", "renewal_date"]
    split = sequence_within_groups(terms, *columns, hot=hot, block_bits=block_bits)
    plain = sequence_within_groups(terms, *columns, hot=HotKeys())
    assert_same_rows(spark_rows(split), spark_rows(plain.select(*split.columns)))


def test_carried_struct_follows_across_buckets(spark):
    terms = report.history_normalize(spark, tables_dir("odd")).withColumn("both", F.struct("renewal_date", "member_category"))
    columns = ["member_id", "expiration_date", "row_id", "both"]
    split = sequence_within_groups(terms, *columns, hot_threshold=5, block_bits=2)
    plain = sequence_within_groups(terms, *columns, hot=HotKeys())
    assert_same_rows([tuple(map(str, r)) for r in split.collect()], [tuple(map(str, r)) for r in plain.select(*split.columns).collect()])


def test_more_large_members_than_listed(spark):
    terms = report.history_normalize(spark, tables_dir("odd"))
    sizes = {r["member_id"]: r["count"] for r in terms.groupBy("member_id").count().collect()}
    hot = find_hot_keys(terms, "member_id", threshold=1, max_keys=20)
    even_share = sum(sizes.values()) // 20
    assert sum(n > 1 for n in sizes.values()) > 20
    assert set(hot.keys) == {m for m, n in sizes.items() if m is not None and n > even_share}
    assert hot.null_hot == (sizes.get(None, 0) > even_share)
    columns = ["member_id", "expiration_date", "row_id", "renewal_date"]
    split = sequence_within_groups(terms, *columns, hot_threshold=1, max_hot_keys=20, block_bits=2)
    plain = sequence_within_groups(terms, *columns, hot=HotKeys())
    assert_same_rows(spark_rows(split), spark_rows(plain.select(*split.columns)))


def test_join_dates_of_terms_without_id_are_split(spark):
    clean = cleaned_history(spark, tables_dir("odd"))
    stand_ins, hot = stand_in_ids(clean, hot_threshold=2)
    terms = surrogate_member_ids(normalize_history(clean), stand_ins)
    sizes = {r["member_id"]: r["count"] for r in terms.groupBy("member_id").count().collect()}
    assert any(k.startswith("NA-") for k in hot.keys)
    assert {m for m, n in sizes.items() if m is not None and n > 2} <= set(hot.keys)
    columns = ["member_id", "expiration_date", "row_id", "renewal_date"]
    split = sequence_within_groups(terms, *columns, hot=hot, block_bits=2)
    plain = sequence_within_groups(terms, *columns, hot=HotKeys())
    assert_same_rows(spark_rows(split), spark_rows(plain.select(*split.columns)))
