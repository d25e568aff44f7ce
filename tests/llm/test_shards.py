"""Shards along the Hilbert curve: the curve itself, exact counts, and narrow ranges per shard."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from renewlens.llm import shards
from renewlens.llm.texts import shared_folder


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_in_single_steps(spark, dims, bits):
    cells = spark.range(1 << dims * bits).select(F.col("id").cast("int").alias("cell"))
    rows = cells.select("cell", shards.hilbert_index(F.col("cell"), dims, bits).alias("place")).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(1 << dims * bits))
    places = [[sum((r.cell >> b * dims + a & 1) << b for b in range(bits)) for a in range(dims)] for r in rows]
    assert all(sum(abs(x - y) for x, y in zip(p, q, strict=True)) == 1 for p, q in zip(places, places[1:], strict=False))


def test_shards_are_whole_equal_and_narrow(spark, monkeypatch):
    monkeypatch.setattr(shards, "RUN_ROWS", 50)  # a third of all rows share a cell, which is split
    rows = [(i, f"site{i % 7}" if i % 3 else "site0", None if i % 50 == 9 else i * 37 % 1000, "x", i) for i in range(1000)]
    rows += [rows[5]] * 4 + [(None, None, None, None, 0)] * 3
    table = spark.createDataFrame(rows, "doc_id long, source string, size int, text string, slot int")
    folder = f"{shared_folder(spark)}/shards"
    shards.write_shards(table, folder, {"source": F.col("source"), "size": F.col("size")}, 12)
    found = shards.read_shards(spark, folder).collect()
    assert sorted((str(r.doc_id), str(r.source), str(r.size), str(r.text)) for r in found) == sorted(tuple(map(str, r[:4])) for r in rows)
    by_shard = {s: [r for r in found if r.shard == s] for s in range(12)}
    sizes = {len(x) for x in by_shard.values()}
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())

    def reads(keep):
        """Shards that a reader must open for the rows to keep, by the shards' ranges."""
        spans = [[(r.source, r.size) for r in x if r.source and r.size is not None] for x in by_shard.values()]
        return sum(keep(min(s for s, _ in x), max(s for s, _ in x), min(n for _, n in x), max(n for _, n in x)) for x in spans)

    assert reads(lambda a, b, low, high: low < 100) <= 7
    assert reads(lambda a, b, low, high: b >= "site6") <= 7


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, 0.5), (2, None)], "doc_id long, score double")
    found = shards.assign_shards(table, {"score": F.col("score")}, 5).collect()
    assert len({r.shard for r in found}) == 2 and {r.slot for r in found} == {0}
    assert shards.assign_shards(table.limit(0), {"score": F.col("score")}, 5).count() == 0
