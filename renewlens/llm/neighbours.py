"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in halves and each half is quantised by a codebook of its own, so two small
codebooks make a fine grid of cells. A query ranks the centroids of each half and visits cells
in order of their summed nearness, taken from a heap, until they hold enough entries. Entries
are then ranked by the exact inner product.

Cells of one first-half centroid form a shelf. Shelves and the queries that visit them are cut
into blocks of bounded size; a task compares one block of each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.llm.texts import shared_folder, stored

CENTROIDS = 63
"""Of each half; the cells of one shelf then fit into the bits of a long."""

SAMPLE = 8000
"""Vectors, picked by hash, on which the codebooks are fitted. All vectors are indexed."""

SHARE = 0.5
"""A query visits cells until they hold this share of all entries. Vectors without any structure
need a half for a recall over 0.9; clustered ones reach it with far less."""

BLOCK = 2048
NEAREST = 20


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the most frequent length."""
    good = F.expr("vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    rows = vectors.where(good).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length[0] if length else 0))


def fit_codebook(points: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, started from spread points of the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(CENTROIDS, len(points))).astype(int)].copy()
    for _ in range(rounds):
        of = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        for i in range(len(centres)):
            if (of == i).any():
                centres[i] = points[of == i].mean(0)
    return centres


def visited_cells(one: np.ndarray, two: np.ndarray, filled: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Cells in order of summed nearness until they hold ``least`` entries."""
    first, second = np.argsort(-one, kind="stable"), np.argsort(-two, kind="stable")
    heap, found, held = [(-(one[first[0]] + two[second[0]]), 0, 0)], [], 0
    while heap and held < least:
        _, i, j = heapq.heappop(heap)
        a, b = int(first[i]), int(second[j])
        if filled[a, b]:
            found.append((a, b))
            held += filled[a, b]
        if j + 1 < len(second):
            heapq.heappush(heap, (-(one[a] + two[second[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-(one[first[i + 1]] + two[b]), i + 1, 0))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten())
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, share: float = SHARE) -> DataFrame:
    """The ``nearest`` entries found for each query by inner product, in double precision.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties to the smaller id. A row never finds its own id. Vectors that
    are null, zero, not finite or of another length than most take no part. Of equal vectors
    only the ``nearest + 1`` smallest ids can be among a query's nearest, so only they are
    indexed; repeated rows count once.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable_vectors(vectors).distinct().withColumn("copy", F.row_number().over(order))
    rows = rows.where(F.col("copy") <= nearest + 1).drop("copy")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    points = _matrix(sample.column("embedding").combine_chunks()).astype(np.float32)
    half = points.shape[1] // 2
    books = [fit_codebook(part) if len(points) else part for part in (points[:, :half], points[:, half:])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("embedding"))
                parts = zip((values[:, :half], values[:, half:]), books, strict=True)
                cells = [(x @ b.T - (b**2).sum(1) / 2).argmax(1).astype(np.int32) for x, b in parts]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells)], ["vec_id", "embedding", "shelf", "place"])

    index = stored(rows.mapInArrow(place, "vec_id long, embedding array<float>, shelf int, place int"), shared_folder(vectors.sparkSession))
    filled = np.zeros((CENTROIDS, CENTROIDS), np.int64)
    for shelf, spot, count in index.groupBy("shelf", "place").count().collect():
        filled[shelf, spot] = count
    least = max(nearest + 1, int(share * filled.sum()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            values = _matrix(batch.column("embedding"))
            for row, value in enumerate(values if filled.any() else ()):
                spots: dict[int, int] = {}
                for a, b in visited_cells(value[:half] @ books[0].T, value[half:] @ books[1].T, filled, least):
                    spots[a] = spots.get(a, 0) | 1 << b
                out += [(row, a, bits) for a, bits in spots.items()]
            at, shelf, bits = (pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.int64())))
            yield pa.RecordBatch.from_arrays([*(c.take(at) for c in batch.columns), shelf, bits], ["vec_id", "embedding", "shelf", "spots"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, asked in zip(batch.column("held"), batch.column("asked"), strict=True):
                own, query = held.values, asked.values
                ids, names = np.asarray(own.field("vec_id")), np.asarray(query.field("vec_id"))
                two = _matrix(own.field("embedding")).astype(float)
                for start in range(0, len(names), 64):
                    one = _matrix(query.field("embedding")[start : start + 64]).astype(float)
                    score = np.einsum("qd,nd->qn", one, two)
                    seen = np.asarray(query.field("spots"))[start : start + 64, None] >> np.asarray(own.field("place")) & 1
                    score[(seen == 0) | (names[start : start + 64, None] == ids)] = -np.inf
                    last = np.partition(score, -nearest, axis=1)[:, -nearest, None] if len(ids) > nearest else -np.inf
                    row, column = np.nonzero((score >= last) & (score > -np.inf))
                    yield pa.RecordBatch.from_arrays([pa.array(names[start + row]), pa.array(ids[column]), pa.array(score[row, column])], ["query_id", "vec_id", "score"])

    def blocks(df: DataFrame, name: str, *columns: str) -> DataFrame:
        sizes = df.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        df = df.join(F.broadcast(sizes), "shelf").withColumn("block", F.expr("pmod(xxhash64(vec_id), blocks)"))
        return df.groupBy("shelf", "block").agg(F.collect_list(F.struct(*columns)).alias(name)).drop("block")

    asked = usable_vectors(queries).distinct().where(F.size("embedding") == points.shape[1])
    asked = asked.mapInArrow(visit, "vec_id long, embedding array<float>, shelf int, spots long")
    asked = stored(asked, shared_folder(vectors.sparkSession))
    pairs = blocks(index, "held", "vec_id", "embedding", "place").join(blocks(asked, "asked", "vec_id", "embedding", "spots"), "shelf")
    found = pairs.select("held", "asked").mapInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
