"""Line dedup with levelled runs: keep a repeated line in its first document only.

Documents arrive in batches of ascending id. The keys (hashed lines) seen so far lie in runs,
which are tables bucketed and sorted by key. A new batch is merge-anti-joined with every run:
keys already there are repeats, the others become a new run of their own. Once a level holds
``FANOUT`` runs they are compacted into one run of the next level, so a key is rewritten once
per level and a batch meets few runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from renewlens.llm.texts import BYTES, SPACE, Block, free_name, hash_spans, map_texts, shared_folder, stored

MIN_CHARS = 10
"""Shorter keys are never repeats."""

BATCHES = 3
FANOUT = 2
LAST = 2**63 - 1
KEY = ["key", "more"]
_MORE = np.random.default_rng(13).integers(1, 1 << 64, 256, dtype=np.uint64)


def _line_keys(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, their keys (zeros: too short) and how many each row has.

    A key is two hashes, 128 bits, so that even a corpus of very many lines takes no two
    different ones for the same.
    """
    ends = np.flatnonzero(block.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    inked = np.flatnonzero(~SPACE[block.data])
    a, b = np.searchsorted(inked, starts), np.searchsorted(inked, ends)
    full = b > a
    left, right = starts.copy(), starts.copy()
    left[full], right[full] = inked[a[full]], inked[b[full] - 1] + 1
    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    long = points[right] - points[left] >= MIN_CHARS
    keys = np.zeros((len(starts), 2), np.int64)
    for i, values in enumerate((BYTES, _MORE)):
        keys[long, i] = hash_spans(block.data, left[long], right[long], values).view(np.int64)
    keys[long & ~keys.any(1)] = 1
    return starts, ends, keys, np.diff(np.searchsorted(starts, block.starts))


def _keys_of(block: Block) -> list:
    _, _, keys, lines = _line_keys(block)
    offsets = np.concatenate([[0], np.cumsum(lines)]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1])], KEY)
    return [pa.ListArray.from_arrays(pa.array(offsets), pairs)]


def _dropper(column: str) -> Callable[[Block], list]:
    """Leave out the lines whose keys the row lists in ``column``."""

    def drop(block: Block) -> list:
        starts, ends, keys, lines = _line_keys(block)
        repeated = block.rows.column(column)
        texts = block.rows.column("text").to_pylist()
        dropped = np.zeros(len(lines), np.int64)
        first = np.cumsum(lines) - lines
        for row in np.flatnonzero(np.asarray(repeated.is_valid())):
            own = slice(first[row], first[row] + lines[row])
            listed = repeated[int(row)].values
            both = (np.isin(keys[own, i], np.asarray(listed.field(i))) for i in range(2))
            gone = np.logical_and(*both)
            dropped[row] = gone.sum()
            shift, raw = block.starts[row], block.raw[row]
            kept = [raw[a - shift : b - shift] for a, b in zip(starts[own][~gone], ends[own][~gone], strict=True)]
            texts[row] = b"\n".join(kept).decode()
        return [pa.array(texts, pa.string()), lines.astype(np.int64), dropped]

    return drop


class Runs:
    """Levelled runs of the keys seen so far, and the tables that hold them.

    Tables lie in ``folder``. They are named in the session's catalog only while they are
    needed, since Spark joins buckets without a shuffle only for named tables.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.names: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """A new table bucketed and sorted by key."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_run_{uuid.uuid4().hex}"
        self.names.append(name)
        sorted_rows = df.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).sortBy(*KEY)
        sorted_rows.option("path", f"{self.folder}/{name}").saveAsTable(name)
        return self.spark.table(name)

    def add_batch(self, holders: DataFrame) -> DataFrame:
        """Meet a batch of rows (``doc`` and a key) with the runs, and add its new keys to them.

        Returns each key of the batch with its first holder and whether it is a repeat.
        """
        keys = holders.groupBy(*KEY).agg(F.min("doc").alias("own"), F.max("doc").alias("last"))
        keys = keys.withColumn("seen", F.lit(None).cast("long"))
        for run in (run for level in self.levels for run in level):
            keys = keys.join(run.withColumnRenamed("first", "earlier"), KEY, "left")
            keys = keys.withColumn("seen", F.coalesce("seen", "earlier")).drop("earlier")
        met = self.write(keys)
        self.levels[0].append(met.where("seen is null").select(*KEY, F.col("own").alias("first")))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self.write(reduce(DataFrame.union, runs)))
                self.levels[level] = []
        return met.select(*KEY, F.coalesce("seen", "own").alias("first"), F.expr("seen is not null or own < last").alias("repeat"))

    def forget(self) -> None:
        """Take the tables' names out of the catalog."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """One row (``doc`` and a key) for each line that a document repeats from an earlier one.

    Batches are ranges of ids, in order, so that a key's first holder is always met first.
    """
    folder = shared_folder(docs.sparkSession)
    ids = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text")
    pair = StructType([StructField(c, LongType()) for c in KEY])
    lines = map_texts(ids, lambda: _keys_of, [StructField("keys", ArrayType(pair))])
    lines = stored(lines.select("doc", F.array_distinct("keys").alias("keys")), f"{folder}/lines")
    holders = lines.select("doc", F.inline("keys")).where("key != 0 or more != 0")
    cuts = sorted({int(x) for x in lines.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)})
    runs = Runs(docs.sparkSession, folder)
    try:
        met = []
        for low, high in zip([None, *cuts], [*cuts, None], strict=True):
            batch = holders if low is None else holders.where(F.col("doc") > low)
            met.append(runs.add_batch(batch if high is None else batch.where(F.col("doc") <= high)))
        repeats = reduce(DataFrame.union, met).where("repeat").select(*KEY, "first").distinct()
        found = holders.join(repeats, KEY).where("doc != first").select("doc", *KEY)
        return stored(found, f"{folder}/repeated")
    finally:
        runs.forget()


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Drop every line that an earlier document (one of smaller ``doc_id``) already has.

    Lines compare by their text without surrounding white space and with A-Z lower-cased;
    those under ``MIN_CHARS`` characters always stay, as do repeats within the first holder.
    Returns all columns, with the remaining lines in ``text``, and adds ``n_lines`` (before)
    and ``n_dropped``, replacing input columns of these names.

    A null text has one empty line and stays null. Rows of one id count as one document;
    rows without id count as one document after all others. Empty tables give empty results.
    """
    doc, repeated = free_name(docs, "doc"), free_name(docs, "repeated")
    found = repeated_lines(docs, batches).groupBy(F.col("doc").alias(doc)).agg(F.collect_set(F.struct(*KEY)).alias(repeated))
    keyed = docs.withColumn(doc, F.coalesce("doc_id", F.lit(LAST)))
    fields = [StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    marked = map_texts(keyed.join(found, doc, "left"), lambda: _dropper(repeated), fields)
    return marked.drop(doc, repeated)
