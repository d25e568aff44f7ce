"""Token files: one compressed frame per document, with a dictionary shared by all.

Short documents compress badly alone. A Zstandard dictionary, trained on ids of a bounded
sample, gives each frame what it would otherwise learn from its neighbours, so that a document
can be read by itself. A folder holds

- ``dictionary``: the trained dictionary;
- ``part-*``: ``MAGIC``, the SHA-256 of the dictionary, then the frames;
- ``index``: a Parquet table with each document's file, offset, length and number of ids.

The index names just the files of tasks that succeeded; what a lost task wrote is never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewlens.llm.bpe import tokenizer
from renewlens.llm.texts import blocks

MAGIC = b"IDFRAME1"
HEADER = len(MAGIC) + 32
END_ID = 1
"""Closes each document."""

SAMPLE_DOCS = 1000
SAMPLE_CHARS = 4096
DICTIONARY_BYTES = 64 << 10

_INDEX = "doc_id long, part int, file string, offset long, length long, before long, n_tokens long"


def _train(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A dictionary from pieces of ``SAMPLE_DOCS`` documents; a hash picks the documents and places."""
    piece = f"substring(text, 1 + pmod(xxhash64(doc_id, 1), greatest(length(text) - {SAMPLE_CHARS}, 0) + 1), {SAMPLE_CHARS})"
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    picked = docs.join(F.broadcast(ids), "doc_id").where("text != ''").select(F.expr(piece))
    texts = [r[0] for r in picked.limit(SAMPLE_DOCS).collect()]
    found = tokenizer(tokenizer_file).encode(texts)
    samples = [found.ids[a:b].astype("<u4").tobytes() for a, b in zip(found.starts, found.starts[1:], strict=False)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to learn from: their plain bytes serve
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Encode whole texts and write them to a new ``folder`` in ascending ``doc_id`` order.

    Each document ends with ``END_ID``. A null text counts as empty; rows without id come
    first; rows of one id follow each other by text. An empty table gives an empty index.
    ``folder`` is a path or URI that all machines reach.
    """
    dictionary = _train(docs, tokenizer_file)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)
    mark = hashlib.sha256(dictionary).digest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(tokenizer_file)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, offset, before, out = f"part-{part:06d}-{uuid.uuid4().hex}", HEADER, 0, None
        for batch in batches:
            for block in blocks(batch, "text", 1 << 20):
                if out is None:
                    out = store.open_output_stream(f"{path}/{name}")
                    out.write(MAGIC + mark)
                found = words.encode([x.decode() for x in block.raw])
                ids = np.insert(found.ids, found.starts[1:], END_ID).astype("<u4")
                sizes = np.diff(found.starts) + 1
                ends = np.cumsum(sizes)
                frames = [packer.compress(ids[b - n : b].tobytes()) for b, n in zip(ends, sizes, strict=True)]
                out.write(b"".join(frames))
                lengths = np.array([len(x) for x in frames])
                rows = len(frames)
                starts, earlier = offset + np.cumsum(lengths) - lengths, before + ends - sizes
                columns = [block.rows.column("doc_id"), pa.array([part] * rows, pa.int32()), pa.array([name] * rows)]
                columns += [pa.array(x) for x in (starts, lengths, earlier, sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "file", "offset", "length", "before", "n_tokens"])
                offset, before = offset + int(lengths.sum()), before + int(ends[-1])
        if out is not None:
            out.close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all documents before), ``ids``.

    ``ids`` holds little-endian 32-bit integers. With ``doc_ids``, only those frames are read.
    Raises if a file was written with another dictionary.
    """
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/dictionary") as file:
        dictionary = file.read()
    mark = hashlib.sha256(dictionary).digest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        store, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            ids = []
            for now, offset, length in zip(*(batch.column(x).to_pylist() for x in ("file", "offset", "length")), strict=True):
                if now != name:
                    name, file = now, store.open_input_file(f"{path}/{now}")
                    if file.read(HEADER) != MAGIC + mark:
                        raise ValueError(f"{now} was not written with the dictionary of {folder}")
                file.seek(offset)
                ids.append(unpacker.decompress(file.read(length)))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "start")), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("base"))
    index = index if doc_ids is None else index.where(F.col("doc_id").isin(doc_ids))
    placed = index.join(F.broadcast(totals), "part").withColumn("start", F.expr("base + before"))
    return placed.select("doc_id", "start", "file", "offset", "length").mapInArrow(read, "doc_id long, start long, ids binary")
