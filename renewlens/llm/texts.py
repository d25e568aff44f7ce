"""Text columns as NumPy arrays: blocks of rows, word spans and their hashes.

Operators that read every byte of a corpus run inside Spark's Arrow tasks. They see a
partition as blocks of bounded size, so that memory follows the block (or the longest single
text) and not the partition.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from renewlens.session import checkpoint_root

ROW_BITS = 10
"""A block has at most 2**ROW_BITS rows, so a row's place fits beside a hash in 64 bits."""

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
"""Translation of bytes that lower-cases A-Z."""

BLOCK_BYTES = 1 << 19
"""Text that is worked on at once; arrays made from it are several times as large."""

BATCH_BYTES = "4m"
"""Rows that Spark hands to Python at once."""

PIECE = 128
"""Longer spans are hashed in pieces of this length."""

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
BYTES = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
"""A random number for each value of a byte, for ``hash_spans``."""

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
"""White space: blank and the controls from tab to carriage return."""

ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
"""Digits, lower-case letters and every byte of a character outside ASCII."""


@dataclass
class Block:
    """Consecutive rows; ``data`` holds their texts with A-Z lower-cased, each followed by
    a line feed. Row i's text is ``data[starts[i] : starts[i + 1] - 1]``."""

    rows: pa.RecordBatch
    raw: list[bytes]
    data: np.ndarray
    starts: np.ndarray


def blocks(batch: pa.RecordBatch, text: str, block_bytes: int) -> Iterator[Block]:
    """Cut a batch into blocks of about ``block_bytes``; a longer text stands alone.

    A null text counts as empty.
    """
    column = batch.column(text).cast(pa.binary())
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64) + 1
    first = 0
    while first < len(sizes):
        ends = np.cumsum(sizes[first : first + (1 << ROW_BITS)])
        count = max(1, int(np.searchsorted(ends, block_bytes, side="right")))
        part = [x or b"" for x in column.slice(first, count).to_pylist()]
        data = np.frombuffer((b"\n".join(part) + b"\n").translate(LOWER), np.uint8)
        starts = np.concatenate([[0], ends[:count]])
        yield Block(batch.slice(first, count), part, data, starts)
        first += count


def map_texts(
    df: DataFrame,
    make: Callable[[], Callable[[Block], list]],
    fields: list[StructField],
    text: str = "text",
    keep_text: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns computed from whole texts, block by block.

    ``make`` runs once per task and returns the function that gives a block's new columns.
    Input columns named like a new one are replaced. The text itself is returned only if
    ``keep_text`` is set.
    """
    taken = {f.name.lower() for f in fields}
    passed = [f for f in df.schema.fields if f.name.lower() not in taken and (keep_text or f.name != text)]
    names = [f.name for f in passed]
    source = df.select(*(F.col(f"`{n}`") for n in names if n != text), text)
    schema = StructType([*passed, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for block in blocks(batch, text, block_bytes):
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(block)]
                yield pa.RecordBatch.from_arrays([*(block.rows.column(n) for n in names), *new], schema.names)

    return source.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_spans(block: Block, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words of a block, and how many each row has."""
    inside = is_word[block.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.diff(np.searchsorted(starts, block.starts))


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` in 64 bits."""
    table = np.full(count, base & (1 << 64) - 1, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_STEP_BITS = 12
_LOW, _LOW_INVERSE = (_powers(int(x), 1 << _STEP_BITS) for x in (_BASE, _INVERSE))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTES) -> np.ndarray:
    """A 64-bit hash of each span, equal for equal content wherever it stands.

    ``values`` has a random number for each value in ``data``. Sums of powers can be equal for
    different long texts of a regular build, so these are cut into short pieces, and each
    piece's hash is scattered together with its place before they are added up.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    steps = (len(data) >> _STEP_BITS) + 1
    high, high_inverse = (_powers(pow(int(x), 1 << _STEP_BITS, 1 << 64), steps) for x in (_BASE, _INVERSE))
    weighted = values[data]
    weighted *= np.multiply.outer(high, _LOW).ravel()[: len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weighted, out=total[1:])

    def short(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((total[b] - total[a]) * (high_inverse[a >> _STEP_BITS] * _LOW_INVERSE[a & (1 << _STEP_BITS) - 1]))

    found = short(starts, np.minimum(ends, starts + PIECE))
    long = np.flatnonzero(ends - starts > PIECE)
    if len(long):
        pieces = -(-(ends[long] - starts[long]) // PIECE)
        first = np.cumsum(pieces) - pieces
        place = np.arange(pieces.sum()) - np.repeat(first, pieces)
        a = np.repeat(starts[long], pieces) + place * PIECE
        parts = short(a, np.minimum(a + PIECE, np.repeat(ends[long], pieces)))
        parts = mix(parts + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        found[long] = mix(np.add.reduceat(parts, first) + pieces.astype(np.uint64))
    return found


def shared_folder(spark: SparkSession) -> str:
    """A new folder under the one that ``spark.checkpoint.dir`` names, which all tasks see.

    A session on this machine alone may leave the setting out.
    """
    if spark.sparkContext.master.startswith("local[") and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", f"file://{tempfile.mkdtemp(prefix='corpus-')}")
    return f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that later steps don't compute it again.

    Meanwhile, rows go to Python in small batches, as texts are long.
    """
    conf, limit = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(limit)
    conf.set(limit, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        conf.set(limit, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
