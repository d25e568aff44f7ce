"""Spelling variants: words one edit apart, with the rare ones led back to the frequent.

Two words differ by a single edit exactly if their common prefix and common suffix together
reach the longer word's length minus one. Words are laid out as padded matrices of code
points, once from the left and once from the right, and compared block by block: a few array
operations give the common prefixes and suffixes of a whole tile of pairs.

Only words that can be that close need to meet. The edit lies in the first or in the second
half of the longer word, so that the other half is the same in both: words are shuffled by
their halves, and tiles are formed among words that share one. Halves that very many words
share are cut into blocks, and each two blocks are compared by a task of their own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.llm.texts import LOWER, shared_folder, stored

MIN_CHARS = 7
MIN_COUNT = 2
RATIO = 10
"""A word is a variant of a near word that occurs at least so many times as often."""

MAX_DOUBLINGS = 8
"""More than enough steps to follow any chain of forms, whose counts grow tenfold each time."""

TILE = 64
"""Words in a block of the matrices."""

BLOCK_WORDS = 4096
"""Words sharing a half that are compared in one task; more are cut into blocks."""

KEPT = 200_000
"""Distinct words that a task counts before it hands them on."""

NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
LETTERS = re.compile("[a-zÀ-ÿ]+")


def _words(doc_id: object, text: str | None, thin: int) -> Counter:
    """Occurrences of a text's words, of which one in ``thin`` loses a letter."""
    lowered = (text or "").encode().translate(LOWER).decode()
    runs = Counter(filter(lambda x: len(x) >= MIN_CHARS, map(itemgetter(0), LETTERS.finditer(lowered))))
    if not thin:
        return runs
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    found: Counter = Counter()
    for run, count in runs.items():
        mark = zlib.crc32(run.encode(), start)
        if mark % thin == 0:
            at = mark % len(run)
            run = run[:at] + run[at + 1 :]
        found[run] += count
    return found


def count_words(docs: DataFrame, thin: int = 0) -> DataFrame:
    """The words of whole texts and their occurrences ``n``, those of at least ``MIN_COUNT``.

    A word is a run of Latin letters (up to U+00FF), A-Z lower-cased, of ``MIN_CHARS`` or more.
    With ``thin``, every so many-th word of a document, by a hash, first loses one letter, as a
    typing error would; this gives a corpus known variants to be found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                for word, n in _words(doc_id, text.as_py(), thin).items():
                    if len(word) >= MIN_CHARS:
                        held[word] += n
                if len(held) >= KEPT:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    found = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of the words, padded with zeros to the right."""
    width = max(map(len, words))
    text = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _common(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every pair of rows."""
    alive = np.ones((len(one), len(two)), bool)
    length = np.zeros((len(one), len(two)), np.int32)
    for column in range(min(one.shape[1], two.shape[1])):
        alive &= one[:, None, column] == two[None, :, column]
        if not alive.any():
            break
        length += alive
    return length


def _near_pairs(words: list[str], groups: np.ndarray, longer: np.ndarray, first_half: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Pairs (i, j) of rows that are one edit apart, among rows of one group.

    ``groups`` is ascending. ``longer`` is the longer word's length in a row's group. Where the
    group shares the first half, the pair's common prefix covers it; elsewhere it doesn't, so
    that no pair is found in two groups. ``blocks`` of -1 are compared in themselves, others
    only with the other block.
    """
    sizes = np.array([len(w) for w in words])
    found = [np.zeros((2, 0), np.int64)]
    for a in range(0, len(words), TILE):
        one = slice(a, a + TILE)
        last = np.searchsorted(groups, groups[min(a + TILE, len(words)) - 1], side="right")
        for b in range(a, last, TILE):
            two = slice(b, min(b + TILE, last))
            asked = groups[one, None] == groups[None, two]
            asked &= np.maximum(sizes[one, None], sizes[None, two]) == longer[one, None]
            asked &= (blocks[one, None] < 0) | (blocks[one, None] != blocks[None, two])
            if a == b:
                asked &= np.arange(asked.shape[0])[:, None] < np.arange(asked.shape[1])[None, :]
            if not asked.any():
                continue
            short = np.minimum(sizes[one, None], sizes[None, two])
            prefix = np.minimum(_common(_matrix(words[one]), _matrix(words[two])), short)
            mirrored = ([w[::-1] for w in words[tile]] for tile in (one, two))
            suffix = np.minimum(_common(*map(_matrix, mirrored)), short)
            asked &= prefix + suffix >= longer[one, None] - 1
            asked &= (prefix >= longer[one, None] // 2) == first_half[one, None]
            i, j = np.nonzero(asked)
            found.append(np.stack([i + a, j + b]))
    return np.concatenate(found, axis=1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows that come sorted by group; complete groups are compared together."""

    def pairs(table: pa.Table) -> pa.RecordBatch:
        words, counts = table.column("word").to_pylist(), np.asarray(table.column("n"))
        group, longer, half, block = (np.asarray(table.column(c)) for c in ("group", "longer", "half", "block"))
        i, j = _near_pairs(words, np.cumsum(np.diff(group, prepend=group[:1]) != 0), longer, half == 0, block)
        one, two = np.concatenate([i, j]), np.concatenate([j, i])
        return pa.RecordBatch.from_pydict({"word": [words[x] for x in one], "near": [words[x] for x in two], "near_n": counts[two]}, NEAR)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        group = np.asarray(batch.column("group"))
        new = np.flatnonzero(group != group[-1]) if len(group) else group
        cut = int(new[-1]) + 1 if len(new) else 0
        if held and len(group) and (cut or held[-1].column("group")[-1].as_py() != group[-1]):
            yield pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield pairs(pa.Table.from_batches([batch.slice(0, cut)]))
        held.append(batch.slice(cut))
    if held and sum(map(len, held)):
        yield pairs(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """Rows (``word``, ``near``, ``near_n``): all words that are one edit away, in both directions.

    ``words`` has distinct words and their counts ``n``.
    """
    size = F.length("word")

    def half(longer: Column, side: int) -> Column:
        first = F.floor(longer / 2).cast("int")
        part = F.left("word", first) if side == 0 else F.right("word", longer - first)
        return F.struct(longer.alias("longer"), F.lit(side).alias("half"), F.xxhash64(longer, F.lit(side), part).alias("group"))

    keys = F.array(*(half(longer, side) for longer in (size, size + 1) for side in (0, 1)))
    keyed = words.select("word", "n", F.inline(keys))
    cuts = keyed.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    keyed = keyed.join(cuts.withColumn("cuts", F.ceil(F.col("size") / BLOCK_WORDS)), "group")
    keyed = keyed.withColumn("own", F.pmod(F.xxhash64("word"), F.col("cuts")))
    keyed = keyed.withColumn("other", F.explode(F.expr("sequence(0, cuts - 1)")))
    group = F.when(F.col("cuts") == 1, F.col("group")).otherwise(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
    block = F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).cast("long")
    keyed = keyed.select("word", "n", "longer", "half", block.alias("block"), group.alias("group"))
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(parts, "group").sortWithinPartitions("longer", "group").mapInArrow(_compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Find each word's standard form: its most frequent near word, if ``ratio`` times as frequent.

    ``words`` has distinct words and their counts ``n``, as ``count_words`` gives them. Returns
    ``word``, ``n``, ``n_near`` (near words), ``form`` and ``form_n`` (null if the word is no
    variant; of equally frequent near words the first in code-point order) and ``root``, the
    word at the end of the chain of forms. A form is so much more frequent than its variant that
    chains are short: their length is bounded by the number of digits of the largest count.
    An empty table gives an empty result.
    """
    folder = shared_folder(words.sparkSession)
    words = stored(words.select("word", "n"), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, f"{folder}/forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for step in range(MAX_DOUBLINGS):
        # Each step doubles how far along the chain every word has come.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(onward, "root", "left"), f"{folder}/roots-{step}")
        roots = longer.select("word", F.coalesce("further", "root").alias("root"))
        if not longer.where("further is not null").take(1):
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
