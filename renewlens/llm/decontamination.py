"""Benchmark decontamination: find test phrases in a corpus with an FM-index per shard.

Each Arrow task cuts its documents into shards. A shard's words become symbols (the words of
the benchmark; all else separates), and the symbols get an FM-index: the Burrows-Wheeler
transform in a wavelet matrix, plus every eighth suffix position. All phrases are searched
backward at once, their occurrences located through the samples, and the hit words merged
into spans. Nothing is shuffled; only the phrases are sent to the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType, StructField

from renewlens.llm.texts import ALNUM, Block, free_name, hash_spans, map_texts, shared_folder, stored, word_spans

WINDOW = 10
"""Words in a phrase; a shorter benchmark item is one phrase."""

PART_BYTES = 2 << 20
"""Benchmark text sent to every task at once. A larger benchmark is searched in parts."""

SAMPLE = 8
"""Every so many suffix positions are kept."""

REMOVED = "\n"
"""What stands in a cleaned text for a removed span."""


@dataclass
class Phrases:
    """Distinct phrases as rows of symbols, right-aligned and filled with 0 on the left."""

    words: np.ndarray
    symbols: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]
    pairs: np.ndarray
    singles: np.ndarray


def phrases_of(items: list[tuple[object, str]], window: int = WINDOW) -> Phrases:
    """All phrases of benchmark items; ``items`` pairs an id with a text."""
    numbers: dict[int, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        raw = (text or "").encode().lower()
        block = Block(None, [raw], np.frombuffer(raw + b"\n", np.uint8), np.array([0, len(raw) + 1]))
        starts, ends, _ = word_spans(block, ALNUM)
        ids = [numbers.setdefault(int(h), len(numbers) + 1) for h in hash_spans(block.data, starts, ends)]
        for i in range(max(1, len(ids) - window + 1) if ids else 0):
            owners.setdefault(tuple(ids[i : i + window]), set()).add(str(item))
    words = np.array(list(numbers), np.uint64)
    order = np.argsort(words)
    rows = np.zeros((len(owners), window), np.int64)
    for i, phrase in enumerate(owners):
        rows[i, window - len(phrase) :] = phrase
    lengths = np.array([len(p) for p in owners], np.int64)
    base = len(numbers) + 1
    both = (rows[:, :-1] > 0) & (rows[:, 1:] > 0)
    pairs = np.unique((rows[:, :-1] * base + rows[:, 1:])[both])
    singles = np.unique(rows[lengths == 1, -1]) if len(rows) else np.zeros(0, np.int64)
    return Phrases(words[order], order + 1, rows, lengths, [sorted(x) for x in owners.values()], pairs, singles)


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    size, step = len(text), 1
    while True:
        after = np.zeros(size, np.int64)
        after[: size - step] = rank[step:]
        key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[1], 1 + np.cumsum(np.diff(key[order]) != 0)])
        if new[-1] == size or step >= size:
            return order
        rank[order] = new
        step *= 2


class FMIndex:
    """Backward search and location in one shard's symbols (0 separates)."""

    def __init__(self, text: np.ndarray, top: int):
        order = suffix_order(text)
        column = text[order - 1]
        self.size = len(text)
        self.bits = max(1, int(top).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.sampled = order % SAMPLE == 0
        self.position = order[self.sampled]
        self.place = np.cumsum(self.sampled) - 1
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (column >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            column = np.concatenate([column[bit == 0], column[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before ``end`` in the transform."""
        start = np.zeros_like(end)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros, strict=True):
            bit = (symbol >> level) & 1 == 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start

    def before(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one symbol earlier."""
        symbol, at, start = np.zeros_like(row), row, np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            bit = ones[at + 1] - ones[at] == 1
            symbol = symbol * 2 + bit
            start = np.where(bit, zeros + ones[start], start - ones[start])
            at = np.where(bit, zeros + ones[at], at - ones[at])
        return self.first[symbol] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one row of each phrase's suffixes."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in phrases.T[::-1]:
            on = np.flatnonzero((column > 0) & (low < high))
            symbol = column[on]
            low[on], high[on] = (self.first[symbol] + self.rank(symbol, x[on]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start in the text."""
        found, steps = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            found[left[done]] = self.position[self.place[rows[done]]] + steps
            left, rows = left[~done], self.before(rows[~done])
            steps += 1
        return found


def occurrences(symbols: np.ndarray, rows: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first word of every occurrence in a shard.

    ``symbols`` and ``rows`` give each word's symbol and document. A word can only be hit
    if it and a neighbour stand side by side in some phrase too, so the index holds just
    those words.
    """
    base = len(phrases.words) + 1
    joined = np.zeros(len(symbols) + 1, bool)
    near = np.flatnonzero((symbols[1:] > 0) & (symbols[:-1] > 0) & (rows[1:] == rows[:-1])) + 1
    joined[near] = _within(symbols[near - 1] * base + symbols[near], phrases.pairs)
    held = np.flatnonzero(joined[:-1] | joined[1:] | _within(symbols, phrases.singles))
    if not len(held):
        return held, held
    at = np.arange(len(held)) + np.cumsum(~joined[held])
    text = np.zeros(at[-1] + 2, np.int64)
    text[at] = symbols[held]
    word = np.zeros(len(text), np.int64)
    word[at] = held
    index = FMIndex(text, base - 1)
    low, high = index.search(phrases.rows)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    return phrase, word[index.locate(row)]


def _finder(phrases: Phrases, clean: bool, before: list[str], last: bool):
    """Results of one part of the benchmark, together with those of earlier parts.

    ``before`` names the columns that hold these: a bit for each word, and the items.
    """

    def compute(block: Block) -> list:
        starts, ends, words = word_spans(block, ALNUM)
        rows = np.repeat(np.arange(len(words)), words)
        hashes = hash_spans(block.data, starts, ends)
        symbols = np.zeros(len(hashes), np.int64)
        if len(phrases.words):
            at = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
            symbols = np.where(phrases.words[at] == hashes, phrases.symbols[at], 0)
        phrase, first = occurrences(symbols, rows, phrases)
        change = np.bincount(first, minlength=len(rows) + 1)
        change = change - np.bincount(first + phrases.lengths[phrase], minlength=len(rows) + 1)
        hit = np.cumsum(change)[:-1] > 0
        items: list[set[str]] = [set() for _ in words]
        for row, number in np.unique(np.stack([rows[first], phrase], 1), axis=0) if len(first) else ():
            items[row].update(phrases.items[number])
        if before:
            bits, listed = (block.rows.column(c).to_pylist() for c in before)
            known = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(bits, words, strict=True)]
            hit |= np.concatenate(known).astype(bool)
            for own, earlier in zip(items, listed, strict=True):
                own.update(earlier)
        found = [sorted(x) for x in items]
        if not last:
            parts = np.split(hit, np.cumsum(words)[:-1])
            return [pa.array([np.packbits(x).tobytes() for x in parts], pa.binary()), pa.array(found, pa.list_(pa.string()))]
        out = [words.astype(np.int64), np.bincount(rows[hit], minlength=len(words)), pa.array(found, pa.list_(pa.string()))]
        if clean:
            out.append(_without(block, starts, ends, rows, hit))
        return out

    return compute


def _without(block: Block, starts, ends, rows, hit) -> pa.Array:
    """The block's texts; each merged span of hit words gives way to a line feed."""
    texts = block.rows.column("text").to_pylist()
    edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    spans: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
        cut = np.flatnonzero(np.diff(rows[a:b])) + a + 1
        for i, j in zip([a, *cut], [*cut, b], strict=True):
            shift = block.starts[rows[i]]
            spans.setdefault(int(rows[i]), []).append((starts[i] - shift, ends[j - 1] - shift))
    for row, cuts in spans.items():
        raw, parts, last = block.raw[row], [], 0
        for a, b in cuts:
            parts.append(raw[last:a])
            last = b
        texts[row] = REMOVED.join(x.decode() for x in [*parts, raw[last:]])
    return pa.array(texts, pa.string())


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, clean: bool = False) -> DataFrame:
    """Mark the words of each document that repeat a phrase of the benchmark.

    A-Z is lower-cased; words are runs of digits, letters a-z and characters outside ASCII.
    Adds ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids, as sorted
    text, of benchmark items with an occurring phrase) and ``contaminated``, replacing input
    columns of these names. With ``clean``, ``text`` is returned with every merged span of
    hit words replaced by a line feed; otherwise it is left out. All other columns pass.

    Null texts have no words and stay null. Benchmark items without id or words are left
    out; repeated ones count once. An empty benchmark marks nothing. A benchmark of over
    ``PART_BYTES`` is searched in several passes over the documents, with the same result.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    fields = [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
        *[StructField("text", StringType())] * clean,
    ]
    found, before = docs, []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        phrases, last = phrases_of([tuple(r) for r in own.collect()], window), part == parts - 1
        marks = [free_name(found, "hit_words"), free_name(found, "hit_items")]
        between = [StructField(marks[0], BinaryType()), StructField(marks[1], ArrayType(StringType()))]
        make = partial(_finder, phrases, clean, before, last)
        found = map_texts(found, make, fields if last else between, keep_text=not last).drop(*before)
        if not last:
            found, before = stored(found, shared_folder(docs.sparkSession)), marks
    return found.withColumn("contaminated", (F.col("n_hit") > 0).cast(BooleanType()))
