"""Documents whose word shingles overlap, by an exact partition join.

The universe of shingles is split into segments, as many as two similar sets of a size band
can differ in, and one more. Two similar sets then agree on a whole segment, so a key for
each segment's subset finds them (pigeonhole). Empty subsets would match everything and get
no key. A set with ``e`` empty segments makes up for them with one-deletion neighbourhoods,
which cost a key per shingle, on just its first ``e`` segments of two shingles or more: of
any ``e`` such segments, one differs in a single shingle if no key has matched. The few sets
with too few such segments share keys for empty segments among themselves.

Which segments get which keys follows from counts. Shingles that a sample shows to be common,
as those of a licence or a template, are left out of the universe first: without them two sets
differ in no more shingles than before, so all of the above holds. A segment of nothing but
common shingles then counts as empty, and documents that just share a passage don't meet. Sets
that are too short of other shingles also get the keys of the whole universe, where they meet
each other. Groups that are still large are compared in blocks, by many tasks.

Keys only propose pairs; every link is verified on the whole texts. Equal sets
count once. The hub of a group is the document that shares most keys with all others, as the
original of many edited copies does. Each document is first verified against the hub it shares
most keys with; further pairs only where that leaves a group in several components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from renewlens.llm.components import components
from renewlens.llm.texts import (
    BLOCK_BYTES,
    ROW_BITS,
    SPACE,
    Block,
    blocks,
    hash_spans,
    map_texts,
    mix,
    shared_folder,
    stored,
    word_spans,
)
from renewlens.operators.joins import broadcast_if_small

WORDS = 5
"""Words in a shingle."""

BINS = 256
"""Bins, each a byte, of the histogram that rules pairs out before their texts are compared."""

SAMPLED = 16
"""One document in so many is read to count shingles."""

COMMON = 64
"""Documents of that sample that hold a common shingle, at least."""

MOST_COMMON = 1_000_000
"""Common shingles sent to every task. The choice of shingles changes costs, never results."""

BLOCK_DOCS = 2048
"""Documents of a large group that are compared with as many others at once."""

_PLACE = np.uint64(64 - ROW_BITS)
_WORD = np.random.default_rng(11).integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_PASS = 500_000

PART_SHINGLES = 1 << 23
"""Shingles whose keys are compared together, about; there are fewer keys than shingles. The
more keys meet, the fewer groups are found several times."""

MIN_PARTS = 16
SLICES = 8
"""Keys of a part meet in so many turns, to need less memory. Only groups not seen before are kept."""

MEMBERS = 1024
"""Members of a group in one row; larger groups take several rows."""

GROUP_ROWS = 20_000
"""Members of groups, with their histograms, that a task gets at once, about."""


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingles of a block, as (row, hash) in one sorted number, and rows' sizes."""
    starts, ends, words = word_spans(block, ~SPACE)
    hashes = hash_spans(block.data, starts, ends)
    rows = np.repeat(np.arange(len(words)), words)
    first = np.cumsum(words) - words
    place = np.arange(len(hashes)) - first[rows]
    value = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(_WORD):
        part = hashes[i:] * factor
        value[: len(part)] += np.where(place[: len(part)] + i < words[rows[: len(part)]], part, np.uint64(0))
    whole = place <= np.maximum(words[rows] - WORDS, 0)
    keys = (rows[whole].astype(np.uint64) << _PLACE) | (mix(value[whole]) >> np.uint64(ROW_BITS))
    keys = np.unique(keys)
    return keys, np.bincount((keys >> _PLACE).astype(np.int64), minlength=len(words))


def size_bands(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper sizes of the bands up to ``most`` and one further, and their numbers of segments.

    Sets of Jaccard similarity 0.8 or more differ in a ninth of their summed sizes at most.
    """
    tops = [4]
    while tops[-1] < most or len(tops) < 2 or tops[-2] < most:
        tops.append(tops[-1] * 25 // 16)
    return np.array(tops), np.array([2 * x // 9 + 1 for x in tops])


def _spread(keys: np.ndarray, count: np.ndarray, band: np.ndarray) -> tuple[list, list, np.ndarray]:
    """Join keys, their rows and which rows have too few segments to make up for empty ones.

    ``count`` gives each row's number of segments, 0 for a row to leave out. The last item of
    both lists is for the empty segments of rows with too few others.
    """
    row = (keys >> _PLACE).astype(np.int64)
    keys, row = keys[count[row] > 0], row[count[row] > 0]
    value = mix(keys & np.uint64((1 << int(_PLACE)) - 1))
    total = np.concatenate([[np.uint64(0)], np.cumsum(value, dtype=np.uint64)])
    high = (keys >> np.uint64(14)) & np.uint64((1 << 40) - 1)
    first = np.cumsum(count) - count
    at = first[row] + ((high * count[row].astype(np.uint64)) >> np.uint64(40)).astype(np.int64)
    filled = np.bincount(at, minlength=count.sum())
    of = np.repeat(np.arange(len(count)), count)
    name = mix((band[of].astype(np.uint64) << np.uint64(40)) + (np.arange(len(of)) - first[of]).astype(np.uint64))
    ends = np.cumsum(filled)
    subset = total[ends] - total[ends - filled]
    full, strong = filled > 0, filled > 1
    empty = np.bincount(of[~full], minlength=len(count))
    before = np.concatenate([[0], np.cumsum(strong)])
    nth = before[1:] - before[first[of]]
    spread = (strong & (nth <= empty[of]))[at]
    short = np.bincount(of[strong], minlength=len(count)) < empty
    bare = ~full & short[of]
    found = [mix(subset[full] ^ name[full]), mix((subset[at] - value)[spread] ^ name[at[spread]]), mix(name[bare] + np.uint64(1))]
    return found, [of[full], row[spread], of[bare]], short


def segment_keys(keys: np.ndarray, sizes: np.ndarray, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a block's sets and the row of each; see the module's description.

    ``common`` holds the hashes of common shingles in ascending order.
    """
    tops, segments = size_bands(int(sizes.max(initial=1)))
    own = np.searchsorted(tops, sizes)
    found, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if common is not None and len(common):
        value = keys & np.uint64((1 << int(_PLACE)) - 1)
        rare = keys[common[np.minimum(np.searchsorted(common, value), len(common) - 1)] != value]
    for up in (0, 1):
        band = own + up
        count = np.where((sizes > 0) & ((sizes * 5 // 4 > tops[own]) | (up == 0)), segments[band], 0)
        if common is not None and len(common):
            some, of, short = _spread(rare, count, band)
            found += some[:2]
            rows += of[:2]
            count = np.where(short, count, 0)
        some, of, _ = _spread(keys, count, band)
        found += some
        rows += of
    return np.concatenate(found), np.concatenate(rows)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of shingles that many documents of a sample hold, in ascending order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                value = shingles(block)[0] & np.uint64((1 << int(_PLACE)) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64))], ["shingle"])

    sample = docs.where(F.expr(f"pmod(xxhash64(doc_id), {SAMPLED}) = 0")).select("text")
    counts = sample.mapInArrow(read, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON)
    found = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).select("shingle").toArrow()
    return np.sort(np.asarray(found.column("shingle").combine_chunks())).astype(np.uint64)


def _describe(block: Block) -> list:
    """Size, fingerprint and histogram of each row's set."""
    keys, sizes = shingles(block)
    row = (keys >> _PLACE).astype(np.int64)
    value = mix(keys & np.uint64((1 << int(_PLACE)) - 1))
    ends = np.cumsum(sizes)
    prints = []
    for part in (value, mix(value)):
        total = np.concatenate([[np.uint64(0)], np.cumsum(part, dtype=np.uint64)])
        prints.append((total[ends] - total[ends - sizes]).view(np.int64))
    bins = np.bincount(row * BINS + (value % np.uint64(BINS)).astype(np.int64), minlength=len(sizes) * BINS)
    bins = np.minimum(bins, 255).reshape(-1, BINS).astype(np.uint8)
    return [sizes.astype(np.int64), *prints, pa.array([x.tobytes() for x in bins], pa.binary())]


def _propose(docs: DataFrame, parts: int, common: np.ndarray) -> DataFrame:
    """Groups of documents that share keys (``weight`` of them), as an array ``members`` of ids.

    Keys are shuffled packed, thousands to a row. Of equal sets that one task reads together
    only one sends keys.
    """
    schema = StructType([StructField(x, LongType()) for x in ("part", "turn")] + [StructField(x, BinaryType()) for x in ("keys", "ids")])

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, ids = (np.concatenate(x) for x in zip(*held, strict=True))
        place = (keys % np.uint64(parts * SLICES)).astype(np.int32)
        order = np.argsort(place, kind="stable")
        keys, ids = keys[order], ids[order]
        cuts = np.searchsorted(place[order], np.arange(parts * SLICES + 1))
        rows = np.flatnonzero(cuts[:-1] < cuts[1:])
        binary = [pa.array([x[cuts[i] : cuts[i + 1]].tobytes() for i in rows], pa.binary()) for x in (keys, ids)]
        return pa.RecordBatch.from_arrays([pa.array(rows % parts), pa.array(rows // parts), *binary], schema.names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, seen = [], 0, set()
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                sets, sizes = shingles(block)
                ends = np.cumsum(sizes)
                fresh = np.zeros(len(sizes), bool)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets << np.uint64(ROW_BITS)), dtype=np.uint64)])
                for i, mark in enumerate(zip((total[ends] - total[ends - sizes]).tolist(), sizes.tolist(), strict=True)):
                    fresh[i] = mark not in seen
                    seen.add(mark)
                ids = np.asarray(block.rows.column("doc_id"))
                keys, rows = segment_keys(sets[fresh[(sets >> _PLACE).astype(np.int64)]], np.where(fresh, sizes, 0), common)
                held.append((keys, ids[rows]))
                count += len(keys)
                if count >= _PASS:
                    yield packed(held)
                    held, count = [], 0
        if count:
            yield packed(held)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch.column("part").to_pylist(), batch.column("turn").to_pylist(), batch.column("keys"), batch.column("ids"), strict=True)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in groupby(rows(batches), itemgetter(0)):
            yield groups(part)

    def groups(part: Iterator[tuple]) -> pa.RecordBatch:
        named, sized, joined, known = [], [], [], np.zeros(0, np.uint64)
        for _, packs in groupby(part, itemgetter(1)):
            packs = [(np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(i.as_buffer(), np.int64)) for _, _, k, i in packs]
            keys, ids = (np.concatenate(x) for x in zip(*packs, strict=True))
            del packs
            order = np.argsort(keys)
            keys = keys[order]
            same = keys[1:] == keys[:-1]
            held = np.append(same, False) | np.append([False], same) if len(keys) else np.zeros(0, bool)
            keys, ids = keys[held], ids[order][held]
            group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
            order = np.lexsort((ids, group))
            group, ids = group[order], ids[order]
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (group[1:] != group[:-1])
            group, ids = group[new], ids[new]
            counts = np.bincount(group) if len(group) else np.zeros(0, np.int64)
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(ids.astype(np.uint64)), dtype=np.uint64)])
            ends = np.cumsum(counts)
            name = total[ends] - total[ends - counts]
            names, first, keys_of = np.unique(name, return_index=True, return_counts=True)
            fresh = np.zeros(len(counts), bool)
            fresh[first] = ~np.isin(names, known)
            fresh &= counts > 1
            known = np.concatenate([known, name[fresh]])
            named.append((names, keys_of))
            sized.append(counts[fresh])
            joined.append(ids[fresh[group]])
        names, keys_of = (np.concatenate(x) for x in zip(*named, strict=True))
        names, of = np.unique(names, return_inverse=True)
        weight = np.bincount(of, keys_of, len(names)).astype(np.int64)[np.searchsorted(names, known)]
        counts = np.concatenate(sized)
        cuts = -(-counts // MEMBERS)
        sizes = np.full(cuts.sum(), MEMBERS)
        sizes[np.cumsum(cuts) - 1] = counts - (cuts - 1) * MEMBERS
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        members = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(joined)))
        columns = [pa.array(np.repeat(known.view(np.int64), cuts)), pa.array(np.repeat(weight, cuts)), members]
        return pa.RecordBatch.from_arrays(columns, ["name", "weight", "members"])

    sent = docs.select("doc_id", "text").mapInArrow(send, schema).repartition("part").sortWithinPartitions("part", "turn")
    return sent.mapInArrow(meet, "name long, weight long, members array<long>")


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts' sets reach the similarity, compared in full."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left in blocks(batch, "text", BLOCK_BYTES):
                for right in blocks(left.rows, "other", 1 << 30):
                    one, sizes = shingles(left)
                    two, others = shingles(right)
                    both = np.intersect1d(one, two, assume_unique=True)
                    shared = np.bincount((both >> _PLACE).astype(np.int64), minlength=len(sizes))
                    good = 100 * shared >= 80 * (sizes + others - shared)
                    yield left.rows.select(["a", "b"]).filter(pa.array(good & (shared > 0)))

    asked = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(asked), "doc_id")
    texts = stored(texts, shared_folder(docs.sparkSession))
    joined = pairs.join(texts.withColumnRenamed("doc_id", "a"), "a")
    joined = joined.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    return joined.select("a", "b", "text", "other").mapInArrow(verify, "a long, b long")


def _possible(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs that sizes and histograms don't rule out."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint8).reshape(-1, BINS) for x in ("bins", "other"))
            most = np.asarray(batch.column("n_shingles")) + np.asarray(batch.column("others"))
            apart = np.abs(one.astype(np.int16) - two).sum(1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(9 * apart <= most))

    other = known.select(F.col("doc").alias("b"), F.col("n_shingles").alias("others"), F.col("bins").alias("other"))
    joined = pairs.join(known.withColumnRenamed("doc", "a"), "a").join(other, "b")
    return joined.mapInArrow(keep, "a long, b long").distinct()


def _by_hub(placed: DataFrame, hubs: DataFrame) -> DataFrame:
    """Groups with members in several components, those of one hub united.

    Similar documents share many keys, each with a slightly different group. United, they meet
    once and not once for each key.
    """
    mixed = placed.groupBy("name").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    named = mixed.join(hubs, "name").select("name", F.xxhash64("hub").alias("united"))
    return placed.join(named, "name").select(F.col("united").alias("name"), "doc", "component").distinct()


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Cut groups of over ``BLOCK_DOCS`` members into blocks, and make each two blocks a group.

    Adds ``block``: members of one block are compared only where it is -1.
    """
    sizes = placed.groupBy("name").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("cuts"))
    cut = placed.join(sizes, "name").withColumn("own", F.expr("pmod(xxhash64(doc), cuts)"))
    cut = cut.withColumn("other", F.explode(F.expr("sequence(0, cuts - 1)")))
    name = F.when(F.col("cuts") == 1, F.col("name")).otherwise(F.xxhash64("name", F.least("own", "other"), F.greatest("own", "other")))
    block = F.when(F.col("own") == F.col("other"), F.lit(-1)).otherwise(F.col("own"))
    return cut.select(name.alias("name"), "doc", "component", block.cast("long").alias("block"))


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within groups that lie in different components and can still be similar.

    Neither sizes nor histograms can differ by more than the sets do. Pairs are handed on as
    they are found; one that several groups have can come more than once.
    """
    table = pa.Table.from_batches(list(batches))
    name, of, sizes, block = (np.asarray(table.column(x).combine_chunks()) for x in ("name", "component", "n_shingles", "block"))
    bins = np.frombuffer(b"".join(table.column("bins").to_pylist()), np.uint8).reshape(-1, BINS)
    docs, row, doc = np.unique(np.asarray(table.column("doc").combine_chunks()), return_index=True, return_inverse=True)
    order = np.argsort(name, kind="stable")
    name = name[order]
    after = np.searchsorted(name, name, side="right") - np.arange(len(name)) - 1
    total, start = np.cumsum(after), 0
    while start < len(name):
        end = max(start + 1, int(np.searchsorted(total, total[start] - after[start] + _PASS, side="right")))
        count = after[start:end]
        one = np.repeat(np.arange(start, end), count)
        two = order[one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)]
        one = order[one]
        good = (of[one] != of[two]) & (9 * np.abs(sizes[one] - sizes[two]) <= sizes[one] + sizes[two])
        good &= (block[one] < 0) | (block[one] != block[two])
        one, two = doc[one[good]], doc[two[good]]
        one, two = np.divmod(np.unique(np.minimum(one, two) * len(docs) + np.maximum(one, two)), len(docs))
        for first in range(0, len(one), 1 << 15):
            a, b = one[first : first + (1 << 15)], two[first : first + (1 << 15)]
            apart = np.abs(bins[row[a]].astype(np.int16) - bins[row[b]]).sum(1, dtype=np.int64)
            near = 9 * apart <= sizes[row[a]] + sizes[row[b]]
            yield pa.RecordBatch.from_arrays([pa.array(docs[a[near]]), pa.array(docs[b[near]])], ["a", "b"])
        start = end


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by a Jaccard similarity of 0.8 or more over 5-word shingles.

    A-Z is lower-cased and words are split at white space. Returns ``doc_id``, ``n_shingles``
    (distinct ones) and ``component_id``, the smallest ``doc_id`` reachable by links. A text
    of fewer words is one shingle; null and blank texts have none and stay alone. Rows of one
    id are one document, linked by any of its texts. Rows without id aren't linked and have
    no component. Empty tables give empty results.
    """
    folder = shared_folder(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    fields = [StructField(x, LongType()) for x in ("n_shingles", "print_1", "print_2")]
    sets = stored(map_texts(docs, lambda: _describe, [*fields, StructField("bins", BinaryType())]), f"{folder}/sets")
    parts = max(MIN_PARTS, (sets.agg(F.sum("n_shingles")).first()[0] or 0) // PART_SHINGLES)
    full = sets.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "print_1", "print_2"]
    least = full.groupBy(same).agg(F.min("doc_id").alias("copy_of"))
    copies = stored(full.join(least, same).select("doc_id", "copy_of"), f"{folder}/copies")
    sources = docs.where("doc_id is not null")

    groups = stored(_propose(sources, parts, common_shingles(sources)), f"{folder}/groups")
    members = groups.select("name", "weight", F.explode("members").alias("doc_id")).join(copies, "doc_id")
    members = members.groupBy("name", F.col("copy_of").alias("doc")).agg(F.max("weight").alias("weight"))
    several = members.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(several, "name"), f"{folder}/members")
    shares = members.groupBy("doc").agg(F.sum(F.expr("weight * (n - 1)")).alias("shares"))
    ranked = members.join(shares, "doc")
    hubs = stored(ranked.groupBy("name").agg(F.expr("max_by(doc, struct(shares, -doc))").alias("hub")), f"{folder}/hubs")
    stars = members.join(hubs, "name").where("doc != hub").groupBy("doc", "hub").agg(F.sum("weight").alias("weight"))
    stars = stars.groupBy(F.col("doc").alias("a")).agg(F.expr("max_by(hub, struct(weight, -hub))").alias("b"))
    equal = copies.where("doc_id != copy_of").select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b"))
    known = full.join(copies.where("doc_id = copy_of").select("doc_id").distinct(), "doc_id", "left_semi")
    known = known.select(F.col("doc_id").alias("doc"), "n_shingles", "bins")
    stars = _possible(stars, known)
    links = stored(_linked(sources, stored(stars, f"{folder}/spokes")), f"{folder}/stars").union(equal)

    found = components(links)
    placed = members.join(found.withColumnRenamed("node", "doc"), "doc", "left")
    placed = placed.select("name", "doc", F.coalesce("component", "doc").alias("component"))
    cut = stored(_in_blocks(_by_hub(placed, hubs)), f"{folder}/apart")
    apart = cut.join(known, "doc").groupBy(F.expr(f"pmod(name, {1 + cut.count() // GROUP_ROWS})"))
    pairs = apart.applyInArrow(_across, "a long, b long").distinct()
    more = stored(_linked(sources, stored(pairs, f"{folder}/pairs")), f"{folder}/links")
    final = components(links.union(more)) if more.take(1) else found
    result = sets.select("doc_id", "n_shingles").join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
