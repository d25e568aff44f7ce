"""Fill-in-middle training texts: cut a document in three and move the middle to the end.

Cuts fall between lines. Where they fall is a rank among the document's lines, so the cut
needs the place of the n-th line. The lines of a block of documents form an indexable skip
list: a node of an express lane knows how many lines (units) and how many characters (code
points) it passes. All cut ranks of the block descend from the top lane together; the widths
passed on the way add up to the exact rank, and those in characters to the place of the cut.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from renewlens.llm.texts import Block, map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
"""Marks in front of the parts. A text that holds one stays as it is."""

FORMS = ["plain", "psm", "spm"]
TOWER_BITS = 2
"""A node reaches the next lane with a chance of one in 2**TOWER_BITS."""


class SkipList:
    """Units in a row, found by rank; ``chars`` are their widths in characters."""

    def __init__(self, chars: np.ndarray):
        self.lanes = [(np.ones(len(chars), np.int64), chars.astype(np.int64))]
        self.down: list[np.ndarray] = []
        rng = np.random.default_rng(3)
        while len(self.lanes[-1][0]) > 1 << TOWER_BITS:
            units, widths = self.lanes[-1]
            tall = rng.integers(0, 1 << TOWER_BITS, len(units)) == 0
            tall[0] = True
            nodes = np.flatnonzero(tall)
            self.down.append(nodes)
            self.lanes.append((np.add.reduceat(units, nodes), np.add.reduceat(widths, nodes)))

    def chars_before(self, ranks: np.ndarray) -> np.ndarray:
        """Characters of the first ``rank`` units, for each rank."""
        node, passed, chars = (np.zeros(len(ranks), np.int64) for _ in range(3))
        for level in range(len(self.lanes) - 1, -1, -1):
            units, widths = self.lanes[level]
            walking = np.arange(len(ranks))
            while len(walking):
                at = node[walking]
                walking = walking[at < len(units)]
                at = node[walking]
                walking = walking[passed[walking] + units[at] <= ranks[walking]]
                at = node[walking]
                passed[walking] += units[at]
                chars[walking] += widths[at]
                node[walking] += 1
            if level:
                nodes = np.append(self.down[level - 1], len(self.lanes[level - 1][0]))
                node = nodes[node]
        return chars


def _draws(doc_id: object, seed: int) -> list[int]:
    """Four random numbers below 2**32 that only the id and the seed decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def _line_chars(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Characters of every line, its line feed included, and how many lines each row has.

    The line feed that a block puts after each text belongs to no line.
    """
    feeds = np.flatnonzero(block.data == 10) + 1
    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    chars = np.diff(points[np.concatenate([[0], feeds])])
    last = np.searchsorted(feeds, block.starts[1:])
    chars[last] -= 1
    kept = np.ones(len(chars), bool)
    kept[last] = chars[last] > 0
    counts = np.diff(np.concatenate([[0], np.cumsum(kept)[last]]))
    return chars[kept], counts


def fill_in_middle(docs: DataFrame, percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """Rearrange the lines of each ``text`` as prefix, suffix and middle, in this or swapped order.

    ``percent`` of all documents are rearranged; of these, ``spm_percent`` put the suffix first
    (form ``spm``), the others the prefix (``psm``). ``doc_id`` and ``seed`` decide on form and
    cuts, so rows of one id with equal texts come out equal. Texts that are null, empty or hold
    one of the marks stay ``plain``; a null text becomes an empty one.

    Replaces ``text`` by ``output`` and adds ``n`` (lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null where plain). All other columns pass; input columns named like a new
    one are replaced. Texts of any length are cut whole. Empty tables give empty results.
    """

    def compute(block: Block) -> list:
        chars, lines = _line_chars(block)
        first = np.cumsum(lines) - lines
        draws = np.array([_draws(x, seed) for x in block.rows.column("doc_id").to_pylist()], np.int64)
        cuts = np.sort(draws[:, :2] % (lines[:, None] + 1), axis=1)
        before = SkipList(chars).chars_before(np.column_stack([first, first + cuts[:, 0], first + cuts[:, 1]]).ravel())
        places = np.diff(before.reshape(-1, 3), axis=1).tolist()
        outputs, forms, prefixes, middles = [], [], [], []
        for raw, (prefix, middle), (_, _, h3, h4) in zip(block.raw, places, draws.tolist(), strict=True):
            text = raw.decode()
            if not text or h3 % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                form, prefix, middle = "plain", None, None
            else:
                form = "spm" if h4 % 100 < spm_percent else "psm"
                end = prefix + middle
                head, tail = PREFIX + text[:prefix], SUFFIX + text[end:]
                text = (tail + head if form == "spm" else head + tail) + MIDDLE + text[prefix:end]
            for column, value in zip((outputs, forms, prefixes, middles), (text, form, prefix, middle), strict=True):
                column.append(value)
        numbers = [pa.array(x, pa.int64()) for x in (prefixes, middles)]
        return [pa.array(lines, pa.int64()), pa.array(forms), *numbers, pa.array(outputs, pa.string())]

    fields = [StructField("n", LongType()), StructField("form", StringType())]
    fields += [StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()), StructField("output", StringType())]
    if "doc_id" not in docs.columns:
        raise ValueError("documents need a doc_id")
    return map_texts(docs, lambda: compute, fields)


def restore(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of ``fill_in_middle``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
