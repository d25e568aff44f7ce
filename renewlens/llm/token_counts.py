"""Token counts of sections, from whole documents encoded once.

Encoding each section alone gives other tokens than the document has, since tokens can reach
across a boundary. Here a document is encoded once, the tokens' spans are joined with the
sections' spans, and each token goes to exactly one section, so counts add up to the total.
"""

from __future__ import annotations

import base64
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from renewlens.llm.texts import Block, map_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_COLUMNS = ["section", "start", "end", "n_tokens", "n_crossing"]


@cache
def encoding(ranks_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level encoding of a rank file, and the length in bytes of each token."""
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(x) for x in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text, as ``encode_ordinary`` gives them.

    The encoder's pattern fails on very long white space. The pattern would take all of it but
    for the last character before other text, so that part is encoded as a piece of its own.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[start : run.start()])
        ids += encoder._encode_single_piece(text[run.start() : end])
        start = end
    return ids + encoder.encode_ordinary(text[start:])


def allocate(ends: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether the token crosses a boundary.

    ``ends`` are the tokens' ends, which tile the text from 0 on; ``edges`` those of the
    sections. A crossing token goes to the section that holds most of its bytes, to the first
    of several that hold as many.
    """
    starts = np.concatenate([[0], ends])[: len(ends)]
    first = np.searchsorted(edges, starts, side="right")
    last = np.searchsorted(edges, ends, side="left")
    for i in np.flatnonzero(first != last):
        own = np.arange(first[i], last[i] + 1)
        left = np.where(own > 0, edges[own - 1], 0)
        first[i] = own[(np.minimum(edges[own], ends[i]) - np.maximum(left, starts[i])).argmax()]
        last[i] = -1
    return first, last < 0


def section_token_counts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokens of every section of each document; a section is a line with its line feed.

    Returns one row per section: the other columns of ``docs`` and ``section`` (from 0),
    ``start`` and ``end`` (in characters), ``n_tokens`` and ``n_crossing`` (those of its tokens
    that reach into a neighbour), replacing input columns of these names. A null or empty text
    has one empty section without tokens. ``ranks_file`` must be readable on every machine.
    """

    def make():
        encoder, sizes = encoding(ranks_file)

        def compute(block: Block) -> list:
            points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            columns: list[list[np.ndarray]] = [[] for _ in _COLUMNS]
            for raw, at in zip(block.raw, block.starts, strict=False):
                edges = np.flatnonzero(block.data[at : at + len(raw)] == 10) + 1
                if not len(edges) or edges[-1] < len(raw):
                    edges = np.append(edges, len(raw))
                ids = np.asarray(encode(encoder, raw.decode()), np.int64)
                section, crossing = allocate(np.cumsum(sizes[ids]), edges)
                chars = points[at + edges] - points[at]
                counts = np.bincount(section, minlength=len(edges)), np.bincount(section[crossing], minlength=len(edges))
                for column, values in zip(columns, (np.arange(len(edges)), np.append(0, chars[:-1]), chars, *counts), strict=True):
                    column.append(values)
            offsets = np.cumsum([0, *map(len, columns[0])]).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], _COLUMNS)
            return [pa.ListArray.from_arrays(pa.array(offsets), rows)]

        return compute

    docs = docs.drop(*_COLUMNS, "sections")
    kind = ArrayType(StructType([StructField(n, LongType()) for n in _COLUMNS]))
    found = map_texts(docs, make, [StructField("sections", kind)])
    return found.select(*(F.col(f"`{c}`") for c in found.columns if c != "sections"), F.inline("sections"))
