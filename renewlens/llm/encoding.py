"""Encode whole documents into token ids, and decode them again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from renewlens.llm.bpe import tokenizer
from renewlens.llm.texts import Block, map_texts


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``ids``, the ids as little-endian 32-bit integers.

    With ``decode``, adds ``decoded``, the text that these ids stand for. All other columns
    pass; input columns named like a new one are replaced. A null text counts as empty and
    has no ids. ``tokenizer_file`` must be readable at the same path on every machine.
    """

    def make():
        words = tokenizer(tokenizer_file)

        def compute(block: Block) -> list:
            found = words.encode([x.decode() for x in block.raw])
            rows = [found.ids[a:b] for a, b in zip(found.starts, found.starts[1:], strict=False)]
            out = [np.diff(found.starts), pa.array([x.astype("<u4").tobytes() for x in rows], pa.binary())]
            if decode:
                out.append(pa.array([words.decode(x) for x in rows], pa.binary()).cast(pa.string()))
            return out

        return compute

    fields = [StructField("n_tokens", LongType()), StructField("ids", BinaryType())]
    return map_texts(docs, make, fields + [StructField("decoded", StringType())] * decode)
