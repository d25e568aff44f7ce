"""Quality scores by the votes of similar labelled documents.

Documents become latent-semantic vectors: counts of terms, weighted by rarity and projected on
the main directions of a labelled sample. The sample's vectors go to every task, which takes
exact cosine products of whole blocks of documents with all of them and lets the nearest vote.

What marks poor text here is its form more than its topic, so the terms describe form: short
runs of signs with letters reduced to upper and lower case, and how words and lines repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField

from renewlens.llm.samples import labelled_sample
from renewlens.llm.texts import SPACE, Block, hash_spans, map_texts, word_spans

TERMS = 1024
DIRECTIONS = 48
PER_LABEL = 3000
"""Labelled documents kept of each label; their vectors are sent to every task."""

NEIGHBOURS = 15
THRESHOLD = 0.3

_REPEATS = 16
_FORM = np.arange(256, dtype=np.uint32)
_FORM[65:91], _FORM[97:123], _FORM[128:], _FORM[48:58] = 65, 97, 97, 48


def _repeats(block: Block, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, lag: int) -> np.ndarray:
    """Share of each row's spans that equal the one ``lag`` before (0: any earlier one)."""
    hashes = hash_spans(block.data, starts, ends)
    row = np.repeat(np.arange(len(counts)), counts)
    if lag:
        same = np.zeros(len(row), bool)
        same[lag:] = (hashes[lag:] == hashes[:-lag]) & (row[lag:] == row[:-lag])
        found = np.bincount(row[same], minlength=len(counts))
    else:
        keys = np.unique((row.astype(np.uint64) << np.uint64(54)) | (hashes >> np.uint64(10)))
        found = counts - np.bincount((keys >> np.uint64(54)).astype(np.int64), minlength=len(counts))
    return found / np.maximum(counts, 1)


def form_terms(block: Block) -> np.ndarray:
    """Term frequencies of each text, as rows of ``TERMS`` columns."""
    plain = _FORM[np.frombuffer(b"\n".join(block.raw) + b"\n", np.uint8)]
    gram = (plain[:-2] << 16) | (plain[1:-1] << 8) | plain[2:] if len(plain) > 2 else plain[:0]
    most = TERMS - 3 * _REPEATS
    column = ((gram * np.uint32(2654435761)) >> np.uint32(12)) % np.uint32(most)
    rows = len(block.raw)
    row = np.repeat(np.arange(rows), np.diff(block.starts))[: len(gram)]
    counts = np.bincount(row * TERMS + column, minlength=rows * TERMS).reshape(-1, TERMS)
    out = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)
    words = word_spans(block, ~SPACE)
    breaks = np.flatnonzero(block.data == 10)
    lines = np.concatenate([[0], breaks[:-1] + 1]), breaks
    lines = (*lines, np.diff(np.searchsorted(lines[0], block.starts)))
    for i, share in enumerate((_repeats(block, *words, 1), _repeats(block, *words, 0), _repeats(block, *lines, 0))):
        place = most + i * _REPEATS + np.minimum((share * _REPEATS).astype(int), _REPEATS - 1)
        out[np.arange(rows), place] = 0.5
    return out


@dataclass
class QualityModel:
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        out = terms @ self.projection
        return out / np.maximum(np.sqrt((out**2).sum(1, keepdims=True)), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        near = self.project(terms) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(near, -count, axis=1)[:, -count:]
        weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(float) ** 4
        return np.clip((weight * self.labels[best]).sum(1) / weight.sum(1), 0, 1)


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """Fit on up to ``per_label`` documents of each ``quality`` in ``labels`` (0 or 1).

    A document labelled both ways counts as 0. Neighbours that are equally near are taken in
    order of their ids, so that scores don't depend on the order of rows.
    """
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("mark"))
    sample = labelled_sample(docs, marks, "mark", per_label)
    terms = map_texts(sample, lambda: lambda b: [pa.array(list(form_terms(b)), pa.list_(pa.float32()))], [StructField("terms", ArrayType(FloatType()))])
    rows = terms.select("doc_id", "mark", "terms").toArrow().sort_by("doc_id")
    marks = np.asarray(rows.column("mark")).astype(float)
    values = np.asarray(rows.column("terms").combine_chunks().flatten(), np.float32).reshape(-1, TERMS)
    if not len(values):
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), marks)
    rarity = np.log((1 + len(values)) / (1 + (values > 0).sum(0))).astype(np.float32) + np.float32(0.1)
    weighted = values * rarity
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(rarity[:, None] * directions[:, -DIRECTIONS:], values, marks)
    model.vectors = model.project(values)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``THRESHOLD`` on).

    Only the whole ``text`` is read. All columns are returned; input columns named like the
    new ones are replaced. Null texts count as empty and are scored like any other. A model
    without labelled documents scores 0.5.
    """

    def compute(block: Block) -> list:
        score = model.score(form_terms(block))
        return [score, (score >= THRESHOLD).astype(np.int32)]

    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return map_texts(docs, lambda: compute, fields, keep_text=True)
