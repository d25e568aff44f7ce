"""Language identification in two levels of linear support vector machines.

A document is first given a language family. Only then do machines that each tell two closely
related languages apart vote within that family, so they can spend their weights on what
separates near neighbours. All machines read the same vector: frequencies of byte trigrams.

Votes always name a learned language. Whether a text is in any of them is a question of its
own, answered by how likely its trigrams are in each.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructField

from renewlens.llm.samples import labelled_sample
from renewlens.llm.texts import Block, free_name, map_texts, shared_folder, stored

FEATURES = 2048
PER_LANGUAGE = 1500
"""Labelled documents that training takes of each language."""

BLOCK_BYTES = 1 << 19
"""Text that one step reads. Its vectors take several times that."""

UNKNOWN = "und"

FOREIGN = 10.0
"""A text is in no learned language if evenly spread trigrams explain it better than each of
them, by this much in log-likelihood. Texts in a learned language are explained far better by
it; a text of a few letters never has that much evidence against it and passes."""

FAMILIES = {
    "Germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "Romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "Slavic": ["ru", "uk", "be", "bg", "sr", "hr", "sl", "mk", "pl", "cs", "sk"],
    "Baltic": ["lt", "lv"],
    "Uralic": ["fi", "et", "hu"],
    "Turkic": ["tr", "az", "kk"],
    "Indo-Aryan": ["hi", "ur", "bn", "mr", "gu", "pa"],
}
"""Languages by family; one that isn't listed is a family of its own."""


def trigrams(block: Block) -> np.ndarray:
    """Each text's byte trigrams, hashed to ``FEATURES`` columns, as a vector of length 1.

    A-Z is lower-cased; digits, signs and white space all read as one separator.
    """
    letters = (block.data >= 97) & (block.data <= 122) | (block.data >= 128)
    data = np.where(letters, block.data, 32).astype(np.uint32)
    gram = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:] if len(data) > 2 else data[:0]
    column = (gram * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    row = np.repeat(np.arange(len(block.raw)), np.diff(block.starts))[: len(gram)]
    inked = gram != 0x202020
    counts = np.bincount((row * FEATURES + column)[inked], minlength=len(block.raw) * FEATURES)
    values = np.sqrt(counts.reshape(-1, FEATURES).astype(np.float32))
    return values / np.maximum(np.sqrt((values**2).sum(1, keepdims=True)), 1e-9)


@dataclass
class Votes:
    """Machines for all pairs of some classes: a positive margin is a vote for the second."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 0), np.float32))
    biases: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes for each vector, ties by margin, and its certainty."""
        chance = 1 / (1 + np.exp(-3 * (vectors @ self.weights + self.biases)))
        votes = np.zeros((len(vectors), len(self.classes)))
        for i, (one, two) in enumerate(self.pairs):
            votes[:, one] += (chance[:, i] <= 0.5) + (1 - chance[:, i]) / len(self.pairs) / 2
            votes[:, two] += (chance[:, i] > 0.5) + chance[:, i] / len(self.pairs) / 2
        best = votes.argmax(1)
        sure = np.ones(len(vectors))
        for i, (one, two) in enumerate(self.pairs):
            sure = np.where(best == one, np.minimum(sure, 1 - chance[:, i]), sure)
            sure = np.where(best == two, np.minimum(sure, chance[:, i]), sure)
        return best, sure


def _train(rows: DataFrame, label: str, classes: list[str]) -> Votes:
    out = Votes(classes)
    machine = LinearSVC(maxIter=20, regParam=1e-4, standardization=False)
    for one, two in combinations(range(len(classes)), 2):
        pair = rows.where(F.col(label).isin(classes[one], classes[two]))
        fit = machine.fit(pair.select("features", (F.col(label) == classes[two]).cast("double").alias("label")))
        out.pairs.append((one, two))
        out.weights = np.column_stack([out.weights, fit.coefficients.toArray().astype(np.float32)])
        out.biases = np.append(out.biases, fit.intercept)
    return out


@dataclass
class LanguageModel:
    """``likelihood`` has a column for each language: the logarithm of how much more frequent
    each trigram is in it than if all were equally so."""

    families: Votes
    members: list[Votes]
    likelihood: np.ndarray


def _likelihood(rows: DataFrame) -> np.ndarray:
    """See ``LanguageModel``; even frequencies are mixed in, more of them for few texts."""
    found = rows.groupBy("lang").agg(F.count("*").alias("texts"), Summarizer.normL2(F.col("features")).alias("norm")).collect()
    out = np.zeros((FEATURES, len(found)), np.float32)
    for i, row in enumerate(found):
        even = 10 + row.texts / 10
        out[:, i] = np.log((row.norm.toArray() ** 2 * FEATURES + even) / (row.texts + even))
    return out


def train_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit the machines on up to ``per_language`` labelled documents of each ``lang``."""
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    sample = labelled_sample(docs, docs, "lang", per_language)
    fields = [StructField("values", ArrayType(FloatType()))]
    vectors = map_texts(sample, lambda: lambda b: [pa.array(list(trigrams(b)), pa.list_(pa.float32()))], fields, block_bytes=BLOCK_BYTES)
    vectors = stored(vectors.select("lang", "values"), shared_folder(docs.sparkSession))
    codes = sorted(r[0] for r in vectors.select("lang").distinct().collect())
    groups: dict[str, list[str]] = {}
    for code in codes:
        groups.setdefault(family.get(code, code), []).append(code)
    names = F.create_map(*(F.lit(x) for code in codes for x in (code, family.get(code, code)))) if codes else F.lit(None)
    rows = vectors.select("lang", array_to_vector("values").alias("features"))
    rows = rows.withColumn("family", names[F.col("lang")]) if codes else rows
    members = [_train(rows, "lang", x) for x in groups.values()]
    return LanguageModel(_train(rows, "family", list(groups)), members, _likelihood(rows))


def identify_languages(docs: DataFrame, model: LanguageModel, reject: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from nothing but the whole ``text``.

    All columns are returned; input columns named like the new ones are replaced. A text that
    is null or has no letter gets ``und`` and score 0, as do all texts if the model has
    learned no language. Every other text gets the learned language it is nearest to, unless
    ``reject`` is set: then one that is in none of them (see ``FOREIGN``) gets ``und`` too. A
    language much like a learned one, as Dutch is like German, can still pass for it.
    """

    mark = free_name(docs, "has_letter")

    def compute(block: Block) -> list:
        vectors = trigrams(block)
        lettered = np.asarray(block.rows.column(mark).to_pylist(), bool)
        if not model.members:
            lettered[:] = False
        elif reject:
            lettered &= (vectors**2 @ model.likelihood).max(1) * np.diff(block.starts) > -FOREIGN
        names, score = np.full(len(vectors), UNKNOWN, object), np.zeros(len(vectors))
        if lettered.any():
            family, sure = model.families.decide(vectors)
            for i, votes in enumerate(model.members):
                own = lettered & (family == i)
                if own.any():
                    best, certain = votes.decide(vectors[own])
                    names[own] = np.array(votes.classes, object)[best]
                    score[own] = np.minimum(sure[own], certain)
        return [pa.array(names, pa.string()), score]

    lettered = docs.withColumn(mark, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return map_texts(lettered, lambda: compute, fields, keep_text=True, block_bytes=BLOCK_BYTES).drop(mark)
