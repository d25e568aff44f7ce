"""A cleaning pipeline for training text: from raw documents to token ids.

Each stage takes the documents that the one before kept, as a table with the columns of
``documents``, and decides on all of them. The last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.llm import decontamination, encoding, language, line_dedup, near_duplicates
from renewlens.llm.plans import read, word_tokenizer_file
from renewlens.llm.texts import shared_folder, stored


def _with_text(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with ``n_chars`` following a changed ``text``."""
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones teach, and name it in ``lang``.

    A text without letters has none and goes, as does a null one. If no document is labelled,
    all texts with letters stay, and ``lang`` as it came.
    """
    model = language.train_languages(docs)
    if not model.members:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model, reject=True).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    found = line_dedup.drop_repeated_lines(docs)
    return _with_text(found.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near duplicates."""
    found = near_duplicates.near_duplicate_groups(docs)
    gone = found.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts, and drop texts that were nothing else."""
    found = decontamination.find_contamination(docs, read(spark, sf_dir, "benchmark"), clean=True)
    return _with_text(found.where(~F.col("contaminated") | F.col("text").rlike(r"\p{L}")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encoding.encode_documents(docs, word_tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result for the next one."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), shared_folder(spark))
    return docs
