"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)``.

The operators return texts, spans and files. These jobs apply them to whole tables and reduce
long results to digests, so that runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.llm import (
    chat,
    decontamination,
    encoding,
    infilling,
    language,
    line_dedup,
    near_duplicates,
    neighbours,
    quality,
    shards,
    spelling,
    token_counts,
    token_files,
)
from renewlens.llm.texts import shared_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer_file() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what a reader gets back from the formatted texts."""
    found = chat.format_conversations(turns)
    read_back = chat.parse(F.col("formatted"))
    whole = F.array_join(F.transform(read_back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: chat.unescape(F.substring(F.col("formatted"), s["start"], s["length"])))
    found = found.withColumn("masked", F.array_join(masked, ""))
    return found.select(
        "conv_id",
        F.size(read_back).cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "intact",
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of each document, as the whole document is encoded."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.section_token_counts(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learned from four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.train_quality(docs.where(~held_out), read(spark, tables_dir, "labels"))
    found = quality.score_quality(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the decoded text."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = encoding.encode_documents(docs, word_tokenizer_file(), decode=True)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and list what they hold."""
    folder = shared_folder(spark)
    token_files.write_token_files(read(spark, tables_dir, "documents"), folder, word_tokenizer_file())
    found = token_files.read_token_files(spark, folder)
    return found.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark phrases, and of which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-middle training, restore it and digest both texts."""
    found = infilling.fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = infilling.restore(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to 40 shards along their source, language and length; list what these hold."""
    docs = read(spark, tables_dir, "documents")
    folder = f"{shared_folder(spark)}/shards"
    shards.write_shards(docs, folder, {c: F.col(c) for c in ("source", "lang", "n_chars")}, 40)
    text = F.coalesce("text", F.lit(""))
    return shards.read_shards(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard form of every word of the corpus, one word in 31 having lost a letter."""
    return spelling.group_variants(spelling.count_words(read(spark, tables_dir, "documents"), thin=31))
