"""Long regular texts, large benchmarks and clashing columns, on made-up rows."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from renewlens.llm import decontamination, encoding, line_dedup, near_duplicates, neighbours, token_counts
from renewlens.llm.bpe import WordTokenizer
from renewlens.llm.texts import hash_spans


def regular(flip: bool, size: int = 1024) -> str:
    """Two letters in an order in which sums of powers cancel out; ``flip`` swaps them."""
    return "".join("ab"[(i.bit_count() + flip) % 2] for i in range(size))


def test_regular_texts_are_told_apart(spark):
    for size in (1024, 1 << 17):
        texts = [regular(flip, size).encode() for flip in (False, True)]
        data = np.frombuffer(b"".join(texts), np.uint8)
        one, two = hash_spans(data, np.array([0, size]), np.array([size, 2 * size]))
        assert one != two
        assert one == hash_spans(np.frombuffer(b"xyz" + texts[0], np.uint8), np.array([3]), np.array([size + 3]))[0]
    docs = spark.createDataFrame([(0, regular(False)), (1, regular(True)), (2, regular(True))], "doc_id long, text string")
    assert [r.n_dropped for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 0, 1]
    assert [r.component_id for r in near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()] == [0, 1, 1]
    bench = docs.where("doc_id = 1").selectExpr("'item' as item_id", "text")
    assert [r.n_hit for r in decontamination.find_contamination(docs, bench).orderBy("doc_id").collect()] == [0, 1, 1]

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row, flip in zip(encoding.encode_documents(docs, path).orderBy("doc_id").collect(), (False, True, True), strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(regular(flip), add_special_tokens=False).ids


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    items = [(i % 37, " ".join(rng.choice(words, int(rng.integers(1, 30))))) for i in range(60)]
    texts = [(i, " ".join([*rng.choice(words, 20), items[i % 60][1], *rng.choice(words, 5), items[i * 7 % 60][1]]), "own") for i in range(80)]
    docs = spark.createDataFrame([*texts, (90, None, "own"), (91, "", "own")], "doc_id long, text string, hit_words string")
    bench = spark.createDataFrame(items, "item_id long, text string")

    def found():
        return sorted(map(tuple, decontamination.find_contamination(docs, bench, clean=True).collect()))

    whole = found()
    monkeypatch.setattr(decontamination, "PART_BYTES", 700)
    assert found() == whole and sum(r[-1] for r in whole) == 80

    # Against a plain search for every window in every text.
    for doc, text, _ in texts:
        own, hit, items_of = text.split(), set(), set()
        for item, phrase in items:
            parts = phrase.split()
            for window in {tuple(parts[i : i + 10]) for i in range(max(1, len(parts) - 9))}:
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        items_of.add(str(item))
        row = next(r for r in whole if r[0] == doc)
        assert (row[2:5]) == (len(own), len(hit), sorted(items_of))


def test_very_long_white_space_is_counted():
    encoder, _ = token_counts.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ("a" + " " * 30_000 + "b", "\n" * 20_000, "x \t" * 5 + " \n" * 9000 + "\ty", " " * 10_000 + "é", "none"):
        assert token_counts.encode(encoder, text) == encoder.encode_ordinary(text)
    assert encoder.decode(token_counts.encode(encoder, " " * 1_000_000 + "a")) == " " * 1_000_000 + "a"


def test_columns_with_names_of_our_own_pass_through_the_pipeline(spark, tmp_path, monkeypatch):
    import corpus_pipeline

    rng = np.random.default_rng(8)
    signs = {"en": "th wh ing and of the".split(), "de": "sch cht ung und der ein".split()}
    rows = [(i, " ".join(rng.choice(signs[lang], 40)), lang, f"d{i}", i, i % 2 == 0) for i, lang in enumerate([*signs] * 20)]
    rows += [(100, rows[3][1], "de", "copy", 0, None), (101, rows[4][1] + "\nthe same long line\n" + "ing " * 9, "en", "", 1, True), (102, "the same long line\nof and the wh", "en", "", 1, True)]
    rows += [(103, "12 !", "en", "", 2, None), (104, None, None, "", 2, None)]
    schema = "doc_id long, text string, lang string, doc string, repeated int, has_letter boolean"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    secret = " ".join(rows[5][1].split()[5:20])
    spark.createDataFrame([(1, secret)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    source, before = {r[0]: r for r in rows}, set(source_ids(docs))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "doc", "repeated", "has_letter"]
        assert all(tuple(r)[3:] == source[r.doc_id][3:] for r in kept)
        assert {r.doc_id for r in kept} <= before
        before = {r.doc_id for r in kept}
    texts = {r.doc_id: r.text for r in kept}
    assert not {100, 103, 104} & set(texts) and {*range(40), 102} <= set(texts)
    assert "same long line" in texts[101] and "same long line" not in texts[102] and secret not in texts[5]
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in final.collect()} == set(texts) and "ids" in final.columns
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def source_ids(docs) -> list[int]:
    return [r.doc_id for r in docs.select("doc_id").collect()]


def test_neighbours_are_found_at_the_usual_share(spark):
    values = np.random.default_rng(2).normal(size=(2000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0)).collect()
    values = values.astype(np.float32).astype(float)
    near = {(r.query_id, r.vec_id) for r in found}
    best = [(q, i) for q in range(0, 2000, 20) for i in [i for i in np.argsort(-(values @ values[q]), kind="stable") if i != q][:20]]
    assert len(found) == len(best) and sum(x in near for x in best) >= 0.9 * len(best)


def test_a_tokenizer_keeps_many_words_in_little_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    first, words = WordTokenizer(path), WordTokenizer(path)
    text = " ".join("".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(60_000))  # made up
    ids = first.encode([text]).ids
    words.automaton = first.automaton  # with all the arcs that the text needs
    tracemalloc.start()
    try:
        assert np.array_equal(words.encode([text]).ids, ids)
        assert tracemalloc.get_traced_memory()[0] < 60 * 60_000
    finally:
        tracemalloc.stop()
