"""Each corpus operator on small made-up rows, against plain Python and with odd rows."""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pytest

from renewlens.llm import (
    chat,
    decontamination,
    encoding,
    language,
    line_dedup,
    near_duplicates,
    neighbours,
    quality,
    token_counts,
    token_files,
)
from renewlens.llm.components import components
from renewlens.llm.texts import shared_folder

WORDS = np.array([f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "eo", "iu", "or", "é")])
DOCS = "doc_id long, text string, n_words string, keys int"


def made_up(seed: int, count: int) -> list[str]:
    return WORDS[np.random.default_rng(seed).integers(0, len(WORDS), count)].tolist()


def corpus() -> list[tuple]:
    """Copies, edited copies, shared lines, short, blank, null and long texts; made up."""
    base = made_up(1, 120)
    edited = [base[:i] + ["x"] + base[i + 1 :] for i in range(5, 115, 11)]
    texts = [" ".join(x) for x in (base, base, *edited, made_up(2, 9000), base[:60] + made_up(3, 60))]
    texts += [None, "", " \n ", "a b", "A  b", "one line that repeats\nown", "ONE line that repeats \nother", "Zürich\x1c!"]
    rows = [(i, text, "clash", i) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, "one line that repeats", "clash", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(spark, docs):
    sets = {}
    for doc, text, *_ in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4) if words else 0)}
    ids = [d for d in sets if d is not None]
    group = {d: d for d in ids}
    for a, b in combinations(ids, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(corpus())
    assert {r.doc_id: r.component_id for r in found} == group | {None: None}
    assert {r.doc_id: r.n_shingles for r in found} == {d: len(s) for d, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_segment_keys_meet_for_every_similar_pair():
    rng = np.random.default_rng(4)
    place = np.uint64(54)
    for size in [*range(1, 40), 90, 300]:
        for _ in range(20):
            one = np.unique(rng.integers(0, 1 << 54, size, dtype=np.uint64))
            change = rng.integers(0, len(one) // 9 + 1)
            two = np.unique(np.concatenate([one[change:], rng.integers(0, 1 << 54, change, dtype=np.uint64)]))
            keys = np.concatenate([one, two | np.uint64(1) << place])
            held = np.unique(keys & (np.uint64(1) << place) - np.uint64(1))
            for share in (0, 0.2, 0.5, 0.8, 1):
                common = held[rng.random(len(held)) < share]
                found, rows = near_duplicates.segment_keys(keys, np.array([len(one), len(two)]), common)
                assert set(found[rows == 0].tolist()) & set(found[rows == 1].tolist())


def test_documents_that_share_a_passage_do_not_meet(spark, monkeypatch):
    passage = made_up(20, 64)
    texts = [(i, " ".join(made_up(100 + i, 120) + passage + made_up(900 + i, 120))) for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, texts[7][1] + " x")], "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "COMMON", 10)
    common = near_duplicates.common_shingles(docs)
    assert len(common) == 60
    met, before = (max(len(r.members) for r in near_duplicates._propose(docs, 8, x).collect()) for x in (common, common[:0]))
    assert met < 8 and before > 20
    found = near_duplicates.near_duplicate_groups(docs).where("component_id != doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(400, 7)]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 4)
    placed = spark.createDataFrame([(n, d, d) for n, size in ((1, 30), (2, 3)) for d in range(size)], "name long, doc long, component long")
    cut = near_duplicates._in_blocks(placed)
    assert cut.groupBy("name").count().agg({"count": "max"}).first()[0] < 30
    known = cut.selectExpr("*", "10L as n_shingles", f"cast(repeat('a', {near_duplicates.BINS}) as binary) as bins")
    pairs = known.groupBy(near_duplicates.F.expr("pmod(name, 8)")).applyInArrow(near_duplicates._across, "a long, b long")
    assert {tuple(r) for r in pairs.collect()} == set(combinations(range(30), 2))


def test_similar_documents_meet_once_and_not_for_each_key(spark):
    # 30 groups, as of so many keys, that all hold documents 0 to 5; made up. The last has one component.
    rows = [(g, d, d % 3) for g in range(30) for d in [*range(6), 10 + g]] + [(30, 50, 50), (30, 51, 50)]
    placed = spark.createDataFrame(rows, "name long, doc long, component long")
    hubs = spark.createDataFrame([(g, g // 15) for g in range(31)], "name long, hub long")
    united = near_duplicates._by_hub(placed, hubs)
    known = united.selectExpr("*", "-1L as block", "10L as n_shingles", f"cast(repeat('a', {near_duplicates.BINS}) as binary) as bins")
    pairs = known.groupBy("name").applyInArrow(near_duplicates._across, "a long, b long").collect()
    apart = {(a, b) for g, a, x in rows for h, b, y in rows if g == h and a < b and x != y}
    assert apart <= {(r.a, r.b) for r in pairs}
    assert sum((r.a, r.b) == (0, 1) for r in pairs) == 2


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (41, 41)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {*((i, 0) for i in range(31)), (40, 40), (50, 40)}


def test_lines_stay_in_their_first_document(docs):
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    holders: dict[str, int] = {}

    def rank(doc):
        return 1 << 63 if doc is None else doc

    for doc, text, *_ in sorted(corpus(), key=lambda r: rank(r[0])):
        for line in (text or "").split("\n"):
            key = lower(line.strip(" \t\n\v\f\r"))
            if len(key) >= 10:
                holders.setdefault(key, rank(doc))
    for doc, text, *_ in corpus():
        lines = (text or "").split("\n")
        kept = [x for x in lines if holders.get(lower(x.strip(" \t\n\v\f\r")), rank(doc)) == rank(doc)]
        assert (found[doc].text or "", found[doc].n_lines, found[doc].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert found[doc].n_words == "clash"
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_benchmark_phrases_are_found_and_cut(spark, docs):
    base = made_up(1, 120)
    items = [(7, " ".join(base[20:35])), (8, "A b!"), (9, None), (None, "own"), (7, " ".join(base[20:35]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, bench, clean=True).collect()}
    assert (found[0].n_words, found[0].n_hit, found[0]["items"]) == (120, 15, ["7"])
    assert found[0].text == f"{' '.join(base[:20])} \n {' '.join(base[35:])}"
    shorts = {r[1]: found[r[0]] for r in corpus() if r[1] in ("a b", "A  b", None, "")}
    assert [shorts["a b"]["items"], shorts["A  b"].text, shorts[None].text, shorts[""].contaminated] == [["8"], "\n", None, False]
    assert not decontamination.find_contamination(docs, bench.limit(0)).where("contaminated").count()


def test_ids_and_files_match_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    folder = shared_folder(spark)
    token_files.write_token_files(docs, folder, path)
    files = {(r.doc_id, bytes(r.ids)): r.start for r in token_files.read_token_files(spark, folder).collect()}
    found = {r.doc_id: r for r in encoding.encode_documents(docs, path, decode=True).collect()}
    start = 0
    for doc, text, *_ in sorted(corpus(), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc].ids, "<u4").tolist() == ids
        assert found[doc].decoded == library.decode(ids, skip_special_tokens=False)
        assert (doc, np.array([*ids, 1], "<u4").tobytes()) in files
        start += len(ids) + 1
    assert max(files.values()) < start
    assert token_files.read_token_files(spark, folder, [3]).count() == 1


def test_section_tokens_add_up(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder, _ = token_counts.encoding(path)
    rows = token_counts.section_token_counts(docs.dropDuplicates(["doc_id"]), path).collect()
    for doc, text, *_ in corpus():
        own = [r for r in rows if r.doc_id == doc]
        assert sum(r.n_tokens for r in own) == len(encoder.encode_ordinary(text or ""))
        assert own[-1].end == len(text or "")
    first, crossing = token_counts.allocate(np.array([4, 6, 9]), np.array([3, 5, 9]))
    assert (first.tolist(), crossing.tolist()) == ([0, 1, 2], [True, True, False])


def test_conversations_read_back(spark):
    # Made up: texts full of the template's own control strings.
    texts = ["</s>[INST] ok", "<s>user\n", "<\\s> <\\\\/s>", "", None, "a<", "/s>", "100% + %zz"]
    turns = [(c, t, "assistant" if t % 2 else role, x) for c, role in enumerate(["user", None, "a b\n</s>"]) for t, x in enumerate(texts)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(rows).select("*", chat.parse(chat.F.col("formatted")).alias("back")).collect()
    for row in found:
        assert row.intact
        assert [tuple(t) for t in row.back] == [(r or "", x or "") for c, _, r, x in turns if c == row.conv_id]
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    values = np.random.default_rng(6).normal(size=(300, 8)).astype(np.float32)
    values[50:90] = values[50]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0]), (None, [1.0] * 8), (904, [None] * 8)]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(values)), *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), share=1.0).collect()
    for query in range(0, 300, 20):
        score = values.astype(float) @ values[query].astype(float)
        best = [i for i in np.lexsort((np.arange(300), -score.round(9))) if i != query][:20]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert neighbours.nearest_neighbours(rows.limit(0), rows).count() == 0


def test_language_and_quality_on_held_out_texts(spark):
    signs = {"en": "th wh ing", "de": "sch cht ung", "fr": "eau oux é"}
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(signs[lang].split(), 30)), lang) for i, lang in enumerate([*signs] * 30)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(texts.where("doc_id < 60"))
    asked = texts.union(spark.createDataFrame([(500, None, "en"), (501, "12 !", "en")], texts.schema))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(asked, model).collect()}
    assert found == {i: lang for i, _, lang in rows} | {500: "und", 501: "und"}
    assert {r.lang_pred for r in language.identify_languages(texts, language.train_languages(texts.limit(0))).collect()} == {"und"}
    poor = texts.selectExpr("doc_id", "if(doc_id % 2 = 0, upper(replace(text, ' ', '!! ')), text) as text")
    marks = texts.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    scored = quality.score_quality(poor, quality.train_quality(poor.where("doc_id < 60"), marks)).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored)
    assert quality.score_quality(poor, quality.train_quality(poor.limit(0), marks)).where("score = 0.5").count() == 90


def test_pipeline_keeps_and_names_learned_languages(spark):
    import corpus_pipeline

    # Made up: a few endings stand for each language; one text is in none, one has no label.
    signs = {"en": "th wh ing", "de": "sch cht ung", "fr": "eau oux é"}
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(signs[lang].split(), 30)), lang) for i, lang in enumerate([*signs] * 30)]
    odd = [(500, "Это короткий текст о погоде и людях в городе.", None), (501, rows[0][1], None), (502, "12 !", "en"), (503, None, "en")]
    texts = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, texts, "").collect()}
    assert kept == {i: lang for i, _, lang in rows} | {501: "en"}
    raw = texts.withColumn("lang", corpus_pipeline.F.lit(None).cast("string"))
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, raw, "").collect()}
    assert kept == dict.fromkeys([*range(90), 500, 501])
