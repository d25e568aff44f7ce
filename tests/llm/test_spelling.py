"""Spelling variants against a comparison of all pairs of words, on made-up texts."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from renewlens.llm import spelling

PARTS = ["lan", "gua", "ge", "ger", "ma", "ny", "tré", "sor", "über", "s", "ing", "ou"]


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[same + 1 :] == long[same + 1 :] if len(short) == len(long) else short[same:] == long[same + 1 :]


def made_up_texts() -> list[tuple]:
    rng = np.random.default_rng(2)
    base = ["".join(rng.choice(PARTS, 4)) for _ in range(40)]
    texts = []
    for i in range(60):
        words = [w.upper() if rng.random() < 0.1 else w for w in rng.choice(base[: 5 + i], 80)]
        texts.append((i, "1 ".join(words)))
    return [*texts, texts[0], (None, texts[1][1]), (70, None), (71, ""), (72, "ab" * 20_000 + " " + "ab" * 20_000 + "c"), (73, texts[2][1] + "ab" * 20_000)]


@pytest.mark.parametrize("block_words", [4096, 5])
def test_variants_match_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    counts: Counter = Counter()
    for doc, text in made_up_texts():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            if mark % 5 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            counts[run] += len(run) >= 7
    words = {w: n for w, n in counts.items() if n > 1}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(x, key=lambda y: (-words[y], y), default=None) for w, x in near.items()}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string").selectExpr("*", "1 as n", "'x' as word")
    found = spelling.group_variants(spelling.count_words(docs, thin=5)).collect()
    assert {tuple(r) for r in found} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert len(found) == len(words) > 50 and any(form.values())


def test_chains_of_forms_lead_to_their_end(spark):
    counts = [("variants", 100_000), ("variant", 9_000), ("varian", 800), ("vrian", 70), ("vrian5", 7), ("alone", 3)]
    found = spelling.group_variants(spark.createDataFrame(counts, "word string, n long")).collect()
    assert {r.word: r.root for r in found} == {w: "variants" if w != "alone" else "alone" for w, _ in counts}
    assert spelling.group_variants(spelling.count_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
