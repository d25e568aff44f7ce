"""Fill-in-middle texts against a plain cut of the list of lines, on made-up rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from renewlens.llm import infilling

TEXTS = ["a\nb\n\nc", "one line", "\n", "\n\n\n", "é\nü\n" * 400, "ends\n", "", None, "has <S> in it\nx", "<", "P>\n<P", "x" * 200_000 + "\ny"]


def test_lines_are_cut_at_exact_ranks(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash", 1) for i in range(120)] + [(None, "a\nb", "clash", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, level int")
    found = infilling.fill_in_middle(docs).select("*", infilling.restore(infilling.F.col("output"), infilling.F.col("form")).alias("back"))
    found = sorted(found.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(found) == len(rows)
    forms = set()
    for (doc, text, *_), row in zip(rows, found, strict=True):
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
        h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
        if not text or "<S>" in text:
            want = ("plain", None, None, text)
        elif h4 % 100 < 50:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == want
        assert (row.n, row.back, row.level) == (len(lines), text, 1)
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in infilling.fill_in_middle(docs, percent=0).collect()} == {"plain"}


def test_skip_list_finds_every_rank():
    for count in (0, 1, 5, 3000):
        chars = np.random.default_rng(count).integers(0, 90, count)
        ranks = np.arange(count + 1)
        assert (infilling.SkipList(chars).chars_before(ranks) == np.concatenate([[0], np.cumsum(chars)])).all()
