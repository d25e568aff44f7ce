"""Byte-pair encoding by a tokenization automaton.

The automaton reads tokens and accepts a word's tokens only in the one way that the merges
produce. It is built merge by merge. Merging ``left right`` into a new token adds a gadget:
the state after ``left`` loses its arc for ``right``, the new token can follow whatever
``left`` can follow at that moment, and leads to the state that ``right`` leads to. States
after a token thus derive from earlier ones, and an arc of the finished automaton is read off
these derivations once and then kept in a transition table.

Encoding a word is finding the automaton's one path that spells it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np

from renewlens.llm.texts import hash_spans

WORD_END = "</w>"
_END = "\n"
KEPT = 600_000
"""Words and arcs kept in memory by a task; beyond, they are worked out again."""

_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_NEW_LETTERS = [0x1C89, 0x1C8A]
"""A capital and its small letter that Python's character tables don't have yet."""

_SPACE, _LETTER, _DIGIT, _OTHER, _SPECIAL = range(5)
_SURROGATE = 0xD800


class MergeAutomaton:
    """Deterministic automaton over the tokens of a merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values(), default=-1) + 1
        self.born = [-1] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.dead: set[int] = set()
        for step, (left, right) in enumerate(merges):
            self._add_gadget(step, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.steps = len(merges)
        self.tree: dict = {}
        self.shorter: dict[int, tuple[int, int] | None] = {}
        texts = {t.removesuffix(WORD_END) + _END * t.endswith(WORD_END): i for t, i in vocabulary.items() if i not in self.dead}
        self.most = max(map(len, texts), default=1)
        for text, token in sorted(texts.items(), key=lambda x: len(x[0])):
            node, found = self.tree, None
            for sign in text:
                found = node.get("", found)
                node = node.setdefault(sign, {})
            node[""] = token, len(text)
            self.shorter[token] = found

    def _add_gadget(self, step: int, left: int, right: int, token: int) -> None:
        if self.parts[token]:
            raise ValueError(f"two merges make token {token}")
        self.parts[token] = left, right
        self.born[token] = step
        if left in self.dead or right in self.dead or not self._derive(left, right, step):
            self.dead.add(token)  # earlier merges never leave these two side by side
        else:
            self.cut[left, right] = step

    def arc(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc for ``token``."""
        known = self.arcs.get((last, token))
        if known is None:
            if len(self.arcs) > KEPT:
                self.arcs.clear()
            known = self.arcs[last, token] = self._derive(last, token, self.steps)
        return known

    def _derive(self, last: int, token: int, until: int) -> bool:
        """Whether the arc exists once the first ``until`` merges have their gadgets."""
        while self.cut.get((last, token), until) >= until:
            before, after = self.born[last], self.born[token]
            if before < 0 and after < 0:
                return True
            if before > after:
                until, last = before, self.parts[last][1]
            else:
                until, token = after + 1, self.parts[token][0]
        return False

    def encode(self, word: str) -> tuple[int, ...]:
        """The tokens of one word, given in the vocabulary's characters.

        Follows arcs, longest token first. A prefix has one path only, so an end that led
        nowhere is never tried again.
        """
        word += _END
        size, start, last, path, tried, arcs = len(word), 0, -1, [], set(), self.arcs
        match = self._longest(word, 0)
        while True:
            if match is None:
                last, length = path.pop()
                match = self.shorter[last]
                start -= length
                last = path[-1][0] if path else -1
                continue
            token, length = match
            end = start + length
            known = end not in tried and (last < 0 or arcs.get((last, token)))
            if known or known is None and self.arc(last, token):
                path.append(match)
                if end == size:
                    return tuple([token for token, _ in path])
                tried.add(end)
                start, last = end, token
                match = self._longest(word, end)
            else:
                match = self.shorter[token]

    def _longest(self, word: str, start: int) -> tuple[int, int] | None:
        """The longest token that the word has at ``start``, and its length."""
        node, found = self.tree, None
        for sign in word[start : start + self.most]:
            node = node.get(sign)
            if node is None:
                break
            found = node.get("", found)
        return found


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The class of every code point, and a random number for it."""
    kinds = {"L": _LETTER, "N": _DIGIT}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], _OTHER) for i in range(0x110000)), np.uint8)
    classes[_NEW_LETTERS] = _LETTER
    classes[_SPACES] = _SPACE
    classes[_SURROGATE : _SURROGATE + 2048] = _SPECIAL
    return classes, np.random.default_rng(5).integers(1, 1 << 64, 0x110000, dtype=np.uint64)


def _printable() -> dict[int, str]:
    """Byte-level vocabularies write bytes that don't print as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}


@dataclass
class Encoded:
    """Token ids of several texts; text i has ``ids[starts[i] : starts[i + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray


class WordTokenizer:
    """Encodes whole texts with a lower-casing word-level BPE file of the tokenizers library.

    Texts are composed (NFC), lower-cased and split into contractions, runs of letters, single
    digits and runs of other signs; white space is dropped. Special tokens are recognised.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model.get("end_of_word_suffix") != WORD_END or spec.get("decoder"):
            raise ValueError(f"{path} is no BPE file with word ends and without decoder")
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t.encode() for t, i in (model["vocab"] | special).items()}
        self.special = {t: chr(_SURROGATE + i) for i, t in enumerate(special)}
        self.pattern = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.special_ids = list(special.values())
        self.printable = _printable()
        self._forget()

    def _forget(self) -> None:
        """Start an empty table of words, in the order of their hashes, ``keys``.

        Word i has ``sizes[i]`` ids, which begin at ``ids[places[i]]``. Arrays take a tenth of the
        memory that objects for each word would.
        """
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.sizes, self.places = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _normal(self, text: str) -> str:
        if "<" in text:
            text = self.pattern.sub(lambda m: self.special[m[0]], text)
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").replace("\u1c89", "\u1c8a").lower()

    def _word(self, word: str) -> tuple[int, ...]:
        if _SURROGATE <= ord(word[0]) < _SURROGATE + 2048:
            return (self.special_ids[ord(word[0]) - _SURROGATE],)
        return self.automaton.encode(word if word.isascii() and word.isprintable() else "".join(map(self.printable.get, word.encode())))

    def _rows(self, text: str, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the table has each word of ``text``, given by ascending hashes; new ones are added."""
        if len(self.keys) > KEPT:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        if not len(new):
            return at
        found = [self._word(text[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        places = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())))
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.sizes = np.insert(self.sizes, at[new], sizes)
        self.places = np.insert(self.places, at[new], places)
        return np.searchsorted(self.keys, keys)

    def encode(self, texts: list[str]) -> Encoded:
        """Token ids of whole texts; each distinct word runs through the automaton once."""
        normal = [self._normal(t) for t in texts]
        joined = " ".join([*normal, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, ends = word_bounds(points)
        classes, values = _characters()
        hashes = hash_spans(points, starts, ends, values)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        rows = self._rows(joined, keys, starts[first], ends[first])[which]
        count = self.sizes[rows]
        total = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        shift = self.places[rows] - total[:-1]
        edges = np.cumsum([0, *(len(t) + 1 for t in normal)])
        return Encoded(self.ids[np.repeat(shift, count) + np.arange(total[-1])], total[np.searchsorted(starts, edges)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' labels with blanks between, as the library decodes without a decoder."""
        return b" ".join(map(self.labels.__getitem__, ids.tolist()))


def word_bounds(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a row of code points that ends with white space."""
    kind = _characters()[0][points]
    new = np.ones(len(kind), bool)
    new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT) | (kind[1:] == _SPECIAL)
    edges = np.append(np.flatnonzero(new), len(kind))
    inked = kind[edges[:-1]] != _SPACE
    starts, ends = edges[:-1][inked], edges[1:][inked]
    # An apostrophe alone before s, t, m, d, re, ve or ll takes these letters.
    lone = np.flatnonzero((points[starts] == 39) & (ends - starts == 1))
    lone = lone[lone + 1 < len(starts)]
    lone = lone[(starts[lone + 1] == ends[lone]) & (kind[ends[lone]] == _LETTER)]
    if len(lone):
        at = starts[lone]
        one = np.isin(points[at + 1], [ord(x) for x in "stmd"])
        pair = points[at + 1] * np.uint32(256) + np.where(ends[lone + 1] - at > 2, points[np.minimum(at + 2, len(points) - 1)], 0)
        two = np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        size = np.where(one, 1, np.where(two, 2, 0))
        starts, ends = starts.copy(), ends.copy()
        ends[lone] += size
        starts[lone + 1] += size
        left = starts < ends
        starts, ends = starts[left], ends[left]
    return starts, ends


@cache
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, built once in each Python process."""
    return WordTokenizer(path)
