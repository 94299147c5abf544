"""Spelling variants against a comparison of all words with one another."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpora
import numpy as np
import pytest

from vitrine.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def _variants(texts: list[str | None], ratio: int = spelling.RATIO) -> dict:
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    words = {w: n for w, n in counts.items() if len(w) >= spelling.MIN_LETTERS and n >= spelling.MIN_COUNT}
    near = {w: [x for x in words if _one_edit(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: f if f and words[f] >= ratio * words[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def _found(docs) -> dict:
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(docs).collect()}


def _misspelt(rng: random.Random, word: str) -> str:
    k = rng.randrange(len(word))
    return word[:k] + rng.choice(["", "e", "ü", word[k] * 2]) + word[k + 1 :]


@pytest.mark.parametrize("seed", [0, 1])
def test_variants_are_those_of_all_pairs(spark, seed):
    # Words made up for this test, with misspellings of misspellings.
    rng = random.Random(seed)
    texts = list(corpora.ODD_TEXTS)
    for word in ["grobnik", "strasse", "stråsse", "aaaaaaaa", "École", "mississippi", "letterbox"]:
        once = [_misspelt(rng, word) for _ in range(5)]
        twice = [_misspelt(rng, w) for w in once]
        for w, n in [(word, 200), *((w, 30) for w in once), *((w, 5) for w in twice), (_misspelt(rng, word), 4)]:
            texts.append(f"{w}, {w.upper() if w.isascii() else w} " * (n // 2) + (w if n % 2 else ""))
    texts += ["x" * 3_000 + " "] * 5 + ["x" * 2_999 + "y"] * 6
    got = _found(corpora.with_clashing_columns(corpora.documents(spark, texts)))
    want = _variants(texts)
    assert got == want
    assert sum(f is not None for _, _, f, _, _ in want.values()) > 20 and any(r not in (f, w) for w, (_, _, f, _, r) in want.items())


def test_neighbourhoods_hold_every_string_one_edit_away_once():
    rng = np.random.default_rng(0)
    for length, alphabet in ((1, 2), (4, 3), (7, 2)):
        symbols = rng.integers(1, alphabet + 1, (20, length)).astype(np.uint64)
        codes, rows = spelling.neighbourhood(symbols, alphabet)
        for k, word in enumerate(symbols.tolist()):
            around = {tuple(word)} | {tuple(word[:i] + word[i + 1 :]) for i in range(length)}
            around |= {tuple(word[:i] + [s] + word[i + d :]) for i in range(length + 1) for s in range(1, alphabet + 1) for d in (0, 1)}
            want = sorted(int(spelling._codes(np.array([w], np.uint64).reshape(1, -1))[0]) if w else 0 for w in around)
            assert sorted(codes[rows == k].tolist()) == want


def test_odd_and_empty_tables(spark):
    assert _found(corpora.empty(spark)) == {}
    docs = corpora.odd_rows(spark)
    assert _found(docs) == _variants([r.text for r in docs.collect()])
