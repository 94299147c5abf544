"""Spelling variants: which words of a corpus are one edit away from a much more frequent one.

Comparing all words with one another would cost the square of the vocabulary, so:

1. Letters are hashed to a few symbols.  Words one edit apart are then equal or still one edit apart,
   and there are few strings that a word of so few symbols can turn into.
2. Every string one edit away from a reduced word is generated (and the word itself).
3. These strings are joined with the reduced words of the vocabulary.
4. Pairs found so are verified on the words themselves.

The number of symbols follows the size of the vocabulary, so that a reduced word has about as many
chance partners in a large corpus as in a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import mixed, stored

MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
"""How many times as frequent as a word its form must be."""
NEIGHBOURS = 1 << 20
"""Generated strings that a task holds at once, unless a single word has more."""

_RUN = r"[A-Za-zÀ-ÿ]+"
_UPPER = "".join(map(chr, range(65, 91)))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters in ``text``, with A-Z as a-z; a null text has none."""
    lowered = F.translate("text", _UPPER, _UPPER.lower())
    return docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(_RUN), F.lit(0))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _codes(symbols: np.ndarray) -> np.ndarray:
    """One number per row of symbols; equal rows have equal numbers."""
    return (symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64)


def neighbourhood(symbols: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length, as rows of symbols from 1 to ``alphabet``: all strings at most one edit away.

    Returns each string's code and the row that it comes from.  No string comes twice from one row: a
    symbol next to equal ones is deleted or inserted at one place only.
    """
    n, length = symbols.shape
    power = _powers(length + 1)
    own = symbols * power[:length]
    before = np.zeros((n, length + 1), np.uint64)
    np.cumsum(own, axis=1, out=before[:, 1:])
    after = before[:, -1:] - before
    codes, rows = [before[:, -1]], [np.arange(n)]

    def add(made: np.ndarray, wanted: np.ndarray) -> None:
        codes.append(made[wanted])
        rows.append(np.nonzero(wanted)[0])

    first = np.ones((n, length), bool)
    first[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    add(before[:, :-1] + after[:, 1:] * np.uint64(_INVERSE), first)
    for symbol in range(1, alphabet + 1):
        other = symbols != symbol
        value = np.uint64(symbol) * power
        add(before[:, -1:] - own + value[:length], other)
        add(before + after * np.uint64(_BASE) + value, np.c_[other, np.ones(n, bool)])
    return np.concatenate(codes), np.concatenate(rows)


def _by_length(words: pa.Array, alphabet: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the words of equal length, some at a time, and their letters hashed to symbols."""
    words = words.to_pylist()
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        step = max(1, NEIGHBOURS // (2 * (length + 1) * alphabet))
        for k in range(0, len(same), step):
            some = same[k : k + step]
            points = np.frombuffer("".join([words[i] for i in some]).encode("utf-32-le"), np.uint32).reshape(-1, length)
            yield some, mixed(points.astype(np.uint64)) % np.uint64(alphabet) + np.uint64(1)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words exactly one inserted, deleted or replaced letter apart, each from both sides.

    ``vocabulary`` has distinct ``word`` with ``n``; the result has ``word``, ``near`` and ``near_n``.
    """
    alphabet = max(2, round(vocabulary.count() ** (1 / 7)))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, symbols in _by_length(batch.column("word"), alphabet):
                yield pa.RecordBatch.from_arrays([pa.array(_codes(symbols).view(np.int64)), *(batch.column(c).take(pa.array(some)) for c in ("word", "n"))], ["code", "word", "n"])

    def generated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, symbols in _by_length(batch.column("word"), alphabet):
                codes, rows = neighbourhood(symbols, alphabet)
                own = _codes(symbols)[rows]
                yield pa.RecordBatch.from_pydict({"own": own.view(np.int64), "code": codes.view(np.int64)})

    coded = stored(vocabulary.mapInArrow(reduced, "code long, word string, n long"))
    patterns = coded.groupBy("code").agg(F.min("word").alias("word"))
    around = patterns.select("word").mapInArrow(generated, "own long, code long")
    met = around.join(patterns.select("code"), "code")
    words = coded.select(F.col("code").alias("own"), "word")
    others = coded.select("code", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.join(words, "own").join(others, "code").where("levenshtein(word, near, 1) = 1").select("word", "near", "near_n")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of ``docs`` with the more frequent word that each is probably a misspelling of.

    Words have ``min_letters`` letters and ``min_count`` occurrences or more.  ``n_near`` counts the words
    one edit away.  ``form`` is the most frequent of them, the first in code-point order of
    equals, if it is at least ``ratio`` times as frequent as the word; else it is null, as ``form_n`` is.
    ``root`` is where following forms ends, the word itself if it has none.  An empty table has no words.
    """
    vocabulary = stored(count_words(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    around = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.expr(f"-best.minus_n >= {int(ratio)} * n")
    words = stored(
        vocabulary.join(around, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    return words.join(_roots(words.where("form is not null").select("word", "form")), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where following forms ends.  Each turn doubles the steps taken, and counts grow with every step, so it ends."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = after.drop("moved")
        if after.where("moved").isEmpty():
            return reached
