"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on the executors; the matrix of log probabilities
(languages x ``BUCKETS``) is broadcast, and whole texts are scored in batches in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import from_texts, pieces

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
TRAINING_DOCUMENTS = 20_000
"""Labelled documents of each language that training reads, chosen by a hash of their text."""
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in order of name, and per bucket a row with each language's log probability."""

    languages: list[str]
    log_probability: np.ndarray


def hashed_grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order: the bucket of each n-gram, and the number of its text.

    Texts are lower-cased and begin and end with a space; n-grams never span two texts.
    """
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(padded), dtype=np.int32), [len(t) for t in padded])
    hashes = np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        end = len(codes) - order + 1
        if end <= 0:
            return
        hashes = (hashes[:end] ^ codes[order - 1 :]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if order in ORDERS:
            inside = owner[:end] == owner[order - 1 :]
            yield hashes[inside] & np.uint32(BUCKETS - 1), owner[:end][inside]


def train_language_model(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on rows that have ``text`` and ``lang``; rows that lack either are left out.

    At most about ``documents`` rows of each language, spread evenly by a hash of their text, are
    read for training, and all rows of a rarer one.  Without any labelled row the model knows no
    language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = F.when(F.lit(False), 0)
    for lang, n in labelled.groupBy("lang").count().where(F.col("count") > documents).collect():
        share = share.when(F.col("lang") == lang, max(1, round(documents / n * 1_000_000)))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share.otherwise(1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch, "text"):
                langs = np.array(piece.column("lang").to_pylist(), dtype=object)
                for buckets, owner in hashed_grams(piece.column("text").to_pylist()):
                    for lang in set(langs):
                        found = np.bincount(buckets[(langs == lang)[owner]], minlength=BUCKETS)
                        seen[lang] = seen.get(lang, 0) + found
        for lang, n in seen.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(some), pa.string()), "bucket": pa.array(some, pa.int32()), "n": pa.array(n[some], pa.int64())})

    counts = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.ones((BUCKETS, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter gets ``und`` and score 0, and so does every text if
    the model knows no language.  Equal posteriors go to the first language by name.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def compute(piece: pa.RecordBatch) -> list:
        languages, table = known.value.languages, known.value.log_probability
        texts = [t or "" for t in piece.column("text").to_pylist()]
        readable = np.array([any(map(str.isalpha, t)) for t in texts]) & bool(languages)
        if not languages:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        total = np.zeros((len(texts), len(languages)))
        for buckets, owner in hashed_grams(texts):
            begin = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(begin):
                total[owner[begin]] += np.add.reduceat(table[buckets], begin, axis=0, dtype=np.float64)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [[languages[b] if r else UNKNOWN for b, r in zip(best, readable)], np.where(readable, score, 0.0)]

    return from_texts(docs, docs.columns, "lang_pred string, score double", compute)
