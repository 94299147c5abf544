"""Toxicity of documents by a support vector machine with a gapped string kernel.

The kernel compares two strings by the subsequences of ``ORDER`` letters that they share; each
counts less for every character skipped, so an insult with inserted characters still
resembles the plain one.  Words of ``SHORT`` letters count by all of them.  Letters that stand
singly, as in "w o r d" or "w.o.r.d", are read as one word.  The machine sees strings only
through their kernel values with a few hundred landmark words (the Nystroem method).

Training reads the sentences of a bounded number of labelled documents in short phrases.  Most
phrases of a toxic document are harmless, so those that look worst stand for it, against
ordinary phrases of other documents and those that the last fit mistook most.

A document is scored by its worst phrase.  With landmarks fixed, a phrase's decision value is a sum
over its subsequences of a weight that depends on their letters alone, so whole texts are
scored in numpy by looking these weights up in a broadcast table.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import from_texts

ORDER = 4
SHORT = 3
SPAN = 2 * ORDER - 1
"""Characters over which a subsequence may spread: one may be skipped between any two letters."""
DECAY = 0.5
PHRASE = 16
LANDMARKS = 400
TRAINING_DOCUMENTS = 1_000
"""Labelled documents of each class that training reads, chosen by a hash of their id."""
ORDINARY_PHRASES = 10_000
ROUNDS = 4
PENALTY = 1.0

# Places of a subsequence's letters after its first one.
_STEPS = [(a, b, c) for c in range(ORDER - 1, SPAN) for b in range(2, c) for a in range(1, b)]
_SHORT_STEPS = [(a, b) for b in range(SHORT - 1, 2 * SHORT - 1) for a in range(1, b)]
# Numbers below _SHORT_WORDS stand for ORDER letters, those from there on for SHORT ones.
_SHORT_WORDS = 1 << 20
_NUMBERS = _SHORT_WORDS + (1 << 15)
_BEGINS, _ENDS = 32, 64
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of subsequences, ``bias``, and the line from the worst phrase's value to log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """0 for what is no letter; a-z have a code each, the letters beyond them share five."""
    codes = np.zeros(0x10000, np.int32)
    for point in range(len(codes)):
        letter = chr(point).lower()[0]
        if letter.isalpha():
            codes[point] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % 5
    return codes


def _spelled_out(letter: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which characters only part letters that stand singly, three or more in a row."""
    single = letter.copy()
    single[1:] &= ~letter[:-1]
    single[:-1] &= ~letter[1:]
    at = np.flatnonzero(single)
    change = np.zeros(len(letter), np.int8)
    if len(at) >= 3:
        text = np.searchsorted(starts, at, side="right")
        joined = (np.add.reduceat(letter, at, dtype=np.int64)[:-1] == 1) & (text[1:] == text[:-1])
        joined &= np.r_[False, joined[:-1]] | np.r_[joined[1:], False]
        change[at[:-1][joined] + 1] = 1
        change[at[1:][joined]] = -1
    return np.cumsum(change, dtype=np.int8) > 0


def _phrases(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all texts, where each phrase starts, and its text's number.

    Codes also tell where words begin and end.  What parts the letters of a spelled-out word is
    left out.  A phrase is a sentence, or a part of one that ends with the word that reaches PHRASE
    characters; in longer strings small weights would add up.
    """
    points = np.frombuffer("".join([t + "\n" * SPAN for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) + SPAN for t in texts])
    starts = np.cumsum(sizes) - sizes
    codes = _letter_codes()[np.where(points < 0x10000, points, 0)]
    letter = codes > 0
    codes[1:][letter[1:] & ~letter[:-1]] |= _BEGINS
    codes[:1][letter[:1]] |= _BEGINS
    codes[:-1][letter[:-1] & ~letter[1:]] |= _ENDS
    kept = ~_spelled_out(letter, starts)
    if not kept.all():
        sizes = np.add.reduceat(kept, starts, dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        points, codes = points[kept], codes[kept]
    ends = points == 10
    ends[:-1] |= np.isin(points[:-1], [33, 46, 63]) & np.isin(points[1:], [10, 32])
    first = np.union1d(starts, np.flatnonzero(ends[:-1] & ~ends[1:]) + 1)
    blanks = np.flatnonzero((points == 32) | (points == 10))
    size = np.diff(np.r_[first, len(points)])
    cuts = (size - 1) // PHRASE
    within = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts) + 1
    cut = np.searchsorted(blanks, np.repeat(first, cuts) + within * PHRASE)
    cut = blanks[cut[cut < len(blanks)]]
    first = np.union1d(first, cut[points[cut] == 32])
    return codes, first, np.searchsorted(starts, first, side="right") - 1


def _subsequences(codes: np.ndarray):
    """For each choice of places: every start's letters as one number, and the kernel's discount."""
    n = max(0, len(codes) - SPAN + 1)
    letters = codes & 31
    one, two, three = letters << 15, letters << 10, letters << 5
    for a, b, c in _STEPS:
        yield one[:n] | two[a : a + n] | three[b : b + n] | letters[c : c + n], DECAY ** (c - ORDER + 1)
    begin = np.where(codes & _BEGINS, two, 0) | _SHORT_WORDS
    end = np.where(codes & _ENDS, letters, 0)
    for a, b in _SHORT_STEPS:
        yield begin[:n] | three[a : a + n] | end[b : b + n], DECAY ** (b - SHORT + 1)


def _complete() -> np.ndarray:
    """Which numbers stand for as many letters as they should, without a place that holds none."""
    numbers = np.arange(_NUMBERS)
    return (numbers >> 15 > 0) & (numbers >> 10 & 31 > 0) & (numbers >> 5 & 31 > 0) & (numbers & 31 > 0)


def _landmarks(texts: list[str], toxic: np.ndarray) -> tuple[list[str], int]:
    """Words typical of toxic documents, then the most frequent others; and how many are typical."""
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        (bad if label else good).update({w.lower() for w in _WORD.findall(text) if len(w) >= SHORT})
    typical = sorted((w for w in bad if bad[w] > 3 * good[w]), key=lambda w: (good[w] - bad[w], w))[: LANDMARKS // 2]
    others = sorted(good.keys() - set(typical), key=lambda w: (-good[w], w))[: LANDMARKS // 2]
    return typical + others, len(typical)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the bias last, of a linear machine with squared hinge loss, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    ridge = np.eye(x.shape[1]) * PENALTY
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    active = np.ones(len(y), bool)
    for _ in range(20):
        a = x[active] * share[active, None]
        w = np.linalg.solve(a.T @ x[active] + ridge, a.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit on a few thousand texts; with only one class present every text gets its share as score."""
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(_NUMBERS, np.float32), 0.0, 0.0, 6.0 if toxic.any() else -6.0)
    complete = _complete()
    landmarks, typical = _landmarks(texts, toxic)
    codes, first, owner = _phrases(landmarks)
    table = np.zeros(_NUMBERS, np.int32)
    parts = [(s, owner[np.searchsorted(first, np.arange(len(s)), side="right") - 1], d) for s, d in _subsequences(codes)]
    used = np.unique(np.concatenate([s[complete[s]] for s, _, _ in parts]))
    table[used] = np.arange(1, len(used) + 1)
    profile = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for s, landmark, discount in parts:
        np.add.at(profile, (table[s], landmark), discount)
    profile[0] = 0
    profile /= np.maximum(np.sqrt((profile**2).sum(axis=0)), 1e-9)

    values, vectors = np.linalg.eigh(profile.T @ profile)
    root = vectors / np.sqrt(np.maximum(values, 1e-3))

    codes, first, owner = _phrases(texts)
    phrase = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(np.r_[first, len(codes)]))
    begin = np.flatnonzero(np.diff(owner, prepend=-1))
    bad = toxic[owner] > 0
    weights = np.zeros(_NUMBERS, np.float32)
    weights[used] = profile[1:, :typical].sum(axis=1)
    w = np.zeros(len(landmarks) + 1)
    ordinary = np.random.default_rng(0).random(len(first)) < ORDINARY_PHRASES / len(first)
    against = ordinary & ~bad
    for turn in range(ROUNDS):
        value = _values(codes, first, weights) + w[-1]
        worst = np.maximum.reduceat(value, begin)[owner]
        stands = bad & (value >= (worst if turn == 0 else np.minimum(worst, 0.5)))
        against |= ~bad & (value >= worst) & (turn > 0)
        chosen = np.flatnonzero(stands | against)
        row = np.zeros(len(first), np.int32)
        row[chosen] = np.arange(1, len(chosen) + 1)
        kernel = np.zeros((len(chosen) + 1, len(landmarks)), np.float32)
        for s, discount in _subsequences(codes):
            at = np.flatnonzero((table[s] > 0) & (row[phrase[: len(s)]] > 0))
            np.add.at(kernel, row[phrase[at]], discount * profile[table[s[at]]])
        w = _fit((kernel[1:] @ root).astype(np.float64), np.where(bad[chosen], 1.0, -1.0))
        weights[used] = profile[1:] @ (root @ w[:-1])
    worst = np.maximum.reduceat(_values(codes, first, weights) + w[-1], begin)
    slope, intercept = _log_odds(worst, toxic[owner[begin]])
    return ToxicityModel(weights, float(w[-1]), slope, intercept)


def _values(codes: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each phrase's sum of the weights of its subsequences."""
    value = np.zeros(len(codes), np.float32)
    for s, discount in _subsequences(codes):
        value[: len(s)] += weights[s] * np.float32(discount)
    return np.add.reduceat(value, first, dtype=np.float64)


def _log_odds(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on one value, with a little shrinkage."""
    x = np.c_[value, np.ones(len(value))]
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1, x.T @ (label - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on documents whose id has a ``toxic`` of 0 or 1 in ``labels``, about ``documents`` of each class."""
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    counts = dict(labels.groupBy("toxic").count().collect())
    for toxic, n in counts.items():
        chosen |= (F.col("toxic") == toxic) & (part < int(1_000_000 * min(1.0, documents / n)))
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.where(chosen)), "doc_id").where("text is not null")
    rows = sample.orderBy("doc_id", "text").select("text", "toxic").toPandas()
    model = fit_toxicity(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64))
    # The sample has more toxic documents than the corpus, which the log odds must not reflect.
    read = rows["toxic"].value_counts()
    if len(read) < 2:
        return model
    return replace(model, intercept=model.intercept + float(np.log(counts[1] / counts[0] * read[0] / read[1])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``score``, the probability of being toxic; a null text counts as empty."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def compute(piece: pa.RecordBatch) -> list:
        m = known.value
        codes, first, owner = _phrases([t or "" for t in piece.column("text").to_pylist()])
        worst = np.maximum.reduceat(_values(codes, first, m.weights) + m.bias, np.flatnonzero(np.diff(owner, prepend=-1)))
        return [1 / (1 + np.exp(-np.clip(m.slope * worst + m.intercept, -50, 50)))]

    return from_texts(docs, docs.columns, "score double", compute)
