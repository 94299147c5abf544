"""Quality rules for documents, and for the hosts that they come from.

A document fails the base rules if it is very short or repeats itself.  Further rules only count
against its host: the share of a host's documents that fail a rule is shrunk towards the
share usual among hosts, by a beta prior fitted to all hosts, so that a host with few documents is
not judged by chance.  A host fails if a shrunk share exceeds ``HOST_LIMIT``; none of its documents
is kept.

The prior weighs as many documents as explain how alike the documents of one host are.  Shares of small
hosts differ widely by chance alone, so this is measured by pairs: how often two documents of the same
host both fail, compared with two documents of any hosts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import Words, from_texts, stored

HOST_LIMIT = 0.5
LEAST_WEIGHT, MOST_WEIGHT = 4.0, 1e6
"""Documents that the prior weighs at least, so that no single document condemns a host, and at most."""
RULES = {
    "base": "n_words < 10 or 100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one of the same owner, and which equal an earlier one."""
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated, later = np.zeros((2, len(order)), bool)
    repeated[order], later[order] = same[1:] | same[:-1], same[:-1]
    return repeated, later


def _measures(piece: pa.RecordBatch) -> list:
    texts = piece.column("text")
    n = len(texts)
    words = Words(texts)
    characters = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    symbols = np.r_[0, np.cumsum(_SYMBOLS[words.data])]
    at = words.offsets
    starts = words.runs(5)
    repeated, _ = _repeats(words.text[starts], words.stretches.of(starts, starts + 5))
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, starts[repeated], 1)
    np.add.at(change, starts[repeated] + 5, -1)
    covered = np.cumsum(change)[:-1] > 0

    # Lines begin where texts do and after each line feed.
    feeds = np.flatnonzero(words.data == 0x0A)
    line_start = np.r_[at[:-1], feeds + 1]
    line_text = np.r_[np.arange(n), np.searchsorted(at, feeds, side="right") - 1]
    order = np.lexsort((line_start, line_text))
    line_start, line_text = line_start[order], line_text[order]
    last = np.r_[line_text[1:] != line_text[:-1], True]
    line_end = np.where(last, at[line_text + 1], np.r_[line_start[1:] - 1, 0])
    full = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    _, later = _repeats(line_text[full], words.bytes_hash.of(line_start[full], line_end[full]))
    count = lambda text: np.bincount(text, minlength=n)
    return [
        words.count,
        np.bincount(words.text, (characters[words.end] - characters[words.start]), n).astype(np.int64),
        symbols[at[1:]] - symbols[at[:-1]],
        count(line_text[full][later]),
        count(words.text[covered]),
        count(line_text),
    ]


def prior_weight(mean: float, both: float | None) -> float:
    """How many documents a beta prior weighs, if a document fails with chance ``mean`` and two of one host with ``both``.

    Without any host of two documents ``both`` is unknown, and all differences count as chance.
    """
    if both is None or not 0 < mean < 1:
        return MOST_WEIGHT
    alike = (both - mean**2) / (mean * (1 - mean))
    return min(MOST_WEIGHT, max(LEAST_WEIGHT, 1 / alike - 1)) if alike > 0 else MOST_WEIGHT


def failing_hosts(measured: DataFrame, host: str) -> DataFrame:
    """Hosts whose shrunk failure share exceeds HOST_LIMIT for any rule; one column, ``host``."""
    failures = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = stored(measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), *failures))
    paired = F.when(F.col("n") > 1, F.col("n").cast("double"))
    usual = hosts.agg(
        *(F.avg(F.col(name) / F.col("n")).alias(f"all_{name}") for name in RULES),
        *(F.avg(F.col(name) / paired).alias(f"mean_{name}") for name in RULES),
        *(F.avg(F.col(name) / paired * (F.col(name) - 1) / (paired - 1)).alias(f"both_{name}") for name in RULES),
    ).first()
    failed = F.lit(False)
    for name in RULES:
        weight = prior_weight(usual[f"mean_{name}"] or 0.0, usual[f"both_{name}"])
        failed |= (F.col(name) + (usual[f"all_{name}"] or 0.0) * weight) / (F.col("n") + weight) > HOST_LIMIT
    return hosts.where(failed).select("host")


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, its host, measures, ``base_failed`` and ``kept``.

    A null text has no words and fails.  Documents without a host share one.  An empty table gives
    an empty result.
    """
    measured = stored(from_texts(docs, ["doc_id", host], MEASURES, _measures))
    failing = failing_hosts(measured, host).select(F.col("host").alias("_host"), F.lit(True).alias("_failing"))
    judged = measured.withColumn("base_failed", F.expr(RULES["base"]))
    joined = judged.join(failing, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("_failing").isNull()).drop("_failing")
