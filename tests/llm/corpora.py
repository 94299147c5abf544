"""Small made-up corpora for the tests: random words with repeated passages, lines and copies."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = "river stone light Paper cloud green window über señor forêt 語 market q1 v2 winter road".split()
ODD_TEXTS = [None, "", " ", "\n\n", "word", "\x0b\x0c a\tb\r\n", "!!! ... ???", "Über 語 — café noir"]

# Names that results, joins and helpers may use too.
CLASHING = ["n_words", "n_hit", "items", "spans", "score", "lang_pred", "held_out", "key", "doc", "shard", "slot", "n_lines", "n_dropped", "n_removed", "token_ids", "n_tokens"]
CLASHING += ["rep", "node", "component", "component_id", "kept", "n_shingles", "host", "anchor", "start", "length", "n", "last", "known", "random", "size", "toxic", "n_symbols"]
CLASHING += ["_id", "_hash", "_doc", "_dropped", "_removed", "_number", "_place", "_range", "_n", "_before", "_failing"]


def sf_dir(scale: str) -> str:
    """The folder of the given tables of one size."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + str(rng.randrange(30)) for _ in range(n))


def repeating_texts(seed: int = 0, n: int = 60) -> list[str | None]:
    """Texts that share passages and lines, copies and near copies, odd texts and a very long one."""
    rng = random.Random(seed)
    passages = [words(rng, rng.choice([15, 20, 21, 35])) for _ in range(6)]
    lines = [words(rng, k) for k in (1, 4, 5, 9)]
    out = list(ODD_TEXTS)
    for _ in range(n):
        parts = [words(rng, rng.randrange(30))]
        for _ in range(rng.randrange(4)):
            parts.append(rng.choice(passages))
            parts.append("\n" + rng.choice(["", " ", "\t"]) + rng.choice(lines).swapcase() + "\n")
            parts.append(words(rng, rng.randrange(25)))
        out.append(" ".join(parts))
    out += [out[10], out[10], out[11] + " end", out[12].upper()]
    out.append(words(rng, 3) + " " + " ".join([passages[0]] * 3))
    out.append("\n".join(words(rng, 12) for _ in range(2_000)))
    return out


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 1) -> DataFrame:
    rows = [(first_id + k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, None if t is None else len(t)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("other").alias(c) for c in CLASHING))


def odd_rows(spark: SparkSession) -> DataFrame:
    """Repeated rows, a doc_id with two texts, rows without doc_id, and a row of nulls only."""
    docs = documents(spark, repeating_texts(3, 12))
    extra = [(1, "word", None, None, None), (None, "word " * 30, "en", "s1", 3), (None, None, None, None, None)]
    return docs.union(docs.where("doc_id < 15")).union(spark.createDataFrame(extra, SCHEMA))


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
