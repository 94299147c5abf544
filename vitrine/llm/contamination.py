"""Passages of benchmark questions and answers inside training documents.

Both sides are normalised to lower-case words of letters and digits.  Every window of
``WINDOW`` consecutive words of a benchmark item, or a shorter item as a whole, is a pattern of
one Aho-Corasick automaton, which reads each document once.  Matches are mapped back to words
and so to byte ranges of the original text.  A benchmark too large for one automaton is cut into blocks of
items; each block's automaton reads all documents in tasks of its own, so memory does not grow.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache, partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import Words, from_texts, unused

WINDOW = 13
PATTERN_BYTES = 8_000_000
"""Patterns of one automaton; it takes some 50 bytes of memory for each of these."""

_FOUND = "n_words long, n_hit long, items array<string>"
_SPANS = "array<struct<start: long, end: long>>"

SEPARATORS = frozenset([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]) - frozenset(range(0x41, 0x5B))
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else 32 if b in SEPARATORS else b for b in range(256))


def normalised(text: str | None) -> list[bytes]:
    """A text's words: runs of digits, letters a-z and characters beyond ASCII, in lower case."""
    return (text or "").encode().translate(_NORMAL).split()


def _spaced(words: list[bytes]) -> str:
    """Words between single spaces; each byte is one character, which the automaton needs."""
    return f" {b' '.join(words).decode('latin-1')} "


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    """Patterns with the numbers of the items that have them and their count of words."""
    owners = defaultdict(set)
    for k, (_, text) in enumerate(items):
        words = normalised(text)
        for start in range(max(1, len(words) - WINDOW + 1) if words else 0):
            owners[_spaced(words[start : start + WINDOW])].add(k)
    found = ahocorasick.Automaton()
    for pattern, of in owners.items():
        found.add_word(pattern, (tuple(of), pattern.count(" ") - 1))
    if owners:
        found.make_automaton()
    return found


def item_blocks(items: DataFrame) -> list[tuple[tuple[str, str], ...]]:
    """The items (``item_id``, ``text``) in blocks whose automata have a bounded size.

    Few enough items make one block.  An item longer than a block is one of its own.
    """
    items = items.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size * WINDOW // PATTERN_BYTES)
    if blocks <= 1:
        return [tuple(sorted(map(tuple, items.collect())))]
    of = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return [tuple(sorted(map(tuple, items.where(of == k).collect()))) for k in range(blocks)]


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``n_hit`` counts words inside any pattern, ``items`` holds the ids of the items found, sorted
    as strings, and ``spans`` the byte ranges of the runs of hit words in the UTF-8 text.  A null
    text has no words.  An item without an id is named by the empty string; items that share
    an id count as one.  Without benchmark items nothing is hit.
    """
    new = ["n_words", "n_hit", "items", "spans"]
    docs = docs.drop(*new)
    blocks = item_blocks(items)
    if len(blocks) == 1:
        return from_texts(docs, docs.columns, f"{_FOUND}, spans {_SPANS}", _scan(_broadcast(docs, blocks[0])))
    owner, print_, found = unused(docs, "owner"), unused(docs, "print"), unused(docs, "found")
    identity = [F.col("doc_id").alias(owner), F.xxhash64("text").alias(print_)]
    # Each block has tasks of its own, so that no worker holds more than one automaton.
    named = docs.select(*identity, "text")
    scans = [from_texts(named, [owner, print_], f"{_FOUND}, spans {_SPANS}", _scan(_broadcast(docs, b))).where("n_hit > 0") for b in blocks]
    hits = reduce(DataFrame.union, scans).groupBy(owner, print_).agg(F.collect_set(F.struct("items", "spans")).alias(found))
    same = F.col("doc_id").eqNullSafe(hits[owner]) & (F.xxhash64("text") == hits[print_])
    return from_texts(docs.join(hits, same, "left"), docs.columns, f"{_FOUND}, spans {_SPANS}", partial(_united, found), needs=[found])


def contaminated() -> Column:
    """Whether passages found in a document make up a twentieth of its words or more."""
    return F.expr("n_hit > 0 and 20 * n_hit >= n_words")


def _broadcast(docs: DataFrame, block: tuple) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(block)


def _scan(block: Broadcast):
    def compute(piece: pa.RecordBatch) -> list:
        find = automaton(block.value)
        texts = piece.column("text")
        words = Words(texts, SEPARATORS)
        # Where each word begins in its text once words are joined by single spaces.
        ends = np.cumsum(words.end - words.start + 1)
        change = np.zeros(len(words.start) + 1, np.int64)
        items = [set() for _ in range(len(texts))]
        for k, text in enumerate(texts.to_pylist() if len(find) else []):
            if not words.count[k]:
                continue
            first = words.first[k]
            base = ends[first - 1] if first else 0
            hits = {}
            for end, value in find.iter(_spaced(normalised(text))):
                hits[end] = value if end not in hits else max(hits[end], value, key=lambda v: v[1])
                items[k].update(block.value[i][0] for i in value[0])
            if hits:
                last = np.searchsorted(ends, np.fromiter(hits, np.int64) + base) + 1
                np.add.at(change, last, -1)
                np.add.at(change, last - np.array([n for _, n in hits.values()]), 1)
        return _results(words, np.cumsum(change)[:-1] > 0, items)

    return compute


def _united(found: str, piece: pa.RecordBatch) -> list:
    """Results of several scans of the same texts as one."""
    words = Words(piece.column("text"), SEPARATORS)
    hit, items = np.zeros(len(words.start), bool), []
    for k, scans in enumerate(piece.column(found).to_pylist()):
        items.append({i for scan in scans or () for i in scan["items"]})
        for span in (span for scan in scans or () for span in scan["spans"]):
            begin, end = (np.searchsorted(words.start, span[at] + words.offsets[k]) for at in ("start", "end"))
            hit[begin:end] = True
    return _results(words, hit, items)


def _results(words: Words, hit: np.ndarray, items: list[set[str]]) -> list:
    """Counts per text, item ids in order, and the byte ranges of runs of hit words."""
    run = np.flatnonzero(hit)
    joined = (np.diff(run, prepend=-2) == 1) & (np.diff(words.text[run], prepend=-1) == 0)
    begin, end = run[~joined], run[np.r_[~joined[1:], True]] if len(run) else run
    of = words.text[begin]
    offsets = np.r_[0, np.cumsum(np.bincount(of, minlength=len(items)))].astype(np.int32)
    ranges = pa.StructArray.from_arrays([pa.array(words.start[begin] - words.offsets[of]), pa.array(words.end[end] - words.offsets[of])], ["start", "end"])
    n_hit = np.bincount(words.text[run], minlength=len(items))
    return [words.count, n_hit, [sorted(x) for x in items], pa.ListArray.from_arrays(offsets, ranges)]
