"""Removal of passages that occur earlier in the corpus, wherever they start.

A word goes if it lies in a window of ``WINDOW`` words whose word sequence also starts
earlier (smaller doc_id, or earlier in the same document).  Sending every window of a corpus
to a shuffle would cost many times its size, so:

1. Each window is filed under its anchor, the run of ``ANCHOR`` words in it with the smallest
   hash.  Equal windows have equal anchors, and neighbouring windows mostly share one.
2. Tasks count anchors in count-min sketches that stop at two.  The merged sketch never
   underestimates, so a window whose anchor it counts once is unique.
3. Anchors estimated repeated are counted exactly.  If all occurrences of one have the same
   surroundings, these are compared as a whole; otherwise window by window.
4. The comparison is exact grouping; all but the first of equal stretches are removed.
   Stretches with a frequent anchor are first compared in ``SPREAD`` parts, then the first of each part.

The sketches grow with the corpus up to a bound.  On a corpus that overfills them more anchors
pass on to the exact steps; the result is the same.

Documents are told apart by doc_id and text.  Rows that repeat both are one document; rows
that share only the doc_id count as consecutive documents.  A missing doc_id sorts first.  A
null text has no words, and a document shorter than a window keeps everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.sketches import bits_for, sketch, sketch_of
from vitrine.llm.texts import Words, from_texts, pieces, unused

WINDOW = 20
ANCHOR = 8
BYTES_PER_ANCHOR = 32
"""In running text of many languages; sketches are sized by it."""
FREQUENT = 10_000
"""Occurrences from which an anchor counts as frequent."""
SPREAD = 64
_FREQUENT_MARK = 0x5555555555555555


def anchored_stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: its hash, the first window filed under it, and how many follow one another."""
    starts = words.runs(WINDOW)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    at = np.arange(len(words.start) - ANCHOR + 1)
    grams = words.stretches.of(at, at + ANCHOR)
    width = WINDOW - ANCHOR + 1
    anchor = starts + np.lib.stride_tricks.sliding_window_view(grams, width)[starts].argmin(axis=1)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)])
    return grams[anchor[new]], starts[new], np.diff(np.r_[new, len(starts)])


def _anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (anchored_stretches(Words(piece.column("text")))[0] for piece in pieces(batch, "text"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of words, by doc_id and text_hash, whose windows all start earlier elsewhere.

    Columns: doc_id, text_hash, ``start`` (number of the first word) and ``length`` in words.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = bits_for(n_bytes // BYTES_PER_ANCHOR + 1)
    maybe = sc.broadcast(sketch(docs.select("text"), _anchors, bits))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"))
                anchor, first, n = anchored_stretches(words)
                some = maybe.value.repeated(anchor)
                around = words.stretches.of(first[some], first[some] + n[some] + WINDOW - 1)
                yield pa.RecordBatch.from_pydict({"anchor": anchor[some].view(np.int64), "around": around.view(np.int64)})

    anchors = (
        docs.select("text")
        .mapInArrow(surroundings, "anchor long, around long")
        .groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
        .where("n > 1")
    )
    # How an anchor is compared, and whether it is frequent, are told by values made from it.
    kind = F.when(F.expr("least = most"), F.col("anchor")).otherwise(F.expr("~anchor"))
    frequent = F.when(F.col("n") >= FREQUENT, F.col("anchor").bitwiseXOR(F.lit(_FREQUENT_MARK)))
    kinds = sc.broadcast(sketch_of(anchors.select(F.explode(F.array_compact(F.array(kind, frequent)))), bits))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"))
                anchor, first, n = anchored_stretches(words)
                # The anchor's hash alone decides how it is compared, so equal windows always meet.
                ragged = kinds.value.repeated(~anchor)
                rows = np.where(ragged, n, kinds.value.repeated(anchor))
                of = np.repeat(np.arange(len(n)), rows)
                within = np.arange(len(of)) - np.repeat(np.cumsum(rows) - rows, rows)
                start = first[of] + np.where(ragged[of], within, 0)
                length = np.where(ragged[of], 1, n[of]) + WINDOW - 1
                text = words.text[start]
                columns = [piece.column("doc_id").take(pa.array(text)), piece.column("text_hash").take(pa.array(text))]
                columns += [pa.array(x.view(np.int64)) for x in (anchor[of], words.stretches.of(start, start + length))]
                columns += [pa.array(x, pa.int32()) for x in (start - words.first[text], length)]
                columns.append(pa.array(kinds.value.repeated(anchor ^ np.uint64(_FREQUENT_MARK))[of]))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "anchor", "words", "start", "length", "frequent"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, anchor long, words long, start int, length int, frequent boolean"
    found = docs.mapInArrow(stretches, schema)
    part = F.when(F.col("frequent"), 1 + F.pmod(F.xxhash64("doc_id", "start"), F.lit(SPREAD))).otherwise(0)
    # Rows of a repeated document tie, so that none of them counts as later than the other.
    place = lambda *keys: F.rank().over(Window.partitionBy(*keys).orderBy("doc_id", "text_hash", "start"))
    dealt = found.withColumn("part", part).drop("frequent").withColumn("place", place("anchor", "words", "part"))
    first_of_parts = dealt.where("part > 0 and place = 1").withColumn("place", place("anchor", "words"))
    return dealt.where("place > 1").union(first_of_parts.where("place > 1")).select("doc_id", "text_hash", "start", "length")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents with the remaining words of ``text`` joined by one space, ``n_words`` and ``n_removed``.

    Other columns pass through; columns that already have one of these two names are replaced.
    A null text stays null.
    """
    keep = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    owner, print_, gone_from = unused(docs, "owner"), unused(docs, "print"), unused(docs, "gone_from")
    removed = (
        repeated_stretches(docs)
        .groupBy(F.col("doc_id").alias(owner), F.col("text_hash").alias(print_))
        .agg(F.collect_set(F.struct("start", "length")).alias(gone_from))
    )
    joined = docs.select(*keep).join(removed, F.col("doc_id").eqNullSafe(F.col(owner)) & (F.xxhash64("text") == F.col(print_)), "left")

    def compute(piece: pa.RecordBatch) -> list:
        texts, spans = piece.column("text"), piece.column(gone_from)
        words = Words(texts)
        spans_text = spans.value_parent_indices().to_numpy()
        span = spans.flatten()
        first = words.first[spans_text] + span.field("start").to_numpy()
        change = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + span.field("length").to_numpy(), -1)
        gone = np.cumsum(change)[:-1] > 0
        n_removed = np.bincount(words.text[gone], minlength=len(texts))
        return [words.joined(~gone, texts), words.count, n_removed]

    made = from_texts(joined, [c for c in keep if c != "text"], "text string, n_words long, n_removed long", compute, needs=[gone_from])
    return made.select(*keep, "n_words", "n_removed")
