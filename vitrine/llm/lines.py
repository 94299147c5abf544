"""Reversible removal of lines that many documents share.

An index of lines knows, exactly, which documents hold each line and so how many there are
and which comes last.  Cuckoo filters, one per shard of the key space, hold the keys of the
shared lines; unlike Bloom filters they can forget a key when deletions make its line rare
again.  A filter has room for its shard's keys, and is made anew from the exact table when they outgrow
it.  Documents meet the filters first, so that only lines that are probably shared go into the
join with the exact table.  An index can be saved as tables, for later sessions to go on with.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.texts import from_texts, pieces, stored, unused

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
SHARDS = 256
SALTS = 4
SLOTS = 4
LOAD = 0.75
"""Share of a filter's slots that may be taken before it is made anew with more of them."""

_EDGES = " \t\n\x0b\x0c\r"
_LOWER = {c: c + 32 for c in range(65, 91)}
NO_ID = -(2**63)
"""Rows without a doc_id are one document, which comes before all others."""


def line_key(line: str) -> bytes | None:
    """What makes two lines equal, hashed: the line without white space at its ends, A-Z as a-z.

    Lines of fewer than MIN_LENGTH characters have no key and are never removed.
    """
    line = line.strip(_EDGES)
    return xxhash.xxh3_128_digest(line.translate(_LOWER).encode()) if len(line) >= MIN_LENGTH else None


class CuckooFilter:
    """A set of keys that may wrongly contain a few others, in one table with room for ``keys`` of them.

    If a key finds no place all the same, the filter gives up and contains everything.
    """

    def __init__(self, keys: int = 0, table: bytes | None = None):
        buckets = 1 << max(4, int(2 * keys / (LOAD * SLOTS)).bit_length())
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = b"".join(keys)
        prints = np.maximum(np.frombuffer(data, "<u2").reshape(-1, 8)[:, 3], 1)
        first = (np.frombuffer(data, "<u8").reshape(-1, 2)[:, 1] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, first ^ self._shift(prints)

    def _shift(self, prints: np.ndarray) -> np.ndarray:
        return prints.astype(np.int64) * 0x5BD1 & len(self.table) - 1

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if not keys or not len(self.table):
            return np.ones(len(keys), bool)
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def add(self, keys: list[bytes]) -> None:
        for fingerprint, *buckets in zip(*(x.tolist() for x in self._places(keys))) if keys and len(self.table) else ():
            if not self._put(fingerprint, buckets):
                self.table = self.table[:0]
                return

    def _put(self, fingerprint: int, buckets: list[int]) -> bool:
        for b in buckets:
            free = np.flatnonzero(self.table[b] == 0)
            if len(free):
                self.table[b, free[0]] = fingerprint
                return True
        bucket = buckets[0]
        for turn in range(500):
            slot = turn % SLOTS
            self.table[bucket, slot], fingerprint = fingerprint, int(self.table[bucket, slot])
            bucket ^= int(self._shift(np.array([fingerprint]))[0])
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = fingerprint
                return True
        return False

    def remove(self, keys: list[bytes]) -> None:
        """Forget keys that were added before."""
        for fingerprint, *buckets in zip(*(x.tolist() for x in self._places(keys))) if keys and len(self.table) else ():
            for bucket in buckets:
                at = np.flatnonzero(self.table[bucket] == fingerprint)
                if len(at):
                    self.table[bucket, at[0]] = 0
                    break


class LineIndex(NamedTuple):
    """``references`` (shard, key, doc), ``counts`` (shard, key, n, last) and ``filters`` (shard, cells)."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame


def references(docs: DataFrame) -> DataFrame:
    """Each document's distinct lines: ``shard``, ``key``, ``doc``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = [(k, d) for d, t in zip(piece.column("doc").to_pylist(), piece.column("text").to_pylist()) for k in {line_key(x) for x in (t or "").split("\n")} if k]
                keys, owners = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_pydict({"shard": pa.array([k[0] % SHARDS for k in keys], pa.int32()), "key": pa.array(keys, pa.binary()), "doc": pa.array(owners, pa.int64())})

    return docs.select(_document(), "text").mapInArrow(run, "shard int, key binary, doc long").distinct()


def _document():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc")


def empty_index(spark: SparkSession) -> LineIndex:
    return LineIndex(*(spark.createDataFrame([], s) for s in ("shard int, key binary, doc long", "shard int, key binary, n long, last long", "shard int, cells binary")))


def save_index(index: LineIndex, folder: str) -> None:
    """Write the index as three tables to a folder that has none yet."""
    for name, table in index._asdict().items():
        table.write.parquet(f"{folder}/{name}")


def load_index(spark: SparkSession, folder: str) -> LineIndex:
    """An index that ``save_index`` wrote, in this or any earlier session."""
    return LineIndex(*(spark.read.parquet(f"{folder}/{name}") for name in LineIndex._fields))


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with these documents; a document that it has already gains only new lines."""
    added = stored(references(docs).join(index.references, ["shard", "key", "doc"], "left_anti"))
    return _updated(index, index.references.union(added), added)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` (column ``doc_id``) had never been inserted."""
    gone = doc_ids.select(_document()).distinct()
    removed = stored(index.references.join(gone, "doc", "left_semi").select("shard", "key", "doc"))
    return _updated(index, index.references.join(gone, "doc", "left_anti").select("shard", "key", "doc"), removed)


def _updated(index: LineIndex, now: DataFrame, changed: DataFrame) -> LineIndex:
    """Recount the lines that changed, and tell the filters which became shared or rare."""
    touched = changed.select("shard", "key").distinct()
    recounted = now.join(touched, ["shard", "key"], "left_semi").groupBy("shard", "key").agg(F.count("*").alias("n"), F.max("doc").alias("last"))
    counts = stored(index.counts.join(touched, ["shard", "key"], "left_anti").union(recounted))
    shared = F.col("n") >= MIN_DOCUMENTS
    before, after = (c.where(shared).select("shard", "key") for c in (index.counts, counts))
    turned = after.exceptAll(before).withColumn("add", F.lit(True)).union(before.exceptAll(after).withColumn("add", F.lit(False)))
    room = F.floor(F.coalesce(F.octet_length("cells"), F.lit(0)) / 2 * LOAD)
    grown = stored(after.groupBy("shard").agg(F.count("*").alias("n")).join(index.filters, "shard", "left").where(F.col("n") > room).select("shard", "n"))
    changes = turned.join(grown, "shard", "left_anti").union(after.join(grown, "shard", "left_semi").withColumn("add", F.lit(True)))
    old = index.filters.join(grown, "shard", "full").select("shard", F.when(F.col("n").isNull(), F.col("cells")).alias("cells"), "n")

    def update(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        cells, keys = old[["cells", "n"]].iloc[0] if len(old) else (None, 0)
        known = CuckooFilter(table=cells) if cells is not None else CuckooFilter(int(keys))
        add = changes["add"].astype(bool)
        known.remove(changes["key"][~add].tolist())
        known.add(changes["key"][add].tolist())
        return pd.DataFrame({"shard": [key[0]], "cells": [known.table.tobytes()]})

    filters = old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, "shard int, cells binary")
    return LineIndex(now, counts, stored(filters))


def _probably_shared(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """The references whose key a filter knows.

    A shard's filter is sent to SALTS tasks, each with a part of the shard's references, and
    comes first in each; so references stream past it and no shard need fit in memory.
    """
    tables = filters.select("shard", F.explode(F.expr(f"sequence(0, {SALTS - 1})")).alias("salt"), "cells", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("long").alias("doc"))
    dealt = lines.select("shard", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int").alias("salt"), F.lit(None).cast("binary").alias("cells"), "key", "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = known = None
        for batch in batches:
            rows = batch.to_pandas()
            for place, part in rows.groupby(["shard", "salt"], sort=False):
                if place != at:
                    at, known = place, None
                first = part["key"].isna()
                if first.any():
                    known = CuckooFilter(table=part["cells"][first].iloc[0])
                part = part[~first]
                part = part[known.contains(part["key"].tolist()) if known else np.zeros(len(part), bool)]
                yield pa.RecordBatch.from_pydict({"shard": pa.array(part["shard"], pa.int32()), "key": pa.array(part["key"], pa.binary()), "doc": pa.array(part["doc"].astype("int64"), pa.int64())})

    rows = tables.union(dealt).repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("key").asc_nulls_first())
    return rows.mapInArrow(run, "shard int, key binary, doc long")


def remove_shared_lines(index: LineIndex, docs: DataFrame, indexed: bool = False) -> DataFrame:
    """The documents without the lines that MIN_DOCUMENTS indexed documents hold, with ``n_lines`` and ``n_dropped``.

    The largest doc_id that holds such a line keeps it.  ``n_lines`` counts before removal.  A
    null text stays null and counts as one empty line.  Other columns pass through.

    ``indexed`` promises that the index holds exactly these documents, whose lines are then taken from it.
    """
    docs = docs.drop("n_lines", "n_dropped")
    owner, lost = unused(docs, "owner"), unused(docs, "lost")
    maybe = _probably_shared(index.references if indexed else references(docs), index.filters)
    dropped = (
        maybe.join(index.counts.where(F.col("n") >= MIN_DOCUMENTS), ["shard", "key"])
        .where("doc <> last")
        .groupBy(F.col("doc").alias(owner))
        .agg(F.collect_set("key").alias(lost))
    )
    joined = docs.join(dropped, _document() == F.col(owner), "left").drop(owner)

    def compute(piece: pa.RecordBatch) -> list:
        texts, n_lines, n_dropped = [], [], []
        for text, keys in zip(piece.column("text").to_pylist(), piece.column(lost).to_pylist()):
            lines = kept = (text or "").split("\n")
            if keys:
                keys = set(keys)
                kept = [line for line in lines if line_key(line) not in keys]
                text = "\n".join(kept)
            texts.append(text)
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        return [texts, n_lines, n_dropped]

    made = from_texts(joined, [c for c in docs.columns if c != "text"], "text string, n_lines long, n_dropped long", compute, needs=[lost])
    return made.select(*docs.columns, "n_lines", "n_dropped")
