"""Vectorised access to the words of Arrow text columns, and columns computed from whole texts.

Texts are read as UTF-8 bytes.  A random number per byte, weighted by powers of an odd
base and summed up once, gives the hash of any stretch of bytes or words in constant time,
so no word becomes a Python object.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20
"""Texts are worked on in pieces of about so many bytes; a longer text is a piece of its own."""

WHITE_SPACE = frozenset([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the cluster shares; a local session may lack one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured is None and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="vitrine-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, without their lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def unused(df: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


class StretchHash:
    """64-bit hashes of any stretch of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _powers_up_to(1 << max(21, len(values).bit_length()))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[first]) * self._inverse[first])


class Words:
    """The words of several texts: maximal runs of bytes that are no separators.

    ``text[i]``, ``start[i]`` and ``end[i]`` are word i's text and byte range in ``data``;
    ``first[t]`` is the number of text t's first word and ``count[t]`` how many it has.
    A null text has none.  With ``fold``, A-Z count as a-z.
    """

    def __init__(self, texts: pa.Array, separators: frozenset[int] = WHITE_SPACE, fold: bool = False):
        self.offsets, self.data = text_bytes(texts)
        if fold:
            self.data = _UPPER[self.data]
        is_word = np.ones(256, dtype=bool)
        is_word[list(separators)] = False
        inside = is_word[self.data]
        bounds = np.unique(self.offsets)
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[bounds[bounds < len(inside)]] = False
        after[bounds[bounds > 0] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.text = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.count = np.bincount(self.text, minlength=len(texts)).astype(np.int64)
        self.first = np.cumsum(self.count) - self.count
        self.bytes_hash = StretchHash(BYTE_VALUES[self.data])
        self.stretches = StretchHash(self.bytes_hash.of(self.start, self.end))

    def runs(self, length: int) -> np.ndarray:
        """Numbers of the words at which a run of ``length`` words of one text starts."""
        at = np.arange(max(0, len(self.start) - length + 1))
        return at[self.text[at] == self.text[at + length - 1]]

    def joined(self, chosen: np.ndarray, texts: pa.Array) -> pa.Array:
        """The texts with only their chosen words, joined by one space; null stays null."""
        chosen = np.flatnonzero(chosen)
        text = self.text[chosen]
        last = np.r_[text[1:] != text[:-1], True] if len(text) else np.zeros(0, bool)
        change = np.zeros(len(self.data) + 2, np.int8)
        change[self.start[chosen]] += 1
        np.subtract.at(change, self.end[chosen] + ~last, 1)
        used = np.cumsum(change, dtype=np.int8)[: len(self.data)] > 0
        data = self.data.copy()
        data[self.end[chosen[~last]]] = 0x20
        sizes = np.r_[0, np.cumsum(used)][self.offsets]
        out = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[used]))
        return pc.if_else(texts.is_valid(), out, pa.scalar(None, pa.large_string())).cast(pa.string())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the texts, and all their UTF-8 bytes; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    return at - at[0], np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]]


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about PIECE_BYTES of text each, and one row at least."""
    ends = text_bytes(batch.column(text))[0][1:]
    begin = 0
    while begin < batch.num_rows:
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + PIECE_BYTES, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def from_texts(df: DataFrame, keep: list[str], new: str, compute: Callable[[pa.RecordBatch], list], needs: list[str] = []) -> DataFrame:
    """The columns ``keep`` and, after them, the columns ``new`` (a DDL string) computed from each row's text.

    ``compute`` gets a piece of a batch, with the column ``text`` and those it ``needs``, and
    returns one sequence per new column.  A kept column named like a new one gives way to it.
    """
    added = StructType.fromDDL(new)
    taken = {f.name.lower() for f in added}
    keep = [c for c in keep if c.lower() not in taken]
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                made = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(compute(piece), types)]
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), *made], names=[*keep, *types.names])

    needed = list(dict.fromkeys([*keep, *needs, "text"]))
    return df.select(*needed).mapInArrow(run, StructType([*(df.schema[c] for c in keep), *added]))
