"""Count-min sketches that stop at two: which 64-bit hashes may occur repeatedly in a corpus.

A sketch has about two cells a row for each hash, so the share of hashes that it wrongly calls
repeated stays near one in seven as the corpus grows.  Tasks send only the blocks of cells that
they used; the blocks are merged on the executors, and the finished bits reach the driver: 8 MB
for small corpora, at most 128 MB.  Beyond ``2 ** (MOST_BITS - 1)`` hashes a sketch fills up and
calls more of them repeated.  It never denies a repetition, so exact steps that follow are whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.texts import mixed

SKETCH_ROWS = 2
LEAST_BITS = 25
MOST_BITS = 29
BLOCK_BITS = 20
HELD = 1 << 22
"""Hashes that a task gathers before it hands out their blocks."""


def bits_for(n: int) -> int:
    """How many bits number the cells of a row for ``n`` hashes."""
    return min(max((2 * n - 1).bit_length(), LEAST_BITS), MOST_BITS)


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(row * 2 + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def _bits(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (table[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)


class Sketch:
    """Which hashes were counted twice or more, by the merged sketch; may say yes wrongly, never no."""

    def __init__(self, twice: dict[int, np.ndarray], bits: int):
        self.twice, self.bits = twice, bits

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for row, table in self.twice.items():
            found &= _bits(table, _cells(hashes, row, self.bits))
        return found


def _used_blocks(hashes: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """The blocks of cells that have any of the hashes: bits of the cells counted once and twice."""
    for row in range(SKETCH_ROWS):
        cells, n = np.unique(_cells(hashes, row, bits), return_counts=True)
        blocks, begins = np.unique(cells >> BLOCK_BITS, return_index=True)
        for block, own, counts in zip(blocks.tolist(), np.split(cells, begins[1:]), np.split(n, begins[1:])):
            table = np.zeros(1 << BLOCK_BITS, np.uint8)
            table[own & ((1 << BLOCK_BITS) - 1)] = np.minimum(counts, 2)
            once, twice = (zlib.compress(np.packbits(table >= k).tobytes(), 1) for k in (1, 2))
            number = (row << (bits - BLOCK_BITS)) + block
            yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()), "once": pa.array([once], pa.binary()), "twice": pa.array([twice], pa.binary())})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            block, once, twice = (c[row].as_py() for c in batch.columns)
            a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (once, twice))
            if block in blocks:
                seen, again = blocks[block]
                a, b = seen | a, again | b | (seen & a)
            blocks[block] = a, b
    for block, (_, twice) in blocks.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "twice": pa.array([zlib.compress(twice.tobytes(), 1)], pa.binary())})


def sketch(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int) -> Sketch:
    """Count the 64-bit hashes that ``hashes`` finds in each batch of ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for found in hashes(batch):
                held.append(found)
                n += len(found)
                if n >= HELD:
                    yield from _used_blocks(np.concatenate(held), bits)
                    held, n = [], 0
        if n:
            yield from _used_blocks(np.concatenate(held), bits)

    size, per_row = 1 << (BLOCK_BITS - 3), 1 << (bits - BLOCK_BITS)
    tables = {row: np.zeros(size * per_row, np.uint8) for row in range(SKETCH_ROWS)}
    parts = rows.mapInArrow(count, "block int, once binary, twice binary").repartition("block")
    for block, twice in parts.mapInArrow(_merged, "block int, twice binary").collect():
        row, k = divmod(block, per_row)
        tables[row][k * size : (k + 1) * size] = np.frombuffer(zlib.decompress(twice), np.uint8)
    return Sketch(tables, bits)


def sketch_of(values: DataFrame, bits: int) -> Sketch:
    """A sketch that answers whether a 64-bit hash is in the only column of ``values``."""
    # Each value counts twice, since a sketch knows only what was counted twice.
    return sketch(values, lambda batch: [np.repeat(batch.column(0).to_numpy().view(np.uint64), 2)], bits)
