"""A reproducible shuffle of a corpus into shards of equal row counts.

Rows are numbered 0 to n-1 by a hash of their content.  A Feistel network permutes the
numbers; cycle walking keeps it inside 0 to n-1.  Row ``p`` of the shuffled order belongs in
slot ``p div shards`` of shard ``p mod shards``, so anyone who knows n, the seed and a row's
number can compute its place, and shards differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.texts import mixed, unused

ROUNDS = 6
NUMBERING_BITS = 12


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a keyed permutation of 0 to n-1 puts each number."""
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(ROUNDS))
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & low
        for key in keys:
            left, right = right, left ^ (mixed(right ^ key) & low)
        out[outside] = left << half | right
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def numbered(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Number rows without gaps from 0, in the order of a hash of ``columns``, whatever their partitions.

    Rows are counted per range of hash values, and numbered within each range.  Rows equal in
    all these columns get consecutive numbers in any order.
    """
    hash_, range_, place, before = (unused(df, c) for c in ("hash", "range", "place", "before"))
    hashed = df.withColumn(hash_, F.xxhash64(*columns)).withColumn(range_, F.shiftright(hash_, 64 - NUMBERING_BITS))
    counts = hashed.groupBy(range_).agg(F.count("*").alias("n"))
    earlier = Window.orderBy(range_).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(range_, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy(range_).orderBy(hash_, *columns))
    # At most 2^NUMBERING_BITS ranges exist, so their offsets can be broadcast.
    joined = hashed.withColumn(place, within).join(F.broadcast(offsets), range_)
    return joined.withColumn(name, F.col(before) + F.col(place) - 1).drop(hash_, range_, place, before)


def assign_shards(df: DataFrame, columns: list[str], shards: int, seed: int = 0) -> DataFrame:
    """The rows with their ``shard`` (int, from 0) and ``slot`` in it (long, from 0, without gaps).

    ``columns`` identify a row; nulls in them are values like others.  Rows equal in all of
    them are interchangeable and take different slots.  Columns named like the new ones are
    replaced.  An empty table stays empty.
    """
    df = df.drop("shard", "slot")
    number = unused(df, "number")
    n = df.count()

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    placed = numbered(df, columns, number).withColumn(number, shuffled(number))
    return (
        placed.withColumn("shard", F.pmod(number, F.lit(shards)).cast("int"))
        .withColumn("slot", F.expr(f"{number} div {shards}"))
        .drop(number)
    )
