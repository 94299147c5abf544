"""Inclusive range lookup as an equi-join on buckets.

Spark plans ``x BETWEEN lo AND hi`` alone as a nested-loop join.  Cutting the
key space into fixed-width buckets and listing each range under every bucket
it touches turns it into a hash join on the bucket, with the range test as a
residual condition.  A range of width ``w`` appears ``w / width + 1`` times,
so the exploded lookup stays proportional to the key domain covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_lookup(
    points: DataFrame,
    key: str,
    ranges: DataFrame,
    start: str,
    end: str,
    bucket_width: int = 1000,
) -> DataFrame:
    """Left-join every row of ``points`` to each row of ``ranges`` with ``start <= key <= end``.

    Points inside no range keep one row with NULL range columns; points inside
    several get one row per range.  Ranges with a NULL bound match nothing.
    """
    width = F.lit(bucket_width)
    bucketed = ranges.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col(start) / width), F.floor(F.col(end) / width))),
    )
    probe = points.withColumn("_bucket", F.floor(F.col(key) / width))
    cond = (
        (probe["_bucket"] == bucketed["_bucket"])
        & (probe[key] >= bucketed[start])
        & (probe[key] <= bucketed[end])
    )
    return probe.join(bucketed, cond, "left").drop(bucketed["_bucket"]).drop(probe["_bucket"])
