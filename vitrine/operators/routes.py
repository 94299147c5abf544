"""Pairing of customer-side and seller-side rows within an order, without the pairs.

Several flow reports join an item-grain customer side to an item-grain seller
side on ``order_id`` alone, so each item meets every item of its order.  A sum
over those pairs factorises:

    sum over pairs of m(customer row) = sum over seller groups of M(order) · N(seller group)

where ``M`` is the order's total of the measure and ``N`` the seller group's row
count.  So one row per order and seller key is enough, never the ``n²`` item
pairs, and both factors come from a single scan of the items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def paired_groups(items: DataFrame, key: str, totals: dict[str, Column]) -> DataFrame:
    """Per order and seller ``key``: its item count ``_n``, and ``totals`` over the whole order.

    ``totals`` are sums or counts over items, which are added up per order by a
    window over the order's few groups.  Items without an order pair with nothing.
    """
    groups = items.where(F.col("order_id").isNotNull()).groupBy("order_id", key)
    counted = groups.agg(F.count(F.lit(1)).alias("_n"), *(total.alias(name) for name, total in totals.items()))
    order = Window.partitionBy("order_id")
    return counted.select("order_id", key, "_n", *(F.sum(name).over(order).alias(name) for name in totals))


def repeated(df: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Each row as many times as the product of its ``counts``, which are dropped.

    One factor is expanded after the other, so no array is longer than one count.
    """
    for count in counts:
        df = df.withColumn(count, F.explode(F.sequence(F.lit(1).cast("long"), F.col(count))))
    return df.drop(*counts)
