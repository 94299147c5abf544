"""Distinct counts for every way to split a table by some columns, without a row for each way.

Distinct counts cannot be added up, but marks can: where exactly one row of each
key in a group is marked, the group's marks add up to its number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_names(name: str, split: Sequence[str]) -> list[str]:
    """The mark columns ``name_0``, ``name_1``, ..., numbered by ``grouping_id`` of a cube over ``split``."""
    return [f"{name}_{way}" for way in range(2 ** len(split))]


def with_marks(rows: DataFrame, key: str, split: Sequence[str], name: str) -> DataFrame:
    """Add marks of the distinct non-NULL values of ``key``, for each way to split by some of three columns.

    A key's rows are sorted by the three columns in turn, starting with each of them
    once.  A row is marked where the leading columns differ from the row before.  The
    leading columns of the three orders are all ways to split.
    """
    first, second, third = split
    marks: dict[int, Column] = {}
    for order in ((first, second, third), (second, third, first), (third, first, second)):
        before = f"_before_{order[0]}"
        rows = rows.withColumn(before, F.lag(F.struct(*order)).over(Window.partitionBy(key).orderBy(*order)))
        for length in range(len(order) + 1):
            same = (F.col(f"{before}.{c}").eqNullSafe(F.col(c)) for c in order[:length])
            continued = reduce(Column.__and__, same, F.col(before).isNotNull())
            way = sum(2 ** (len(split) - 1 - k) for k, c in enumerate(split) if c not in order[:length])
            marks.setdefault(way, (F.col(key).isNotNull() & ~continued).cast("long"))
    names = mark_names(name, split)
    return rows.select(*(c for c in rows.columns if not c.startswith("_before_")), *(marks[k].alias(n) for k, n in enumerate(names)))


def marked(name: str, split: Sequence[str]) -> Column:
    """In a cube over ``split``: the distinct count of each group, from its marks."""
    return F.get(F.array(*(F.sum(n) for n in mark_names(name, split))), F.grouping_id().cast("int"))
