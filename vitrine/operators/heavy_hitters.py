"""Frequent values in one pass with mergeable Misra-Gries summaries.

Each task reads its rows once and keeps at most ``k`` counters: whenever more
are live, every counter drops by the ``(k+1)``-th largest and non-positive ones
go.  Summaries of all tasks are summed per value and pruned once more, which
keeps the guarantee of the single-stream algorithm (Agarwal et al., "Mergeable
Summaries", 2012): an estimate never exceeds the true count and falls short of
it by at most ``n / (k + 1)``.  Only ``k`` rows per task reach the shuffle,
however skewed the values are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "value string, count long, is_total boolean"


def _summaries(col: str, k: int):
    # Self-contained closures: tasks unpickle them without importing this package.
    def prune(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            counts = counts.add(pdf[col].value_counts(dropna=False), fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = prune(counts)
        counts = prune(counts)
        values = [None if pd.isna(v) else str(v) for v in counts.index]
        yield pd.DataFrame(
            {
                "value": values + [None],
                "count": list(counts.values.astype("int64")) + [total],
                "is_total": [False] * len(values) + [True],
            }
        )

    return summarise


def frequent_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """Misra-Gries estimates of at most ``k`` frequent values of ``col``: ``value``, ``estimate``, ``n``.

    ``n`` is the number of rows read, the same in every row.  Counters and the row
    total come from the ``k + 2`` first rows of one ordering, which every task cuts
    its own part to, so the input is read once and no task holds more counters.
    """
    summaries = df.select(F.col(col).cast("string").alias(col)).mapInPandas(_summaries(col, k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("value", "is_total").agg(F.sum("count").alias("c"))
    merged = merged.orderBy(F.desc("is_total"), F.desc("c"), "value").limit(k + 2)
    counter = F.when(~F.col("is_total"), F.struct("c", "value"))
    one = merged.agg(
        F.sort_array(F.collect_list(counter), asc=False).alias("counters"),
        F.max(F.when(F.col("is_total"), F.col("c"))).alias("n"),
    )
    cut = F.coalesce(F.get("counters", F.lit(k))["c"], F.lit(0))
    return (
        one.select(F.explode(F.slice("counters", 1, k)).alias("counter"), cut.alias("cut"), "n")
        .select("counter.value", (F.col("counter.c") - F.col("cut")).alias("estimate"), "n")
        .where("estimate > 0")
    )
