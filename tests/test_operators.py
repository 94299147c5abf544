"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.numeric import half_up_ratio, half_up_ratio_decimal
from vitrine.operators.heavy_hitters import frequent_values
from vitrine.operators.range_lookup import range_lookup
from vitrine.operators.routes import paired_groups, repeated


def _half_up(a: int, b: int, places: int) -> float:
    q = (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=60))
def test_half_up_ratio_matches_decimal_rounding(spark, pairs):
    pairs += [(1, 8), (3, 8), (-1, 8), (5, 2), (1, 0), (0, 7), (2, 3), (1, 20000)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", half_up_ratio(F.col("a"), F.col("b"), 4).alias("r")).collect()
    for a, b, r in got:
        assert r == (None if b == 0 else _half_up(a, b, 4)), (a, b, r)


def test_half_up_ratio_on_money(spark):
    df = spark.createDataFrame([("1.00", "8.00"), ("0.05", "0.10"), ("2.50", "3.00")], "a string, b string").select(
        F.col("a").cast("decimal(28,2)").alias("a"), F.col("b").cast("decimal(28,2)").alias("b")
    )
    got = df.select(half_up_ratio_decimal(F.col("a"), F.col("b"), 2, scale=2).alias("r")).collect()
    assert [float(r.r) for r in got] == [0.13, 0.5, 0.83]


def test_range_lookup_equals_brute_force(spark):
    rng = random.Random(3)
    points = [(rng.randint(0, 12_000),) for _ in range(300)] + [(None,)]
    ranges = [(a, a + rng.randint(0, 4000), f"r{i}") for i, a in enumerate(rng.sample(range(0, 11_000), 25))]
    ranges += [(5000, None, "open"), (7000, 6000, "empty")]
    p = spark.createDataFrame(points, "key int")
    r = spark.createDataFrame(ranges, "lo int, hi int, name string")
    got = Counter(tuple(x) for x in range_lookup(p, "key", r, "lo", "hi", bucket_width=700).select("key", "name").collect())
    want = Counter()
    for (k,) in points:
        hits = [n for lo, hi, n in ranges if k is not None and lo is not None and hi is not None and lo <= k <= hi]
        for n in hits or [None]:
            want[(k, n)] += 1
    assert got == want


def test_paired_sums_equal_a_literal_self_join(spark):
    rng = random.Random(5)
    orders = [f"o{i}" for i in range(40)] + [None]
    rows = [(rng.choice(orders), rng.choice(["x", "y", None]), rng.choice([1, 2, 5, None])) for _ in range(150)]
    want, copies = Counter(), Counter()
    for (o1, _, m), (o2, seller, _) in itertools.product(rows, rows):
        if o1 == o2 and o1 is not None:
            want[(o1, seller)] += m or 0
            copies[(o1, seller)] += 1
    items = spark.createDataFrame(rows, "order_id string, seller string, m long")
    groups = paired_groups(items, "seller", {"total": F.sum("m"), "items": F.count(F.lit(1))})
    got = {(r.order_id, r.seller): (r.total or 0) * r._n for r in groups.collect()}
    assert got == dict(want)
    assert Counter(tuple(r) for r in repeated(groups, ["items", "_n"]).select("order_id", "seller").collect()) == copies


def test_frequent_values_guarantee_on_skewed_rows(spark):
    rng = random.Random(7)
    values = ["hot"] * 3000 + [f"warm{i}" for i in range(10) for _ in range(150)] + [
        f"cold{rng.randint(0, 5000)}" for _ in range(4500)
    ]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(6)
    k = 50
    found = frequent_values(df, "v", k)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1
    rows = found.collect()
    n = len(values)
    assert {r.n for r in rows} == {n} and len(rows) <= k
    exact = Counter(values)
    got = {r.value: r.estimate for r in rows}
    for value, count in exact.items():
        est = got.get(value, 0)
        assert count - n / (k + 1) <= est <= count, (value, count, est)
    assert math.isclose(got["hot"], exact["hot"], rel_tol=0.1)
