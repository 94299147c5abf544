"""Days between consecutive orders against a brute-force count, with one person holding a third of the orders."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from vitrine.plans.customers import customer_repeat_interval
from vitrine.sources.schemas import RAW_TABLES
from vitrine.sources.tables import tables_from_frames


def _orders_and_customers(seed: int = 7):
    rng = random.Random(seed)
    start = datetime(2017, 1, 1)
    customers, orders = [], []
    for i in range(40):
        # Made-up persons: several customer ids may belong to one person.
        customers.append((f"c{i}", f"u{i % 25}"))
    customers.append(("c-hot", "hot"))
    n = 0
    for i in range(240):
        cust = "c-hot" if i % 3 == 0 else f"c{rng.randrange(40)}"
        when = start + timedelta(days=rng.randrange(400), minutes=rng.randrange(1440))
        orders.append((f"o{n}", cust, when))
        n += 1
    # Same timestamp twice, a NULL purchase time and a customer id without a row.
    orders += [(f"o{n}", "c1", start), (f"o{n + 1}", "c1", start), (f"o{n + 2}", "c2", None),
               (f"o{n + 3}", "c-missing", start + timedelta(days=3))]
    return orders, customers


def _brute_force(orders, customers):
    person_of = dict(customers)
    dates = defaultdict(list)
    for _, cust, when in orders:
        if when is not None and cust in person_of:
            dates[person_of[cust]].append(when.date())
    per_cohort = defaultdict(lambda: [0, 0, []])
    for days in dates.values():
        days.sort()
        entry = per_cohort[days[0].strftime("%Y-%m")]
        entry[0] += 1
        entry[1] += len(days) > 1
        entry[2] += [(b - a).days for a, b in zip(days, days[1:])]
    out = []
    for cohort in sorted(per_cohort):
        size, repeat, gaps = per_cohort[cohort]
        median = float(statistics.median(gaps)) if gaps else None
        mean = (float((Decimal(sum(gaps)) / len(gaps)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
                if gaps else None)
        out.append((cohort, size, repeat, len(gaps), median, mean))
    return out


def test_repeat_interval_matches_brute_force(spark):
    orders, customers = _orders_and_customers()
    fields = [f.name for f in RAW_TABLES["order_headers"].fields]
    order_rows = [tuple({"order_id": o, "customer_id": c, "order_purchase_timestamp": w}.get(f) for f in fields)
                  for o, c, w in orders]
    cust_fields = [f.name for f in RAW_TABLES["customers"].fields]
    cust_rows = [tuple({"customer_id": c, "customer_unique_id": u}.get(f) for f in cust_fields) for c, u in customers]
    frames = {name: spark.createDataFrame([], schema) for name, schema in RAW_TABLES.items()}
    frames["order_headers"] = spark.createDataFrame(order_rows, RAW_TABLES["order_headers"]).repartition(5)
    frames["customers"] = spark.createDataFrame(cust_rows, RAW_TABLES["customers"])
    got = customer_repeat_interval(tables_from_frames(frames)).collect()
    assert [tuple(r) for r in got] == _brute_force(orders, customers)
