"""Review answer times and freight shares against brute-force counts over small built tables."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from vitrine.plans.shipping import category_freight_share, state_freight_share
from vitrine.sources.schemas import RAW_TABLES
from vitrine.sources.tables import tables_from_frames


def _rows(name, rows):
    fields = [f.name for f in RAW_TABLES[name].fields]
    return [tuple(r.get(f) for f in fields) for r in rows]


def _tables(spark, **given):
    frames = {name: spark.createDataFrame([], schema) for name, schema in RAW_TABLES.items()}
    for name, rows in given.items():
        frames[name] = spark.createDataFrame(_rows(name, rows), RAW_TABLES[name]).repartition(4)
    return tables_from_frames(frames)


def _half_up(num, den, places):
    return float((Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_state_freight_share_matches_brute_force(spark):
    rng = random.Random(5)
    customers = [dict(customer_id=f"c{i}", customer_unique_id=f"u{i}", customer_zip_code_prefix=1000,
                      customer_state=["SP", "RJ", "MG"][i % 3]) for i in range(12)]
    orders = [dict(order_id=f"o{i}", customer_id="c0" if i % 3 == 0 else f"c{rng.randrange(12)}",
                   order_status="delivered", order_purchase_timestamp=datetime(2018, 1, 1))
              for i in range(60)]
    # An order whose customer has no row.
    orders.append(dict(order_id="o-lost", customer_id="c-missing", order_status="delivered",
                       order_purchase_timestamp=datetime(2018, 1, 2)))
    items = []
    for i in range(200):
        items.append(dict(order_id=f"o{rng.randrange(60)}", order_item_id=i, product_id="p", seller_id="s",
                          price=Decimal(rng.randrange(100, 20000)) / 100,
                          freight_value=Decimal(rng.randrange(0, 3000)) / 100))
    # A copied item row, an item of an unknown order and one of the customer-less order.
    items += [dict(items[0]), dict(items[0], order_id="o-unknown"), dict(items[1], order_id="o-lost")]
    t = _tables(spark, customers=customers, order_headers=orders, order_items=items)
    got = [tuple(r) for r in state_freight_share(t).collect()]

    state_of_customer = {c["customer_id"]: c["customer_state"] for c in customers}
    state_of_order = {o["order_id"]: state_of_customer.get(o["customer_id"]) for o in orders}
    sums = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for it in items:
        entry = sums[state_of_order.get(it["order_id"])]
        entry[0] += 1
        entry[1] += it["price"]
        entry[2] += it["freight_value"]
    expected = [
        (state, n, price, freight, _half_up(freight, price + freight, 4), _half_up(freight, n, 2))
        for state, (n, price, freight) in sorted(sums.items(), key=lambda kv: (kv[0] is not None, kv[0] or ""))
    ]
    assert got == expected


def test_category_freight_share_matches_brute_force(spark):
    rng = random.Random(9)
    products = [dict(product_id=f"p{i}", product_category_name=["cat_a", "cat_b", "cat_c", None][i % 4])
                for i in range(10)]
    # cat_c has no English name, so its items fall under NULL with those of unnamed products.
    names = [dict(product_category_name="cat_a", product_category_name_english="alpha"),
             dict(product_category_name="cat_b", product_category_name_english="beta")]
    items = [dict(order_id=f"o{i}", order_item_id=1, product_id="p0" if i % 3 == 0 else f"p{rng.randrange(10)}",
                  seller_id="s", price=Decimal(rng.randrange(100, 20000)) / 100,
                  freight_value=Decimal(rng.randrange(0, 3000)) / 100) for i in range(150)]
    items += [dict(items[0]), dict(items[5], product_id="p-unknown")]
    t = _tables(spark, products=products, category_names=names, order_items=items)
    got = [tuple(r) for r in category_freight_share(t).collect()]

    english = {n["product_category_name"]: n["product_category_name_english"] for n in names}
    category_of = {p["product_id"]: english.get(p["product_category_name"]) for p in products}
    sums = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for it in items:
        entry = sums[category_of.get(it["product_id"])]
        entry[0] += 1
        entry[1] += it["price"]
        entry[2] += it["freight_value"]
    rows = [(cat, n, price, freight, _half_up(freight, price + freight, 4), _half_up(freight, n, 2))
            for cat, (n, price, freight) in sums.items()]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or ""))
    rows.sort(key=lambda r: -r[4])
    assert got == rows
