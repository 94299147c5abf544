"""Relations that must hold between reports, and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from folders import DATA_DIR
from vitrine import load_tables
from vitrine.plans import customers, geography, sales, shipping
from vitrine.sources.tables import Tables

ROOT = f"{DATA_DIR}/odd"


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_corrected_flows_carry_all_item_freight(spark):
    t = load_tables(spark, ROOT)
    freight = _total(t.items, "freight_value")
    assert _total(shipping.state_freight_flow_corrected(t), "total_freight_value") == freight
    assert _total(shipping.zip_freight_flow_corrected(t), "total_freight_value") == freight


def test_revenue_totals_agree(spark):
    t = load_tables(spark, ROOT)
    paid_orders = t.payments.join(t.orders.select("order_id"), "order_id", "left_semi")
    total = _total(paid_orders, "payment_value")
    assert _total(sales.daily_sales(t), "revenue") == total
    assert _total(sales.quarterly_sales_corrected(t), "revenue") == total
    assert _total(customers.customer_order_value(t), "total_order_value") == total
    with_customer = paid_orders.join(
        t.orders.join(t.customers, "customer_id", "left_semi").select("order_id"), "order_id", "left_semi"
    )
    assert _total(geography.state_sales(t), "revenue") == _total(with_customer, "payment_value")
    assert _total(geography.daily_zip_sales(t), "revenue") == _total(with_customer, "payment_value")


def test_paired_flow_equals_corrected_flow_on_single_item_orders(spark):
    t = load_tables(spark, ROOT)
    single = t.items.groupBy("order_id").count().where("count = 1").select("order_id")
    only = Tables(**{**t.__dict__, "items": t.items.join(single, "order_id", "left_semi")})
    a = sorted((tuple(r) for r in shipping.state_freight_flow(only).collect()), key=str)
    b = sorted((tuple(r) for r in shipping.state_freight_flow_corrected(only).collect()), key=str)
    assert a == b


def _close(a: tuple, b: tuple) -> bool:
    # Means of double coordinates depend on summation order in their last bits.
    return all(
        math.isclose(x, y, rel_tol=1e-12) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b)
    )


def test_repartitioning_changes_nothing(spark):
    t = load_tables(spark, ROOT)
    spread = Tables(**{k: (v.repartition(37) if v is not None else None) for k, v in t.__dict__.items()})
    for report in (customers.customer_order_value, shipping.zip_freight_flow, geography.build_locations,
                   sales.sales_growth, shipping.shipping_distance_corrected):
        key = lambda r: tuple(str(x) for x in r if not isinstance(x, float))
        a = sorted(map(tuple, report(t).collect()), key=key)
        b = sorted(map(tuple, report(spread).collect()), key=key)
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), report.__name__
