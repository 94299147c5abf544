"""Reports on a few rows built for each test, with results worked out by hand.  All rows are made up."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from fixture import _rows, build, money, ts
from pyspark.sql import functions as F
from test_fixture import rows

from vitrine.plans import audit, categories, customers, delivery, extracts, geography, orders, sales, sellers, shipping
from vitrine.sources.schemas import RAW_TABLES
from vitrine.sources.store import TableStore
from vitrine.sources.tables import tables_from_frames
from vitrine.sources.updates import VERSIONED_ORDERS, LatestRows


def tables(spark, **given):
    """Tables with the given rows (dicts by column); all others are empty."""
    return tables_from_frames({n: spark.createDataFrame(_rows(n, given.get(n, [])), s) for n, s in RAW_TABLES.items()})


def order(order_id, bought, customer="c1", status="delivered", **dates):
    when = bought if isinstance(bought, datetime) else ts(bought)
    return dict(order_id=order_id, customer_id=customer, order_status=status, order_purchase_timestamp=when,
                **{f"order_{k}": ts(v) for k, v in dates.items()})


def item(order_id, product="p1", seller="s1", price=10, freight=0, limit="12-31", n=1):
    return dict(order_id=order_id, order_item_id=n, product_id=product, seller_id=seller, price=money(price),
                freight_value=money(freight), shipping_limit_date=ts(limit))


def payment(order_id, value, kind="boleto", installments=1, n=1):
    return dict(order_id=order_id, payment_sequential=n, payment_type=kind, payment_installments=installments,
                payment_value=money(value))


def test_quarters_side_by_side(spark):
    bought = {"a": (2016, 10), "b": (2017, 1), "c": (2017, 3), "d": (2018, 2), "e": (2018, 11), "f": (2017, 5)}
    t = tables(spark, order_headers=[order(k, datetime(y, m, 3)) for k, (y, m) in bought.items()],
               order_payments=[payment("a", 5), payment("b", 1), payment("b", 2), payment("c", 4), payment("d", 8), payment("e", 16)])
    got = rows(sales.quarterly_sales_by_year(t), "quarter", "y2016", "y2017", "y2018")
    assert got == [("Q1", None, 7.0, 8.0), ("Q2", None, None, None), ("Q4", 5.0, None, 16.0)]


def test_handover_per_seller_state(spark):
    t = tables(
        spark,
        order_headers=[order("a", "01-01 23:00", delivered_carrier_date="01-02 01:00"), order("b", "01-01", delivered_carrier_date="01-05 10:00"),
                       order("c", "01-01"), order("d", "01-03", delivered_carrier_date="01-02 10:00")],
        # Order b has one limit at the handover itself, which is not late, and one before it.
        order_items=[item("a", seller="s1", limit="01-03"), item("a", seller="s1", limit="01-03"), item("b", seller="s1", limit="01-05 10:00"),
                     item("b", seller="s2", limit="01-05 10:00"), item("b", seller="s2", limit="01-05 09:59", n=2), item("c", seller="s1"),
                     item("d", seller="s1"), item("a", seller="ghost")],
        sellers=[dict(seller_id="s1", seller_state="SP"), dict(seller_id="s2", seller_state="sp")],
    )
    got = rows(sellers.seller_handover_time(t), "seller_state", "shipments", "median_days", "late_shipments", "late_share")
    assert sorted(got, key=str) == sorted([("SP", 3, 1.0, 0, 0.0), ("sp", 1, 4.0, 1, 1.0), (None, 1, 1.0, 0, 0.0)], key=str)


def test_payments_that_do_not_add_up(spark):
    t = tables(spark, order_headers=[order("a", "01-01"), order("b", "01-01", status="canceled")],
               order_items=[item("a", price=10, freight=2)] * 2 + [item("b", price=5), item("d", price=3)],
               order_payments=[payment("a", 12), payment("a", 12), payment("b", 4), payment("b", 2, n=2), payment("c", 7), payment("e", 0)])
    got = rows(sales.order_payment_reconciliation(t), "order_id", "order_status", "items_total", "paid_total", "difference")
    assert sorted(got) == [("b", "canceled", 5.0, 6.0, 1.0), ("c", None, None, 7.0, 7.0), ("d", None, 3.0, None, -3.0)]


def test_categories_of_the_same_order(spark):
    t = tables(spark, order_items=[item("o1", "pa"), item("o1", "pb"), item("o1", "pb", n=2), item("o2", "pa"), item("o2", "px"), item("o3", "pb"),
                                   item("o4", "pc"), item("o4", "pa")],
               products=[dict(product_id=f"p{k}", product_category_name=f"cat_{k}") for k in "abcx"],
               category_names=[dict(product_category_name=f"cat_{k}", product_category_name_english=n) for k, n in zip("abc", ("zinc", "brass", "copper"))])
    got = rows(categories.categories_bought_together(t), "category_a", "category_b", "orders_together", "orders_a", "orders_b", "lift")
    # Four orders hold a category: zinc is in three of them, brass in two, copper in one.
    assert sorted(got) == [("brass", "zinc", 1, 2, 3, pytest.approx(4 / 6)), ("copper", "zinc", 1, 1, 3, pytest.approx(4 / 3))]


def test_stray_samples_move_the_mean(spark):
    g = lambda zip_, lat, lng: dict(geolocation_zip_code_prefix=zip_, geolocation_lat=float(lat), geolocation_lng=float(lng))
    t = tables(spark, geolocation=[g(1, 0, 0), g(1, 0, 0), g(1, 0, 0), g(1, 12, 16), g(2, 0, 0), g(2, 1, 1), g(3, 0, 0), g(3, 4, 0)])
    got = rows(audit.stray_coordinate_audit(t), "zip_code_prefix", "samples", "stray_samples", "shift_degrees")
    # Prefix 1: the mean (3, 4) lies 5 degrees from (0, 0).  Prefix 3: both samples are 2 degrees from the median.
    assert sorted(got) == [(1, 4, 1, 5.0), (3, 2, 2, None)]


def test_payment_mix(spark):
    t = tables(spark, order_headers=[order("a", "01-05"), order("b", "01-20"), order("c", "02-01")],
               order_payments=[payment("a", 1), payment("a", 1), payment("a", 4, "card", 3), payment("b", 2, "card", 3), payment("c", 0, "none"), payment("x", 9)])
    got = rows(sales.payment_type_mix(t), "month", "payment_type", "payments", "payment_value", "value_share")
    assert got == [("2018-01", "boleto", 2, 2.0, 0.25), ("2018-01", "card", 2, 6.0, 0.75), ("2018-02", "none", 1, 0.0, None)]
    got = rows(sales.payment_installment_mix(t), "month", "payment_type", "payment_installments", "orders", "payments", "payment_value")
    assert got == [("2018-01", "boleto", 1, 1, 2, 2.0), ("2018-01", "card", 3, 2, 2, 6.0), ("2018-02", "none", 1, 1, 1, 0.0)]


def test_persons_who_come_back(spark):
    people = {"c1": "u1", "c2": "u1", "c3": "u2", "c4": "u1", "c5": "u3"}
    t = tables(spark, customers=[dict(customer_id=c, customer_unique_id=u) for c, u in people.items()],
               order_headers=[order("1", "01-31", "c1"), order("2", "02-01", "c2"), order("3", "01-02", "c3"), order("4", "02-28", "c4"), order("5", "03-01", "c5"), order("6", "01-01", "ghost")])
    got = rows(customers.customer_cohort_retention(t), "cohort", "months_since", "active_customers", "cohort_size")
    assert got == [("2018-01", 0, 2, 2), ("2018-01", 1, 1, 2), ("2018-03", 0, 1, 1)]


def _days(spark, revenue):
    return tables(spark, order_headers=[order(day, day) for day in revenue], order_payments=[payment(day, v) for day, v in revenue.items()])


def test_trend_line(spark):
    origin = (ts("01-01") - datetime(2016, 9, 4)).days
    days, slope, intercept, r2 = rows(sales.sales_trend_line(_days(spark, {"01-01": 10, "01-02": 12, "01-03": 20})), "days", "slope", "intercept", "r2")[0]
    # Slope (20 - 10) / 2, mean 14 on 2 January; residuals 1, -2, 1 leave 6 of 56.
    assert (days, slope, r2) == (3, pytest.approx(5), pytest.approx(1 - 6 / 56)) and intercept == pytest.approx(14 - 5 * (origin + 1))
    days, slope, _, r2 = rows(sales.sales_trend_line(_days(spark, {"01-01": 10})), "days", "slope", "intercept", "r2")[0]
    assert (days, slope, r2) == (1, None, None)


def test_a_single_day_is_forecast_to_go_on(spark):
    got = rows(sales.sales_forecast(_days(spark, {"01-01": 10}), 9), "day", "forecast_revenue")
    assert got == [(f"2018-01-{d:02}", 10.0) for d in range(2, 11)]
    assert sales.sales_forecast(tables(spark)).count() == 0


def test_scores_by_punctuality(spark):
    done = "delivered_customer_date"
    t = tables(spark, order_headers=[order("a", "01-01", **{done: "01-05 23:00", "estimated_delivery_date": "01-05"}), order("b", "01-01", **{done: "01-06", "estimated_delivery_date": "01-05"}),
                                     order("c", "01-01", estimated_delivery_date="01-05"), order("d", "01-01", **{done: "01-06"})],
               order_reviews=[dict(review_id=str(k), order_id=o, review_score=s) for k, (o, s) in enumerate([("a", 5), ("a", 4), ("b", 2), ("b", 1), ("b", 5), ("c", None), ("c", 1), ("d", 3), ("x", 1)])])
    got = rows(delivery.late_delivery_review_impact(t), "delivery_class", "reviews", "avg_score", "low_share")
    assert sorted(got) == [("late", 3, 2.6667, 0.6667), ("no_estimate", 1, 3.0, 0.0), ("on_time", 2, 4.5, 0.0), ("undelivered", 1, 1.0, 1.0)]


def test_references_without_a_row(spark):
    t = tables(spark, order_headers=[order("a", "01-01"), order("b", "01-01", customer="ghost"), order("c", "01-01", customer="ghost"), order("d", "01-01", customer=None)],
               customers=[dict(customer_id="c1", customer_zip_code_prefix=5), dict(customer_id="c2", customer_zip_code_prefix=6)],
               order_items=[item("a"), item("x"), item("x"), item("y", product=None)], products=[dict(product_id="p1", product_category_name="A")],
               category_names=[dict(product_category_name="a")], geolocation=[dict(geolocation_zip_code_prefix=5)])
    got = {r[0]: r[1:] for r in rows(audit.referential_integrity_audit(t), "link", "child_rows", "orphan_rows", "orphan_keys")}
    assert len(got) == 9
    assert got["order_headers.customer_id"] == (3, 2, 1) and got["order_items.order_id"] == (4, 3, 2)
    assert got["order_items.product_id"] == (3, 0, 0) and got["order_items.seller_id"] == (4, 4, 1)
    assert got["products.product_category_name"] == (1, 1, 1) and got["customers.customer_zip_code_prefix"] == (2, 1, 1)
    assert got["order_payments.order_id"] == (0, 0, 0)


def test_orders_that_are_overdue(spark):
    est = lambda day: dict(estimated_delivery_date=day)
    t = tables(spark, order_headers=[order("late", "01-01", status="shipped", delivered_carrier_date="01-03", **est("01-05 23:00")), order("today", "01-10 20:00", status="created", **est("01-10")),
                                     order("new", "01-02", status=None, **est("01-09")), order("gone", "01-02", status="canceled", **est("01-03")), order("open", "01-02", status="created"),
                                     order("done", "01-02", status="shipped", delivered_customer_date="01-09", **est("01-03"))],
               order_items=[item("late", seller="s2"), item("late", seller="s1"), item("late", seller="s2"), item("gone")])
    got = rows(orders.overdue_orders(t), "order_id", "order_status", "days_overdue", "handed_over", "seller_ids")
    assert got == [("late", "shipped", 5, True, ["s1", "s2"]), ("new", None, 1, False, [])]


def test_wide_orders_and_cube(spark, scratch):
    t, store = build(spark), TableStore(spark, scratch)
    got = {r.order_id: r for r in orders.order_analysis_table(t, store).collect()}
    a, c = got["o1"], got["o5"]
    assert (a.customer, a.state_code, a.items, a.sellers, a.items_value, a.paid_value, a.delivery_days, a.days_late, a.reviews, a.score_total) == ("u1", "SP", 2, 2, 100, 130, 1, -3, 1, 5)
    assert (c.items, c.sellers, c.items_value, c.paid_value, c.delivery_days, c.reviews, c.score_total) == (0, 0, None, None, None, 0, None)
    cube = rows(orders.dashboard_sales_cube(t, store), "by_month", "by_state", "by_category", "month", "state_code", "product_category", "items", "revenue", "orders", "customers")
    found = {r[:6]: r[6:] for r in cube}
    assert len(found) == len(cube)
    assert found[False, False, False, None, None, None] == (6, 300.0, 4, 3)
    assert found[False, True, False, None, "SP", None] == (3, 130.0, 2, 1)
    # Order o4 has an unknown state and an unknown category: groups of their own, not totals.
    assert found[False, True, False, None, None, None] == (2, 100.0, 1, 1) and found[False, False, True, None, None, None] == (1, 90.0, 1, 1)
    assert found[True, False, True, "2018-02", None, "beta"] == (1, 70.0, 1, 1)


def test_versions_decide_in_whatever_order_records_come(spark, scratch, monkeypatch):
    monkeypatch.setattr("vitrine.sources.updates.COMPACT_EVERY", 3)
    record = lambda order_id, version, status: (order_id, None, status, None, None, None, None, None, version)
    batches = [[record("a", 2, "shipped"), record("b", 1, "created")], [record("a", 1, "created"), record("b", 1, "created")], [record("b", 3, None)], [record("c", 1, "created"), record("b", 2, "shipped")]]
    for name, turns in {"once": [0, 1, 2, 3], "again": [0, 1, 1, 2, 0, 3, 2]}.items():
        table = LatestRows(TableStore(spark, scratch), name, VERSIONED_ORDERS, "order_id")
        for k in turns:
            table.merge(spark.createDataFrame(batches[k], VERSIONED_ORDERS), k)
        assert sorted((r.order_id, r.version, r.order_status) for r in table.read().collect()) == [("a", 2, "shipped"), ("b", 3, None), ("c", 1, "created")]


def test_cube_counts_each_order_and_person_once(spark):
    t = tables(spark, order_headers=[order("a", "01-01"), order("b", "02-01"), order("c", "02-02", customer="c2"), order("d", "02-03", customer="ghost"), order("a", "02-04", customer="c2")],
               customers=[dict(customer_id="c1", customer_unique_id="u"), dict(customer_id="c2", customer_unique_id="v")],
               order_items=[item("a"), item("a", product="p2"), item("a"), item("b", product="p2"), item("c"), item("d"), item("x")],
               products=[dict(product_id="p1", product_category_name="A"), dict(product_id="p2", product_category_name="B")],
               category_names=[dict(product_category_name=x, product_category_name_english=x) for x in "AB"])
    cube = orders.sales_cube(t)
    got = {r[:5]: r[5:] for r in rows(cube, "by_month", "by_state", "by_category", "month", "product_category", "items", "orders", "customers")}
    assert got[False, False, False, None, None] == (9, 4, 2)
    assert got[True, False, False, "2018-01", None] == (3, 1, 1) and got[True, True, False, "2018-02", None] == (6, 4, 2)
    assert got[False, False, True, None, "A"] == (6, 3, 2) and got[False, True, True, None, "B"] == (3, 2, 2)
    assert got[True, True, True, "2018-02", "A"] == (4, 3, 1) and got[True, False, True, "2018-02", "B"] == (2, 2, 2)
    # Only sums per cell are copied for the eight ways, never the rows of orders or persons.
    plan = cube._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copied = [line for line in plan if "Expand" in line]
    assert copied and not any("order_id" in line or "customer#" in line for line in copied)


def test_extracts_share_their_joins_without_changing_a_report(spark, scratch):
    done = dict(delivered_customer_date="01-05")
    t = tables(spark, order_headers=[order("a", "01-01", **done), order("b", "01-02", customer="c2", **done), order("c", "01-02", customer="ghost", **done), order("d", "01-03", customer=None), order("e", "01-03")],
               customers=[dict(customer_id=c, customer_unique_id=c, customer_state="SP", customer_zip_code_prefix=z) for c, z in [("c1", 5), ("c2", 6), ("c2", 7), ("idle", 8), (None, 5)]],
               order_items=[item("a", freight=2), item("a", seller="s2", freight=3), item("a", freight=4), item("b"), item("c", product="p2"), item("d", seller="s3"), item("x")],
               order_payments=[payment("a", 7), payment("a", 8, n=2), payment("b", 9), payment("d", 1), payment("x", 5)],
               products=[dict(product_id="p1", product_weight_g=100)],
               sellers=[dict(seller_id="s1", seller_state="SP", seller_zip_code_prefix=5), dict(seller_id="s2", seller_state="SP", seller_zip_code_prefix=9)],
               geolocation=[dict(geolocation_zip_code_prefix=z, geolocation_lat=float(z), geolocation_lng=1.0) for z in (5, 6, 8)])
    shared = extracts.with_shared_joins(t, TableStore(spark, scratch))
    for report in (shipping.shipping_distance, shipping.zip_weight_flow, shipping.zip_shipment_flow, shipping.zip_freight_flow, geography.state_sales, geography.daily_zip_sales):
        found = report(shared)
        assert Counter(found.collect()) == Counter(report(t).collect()) != Counter(), report.__name__
        # None joins orders with customers again; paired rows are copied after sorting.
        assert "customer_unique_id" not in found._jdf.queryExecution().optimizedPlan().toString()
    plan = shipping.shipping_distance(shared)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Sort")
    assert shipping.shipping_distance(shared).count() == 2 * 3 * 3 + 2 + 1
