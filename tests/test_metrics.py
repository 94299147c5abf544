"""Metrics, stored results and leaderboards on the hand-built fixture, with results worked out by hand."""

from __future__ import annotations

import math

import fixture
import pytest
from test_fixture import rows

from vitrine.plans import categories, customers, delivery, extracts, geography, sellers, shipping
from vitrine.sources.store import TableStore


@pytest.fixture(scope="module")
def t(spark):
    return fixture.build(spark)


@pytest.fixture
def raw(spark, t, scratch):
    """The fixture's tables as files, one payment twice."""
    frames = {"order_headers": t.orders, "customers": t.customers, "order_items": t.items, "products": t.products,
              "order_payments": t.payments.union(t.payments.limit(1)), "order_reviews": t.reviews, "sellers": t.sellers,
              "geolocation": t.geolocation, "zip_ranges": t.zip_ranges, "category_names": t.category_names}
    for name, df in frames.items():
        df.write.parquet(f"{scratch}/raw/{name}.parquet")
    return f"{scratch}/raw"


def test_top_shipping(t):
    got = rows(shipping.top_shipping_routes(t, 3), "customer_state", "seller_state", "total_freight_value")
    assert got == [("SP", "RJ", 20.0), ("SP", "SP", 15.0), ("RS", "RJ", 10.0)]
    assert rows(shipping.top_shipping_destinations(t, 2), "customer_state", "total_freight_value") == [("SP", 35.0), ("RS", 10.0)]


def test_basket_logarithms(t):
    got = {r[0]: r[1:] for r in rows(customers.basket_log_scatter(t), "customer", "log_basket_size", "log_no_of_orders")}
    assert got["u1"] == pytest.approx((math.log10(82.5), math.log10(2)))
    assert got["u3"] == pytest.approx((math.log10(110), 0)) and got["u4"] == (None, 0.0)


def test_monthly_leaders(t):
    got = rows(sellers.seller_monthly_top(t), "month", "seller_id", "seller_revenue", "month_revenue", "share")
    assert got == [("2018-01", "s1", 50.0, 100.0, 0.5), ("2018-01", "s2", 50.0, 100.0, 0.5),
                   ("2018-02", "s1", 100.0, 100.0, 1.0), ("2018-04", "s2", 100.0, 100.0, 1.0)]
    got = rows(geography.monthly_state_sales(t), "month", "state_code", "revenue")
    assert got == [("2018-01", "SP", 130.0), ("2018-02", "RJ", 77.0), ("2018-02", "SP", 35.0),
                   ("2018-04", None, 110.0), ("2018-04", "RJ", None)]


def test_review_scores_by_category_and_seller(t):
    # o1: 5 (alpha and beta); o2: 4 and 2 (alpha); o3: 4 (beta).  Sellers: s1 has o1, o2, o3 and s2 has o1.
    got = {r[0]: r[1:] for r in rows(categories.category_review_scores(t), "product_category", "reviews", "avg_score")}
    assert got == {"alpha": (3, 3.6667), "beta": (2, 4.5)}
    got = {r[0]: r[1:] for r in rows(sellers.seller_review_scores(t), "seller_id", "reviews", "avg_score", "low_share")}
    assert got == {"s1": (4, 3.75, 0.25), "s2": (1, 5.0, 0.0)}


def test_delivery_by_seller_state_and_month(t):
    got = rows(delivery.seller_delivery_performance(t), "seller_id", "shipments", "late_shipments", "late_rate")
    assert got == [("s1", 2, 1, 0.5), ("s2", 2, 0, 0.0)]
    got = {r[0]: r[1:] for r in rows(delivery.state_delivery_time(t), "state_code", "orders", "median_days", "late_rate")}
    assert got == {"SP": (2, 5.5, 0.5), None: (1, 4.0, 0.0)}
    got = rows(delivery.forecast_error_by_month(t), "month", "orders", "median", "mean_abs_error")
    assert got == [("2018-01", 1, -3.0, 3.0), ("2018-02", 1, 5.0, 5.0), ("2018-04", 1, 0.0, 0.0)]


def test_extracts(t, spark, scratch):
    store = TableStore(spark, scratch)
    assert extracts.materialize_locations(t, store).count() == 5
    got = rows(extracts.export_extract(t, store), "day", "revenue")
    assert got == [("2018-01-01", "130.00"), ("2018-02-10", "112.00"), ("2018-04-01", "110.00"), ("2018-04-02", None)]
    got = dict(rows(extracts.main_dashboard_extracts(t, store), "extract", "row_count"))
    assert got == {"customer_order_value": 4, "category_days_at_top": 2, "delivery_time": 3, "daily_sales": 4,
                   "daily_review_score": 2, "state_freight_flow": 4}
    got = dict(rows(extracts.other_report_extracts(t, store), "extract", "row_count"))
    assert got["shipping_distance"] == 14 and got["zip_freight_flow"] == 4 and got["seller_sales"] == 3
