"""Reports on the hand-built fixture, with results worked out by hand."""

from __future__ import annotations

import pytest

import fixture
from vitrine.plans import categories, customers, delivery, geography, sales, sellers, shipping


@pytest.fixture(scope="module")
def t(spark):
    return fixture.build(spark)


def rows(df, *cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(float(v) if hasattr(v, "as_tuple") else v for v in r))
    return out


def test_build_locations_takes_the_narrowest_range(t):
    got = rows(geography.build_locations(t), "zip_code_prefix", "latitude", "longitude", "city")
    assert sorted(got, key=lambda r: r[0]) == [
        (1000, 0.0, 0.0, "core"), (1001, 2.0, 2.0, "ring"), (8000, 4.0, 4.0, "enclave"),
        (10500, 9.0, 9.0, None), (20000, 3.0, 4.0, "port"),
    ]


def test_orphan_prefixes(t):
    assert rows(geography.orphan_customer_zips(t), "customer_zip_code_prefix") == [(99999,)]
    assert rows(geography.orphan_seller_zips(t), "seller_zip_code_prefix") == [(88888,)]


def test_state_centroids_keep_the_null_group(t):
    got = rows(geography.state_centroids(t), "state_code", "state", "state_lat", "state_lng")
    assert set(got) == {(None, None, 9.0, 9.0), ("RJ", "Coast", 3.0, 4.0), ("SP", "North", 2.0, 2.0)}


def test_customer_order_value_sorted_with_unpaid_last(t):
    got = rows(customers.customer_order_value(t), "customer", "no_of_orders", "total_order_value")
    assert got == [("u1", 2, 165.0), ("u3", 1, 110.0), ("u2", 1, 77.0), ("u4", 1, None)]


def test_days_at_top_ties_win_and_null_category_wins_nothing(t):
    got = rows(categories.category_days_at_top(t), "product_category", "no_of_days", "total_revenue")
    assert got == [("beta", 2, 120.0), ("alpha", 1, 50.0)]


def test_monthly_top_category(t):
    got = rows(categories.monthly_top_category(t), "month", "product_category", "category_revenue_month",
               "total_revenue_month", "revenue_proportion_from_category")
    assert sorted(got) == [("2018-01", "alpha", 50.0, 100.0, 0.5), ("2018-01", "beta", 50.0, 100.0, 0.5),
                           ("2018-02", "beta", 70.0, 100.0, 0.7)]


def test_delivery_days_count_calendar_days(t):
    assert rows(delivery.delivery_time(t), "order_id", "payment_delivery_diff") == [("o1", 1), ("o2", 10), ("o4", 4)]
    got = rows(delivery.delivery_forecast_error(t), "order_id", "act_est_delivery_diff")
    assert got == [("o1", -3), ("o2", 5), ("o4", 0)]


def test_daily_sales_keeps_unpaid_day(t):
    got = rows(sales.daily_sales(t), "day", "revenue")
    assert got == [("2018-01-01", 130.0), ("2018-02-10", 112.0), ("2018-04-01", 110.0), ("2018-04-02", None)]


def test_quarterly_sales_both_readings(t):
    assert rows(sales.quarterly_sales(t), "quarter", "year", "revenue") == [("Q1", 2018, 130.0), ("Q2", 2018, 110.0)]
    got = rows(sales.quarterly_sales_corrected(t), "quarter", "year", "revenue")
    assert got == [("Q1", 2018, 242.0), ("Q2", 2018, 110.0)]


def test_state_and_zip_sales(t):
    got = rows(geography.state_sales(t), "state_code", "state", "revenue")
    assert got == [(None, None, 110.0), ("RJ", "Coast", 77.0), ("SP", "North", 165.0)]
    got = rows(geography.daily_zip_sales(t), "zip_code_prefix", "revenue")
    assert sorted(got, key=str) == sorted([(1000, 130.0), (1000, 35.0), (20000, 77.0), (None, 110.0), (20000, None)],
                                          key=str)


def test_seller_sales_keeps_idle_seller(t):
    assert rows(sellers.seller_sales(t), "seller", "sales") == [("s1", 150.0), ("s2", 150.0), ("s3", None)]


def test_state_freight_flows(t):
    got = rows(shipping.state_freight_flow(t), "customer_state", "seller_state", "total_freight_value")
    assert got == [("RJ", "SP", 7.0), ("RS", "RJ", 20.0), ("SP", "RJ", 30.0), ("SP", "SP", 35.0)]
    got = rows(shipping.state_freight_flow_corrected(t), "customer_state", "seller_state", "total_freight_value")
    assert got == [("RJ", "SP", 7.0), ("RS", "RJ", 10.0), ("SP", "RJ", 20.0), ("SP", "SP", 15.0)]


def test_shipping_distance_copies(t):
    got = rows(shipping.shipping_distance(t), "order_id", "shipping_distance")
    assert len(got) == 14
    assert sorted(got, key=str) == sorted(
        [("o1", 5.0)] * 4 + [("o3", 5.0)] + [("o1", 0.0)] * 4 + [("o2", 0.0)] + [("o4", None)] * 4, key=str
    )
    got = rows(shipping.shipping_distance_corrected(t), "order_id", "seller_id", "shipping_distance")
    assert set(got) == {("o1", "s2", 5.0), ("o3", "s1", 5.0), ("o1", "s1", 0.0), ("o2", "s1", 0.0),
                        ("o4", "s2", None)}


@pytest.mark.parametrize(
    "report, measure, expected",
    [
        (shipping.zip_weight_flow, "total_freight_value",
         [(None, 20000, 1000), (1000, 1000, 3000), (1000, 20000, 2500), (20000, 1000, 2000)]),
        (shipping.zip_weight_flow_corrected, "total_weight_kg",
         [(None, 20000, 0.5), (1000, 1000, 1.0), (1000, 20000, 2.0), (20000, 1000, 2.0)]),
        (shipping.zip_shipment_flow, "no_of_shipments",
         [(None, 20000, 4), (1000, 1000, 3), (1000, 20000, 2), (20000, 1000, 0)]),
        (shipping.zip_shipment_flow_corrected, "no_of_shipments",
         [(None, 20000, 1), (1000, 1000, 2), (1000, 20000, 1), (20000, 1000, 0)]),
        (shipping.zip_freight_flow, "total_freight_value",
         [(None, 20000, 20.0), (1000, 1000, 65.0), (1000, 20000, 60.0), (20000, 1000, 7.0)]),
        (shipping.zip_freight_flow_corrected, "total_freight_value",
         [(None, 20000, 10.0), (1000, 1000, 15.0), (1000, 20000, 20.0), (20000, 1000, 7.0)]),
    ],
)
def test_zip_flows(t, report, measure, expected):
    got = rows(report(t), "customer_zip_code_prefix", "seller_zip_code_prefix", measure)
    assert got == expected


def test_metrics_over_customer_value(t):
    assert rows(customers.repeat_customers(t), "customer") == [("u1",)]
    assert rows(customers.customer_lifetime_value(t), "customers", "clv") == [(3, 117.33)]
    assert rows(customers.conversion_rate(t), "customers", "repeat_customers", "rate") == [(4, 1, 0.25)]
    # Baskets per order: 82.50, 110.00 and 77.00 -> median 82.50.
    assert rows(customers.median_basket_size(t), "median_basket_size") == [(82.5,)]


def test_box_plot_and_medians(t):
    got = rows(delivery.delivery_time_boxplot(t), "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")
    assert got == [(2.5, 4.0, 7.0, 1, 10, 0)]
    assert rows(delivery.median_delivery_time(t), "median_days") == [(4.0,)]


def test_growth_and_waterfall(t):
    got = rows(sales.sales_growth(t), "month", "revenue", "previous_revenue", "growth")
    assert got == [("2018-01", 130.0, None, None), ("2018-02", 112.0, 130.0, -0.1385), ("2018-04", 110.0, None, None)]
    got = rows(sales.sales_waterfall(t), "month", "opening", "closing")
    assert got == [("2018-01", 0.0, 130.0), ("2018-02", 130.0, 242.0), ("2018-04", 242.0, 352.0)]


def test_repeat_interval_per_first_month(t):
    got = rows(customers.customer_repeat_interval(t), "cohort", "customers", "repeat_customers", "intervals",
               "median_days", "mean_days")
    # u1 orders on 01-01 and 02-10 (40 days apart); u2, u3 and u4 order once; u5 never.
    assert got == [("2018-01", 1, 1, 1, 40.0, 40.0), ("2018-02", 1, 0, 0, None, None),
                   ("2018-04", 2, 0, 0, None, None)]


def test_customer_scores_share_ties_and_put_unpaid_last(t):
    got = rows(customers.customer_rfm_scores(t), "customer", "recency_days", "no_of_orders", "total_order_value",
               "recency_score", "frequency_score", "monetary_score")
    assert sorted(got) == [("u1", 51, 2, 165.0, 1, 4, 4), ("u2", 51, 1, 77.0, 1, 1, 2), ("u3", 1, 1, 110.0, 3, 1, 3),
                           ("u4", 0, 1, None, 4, 1, 1)]
