"""Approximate and learned queries meet their stated error bounds and quality laws."""

import duckdb
import pytest
from folders import DATA_DIR

from vitrine import jobs

ROOTS = [f"{DATA_DIR}/sf0.01", f"{DATA_DIR}/odd"]


def _duck(root, sql):
    con = duckdb.connect()
    for name in ["order_headers", "customers", "order_items", "order_payments"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _rank_ok(values, v, q, err=0.01):
    n = len(values)
    below = sum(x < v for x in values)
    upto = sum(x <= v for x in values)
    return v in values and below - err * n <= q * n <= upto + err * n


@pytest.mark.parametrize("root", ROOTS)
def test_approx_delivery_quantiles(spark, root):
    values = [r[0] for r in _duck(root, """SELECT date_diff('day', CAST(order_purchase_timestamp AS DATE),
        CAST(order_delivered_customer_date AS DATE)) FROM order_headers
        WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL""")]
    row = jobs.approx_delivery_quantiles(spark, root).first()
    assert row.q1 <= row.median <= row.q3
    for v, q in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]:
        assert _rank_ok(values, v, q)


@pytest.mark.parametrize("root", ROOTS)
def test_approx_median_basket_size(spark, root):
    values = [r[0] / 100 for r in _duck(root, """WITH v AS (
        SELECT c.customer_unique_id AS customer, COUNT(DISTINCT o.order_id) AS n, SUM(p.payment_value) AS total
        FROM order_headers o LEFT JOIN order_payments p ON o.order_id = p.order_id
        LEFT JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1)
        SELECT (2 * CAST(total * 100 AS HUGEINT) + n) // (2 * n) FROM v WHERE customer IS NOT NULL AND total IS NOT NULL""")]
    got = jobs.approx_median_basket_size(spark, root).first().median_basket_size
    assert _rank_ok(values, got, 0.5)


@pytest.mark.parametrize("root", ROOTS)
def test_approx_daily_distinct_customers(spark, root):
    exact = dict(_duck(root, """SELECT CAST(o.order_purchase_timestamp AS DATE), COUNT(DISTINCT c.customer_unique_id)
        FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1"""))
    got = {r.date: r.distinct_customers for r in jobs.approx_daily_distinct_customers(spark, root).collect()}
    assert set(got) == set(exact)
    for day, count in exact.items():
        assert got[day] == count if count <= 10 else abs(got[day] - count) <= 0.1 * count


@pytest.mark.parametrize("root", ROOTS)
def test_approx_heavy_sellers(spark, root):
    exact = dict(_duck(root, "SELECT seller_id, COUNT(*) FROM order_items GROUP BY 1"))
    n = sum(exact.values())
    got = {r.seller_id: r.item_rows for r in jobs.approx_heavy_sellers(spark, root).collect()}
    for seller, count in exact.items():
        if count > 0.01 * n:
            assert seller in got
        if count < 0.005 * n:
            assert seller not in got
    for seller, est in got.items():
        assert exact[seller] - 0.005 * n <= est <= exact[seller]


@pytest.mark.parametrize("root", ROOTS)
def test_delivery_model_beats_the_median(spark, root):
    pred = jobs.delivery_days_model(spark, root).toPandas()
    median = _duck(root, """SELECT quantile_cont(date_diff('day', CAST(order_purchase_timestamp AS DATE),
        CAST(order_delivered_customer_date AS DATE)), 0.5) FROM order_headers
        WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp < TIMESTAMP '2018-06-01'""")[0][0]
    assert len(pred) > 0
    assert (pred.actual_days - pred.predicted_days).abs().mean() <= (pred.actual_days - median).abs().mean()


@pytest.mark.parametrize("root", ROOTS)
def test_low_review_classifier_ranks_low_reviews_first(spark, root):
    scored = jobs.low_review_classifier(spark, root).toPandas()
    assert scored.p_low.between(0, 1).all()
    ranks = scored.p_low.rank()
    pos = scored.low.astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.6
