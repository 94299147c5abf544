"""A small hand-built marketplace with the awkward cases the generated tables rarely hold.

Rank ties, a day won by the unknown category, an idle seller, an unpaid day, a
customer without orders, a state code with two names, overlapping and missing
postcode ranges.  All rows are made up for the tests; all dates are in 2018.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from vitrine.sources.schemas import RAW_TABLES
from vitrine.sources.tables import Tables, tables_from_frames


def ts(text: str) -> datetime:
    return datetime.strptime("2018-" + text, "%Y-%m-%d %H:%M") if " " in text else datetime.strptime(
        "2018-" + text, "%Y-%m-%d"
    )


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def _rows(name: str, rows: list[dict]) -> list[tuple]:
    fields = [f.name for f in RAW_TABLES[name].fields]
    return [tuple(r.get(f) for f in fields) for r in rows]


def build(spark: SparkSession) -> Tables:
    c = lambda i, u, z, s: dict(customer_id=i, customer_unique_id=u, customer_zip_code_prefix=z, customer_state=s)
    customers = [c("c1", "u1", 1000, "SP"), c("c2", "u1", 1000, "SP"), c("c3", "u2", 20000, "RJ"),
                 c("c4", "u3", 99999, "RS"), c("c5", "u4", 20000, "RJ"), c("c6", "u5", 1001, "SP")]
    s = lambda i, z, st: dict(seller_id=i, seller_zip_code_prefix=z, seller_state=st)
    sellers = [s("s1", 1000, "SP"), s("s2", 20000, "RJ"), s("s3", 88888, "SC")]
    g = lambda z, la, ln: dict(geolocation_zip_code_prefix=z, geolocation_lat=float(la), geolocation_lng=float(ln),
                               geolocation_city="x", geolocation_state="x")
    geolocation = [g(1000, -1, -1), g(1000, 1, 1), g(1001, 2, 2), g(8000, 4, 4), g(10500, 9, 9), g(20000, 3, 4)]
    r = lambda st, code, city, a, b: dict(state=st, state_code=code, city=city, zip_code_start=a, zip_code_end=b,
                                          state_lat=0.0, state_lng=0.0)
    zip_ranges = [r("North", "SP", "core", 1000, 1000), r("South", "SP", "ring", 1001, 9999),
                  r("North", "SP", "enclave", 8000, 8499), r("Coast", "RJ", "port", 20000, 20999)]
    p = lambda i, cat, w: dict(product_id=i, product_category_name=cat, product_weight_g=w)
    products = [p("p1", "cat_a", 500), p("p2", "cat_b", 2000), p("p3", "cat_x", None)]
    category_names = [dict(product_category_name="cat_a", product_category_name_english="alpha"),
                      dict(product_category_name="cat_b", product_category_name_english="beta")]
    o = lambda i, cust, buy, done, est: dict(order_id=i, customer_id=cust, order_status="delivered",
                                             order_purchase_timestamp=ts(buy),
                                             order_delivered_customer_date=ts(done) if done else None,
                                             order_estimated_delivery_date=ts(est))
    orders = [o("o1", "c1", "01-01 23:59", "01-02 00:01", "01-05"), o("o2", "c2", "02-10 10:00", "02-20 09:00", "02-15"),
              o("o3", "c3", "02-10 12:00", None, "02-25"), o("o4", "c4", "04-01 08:00", "04-05 08:00", "04-05"),
              o("o5", "c5", "04-02 08:00", None, "04-20")]
    it = lambda order, n, prod, seller, price, freight: dict(order_id=order, order_item_id=n, product_id=prod,
                                                             seller_id=seller, price=money(price),
                                                             freight_value=money(freight),
                                                             shipping_limit_date=ts("12-31"))
    items = [it("o1", 1, "p1", "s1", 50, 10), it("o1", 2, "p2", "s2", 50, 20), it("o2", 1, "p1", "s1", 30, 5),
             it("o3", 1, "p2", "s1", 70, 7), it("o4", 1, "p3", "s2", 90, 8), it("o4", 2, "p1", "s2", 10, 2)]
    pay = lambda order, seq, v: dict(order_id=order, payment_sequential=seq, payment_type="credit_card",
                                     payment_installments=1, payment_value=money(v))
    payments = [pay("o1", 1, 100), pay("o1", 2, 30), pay("o2", 1, 35), pay("o3", 1, 77), pay("o4", 1, 110)]
    rv = lambda rid, order, score: dict(review_id=rid, order_id=order, review_score=score,
                                        review_creation_date=ts("06-01"))
    reviews = [rv("r1", "o1", 5), rv("r2", "o2", 4), rv("r3", "o2", 2), rv("r4", "o3", 4)]
    data = dict(order_headers=orders, customers=customers, order_items=items, order_payments=payments,
                order_reviews=reviews, products=products, sellers=sellers, geolocation=geolocation,
                zip_ranges=zip_ranges, category_names=category_names)
    frames = {name: spark.createDataFrame(_rows(name, rows), RAW_TABLES[name]) for name, rows in data.items()}
    return tables_from_frames(frames)
