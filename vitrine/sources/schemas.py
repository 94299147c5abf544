"""Declared schemas of the raw marketplace tables.

Every field is nullable and nothing is a key: the source data promises no
constraints, so reports never rely on the schema to enforce them.  Money is
``decimal(18,2)`` so sums and ranks are exact, and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADERS = _schema(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", T.StringType()),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

CUSTOMERS = _schema(
    ("customer_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.IntegerType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)

ORDER_ITEMS = _schema(
    ("order_id", T.StringType()),
    ("order_item_id", T.IntegerType()),
    ("product_id", T.StringType()),
    ("seller_id", T.StringType()),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", T.StringType()),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", T.StringType()),
    ("order_id", T.StringType()),
    ("review_score", T.IntegerType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

PRODUCTS = _schema(
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_name_lenght", T.IntegerType()),
    ("product_description_lenght", T.IntegerType()),
    ("product_photos_qty", T.IntegerType()),
    ("product_weight_g", T.IntegerType()),
    ("product_length_cm", T.IntegerType()),
    ("product_height_cm", T.IntegerType()),
    ("product_width_cm", T.IntegerType()),
)

SELLERS = _schema(
    ("seller_id", T.StringType()),
    ("seller_zip_code_prefix", T.IntegerType()),
    ("seller_city", T.StringType()),
    ("seller_state", T.StringType()),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", T.IntegerType()),
    ("geolocation_lat", T.DoubleType()),
    ("geolocation_lng", T.DoubleType()),
    ("geolocation_city", T.StringType()),
    ("geolocation_state", T.StringType()),
)

ZIP_RANGES = _schema(
    ("state", T.StringType()),
    ("state_code", T.StringType()),
    ("city", T.StringType()),
    ("zip_code_start", T.IntegerType()),
    ("zip_code_end", T.IntegerType()),
    ("state_lat", T.DoubleType()),
    ("state_lng", T.DoubleType()),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", T.StringType()),
    ("product_category_name_english", T.StringType()),
)

LOCATIONS = _schema(
    ("zip_code_prefix", T.IntegerType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("state", T.StringType()),
    ("state_code", T.StringType()),
    ("city", T.StringType()),
)

# Table name on disk -> declared schema, in the order the setup job processes them.
RAW_TABLES: dict[str, T.StructType] = {
    "order_headers": ORDER_HEADERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "zip_ranges": ZIP_RANGES,
    "category_names": CATEGORY_NAMES,
}
