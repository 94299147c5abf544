"""Shipping flows between customer and seller places, and seller-to-customer distances.

Reports named ``*_corrected`` count each item or shipment once on its own
route.  The others reproduce the dashboard's original figures, which pair every
customer-side item with every seller-side item of the same order; they are
computed with :mod:`vitrine.operators.routes`, which never builds those pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import half_up_ratio, money
from vitrine.operators.routes import paired_groups, repeated
from vitrine.plans.categories import product_categories
from vitrine.plans.geography import locate, locations_of, state_centroids
from vitrine.sources.tables import Tables

CUSTOMER_PLACE = ["customer_zip_code_prefix", "customer_latitude", "customer_longitude"]
SELLER_PLACE = ["seller_zip_code_prefix", "seller_latitude", "seller_longitude"]
ROUTE = CUSTOMER_PLACE + SELLER_PLACE
STATE_ROUTE_COLUMNS = [
    "customer_state",
    "seller_state",
    "customer_state_lat",
    "customer_state_lng",
    "seller_state_lat",
    "seller_state_lng",
    "total_freight_value",
]


# -- places ------------------------------------------------------------------------------------


def order_customer_state(t: Tables) -> DataFrame:
    """``order_id -> customer_state`` as stored on the customer row, NULL without one."""
    customers = t.customers.select("customer_id", "customer_state")
    return t.orders.select("order_id", "customer_id").join(customers, "customer_id", "left").drop("customer_id")


def _customer_orders(t: Tables) -> DataFrame:
    """Orders with the stored state and postcode prefix (``_customer``) of their customer row."""
    if t.customer_orders is not None:
        return t.customer_orders.where("has_order").select(
            "order_id",
            F.col("delivered").alias("_delivered"),
            "customer_state",
            F.col("customer_zip_code_prefix").alias("_customer"),
        )
    customers = t.customers.select(
        "customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("_customer")
    )
    orders = t.orders.select(
        "order_id", "customer_id", F.col("order_delivered_customer_date").isNotNull().alias("_delivered")
    )
    return orders.join(customers, "customer_id", "left").drop("customer_id")


def _seller_items(t: Tables) -> DataFrame:
    """Items with the stored state and postcode prefix (``_seller``) of their seller row."""
    sellers = t.sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("_seller"))
    return t.items.join(sellers, "seller_id", "left")


def _payments_per_order(t: Tables) -> DataFrame:
    return t.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_payments"))


def _paired_orders(t: Tables, paid: bool = False) -> DataFrame:
    """Per order and seller place: its items ``_n``, the order's items and freight, and the customer's place.

    With ``paid``, only orders that have payments, and how many.
    """
    if t.order_routes is not None:
        return t.order_routes.where("_payments IS NOT NULL") if paid else t.order_routes
    totals = {"_items": F.count(F.lit(1)), "_freight": F.sum("freight_value")}
    rows = paired_groups(_seller_items(t), "_seller", totals).join(_customer_orders(t), "order_id")
    return rows.join(_payments_per_order(t), "order_id") if paid else rows


def order_routes(t: Tables) -> DataFrame:
    """What the paired postcode flows and distances start from, for jobs that store it for all of them."""
    return _paired_orders(t).drop("customer_state").join(_payments_per_order(t), "order_id", "left")


def _distance() -> Column:
    return F.sqrt(
        F.pow(F.col("customer_latitude") - F.col("seller_latitude"), 2)
        + F.pow(F.col("customer_longitude") - F.col("seller_longitude"), 2)
    )


# -- state flows -------------------------------------------------------------------------------


def with_state_centres(flow: DataFrame, t: Tables) -> DataFrame:
    """Attach state centres to both ends by exact equality of the stored state text."""
    centres = state_centroids(t).where(F.col("state_code").isNotNull())
    customer = centres.select(
        F.col("state_code").alias("customer_state"),
        F.col("state_lat").alias("customer_state_lat"),
        F.col("state_lng").alias("customer_state_lng"),
    )
    seller = centres.select(
        F.col("state_code").alias("seller_state"),
        F.col("state_lat").alias("seller_state_lat"),
        F.col("state_lng").alias("seller_state_lng"),
    )
    return (
        flow.join(customer, "customer_state", "left")
        .join(seller, "seller_state", "left")
        .select(*STATE_ROUTE_COLUMNS)
        .orderBy("customer_state", "seller_state")
    )


def state_freight_flow(t: Tables) -> DataFrame:
    """Freight per state pair as the dashboard computed it: an order's freight ``F`` times ``n_z``.

    ``n_z`` is the number of the order's items whose seller is in state ``z``.
    Orders without items drop out.
    """
    groups = paired_groups(_seller_items(t), "seller_state", {"_freight": F.sum("freight_value")})
    flow = (
        groups.join(_customer_orders(t), "order_id")
        .groupBy("customer_state", "seller_state")
        .agg(money(F.sum(F.col("_freight") * F.col("_n"))).alias("total_freight_value"))
    )
    return with_state_centres(flow, t)


def state_freight_flow_corrected(t: Tables) -> DataFrame:
    """Freight per state pair, each item's freight counted once on its own route."""
    items = _seller_items(t).join(order_customer_state(t), "order_id", "left")
    flow = items.groupBy("customer_state", "seller_state").agg(
        money(F.sum("freight_value")).alias("total_freight_value")
    )
    return with_state_centres(flow, t)


def _freight_share(items: DataFrame, key: str, out: str) -> DataFrame:
    """Items, item value, freight and the two freight ratios per ``key`` of pre-reduced item sums."""
    totals = items.groupBy(F.col(key).alias(out)).agg(
        F.sum("_items").alias("items"),
        money(F.sum("_price")).alias("item_value"),
        money(F.sum("_freight")).alias("freight_value"),
    )
    return totals.select(
        out,
        "items",
        "item_value",
        "freight_value",
        half_up_ratio(F.col("freight_value"), F.col("item_value") + F.col("freight_value"), 4, scale=2).alias(
            "freight_share"
        ),
        half_up_ratio(F.col("freight_value"), F.col("items"), 2, scale=2).alias("mean_freight_per_item"),
    )


def _item_sums(t: Tables, key: str) -> DataFrame:
    return t.items.groupBy(key).agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight")
    )


def state_freight_share(t: Tables) -> DataFrame:
    """Per customer state: items, their value and freight, and freight's share of what was paid for both.

    Shows where shipping weighs most on a purchase.  ``freight_share`` is
    freight over item value plus freight (4 places), ``mean_freight_per_item``
    freight over items (2 places), both rounded half up.  The state is the one
    stored on the customer row, NULL for items of unknown orders or customers;
    repeated item rows each count.  Items are summed per order before the join.
    """
    per_order = _item_sums(t, "order_id").join(order_customer_state(t), "order_id", "left")
    return _freight_share(per_order, "customer_state", "customer_state").orderBy(
        F.col("customer_state").asc_nulls_first()
    )


def category_freight_share(t: Tables) -> DataFrame:
    """Per product category, the same figures as :func:`state_freight_share`, highest share first.

    Finds categories whose shipping cost is large next to their price.  The
    category is the English name, NULL when the product or its name is
    unknown.  Items are summed per product before the product lookup.
    """
    per_product = _item_sums(t, "product_id").join(product_categories(t), "product_id", "left")
    return _freight_share(per_product, "category", "product_category").orderBy(
        F.col("freight_share").desc_nulls_last(), F.col("product_category").asc_nulls_first()
    )


def top_shipping_routes(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` state routes carrying the most freight, ties broken by the state codes."""
    return state_freight_flow_corrected(t).orderBy(
        F.col("total_freight_value").desc_nulls_last(),
        F.col("customer_state").asc_nulls_first(),
        F.col("seller_state").asc_nulls_first(),
    ).limit(k)


def top_shipping_destinations(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` customer states receiving the most freight."""
    per_state = state_freight_flow_corrected(t).groupBy("customer_state").agg(
        money(F.sum("total_freight_value")).alias("total_freight_value")
    )
    return per_state.orderBy(
        F.col("total_freight_value").desc_nulls_last(), F.col("customer_state").asc_nulls_first()
    ).limit(k)


# -- distances ---------------------------------------------------------------------------------


def _located(df: DataFrame, loc: DataFrame) -> DataFrame:
    """The lookup's prefix and centre of both ends; a prefix that it lacks becomes NULL."""
    return locate(locate(df, "_customer", loc, "customer"), "_seller", loc, "seller")


def shipping_distance(t: Tables) -> DataFrame:
    """Seller-to-customer distance in degrees, one row per paired row as the dashboard wrote it.

    An order with ``p`` payments and ``n`` items has ``p·n`` customer-side rows,
    each meeting its ``n`` seller-side rows: ``p·n·n_z`` identical rows per
    seller place ``z``.  The copies come from counts, after sorting; the output
    is this large by definition.
    """
    copies = ["_payments", "_items", "_n"]
    # Order and seller place after the distance, so that the rows without one are split as well.
    rows = _located(_paired_orders(t, paid=True), locations_of(t)).select(
        "order_id",
        "customer_zip_code_prefix",
        _distance().alias("shipping_distance"),
        "customer_latitude",
        "customer_longitude",
        "seller_latitude",
        "seller_longitude",
        *copies,
    ).orderBy(F.col("shipping_distance").desc_nulls_last(), "order_id", "seller_latitude", "seller_longitude")
    return repeated(rows, copies)


def _shipments(t: Tables) -> DataFrame:
    """Distinct (order, seller) pairs among the items, with the prefixes of both ends."""
    pairs = t.items.select("order_id", "seller_id").distinct()
    sellers = t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("_seller"))
    return pairs.join(sellers, "seller_id", "left").join(_customer_orders(t), "order_id", "left")


def shipping_distance_corrected(t: Tables) -> DataFrame:
    """Distance in degrees per shipment (order and seller), paid or not."""
    rows = _located(_shipments(t), locations_of(t))
    return rows.select(
        "order_id",
        "seller_id",
        "customer_zip_code_prefix",
        _distance().alias("shipping_distance"),
        "customer_latitude",
        "customer_longitude",
        "seller_latitude",
        "seller_longitude",
    ).orderBy(F.col("shipping_distance").desc_nulls_last(), "order_id", "seller_id")


# -- postcode flows ----------------------------------------------------------------------------


def _route_sums(rows: DataFrame, t: Tables, measure: Column, out: str) -> DataFrame:
    """Sum ``measure`` per pair of postcode prefixes and attach the prefixes' centres.

    Rows are summed by the stored prefixes first, so that only routes meet the lookup.
    Prefixes that it lacks become NULL, and routes that are equal then are added up.
    """
    routes = _located(rows.groupBy("_customer", "_seller").agg(measure.alias(out)), locations_of(t))
    centres = [F.min(c).alias(c) for c in ROUTE if not c.endswith("prefix")]
    ends = ["customer_zip_code_prefix", "seller_zip_code_prefix"]
    return routes.groupBy(*ends).agg(*centres, F.sum(out).alias(out)).select(*ROUTE, out).orderBy(*ends)


def zip_weight_flow(t: Tables) -> DataFrame:
    """Product weight in grams per prefix route, items paired within orders.

    The customer side holds items that have a product row, with their order's
    customer place (NULL when the order is unknown); each order's weight sum
    meets the seller-side item count of every seller place.
    """
    products = t.products.select("product_id", "product_weight_g", F.lit(1).alias("_known"))
    items = _seller_items(t).join(products, "product_id", "left")
    totals = {"_weight": F.sum("product_weight_g"), "_products": F.count("_known")}
    groups = paired_groups(items, "_seller", totals).where("_products > 0")
    rows = groups.join(_customer_orders(t), "order_id", "left")
    return _route_sums(rows, t, F.sum(F.col("_weight") * F.col("_n")), "total_freight_value")


def zip_shipment_flow(t: Tables) -> DataFrame:
    """Delivered item pairings per prefix route: ``n·n_z`` for a delivered order, else 0."""
    pairs = F.when(F.col("_delivered"), F.col("_items") * F.col("_n")).otherwise(0)
    return _route_sums(_paired_orders(t), t, F.sum(pairs), "no_of_shipments")


def zip_freight_flow(t: Tables) -> DataFrame:
    """Freight per prefix route as the dashboard wrote it: ``p·F·n_z`` per order and seller place."""
    freight = F.sum(F.col("_freight") * F.col("_payments") * F.col("_n"))
    flow = _route_sums(_paired_orders(t, paid=True), t, freight, "total_freight_value")
    return flow.withColumn("total_freight_value", money(F.col("total_freight_value")))


def _item_routes(t: Tables) -> DataFrame:
    """Every item with the prefixes of its order's customer and of its seller."""
    return _seller_items(t).join(_customer_orders(t), "order_id", "left")


def zip_weight_flow_corrected(t: Tables) -> DataFrame:
    """Product weight in kilograms per prefix route, each item once."""
    items = _item_routes(t).join(t.products.select("product_id", "product_weight_g"), "product_id", "left")
    flow = _route_sums(items, t, F.sum("product_weight_g"), "total_weight_kg")
    return flow.withColumn("total_weight_kg", F.col("total_weight_kg") / F.lit(1000.0))


def zip_shipment_flow_corrected(t: Tables) -> DataFrame:
    """Delivered shipments (order and seller) per prefix route; undelivered-only routes show 0."""
    return _route_sums(_shipments(t), t, F.count_if("_delivered"), "no_of_shipments")


def zip_freight_flow_corrected(t: Tables) -> DataFrame:
    """Freight per prefix route, each item's freight once and payments ignored."""
    flow = _route_sums(_item_routes(t), t, F.sum("freight_value"), "total_freight_value")
    return flow.withColumn("total_freight_value", money(F.col("total_freight_value")))
