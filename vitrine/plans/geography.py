"""Postcode geography: the per-prefix lookup, state centres, audits and sales by place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import month_string, purchase_date
from vitrine.functions.numeric import money
from vitrine.operators.range_lookup import range_lookup
from vitrine.sources.tables import Tables


def build_locations(t: Tables) -> DataFrame:
    """One row per sampled prefix: mean coordinates and the label of its narrowest range.

    Samples are averaged per prefix first (one shuffle, partial aggregation on
    the map side), so the range lookup sees one row per prefix.  When ranges
    overlap the narrowest wins, then the lowest start; prefixes in no range
    keep NULL labels.
    """
    centres = t.geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("latitude"),
        F.avg("geolocation_lng").alias("longitude"),
    )
    labelled = range_lookup(centres, "zip_code_prefix", t.zip_ranges, "zip_code_start", "zip_code_end")
    choice = F.when(
        F.col("zip_code_start").isNotNull(),
        F.struct(
            (F.col("zip_code_end") - F.col("zip_code_start")).alias("width"),
            F.col("zip_code_start").alias("start"),
            "state",
            "state_code",
            "city",
        ),
    )
    best = labelled.groupBy("zip_code_prefix").agg(
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
        F.min(choice).alias("_range"),
    )
    return best.select(
        "zip_code_prefix",
        "latitude",
        "longitude",
        F.col("_range.state").alias("state"),
        F.col("_range.state_code").alias("state_code"),
        F.col("_range.city").alias("city"),
    )


def locations_of(t: Tables) -> DataFrame:
    """The stored lookup when a job has materialised it, else the lazily built one."""
    return t.locations if t.locations is not None else build_locations(t)


def locate(df: DataFrame, prefix_col: str, locations: DataFrame, role: str) -> DataFrame:
    """Attach the lookup's prefix and centre in a role (``customer`` or ``seller``).

    The attached prefix is the lookup's, so unknown prefixes become NULL.
    """
    loc = locations.select(
        F.col("zip_code_prefix").alias(f"{role}_zip_code_prefix"),
        F.col("latitude").alias(f"{role}_latitude"),
        F.col("longitude").alias(f"{role}_longitude"),
    )
    return df.join(loc, df[prefix_col] == loc[f"{role}_zip_code_prefix"], "left")


def orphan_customer_zips(t: Tables) -> DataFrame:
    """Distinct customer prefixes missing from the lookup (NOT IN semantics)."""
    return _orphans(t.customers, "customer_zip_code_prefix", locations_of(t))


def orphan_seller_zips(t: Tables) -> DataFrame:
    """Distinct seller prefixes missing from the lookup (NOT IN semantics)."""
    return _orphans(t.sellers, "seller_zip_code_prefix", locations_of(t))


def _orphans(df: DataFrame, col: str, locations: DataFrame) -> DataFrame:
    # NOT IN never returns a NULL probe, and the lookup's prefixes are never
    # NULL (they come from grouped, non-NULL sample prefixes), so an anti-join
    # of the non-NULL distinct values is exact.
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    known = locations.select(F.col("zip_code_prefix").alias(col)).where(F.col(col).isNotNull())
    return values.join(known, col, "left_anti").orderBy(col)


def state_centroids(t: Tables) -> DataFrame:
    """Unweighted mean of each state's prefix centres; NULL code collects unlabelled prefixes."""
    return (
        locations_of(t)
        .groupBy("state_code")
        .agg(
            F.min("state").alias("state"),
            F.avg("latitude").alias("state_lat"),
            F.avg("longitude").alias("state_lng"),
        )
        .select("state_code", "state", "state_lat", "state_lng")
    )


def _order_payments(t: Tables) -> DataFrame:
    """Payments summed per order; payment rows of unknown orders are dropped later by the joins."""
    return t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))


def customer_orders(t: Tables) -> DataFrame:
    """Orders with their customer's place and payment total, for jobs that store them for several reports.

    Orders without a customer row and customers without an order are kept;
    ``has_order`` and ``has_customer`` are NULL where that side is missing.
    """
    orders = t.orders.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        F.col("order_delivered_customer_date").isNotNull().alias("delivered"),
        F.lit(True).alias("has_order"),
    ).join(_order_payments(t), "order_id", "left")
    customers = t.customers.select(
        "customer_id", "customer_state", "customer_zip_code_prefix", F.lit(True).alias("has_customer")
    )
    return orders.join(customers, "customer_id", "full").drop("customer_id")


def _customer_orders_paid(t: Tables) -> DataFrame:
    """Every customer row with its orders (if any) and each order's payment total."""
    if t.customer_orders is not None:
        return t.customer_orders.where("has_customer")
    orders = t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        _order_payments(t), "order_id", "left"
    )
    return t.customers.select("customer_id", "customer_zip_code_prefix").join(orders, "customer_id", "left")


def state_sales(t: Tables) -> DataFrame:
    """Payment revenue per state code of the customer's lookup prefix (NULL: unknown or unlabelled)."""
    loc = locations_of(t).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "state_code", "state"
    )
    rows = _customer_orders_paid(t).join(loc, "customer_zip_code_prefix", "left")
    return (
        rows.groupBy("state_code")
        .agg(F.min("state").alias("state"), money(F.sum("paid")).alias("revenue"))
        .orderBy("state_code")
    )


def monthly_state_sales(t: Tables) -> DataFrame:
    """State sales split by purchase month; rows without an order drop out."""
    loc = locations_of(t).select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "state_code")
    rows = (
        _customer_orders_paid(t)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .join(loc, "customer_zip_code_prefix", "left")
    )
    return (
        rows.groupBy(month_string().alias("month"), "state_code")
        .agg(money(F.sum("paid")).alias("revenue"))
        .orderBy("month", "state_code")
    )


def daily_zip_sales(t: Tables) -> DataFrame:
    """Payment revenue per purchase day and lookup prefix, with the prefix centre."""
    loc = locations_of(t).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("zip_code_prefix"),
        "latitude",
        "longitude",
    )
    rows = (
        _customer_orders_paid(t)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .join(loc, "customer_zip_code_prefix", "left")
    )
    return (
        rows.groupBy(purchase_date().alias("date"), "zip_code_prefix")
        .agg(F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"), money(F.sum("paid")).alias("revenue"))
        .orderBy("date", "zip_code_prefix")
    )
