"""Referential integrity of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import Tables


def _links(t: Tables) -> list[tuple[str, DataFrame, str, DataFrame, str]]:
    """(link name, child, child column, parent, parent column) for every reference between tables."""
    return [
        ("order_headers.customer_id", t.orders, "customer_id", t.customers, "customer_id"),
        ("order_items.order_id", t.items, "order_id", t.orders, "order_id"),
        ("order_payments.order_id", t.payments, "order_id", t.orders, "order_id"),
        ("order_reviews.order_id", t.reviews, "order_id", t.orders, "order_id"),
        ("order_items.product_id", t.items, "product_id", t.products, "product_id"),
        ("order_items.seller_id", t.items, "seller_id", t.sellers, "seller_id"),
        ("products.product_category_name", t.products, "product_category_name", t.category_names,
         "product_category_name"),
        ("customers.customer_zip_code_prefix", t.customers, "customer_zip_code_prefix", t.geolocation,
         "geolocation_zip_code_prefix"),
        ("sellers.seller_zip_code_prefix", t.sellers, "seller_zip_code_prefix", t.geolocation,
         "geolocation_zip_code_prefix"),
    ]


def link_audit(name: str, child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a value, those whose value has no parent row, and the distinct such values.

    Child values are counted per value before the join, so a hot value costs
    one row; the parent side is reduced to its distinct keys.
    """
    values = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    keys = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct().withColumn(
        "_found", F.lit(True)
    )
    joined = values.join(keys, "_v", "left")
    orphan = F.col("_found").isNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(name).alias("link"), "child_rows", "orphan_rows", "orphan_keys")


def referential_integrity_audit(t: Tables) -> DataFrame:
    """One row per link between tables with its orphan counts; matching is exact."""
    audits = [link_audit(*link) for link in _links(t)]
    return reduce(DataFrame.unionByName, audits).orderBy("link")


def stray_coordinate_audit(t: Tables) -> DataFrame:
    """Postcode prefixes whose mean position is moved by samples more than a degree off their median.

    ``shift_degrees`` is the distance between the mean of all samples and the mean
    without the stray ones, NULL when all are stray.
    """
    samples = t.geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    middle = samples.groupBy("zip_code_prefix").agg(F.median("lat").alias("_lat"), F.median("lng").alias("_lng"))
    stray = (F.abs(F.col("lat") - F.col("_lat")) > 1) | (F.abs(F.col("lng") - F.col("_lng")) > 1)
    moved = [F.pow(F.avg(c) - F.avg(F.when(~stray, F.col(c))), 2) for c in ("lat", "lng")]
    return (
        samples.join(middle, "zip_code_prefix")
        .groupBy("zip_code_prefix")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(stray).alias("stray_samples"),
            F.sqrt(moved[0] + moved[1]).alias("shift_degrees"),
        )
        .where("stray_samples > 0")
        .orderBy("zip_code_prefix")
    )
