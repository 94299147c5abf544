"""Seller revenue: totals, monthly leaders and heavy sellers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import days_between, month_string
from vitrine.functions.numeric import half_up_ratio, money
from vitrine.operators.heavy_hitters import frequent_values
from vitrine.sources.tables import Tables


def seller_sales(t: Tables) -> DataFrame:
    """Item revenue per seller row, NULL for a seller without items.

    Items are summed per seller before the join, so the hot seller arrives at
    the join as one row (partial aggregation happens before the shuffle).
    """
    sales = t.items.groupBy("seller_id").agg(F.sum("price").alias("_sales"))
    return (
        t.sellers.select("seller_id")
        .join(sales, "seller_id", "left")
        .select(F.col("seller_id").alias("seller"), money(F.col("_sales")).alias("sales"))
        .orderBy(F.col("sales").desc_nulls_last(), "seller")
    )


def seller_monthly_top(t: Tables) -> DataFrame:
    """Highest-grossing seller of each purchase month by item revenue, ties all kept."""
    orders = t.orders.select("order_id", month_string().alias("month"))
    monthly = (
        t.items.join(orders, "order_id", "inner")
        .groupBy("month", "seller_id")
        .agg(F.sum("price").alias("seller_revenue"))
    )
    # Month figures come from a distributed aggregate and are broadcast back:
    # one row per calendar month, so the broadcast is bounded by the time span,
    # and no single task has to hold all sellers of a month.
    months = monthly.groupBy("month").agg(
        F.max("seller_revenue").alias("_max"), F.sum("seller_revenue").alias("month_revenue")
    )
    return (
        monthly.join(F.broadcast(months), "month", "inner")
        .where(F.col("seller_revenue") == F.col("_max"))
        .select(
            "month",
            "seller_id",
            money(F.col("seller_revenue")).alias("seller_revenue"),
            money(F.col("month_revenue")).alias("month_revenue"),
            half_up_ratio(F.col("seller_revenue"), F.col("month_revenue"), 4, scale=2).alias("share"),
        )
        .orderBy("month", "seller_id")
    )


def seller_review_scores(t: Tables) -> DataFrame:
    """Reviews, mean score and low-score share per seller.

    A review counts once for every distinct seller of its order (repeated
    review rows each count); sellers whose orders have no scored review are
    absent.  Sorted by mean score, lowest first, to find poorly rated sellers.
    """
    shipments = t.items.select("order_id", "seller_id").distinct()
    scores = (
        t.reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("review_score").alias("_sum"),
            F.count_if(F.col("review_score") <= 2).alias("_low"),
        )
    )
    agg = shipments.join(scores, "order_id", "inner").groupBy("seller_id").agg(
        F.sum("_n").alias("reviews"), F.sum("_sum").alias("_sum"), F.sum("_low").alias("_low")
    )
    return agg.select(
        "seller_id",
        "reviews",
        half_up_ratio(F.col("_sum"), F.col("reviews")).alias("avg_score"),
        half_up_ratio(F.col("_low"), F.col("reviews")).alias("low_share"),
    ).orderBy("avg_score", "seller_id")


def approx_heavy_sellers(t: Tables, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Sellers holding more than ``support`` of all item rows, found in one pass.

    Estimates undercount by at most ``error/2`` of the rows, so every seller
    above ``support`` is reported and none below ``support - error``.
    """
    k = math.ceil(2 / error)
    return (
        frequent_values(t.items, "seller_id", k)
        .where(F.col("estimate") >= F.lit(support - error) * F.col("n"))
        .select(F.col("value").alias("seller_id"), F.col("estimate").alias("item_rows"))
        .orderBy(F.col("item_rows").desc(), "seller_id")
    )


def seller_handover_time(t: Tables) -> DataFrame:
    """Dispatch speed per seller state: days from purchase to carrier, and the share handed over late.

    A shipment is one order and seller.  It is late if it reached the carrier
    after the earliest shipping limit of its items.
    """
    carrier = F.col("order_delivered_carrier_date")
    handed = t.orders.where(carrier.isNotNull()).select(
        "order_id", carrier, days_between("order_delivered_carrier_date", "order_purchase_timestamp").alias("_days")
    )
    shipments = t.items.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("_limit"))
    rows = shipments.join(handed, "order_id").join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    states = rows.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.median("_days").alias("median_days"),
        F.count_if(carrier > F.col("_limit")).alias("late_shipments"),
    )
    share = half_up_ratio(F.col("late_shipments"), F.col("shipments"))
    return states.withColumn("late_share", share).orderBy("seller_state")
