"""Delivery performance: days to deliver, forecast error, box plots, lateness by seller and state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import days_between, purchase_date
from vitrine.functions.numeric import half_up_ratio
from vitrine.plans.geography import locations_of
from vitrine.sources.tables import Tables

QUARTILES = [0.25, 0.5, 0.75]


def _delivery_time(t: Tables) -> DataFrame:
    o = t.orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    return o.select(
        "order_id",
        purchase_date().alias("payment_date"),
        F.to_date("order_delivered_customer_date").alias("actual_date"),
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("payment_delivery_diff"),
    )


def delivery_time(t: Tables) -> DataFrame:
    """Calendar days from purchase to delivery per order with both timestamps; negatives kept."""
    return _delivery_time(t).orderBy("payment_date", "order_id")


def _forecast_error(t: Tables) -> DataFrame:
    o = t.orders.where(F.col("order_delivered_customer_date").isNotNull())
    return o.select(
        "order_id",
        purchase_date().alias("payment_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_date"),
        F.to_date("order_delivered_customer_date").alias("actual_date"),
        days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("act_est_delivery_diff"),
        "order_purchase_timestamp",
    )


def delivery_forecast_error(t: Tables) -> DataFrame:
    """Actual minus estimated delivery day per delivered order; positive means late."""
    return _forecast_error(t).orderBy("order_purchase_timestamp", "order_id").drop("order_purchase_timestamp")


def _delivery_days(t: Tables) -> DataFrame:
    return _delivery_time(t).select(F.col("payment_delivery_diff").alias("d"))


def median_delivery_time(t: Tables) -> DataFrame:
    """Exact median of delivery days; the percentile state is one counter per distinct day count."""
    return _delivery_days(t).agg(F.median("d").alias("median_days"))


def approx_delivery_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of delivery days within a rank error of ``1/accuracy``; each is an observed value."""
    q = F.percentile_approx("d", QUARTILES, accuracy)
    return _delivery_days(t).agg(q.alias("_q")).select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def box_plot(values: DataFrame, col: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR and the outlier count of ``col``.

    The quartiles are a one-row aggregate that the second aggregate reads as
    one scalar subquery, so the fences reach every task as constants without a
    join.
    """
    quartiles = values.agg(F.percentile(col, QUARTILES).alias("_q")).scalar()
    q1, med, q3 = quartiles[0], quartiles[1], quartiles[2]
    low_fence = q1 - F.lit(1.5) * (q3 - q1)
    high_fence = q3 + F.lit(1.5) * (q3 - q1)
    v = F.col(col)
    return values.agg(
        F.min(F.when(v >= low_fence, v)).alias("low_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("high_whisker"),
        F.count_if((v < low_fence) | (v > high_fence)).alias("outliers"),
    ).select(
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        "low_whisker",
        "high_whisker",
        "outliers",
    )


def delivery_time_boxplot(t: Tables) -> DataFrame:
    """Box-plot figures of delivery days."""
    return box_plot(_delivery_days(t), "d")


def forecast_error_by_month(t: Tables) -> DataFrame:
    """Spread of the delivery forecast error per purchase month."""
    err = _forecast_error(t).where(F.col("act_est_delivery_diff").isNotNull())
    d = F.col("act_est_delivery_diff")
    agg = err.groupBy(F.date_format("payment_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile(d, QUARTILES).alias("_q"),
        F.sum(F.abs(d)).alias("_abs"),
    )
    return agg.select(
        "month",
        "orders",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        half_up_ratio(F.col("_abs"), F.col("orders")).alias("mean_abs_error"),
    ).orderBy("month")


def _late(delivered: str = "order_delivered_customer_date", estimate: str = "order_estimated_delivery_date") -> Column:
    return F.to_date(F.col(delivered)) > F.to_date(F.col(estimate))


def seller_delivery_performance(t: Tables) -> DataFrame:
    """Delivered shipments per seller and the share that arrived after the estimated date.

    A shipment is a distinct (order, seller); the hot seller's items reduce to
    one row per order in the map-side distinct before any shuffle.
    """
    delivered = t.orders.where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", _late().alias("_late"))
    shipments = t.items.select("order_id", "seller_id").distinct().join(delivered, "order_id", "inner")
    agg = shipments.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if("_late").alias("late_shipments")
    )
    return agg.select(
        "seller_id",
        "shipments",
        "late_shipments",
        half_up_ratio(F.col("late_shipments"), F.col("shipments")).alias("late_rate"),
    ).orderBy("seller_id")


def state_delivery_time(t: Tables) -> DataFrame:
    """Orders, median delivery days and late share per state code of the customer's lookup prefix."""
    delivered = t.orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "customer_id",
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("_days"),
        (F.col("order_estimated_delivery_date").isNotNull() & _late()).alias("_late"),
    )
    loc = locations_of(t).select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "state_code")
    customers = t.customers.select("customer_id", "customer_zip_code_prefix").join(loc, "customer_zip_code_prefix", "left")
    rows = delivered.join(customers.select("customer_id", "state_code"), "customer_id", "left")
    agg = rows.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.median("_days").alias("median_days"),
        F.count_if("_late").alias("late_orders"),
    )
    return agg.select(
        "state_code",
        "orders",
        "median_days",
        "late_orders",
        half_up_ratio(F.col("late_orders"), F.col("orders")).alias("late_rate"),
    ).orderBy("state_code")


def delivery_class() -> Column:
    """``undelivered``, ``no_estimate``, ``late`` or ``on_time`` by the date parts of delivery and estimate."""
    return (
        F.when(F.col("order_delivered_customer_date").isNull(), "undelivered")
        .when(F.col("order_estimated_delivery_date").isNull(), "no_estimate")
        .when(_late(), "late")
        .otherwise("on_time")
    )


def late_delivery_review_impact(t: Tables) -> DataFrame:
    """Mean review score and low-score share of orders by delivery outcome."""
    scores = (
        t.reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("review_score").alias("_sum"),
            F.count_if(F.col("review_score") <= 2).alias("_low"),
        )
    )
    classes = t.orders.select("order_id", delivery_class().alias("delivery_class"))
    agg = classes.join(scores, "order_id", "inner").groupBy("delivery_class").agg(
        F.sum("_n").alias("reviews"), F.sum("_sum").alias("_sum"), F.sum("_low").alias("_low")
    )
    return agg.select(
        "delivery_class",
        "reviews",
        half_up_ratio(F.col("_sum"), F.col("reviews")).alias("avg_score"),
        half_up_ratio(F.col("_low"), F.col("reviews")).alias("low_share"),
    ).orderBy("delivery_class")
