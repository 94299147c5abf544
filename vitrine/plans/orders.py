"""Orders as wide rows: what customers still wait for, one table of all measures, and a cube of item sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import days_between, month_string, purchase_date
from vitrine.functions.numeric import money
from vitrine.operators.cube_marks import marked, with_marks
from vitrine.plans.categories import item_categories
from vitrine.plans.geography import locations_of
from vitrine.sources.sinks import write_typed_extract
from vitrine.sources.store import TableStore
from vitrine.sources.tables import Tables

FINISHED = ("delivered", "canceled", "unavailable")


def overdue_orders(t: Tables) -> DataFrame:
    """Undelivered orders past their estimated day, longest first, with their sellers.

    Days are counted up to the latest purchase day.  Only items of overdue orders
    are grouped.  An order without a status is still waited for.
    """
    today = t.orders.agg(F.max(purchase_date())).scalar()
    finished = F.coalesce(F.col("order_status").isin(*FINISHED), F.lit(False))
    estimated = F.to_date("order_estimated_delivery_date")
    overdue = t.orders.where(F.col("order_delivered_customer_date").isNull() & ~finished & (estimated < today)).select(
        "order_id",
        "order_status",
        estimated.alias("estimated_date"),
        F.datediff(today, estimated).alias("days_overdue"),
        F.col("order_delivered_carrier_date").isNotNull().alias("handed_over"),
    )
    items = t.items.select("order_id", "seller_id").join(overdue.select("order_id"), "order_id", "left_semi")
    sellers = items.groupBy("order_id").agg(F.array_sort(F.collect_set("seller_id")).alias("seller_ids"))
    return (
        overdue.join(sellers, "order_id", "left")
        .withColumn("seller_ids", F.coalesce("seller_ids", F.array().cast("array<string>")))
        .orderBy(F.desc("days_overdue"), "order_id")
    )


def _people(t: Tables) -> DataFrame:
    """The person behind each customer id and the state of their postcode, NULL if it is unknown."""
    states = locations_of(t).select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "state_code")
    people = t.customers.select("customer_id", F.col("customer_unique_id").alias("customer"), "customer_zip_code_prefix")
    return people.join(states, "customer_zip_code_prefix", "left").select("customer_id", "customer", "state_code")


def wide_orders(t: Tables) -> DataFrame:
    """One row per order with its person, state, items, payments, delivery and reviews.

    Items, payments and reviews are summed per order before they meet the orders.
    """
    items = t.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("seller_id").alias("sellers"),
        money(F.sum("price")).alias("items_value"),
        money(F.sum("freight_value")).alias("freight_value"),
    )
    paid = t.payments.groupBy("order_id").agg(money(F.sum("payment_value")).alias("paid_value"))
    scores = t.reviews.groupBy("order_id").agg(F.count("review_score").alias("reviews"), F.sum("review_score").alias("score_total"))
    none = F.lit(0).cast("long")
    return (
        t.orders.join(_people(t), "customer_id", "left")
        .join(items, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(scores, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            purchase_date().alias("purchase_date"),
            "customer",
            "state_code",
            F.coalesce("items", none).alias("items"),
            F.coalesce("sellers", none).alias("sellers"),
            "items_value",
            "freight_value",
            "paid_value",
            days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
            days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late"),
            F.coalesce("reviews", none).alias("reviews"),
            "score_total",
        )
    )


def order_analysis_table(t: Tables, store: TableStore) -> DataFrame:
    """The wide orders as a CSV extract, so that a dashboard can filter and combine all measures; read back typed."""
    return write_typed_extract(store, "order_analysis_table", wide_orders(t))


def sales_cube(t: Tables) -> DataFrame:
    """Item sales split by month, customer state and category in all eight ways.

    Distinct orders and persons cannot be added up, but marks of their first rows
    can.  So items are summed per order, per person and per cell, and only the cells
    are split in all ways.
    """
    per_order = item_categories(t).groupBy("order_id", F.col("category").alias("product_category")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")
    )
    orders = t.orders.select("order_id", "customer_id", month_string().alias("month")).join(_people(t), "customer_id", "left")
    split = {"by_month": "month", "by_state": "state_code", "by_category": "product_category"}
    columns = list(split.values())

    def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in ("order_id", "customer_id", "customer", *columns)))

    per_person = summed(with_marks(per_order.join(orders, "order_id"), "order_id", columns, "orders"), ["customer", *columns])
    cells = summed(with_marks(per_person, "customer", columns, "customers"), columns)
    cube = cells.cube(*columns).agg(
        *((F.grouping(column) == 0).alias(name) for name, column in split.items()),
        F.sum("items").alias("items"),
        money(F.sum("revenue")).alias("revenue"),
        marked("orders", columns).alias("orders"),
        marked("customers", columns).alias("customers"),
    )
    # Without any item the grand total has no row either.
    return cube.where("items > 0").select(*split, *columns, "items", "revenue", "orders", "customers")


def dashboard_sales_cube(t: Tables, store: TableStore) -> DataFrame:
    """The sales cube as a CSV extract, so that any filter of a dashboard finds its counts; read back typed."""
    return write_typed_extract(store, "dashboard_sales_cube", sales_cube(t))
