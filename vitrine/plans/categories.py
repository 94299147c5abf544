"""Category leaderboards: days at the top, best category per month, review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import month_string, purchase_date
from vitrine.functions.numeric import half_up_ratio, half_up_ratio_decimal, money
from vitrine.sources.tables import Tables


def product_categories(t: Tables) -> DataFrame:
    """``product_id -> category``, the English name, NULL when the product's name is unknown."""
    names = t.category_names.select("product_category_name", F.col("product_category_name_english").alias("category"))
    return t.products.select("product_id", "product_category_name").join(names, "product_category_name", "left").select(
        "product_id", "category"
    )


def item_categories(t: Tables) -> DataFrame:
    """Order items with their English category, NULL when the product or its name is unknown.

    Products are joined without a hint: the planner broadcasts them when
    small and adaptive execution splits the hot products otherwise.
    """
    return t.items.select("order_id", "product_id", "price").join(product_categories(t), "product_id", "left")


def category_revenue(t: Tables, period: Column) -> DataFrame:
    """Item revenue per period and category over every order, itemless orders included.

    Items are summed per order and category before meeting the orders, so the
    order join sees one row per order and category.
    """
    per_order = item_categories(t).groupBy("order_id", "category").agg(F.sum("price").alias("revenue"))
    orders = t.orders.select("order_id", period.alias("period"))
    return (
        orders.join(per_order, "order_id", "left")
        .groupBy("period", "category")
        .agg(F.sum("revenue").alias("revenue"))
    )


def top_categories(revenue: DataFrame) -> DataFrame:
    """Rank-1 categories per period, ties all kept; the NULL category is ranked, then removed.

    A period that the NULL category wins alone therefore has no winner.  The
    window is partitioned by period and holds one row per category, and the
    rank filter is planned as a per-partition group limit.
    """
    w = Window.partitionBy("period").orderBy(F.col("revenue").desc_nulls_last())
    ranked = revenue.withColumn("_rank", F.rank().over(w))
    return ranked.where((F.col("_rank") == 1) & F.col("category").isNotNull()).drop("_rank")


def days_at_top_from_revenue(daily: DataFrame) -> DataFrame:
    """Winning days and revenue on those days per category, from per-day category revenue."""
    return (
        top_categories(daily)
        .groupBy(F.col("category").alias("product_category"))
        .agg(
            F.count(F.lit(1)).alias("no_of_days"),
            money(F.sum("revenue")).alias("total_revenue"),
        )
        .orderBy(F.col("no_of_days").desc(), "product_category")
    )


def category_days_at_top(t: Tables) -> DataFrame:
    """Number of purchase days on which each category earned the most item revenue."""
    return days_at_top_from_revenue(category_revenue(t, purchase_date()))


def monthly_top_category(t: Tables) -> DataFrame:
    """Best-earning category of each purchase month with the month's total and its share."""
    monthly = category_revenue(t, month_string())
    with_total = monthly.withColumn("_total", F.sum("revenue").over(Window.partitionBy("period")))
    top = top_categories(with_total)
    return top.select(
        F.col("period").alias("month"),
        F.col("category").alias("product_category"),
        money(F.col("revenue")).alias("category_revenue_month"),
        money(F.col("_total")).alias("total_revenue_month"),
        half_up_ratio_decimal(F.col("revenue"), F.col("_total"), places=2, scale=2, precision=10).alias(
            "revenue_proportion_from_category"
        ),
    ).orderBy("month", F.col("category_revenue_month").desc(), "product_category")


def category_review_scores(t: Tables) -> DataFrame:
    """Mean review score per category; an order counts once for each distinct category it contains."""
    order_categories = item_categories(t).select("order_id", "category").distinct()
    scores = (
        t.reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_sum"))
    )
    return (
        order_categories.join(scores, "order_id", "inner")
        .groupBy(F.col("category").alias("product_category"))
        .agg(F.sum("_n").alias("reviews"), F.sum("_sum").alias("_sum"))
        .select("product_category", "reviews", half_up_ratio(F.col("_sum"), F.col("reviews")).alias("avg_score"))
        .orderBy("avg_score", "product_category")
    )


def categories_bought_together(t: Tables) -> DataFrame:
    """Pairs of categories found in one order, and how much more often than by chance (``lift``).

    Each order's distinct categories, a handful, are paired in place, so no join
    of items with items is needed.
    """
    known = item_categories(t).where(F.col("category").isNotNull() & F.col("order_id").isNotNull())
    baskets = known.groupBy("order_id").agg(F.collect_set("category").alias("basket"))
    orders = baskets.agg(F.count(F.lit(1))).scalar()
    each = baskets.select(F.explode("basket").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select(F.explode("basket").alias("category_a"), "basket")
        .select("category_a", F.explode(F.filter("basket", lambda c: c > F.col("category_a"))).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    a = each.select(F.col("category").alias("category_a"), F.col("n").alias("orders_a"))
    b = each.select(F.col("category").alias("category_b"), F.col("n").alias("orders_b"))
    lift = F.col("orders_together") * orders.cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return (
        pairs.join(a, "category_a").join(b, "category_b")
        .select("category_a", "category_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
        .orderBy("category_a", "category_b")
    )
