"""Customer value: orders and spend per person, lifetime value, repeat rate, baskets, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import purchase_date
from vitrine.functions.numeric import half_up_ratio, half_up_ratio_decimal, half_up_units, money
from vitrine.plans.sales import order_payments
from vitrine.sources.tables import Tables


def _order_value(t: Tables) -> DataFrame:
    """Distinct orders and payment total per person, in no order.

    Payments are summed per order first, so each order meets its customer row
    once; order ids are unique in the order table, which makes the count of
    orders per person a distinct count without a distinct aggregation.
    Orders without a customer row form the NULL person.
    """
    orders = t.orders.select("order_id", "customer_id").join(order_payments(t), "order_id", "left")
    people = t.customers.select("customer_id", F.col("customer_unique_id").alias("customer"))
    return (
        orders.join(people, "customer_id", "left")
        .groupBy("customer")
        .agg(F.count("order_id").alias("no_of_orders"), money(F.sum("paid")).alias("total_order_value"))
    )


def customer_order_value(t: Tables) -> DataFrame:
    """Distinct orders and payment total per person (``customer_unique_id``), highest total first."""
    return _order_value(t).orderBy(
        F.col("total_order_value").desc_nulls_last(), F.col("no_of_orders").desc(), "customer"
    )


def _known(value: DataFrame) -> DataFrame:
    return value.where(F.col("customer").isNotNull())


def repeat_customers(t: Tables, min_orders: int = 2) -> DataFrame:
    """People with at least ``min_orders`` orders, as the customer value report shows them."""
    return customer_order_value(t).where(F.col("no_of_orders") >= min_orders)


def customer_lifetime_value(t: Tables) -> DataFrame:
    """Mean total payments of paying customers, rounded half up to cents."""
    paying = _known(_order_value(t)).where(F.col("total_order_value").isNotNull())
    agg = paying.agg(F.count(F.lit(1)).alias("customers"), F.sum("total_order_value").alias("_sum"))
    return agg.select("customers", half_up_ratio_decimal(F.col("_sum"), F.col("customers"), 2, scale=2).alias("clv"))


def conversion_rate(t: Tables) -> DataFrame:
    """Share of people with more than one order."""
    value = _known(_order_value(t))
    agg = value.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("no_of_orders") > 1).alias("repeat_customers"),
    )
    return agg.select(
        "customers", "repeat_customers", half_up_ratio(F.col("repeat_customers"), F.col("customers")).alias("rate")
    )


def basket_cents(t: Tables) -> DataFrame:
    """Spend per order of each paying person, rounded half up to whole cents."""
    paying = _known(_order_value(t)).where(F.col("total_order_value").isNotNull())
    return paying.select(
        "customer",
        half_up_units(F.col("total_order_value"), F.col("no_of_orders"), 2, scale=2).alias("basket_cents"),
    )


def median_basket_size(t: Tables) -> DataFrame:
    """Exact median basket size in currency units, the mean of the middle two when even.

    Spark's exact percentile keeps one counter per distinct value; values are
    whole cents, so its state is bounded by the range of basket amounts rather
    than the number of people.
    """
    return basket_cents(t).agg((F.median("basket_cents") / F.lit(100.0)).alias("median_basket_size"))


def approx_median_basket_size(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median basket size within a rank error of ``1/accuracy``, in one pass of fixed-size sketches."""
    return basket_cents(t).agg(
        (F.percentile_approx("basket_cents", 0.5, accuracy) / F.lit(100.0)).alias("median_basket_size")
    )


def basket_log_scatter(t: Tables) -> DataFrame:
    """Base-10 logarithms of spend per order and of the order count, per person."""
    value = _known(_order_value(t))
    basket = F.col("total_order_value").cast("double") / F.col("no_of_orders")
    return value.select(
        "customer",
        F.when(F.col("total_order_value") > 0, F.log10(basket)).alias("log_basket_size"),
        F.log10(F.col("no_of_orders").cast("double")).alias("log_no_of_orders"),
    )


def _person_orders(t: Tables) -> DataFrame:
    """Orders with their person; orders without a customer row are left out."""
    people = t.customers.select("customer_id", "customer_unique_id")
    return t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(people, "customer_id", "inner")


def approx_daily_distinct_customers(t: Tables, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct persons per purchase day from mergeable HyperLogLog sketches.

    Each task builds a fixed-size sketch per day and only sketches are
    shuffled.  With ``lg_config_k`` 12 the relative standard error is about
    1.6%; small days stay in the sketch's exact coupon mode.
    """
    return (
        _person_orders(t)
        .groupBy(purchase_date().alias("date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_config_k)).alias("distinct_customers"))
        .orderBy("date")
    )


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Persons by month of first purchase and how many order again in each later month.

    Orders are reduced to distinct (person, month) pairs, so a count per cohort
    and offset counts distinct persons without a distinct aggregation.
    """
    ts = F.col("order_purchase_timestamp")
    active = _person_orders(t).select(
        "customer_unique_id", (F.year(ts) * 12 + F.month(ts) - 1).alias("_month")
    ).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("_month").alias("_cohort"))
    offsets = active.join(first, "customer_unique_id").groupBy("_cohort", "_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("_month") == F.col("_cohort"), F.col("active_customers"))).over(
        Window.partitionBy("_cohort")
    )
    cohort = F.date_format(
        F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), (F.col("_cohort") % 12 + 1).cast("int"), F.lit(1)),
        "yyyy-MM",
    )
    return (
        offsets.withColumn("cohort_size", size)
        .select(
            cohort.alias("cohort"),
            (F.col("_month") - F.col("_cohort")).cast("int").alias("months_since"),
            "active_customers",
            "cohort_size",
        )
        .orderBy("cohort", "months_since")
    )


def customer_repeat_interval(t: Tables) -> DataFrame:
    """Calendar days between a person's consecutive orders, per first-purchase month.

    Each interval is the number of days from one order's purchase date to the
    next order's, so a second order on the same day counts as 0.  Orders are
    first reduced to (person, day) counts with a map-side combine; a day with
    ``n`` orders contributes ``n - 1`` zero intervals, and each later active day
    one interval back to the previous active day.  The per-person window
    therefore holds at most one row per calendar day, however many orders one
    person places, and the weighted median counts each (days, weight) pair once
    instead of one row per order.  Persons and intervals are summed in the same
    aggregation per month, so the window output is read once.  Orders without a
    purchase time or customer row are left out.
    """
    days = (
        _person_orders(t)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_unique_id", purchase_date().alias("_day"))
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    by_day = Window.partitionBy("customer_unique_id").orderBy("_day")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = days.select(
        "_orders",
        F.min("_day").over(whole).alias("_first"),
        F.sum("_orders").over(whole).alias("_total"),
        F.datediff("_day", F.lag("_day").over(by_day)).alias("_gap"),
    )
    # Two weighted values per person-day: the gap to the previous active day
    # (NULL on the first day) and the day's n - 1 same-day repeats.
    pairs = gaps.select(
        "_first",
        "_total",
        F.col("_gap").isNull().alias("_first_day"),
        F.inline(
            F.array(
                F.struct(F.col("_gap").alias("days"), F.lit(1).cast("long").alias("weight")),
                F.struct(
                    F.when(F.col("_orders") > 1, F.lit(0)).alias("days"), (F.col("_orders") - 1).alias("weight")
                ),
            )
        ),
    )
    counted = F.col("days").isNotNull()
    first_row = F.col("_first_day") & F.col("days").isNull() & (F.col("weight") == 1)
    agg = pairs.groupBy(F.date_format("_first", "yyyy-MM").alias("cohort")).agg(
        F.count_if(first_row).alias("customers"),
        F.count_if(first_row & (F.col("_total") > 1)).alias("repeat_customers"),
        F.sum(F.when(counted, F.col("weight")).otherwise(F.lit(0))).alias("intervals"),
        F.percentile(F.col("days"), 0.5, F.col("weight")).alias("median_days"),
        F.sum(F.col("days") * F.col("weight")).alias("_day_sum"),
    )
    return agg.select(
        "cohort",
        "customers",
        "repeat_customers",
        "intervals",
        "median_days",
        half_up_ratio(F.col("_day_sum"), F.col("intervals"), 2).alias("mean_days"),
    ).orderBy("cohort")


def customer_rfm_scores(t: Tables) -> DataFrame:
    """Recency, frequency and monetary score (1 worst, 5 best) of each person with an order.

    With n persons of whom w are strictly worse, a score is 1 + floor(5w / n), so ties share it and
    persons without payments come last.  It equals 1 plus the number of quintile limits
    below the person's value, so four limits per measure replace a global ranking.
    """
    people = (
        _person_orders(t)
        .join(order_payments(t), "order_id", "left")
        .groupBy(F.col("customer_unique_id").alias("customer"))
        .agg(
            F.max(purchase_date()).alias("_last"),
            F.count(F.lit(1)).alias("no_of_orders"),
            money(F.sum("paid")).alias("total_order_value"),
        )
    )
    newest = t.orders.select(F.max(purchase_date())).scalar()
    measures = {
        "recency_score": -F.datediff(newest, F.col("_last")),
        "frequency_score": F.col("no_of_orders"),
        # Whole cents; a person without payments ranks below every amount.
        "monetary_score": F.coalesce((F.col("total_order_value") * 100).cast("long"), F.lit(-(2**62))),
    }
    ranked = people.select("*", *(value.alias(name) for name, value in measures.items()))
    quintiles = [
        F.expr(f"percentile_disc(array(0.2, 0.4, 0.6, 0.8)) WITHIN GROUP (ORDER BY {name})").alias(name)
        for name in measures
    ]
    limits = ranked.agg(F.struct(*quintiles)).scalar()
    score = lambda name: sum(
        ((F.col(name) > limits[name][k]).cast("int") for k in range(4)), F.lit(1)
    ).alias(name)
    return ranked.select(
        "customer",
        F.datediff(newest, F.col("_last")).alias("recency_days"),
        "no_of_orders",
        "total_order_value",
        *(score(name) for name in measures),
    )
