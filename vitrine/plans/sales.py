"""Payment revenue over time: daily, monthly, quarterly, growth, waterfall, trend and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import day_string, month_string, quarter_label
from vitrine.functions.numeric import half_up_ratio, money
from vitrine.sources.tables import Tables

# First purchase day of the marketplace data; the trend line counts days from it.
TREND_ORIGIN = "2016-09-04"


def order_payments(t: Tables) -> DataFrame:
    """Payments summed per order (partial aggregation before the shuffle on ``order_id``)."""
    return t.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("payment_rows")
    )


def orders_paid(t: Tables) -> DataFrame:
    """Every order with its payment total, NULL when it has no payment row."""
    return t.orders.join(order_payments(t), "order_id", "left")


def daily_sales(t: Tables) -> DataFrame:
    """Payment revenue per purchase day; a day of unpaid orders has NULL revenue."""
    return (
        orders_paid(t)
        .groupBy(day_string().alias("day"))
        .agg(money(F.sum("paid")).alias("revenue"))
        .orderBy("day")
    )


def total_sales(t: Tables) -> DataFrame:
    """Revenue over all days, NULL days skipped."""
    return daily_sales(t).agg(money(F.sum("revenue")).alias("total_sales"))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Daily revenue summed per calendar month ``yyyy-MM``; NULL when all its days are NULL."""
    return daily.groupBy(F.substring("day", 1, 7).alias("month")).agg(money(F.sum("revenue")).alias("revenue"))


def sales_growth(t: Tables) -> DataFrame:
    """Relative change on the immediately preceding calendar month, rounded half up to 4 places.

    The previous month is found by an equi-join on the shifted month, so a gap
    month yields NULL instead of skipping back to an older month.
    """
    monthly = monthly_from_daily(daily_sales(t))
    previous = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("revenue").alias("previous_revenue"),
    )
    joined = monthly.join(previous, "month", "left")
    return joined.select(
        "month",
        "revenue",
        "previous_revenue",
        half_up_ratio(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue"), 4, scale=2).alias(
            "growth"
        ),
    ).orderBy("month")


def sales_waterfall(t: Tables) -> DataFrame:
    """Running revenue before and after each month, NULL adding 0.

    The running sum is a window over months only (one row per calendar month),
    so its single ordered partition holds a few hundred rows at most.
    """
    monthly = monthly_from_daily(daily_sales(t))
    added = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(added).over(running)
    return (
        monthly.withColumn("closing", money(closing))
        .withColumn("opening", money(F.col("closing") - added))
        .select("month", "revenue", "opening", "closing")
        .orderBy("month")
    )


def monthly_revenue(t: Tables) -> DataFrame:
    """Payment revenue per purchase year and month."""
    ts = F.col("order_purchase_timestamp")
    return orders_paid(t).groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.sum("paid").alias("revenue")
    )


def quarterly_sales(t: Tables) -> DataFrame:
    """Per year and quarter, the revenue of the quarter's earliest month present, not the quarter's sum."""
    monthly = monthly_revenue(t)
    return (
        monthly.groupBy("year", quarter_label(F.col("month")).alias("quarter"))
        .agg(F.min(F.struct("month", "revenue")).alias("_first"))
        .select("quarter", "year", money(F.col("_first.revenue")).alias("revenue"))
        .orderBy("quarter", "year")
    )


def quarterly_sales_corrected(t: Tables) -> DataFrame:
    """Payment revenue of each calendar quarter of each year."""
    monthly = monthly_revenue(t)
    return (
        monthly.groupBy("year", quarter_label(F.col("month")).alias("quarter"))
        .agg(money(F.sum("revenue")).alias("revenue"))
        .select("quarter", "year", "revenue")
        .orderBy("quarter", "year")
    )


def quarterly_sales_by_year(t: Tables, years: tuple[int, ...] = (2016, 2017, 2018)) -> DataFrame:
    """Quarters side by side for the given years, one ``y<year>`` column each."""
    pivoted = quarterly_sales_corrected(t).groupBy("quarter").pivot("year", list(years)).agg(F.sum("revenue"))
    return pivoted.select("quarter", *[money(F.col(str(y))).alias(f"y{y}") for y in years]).orderBy("quarter")


def payment_type_mix(t: Tables) -> DataFrame:
    """Payments per purchase month and type, with each type's share of the month's value."""
    orders = t.orders.select("order_id", month_string().alias("month"))
    mix = (
        t.payments.join(orders, "order_id", "inner")
        .groupBy("month", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), money(F.sum("payment_value")).alias("payment_value"))
    )
    month_total = F.sum("payment_value").over(Window.partitionBy("month"))
    return (
        mix.withColumn("_total", month_total)
        .select(
            "month",
            "payment_type",
            "payments",
            "payment_value",
            half_up_ratio(F.col("payment_value"), F.col("_total"), 4, scale=2).alias("value_share"),
        )
        .orderBy("month", "payment_type")
    )


def payment_installment_mix(t: Tables) -> DataFrame:
    """Payments per purchase month, payment type and number of installments, with their orders and value.

    Shows how buyers spread card payments over time.  Payment rows of unknown
    orders are ignored; repeated rows each count.
    """
    orders = t.orders.select("order_id", month_string().alias("month"))
    per_order = t.payments.groupBy("order_id", "payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("payment_value").alias("_value")
    )
    return (
        per_order.join(orders, "order_id", "inner")
        .groupBy("month", "payment_type", "payment_installments")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_rows").alias("payments"),
            money(F.sum("_value")).alias("payment_value"),
        )
        .orderBy("month", "payment_type", "payment_installments")
    )


def _trend_points(t: Tables) -> DataFrame:
    daily = daily_sales(t).where(F.col("revenue").isNotNull())
    return daily.select(
        "day",
        F.datediff(F.to_date("day"), F.lit(TREND_ORIGIN).cast("date")).cast("double").alias("x"),
        F.col("revenue").cast("double").alias("y"),
    )


def sales_trend_line(t: Tables) -> DataFrame:
    """Ordinary least-squares line through daily revenue, with its coefficient of determination."""
    points = _trend_points(t)
    return points.agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
    )


def sales_forecast(t: Tables, horizon_days: int = 30) -> DataFrame:
    """Daily revenue forecast for ``horizon_days`` after the last purchase day.

    Trend plus weekday effect: the least-squares line through daily revenue,
    shifted by the mean residual of the forecast day's weekday.  With a single day
    of sales the trend stays at its revenue.  The fit is a
    one-row aggregate used through scalar subqueries, and the seven weekday
    effects are a seven-row aggregate, so nothing is collected to the driver.
    """
    points = _trend_points(t)
    fit = points.agg(
        F.struct(
            F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
            F.coalesce(F.regr_intercept("y", "x"), F.avg("y"), F.lit(0.0)).alias("intercept"),
        )
    ).scalar()
    slope, intercept = fit["slope"], fit["intercept"]
    last_day = daily_sales(t).agg(F.max("day").alias("last_day"))
    effects = (
        points.withColumn("_residual", F.col("y") - (intercept + slope * F.col("x")))
        .groupBy(F.dayofweek(F.to_date("day")).alias("_weekday"))
        .agg(F.avg("_residual").alias("weekday_effect"))
    )
    future = last_day.where(F.col("last_day").isNotNull()).select(
        F.explode(
            F.sequence(
                F.date_add(F.to_date("last_day"), 1),
                F.date_add(F.to_date("last_day"), horizon_days),
            )
        ).alias("_date")
    )
    x = F.datediff(F.col("_date"), F.lit(TREND_ORIGIN).cast("date")).cast("double")
    return (
        future.withColumn("_weekday", F.dayofweek("_date"))
        .join(F.broadcast(effects), "_weekday", "left")
        .select(
            F.date_format("_date", "yyyy-MM-dd").alias("day"),
            (intercept + slope * x).alias("trend"),
            F.coalesce("weekday_effect", F.lit(0.0)).alias("weekday_effect"),
        )
        .withColumn("forecast_revenue", F.col("trend") + F.col("weekday_effect"))
        .orderBy("day")
    )


def order_payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose payments differ from their item prices plus freight.

    Exactly repeated item and payment rows count once.  An order without items
    or without payments has a NULL total, which counts as nothing.
    """
    items = t.items.distinct().groupBy("order_id").agg(
        money(F.sum(F.col("price") + F.col("freight_value"))).alias("items_total")
    )
    paid = t.payments.distinct().groupBy("order_id").agg(money(F.sum("payment_value")).alias("paid_total"))
    status = t.orders.groupBy("order_id").agg(F.min("order_status").alias("order_status"))
    nothing = F.lit(0).cast("decimal(28,2)")
    difference = money(F.coalesce("paid_total", nothing) - F.coalesce("items_total", nothing))
    return (
        items.join(paid, "order_id", "full")
        .where(F.col("order_id").isNotNull())
        .withColumn("difference", difference)
        .where(F.col("difference") != 0)
        .join(status, "order_id", "left")
        .select("order_id", "order_status", "items_total", "paid_total", "difference")
    )
