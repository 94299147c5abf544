"""Learned models: delivery days at purchase time and the risk of a low review.

Features are built with DataFrame operators and the models are Spark ML
gradient-boosted trees, trained on orders purchased before a cut-off date and
applied to later orders, so evaluation never sees the future.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import days_between
from vitrine.plans.geography import locate, locations_of
from vitrine.sources.store import written_once
from vitrine.sources.tables import Tables

CUTOFF = "2018-06-01"
VALIDATION_START = "2018-03-01"
ORIGIN = "2016-09-04"
MISSING = -999.0  # stands in for an unknown numeric feature; trees split it off


def _purchase_features(t: Tables) -> DataFrame:
    """Per order, facts known when it is placed: calendar, estimate, basket, and both places."""
    loc = locations_of(t)
    ts = F.col("order_purchase_timestamp")
    orders = t.orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        days_between("order_estimated_delivery_date", "order_purchase_timestamp").alias("estimate_days"),
        F.dayofweek(ts).alias("weekday"),
        F.month(ts).alias("month"),
        F.hour(ts).alias("hour"),
        F.datediff(F.to_date(ts), F.lit(ORIGIN).cast("date")).alias("age_days"),
    )
    customers = t.customers.select(
        "customer_id",
        F.upper(F.trim("customer_state")).alias("customer_state"),
        F.col("customer_zip_code_prefix").alias("_cprefix"),
    )
    customers = locate(customers, "_cprefix", loc, "customer").drop("_cprefix", "customer_zip_code_prefix")
    sellers = t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("_sprefix"))
    sellers = locate(sellers, "_sprefix", loc, "seller").drop("_sprefix", "seller_zip_code_prefix")
    items = (
        t.items.join(t.products.select("product_id", "product_weight_g"), "product_id", "left")
        .join(sellers, "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.countDistinct("seller_id").alias("sellers"),
            F.sum("price").cast("double").alias("price"),
            F.sum("freight_value").cast("double").alias("freight"),
            F.sum("product_weight_g").cast("double").alias("weight"),
            F.avg("seller_latitude").alias("seller_latitude"),
            F.avg("seller_longitude").alias("seller_longitude"),
        )
    )
    features = orders.join(customers, "customer_id", "left").join(items, "order_id", "left")
    return features.withColumn(
        "distance",
        F.sqrt(
            F.pow(F.col("customer_latitude") - F.col("seller_latitude"), 2)
            + F.pow(F.col("customer_longitude") - F.col("seller_longitude"), 2)
        ),
    )


PURCHASE_NUMERIC = [
    "estimate_days", "weekday", "month", "hour", "age_days", "customer_latitude", "customer_longitude",
    "items", "sellers", "price", "freight", "weight", "seller_latitude", "seller_longitude", "distance",
]


# The estimate, both places and the order's age, without basket and calendar.
PLACE_NUMERIC = [
    "estimate_days", "customer_latitude", "customer_longitude", "distance", "age_days",
    "seller_latitude", "seller_longitude",
]


FEATURE_SETS = {"purchase": PURCHASE_NUMERIC, "place": PLACE_NUMERIC}


def _filled(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in cols],
        *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in cols],
    )


def _before(day: str) -> F.Column:
    return F.col("order_purchase_timestamp") < F.lit(day).cast("timestamp_ntz")


def _before_cutoff() -> F.Column:
    return _before(CUTOFF)


def _delivery_pipeline(numeric: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="customer_state", outputCol="state_index", handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["state_index"], outputCol="features"),
            GBTRegressor(lossType="absolute", maxIter=25, maxDepth=4, stepSize=0.25, seed=11, maxBins=64),
        ]
    )


def _delivered_orders(t: Tables) -> DataFrame:
    """Purchase features and delivery days of delivered orders, stored for several passes."""
    labelled = _purchase_features(t).where(F.col("order_delivered_customer_date").isNotNull()).withColumn(
        "label", days_between("order_delivered_customer_date", "order_purchase_timestamp")
    )
    return written_once(_filled(labelled, PURCHASE_NUMERIC).withColumn("label", F.col("label").cast("double")))


def feature_set_errors(t: Tables) -> dict[str, float]:
    """Mean absolute error of each feature set on the last orders before the cut-off, to choose one by."""
    train = _delivered_orders(t).where(_before_cutoff())
    earlier, later = train.where(_before(VALIDATION_START)), train.where(~_before(VALIDATION_START))
    error = F.avg(F.abs(F.col("prediction") - F.col("label")))
    return {k: _delivery_pipeline(f).fit(earlier).transform(later).agg(error).first()[0] for k, f in FEATURE_SETS.items()}


def delivery_days_model(t: Tables, features: str = "place") -> DataFrame:
    """Predicted delivery days for orders purchased on or after the cut-off, trained on earlier ones.

    ``features`` names the feature set; :func:`feature_set_errors` measured the default as the better one.
    """
    data = _delivered_orders(t)
    train = data.where(_before_cutoff())
    model = _delivery_pipeline(FEATURE_SETS[features]).fit(train)
    return model.transform(data.where(~_before_cutoff())).select(
        "order_id", F.col("label").cast("int").alias("actual_days"), F.col("prediction").alias("predicted_days")
    )


def _review_examples(t: Tables) -> DataFrame:
    """Distinct (review, order) pairs with a score, labelled low for scores 1 and 2."""
    return (
        t.reviews.where(F.col("review_score").isNotNull())
        .groupBy("review_id", "order_id")
        .agg(F.min("review_score").alias("_score"))
        .select("review_id", "order_id", (F.col("_score") <= 2).alias("low"))
    )


REVIEW_NUMERIC = PURCHASE_NUMERIC + ["delivered", "delivery_days", "late_days"]


def low_review_classifier(t: Tables) -> DataFrame:
    """Probability that a review is low (score 1 or 2), for pairs whose order follows the cut-off.

    Inputs are order facts and delivery outcomes, never anything taken from
    reviews.
    """
    orders = _purchase_features(t).withColumns(
        {
            "delivered": F.col("order_delivered_customer_date").isNotNull().cast("double"),
            "delivery_days": days_between("order_delivered_customer_date", "order_purchase_timestamp"),
            "late_days": days_between("order_delivered_customer_date", "order_estimated_delivery_date"),
        }
    )
    examples = _review_examples(t).join(orders, "order_id", "inner")
    data = written_once(_filled(examples, REVIEW_NUMERIC).withColumn("label", F.col("low").cast("double")))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="customer_state", outputCol="state_index", handleInvalid="keep"),
            StringIndexer(inputCol="order_status", outputCol="status_index", handleInvalid="keep"),
            VectorAssembler(inputCols=REVIEW_NUMERIC + ["state_index", "status_index"], outputCol="features"),
            GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=13, maxBins=64),
        ]
    )
    model = pipeline.fit(data.where(_before_cutoff()))
    scored = model.transform(data.where(~_before_cutoff()))
    return scored.select(
        "review_id", "order_id", "low", vector_to_array("probability")[1].alias("p_low")
    )
