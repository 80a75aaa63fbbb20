"""Predict delivery duration and late-delivery risk at purchase time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, min_by, struct, when

from ordermill.analytics import shipments
from ordermill.functions.geo import great_circle_km
from ordermill.functions.times import elapsed_days
from ordermill.ml.common import (
    apply_classifier,
    apply_saved_model,
    build_constant_predictor,
    fit_and_save_pipeline,
    fit_classifier,
)
from ordermill.operators.cleaning import get_position_column
from ordermill.operators.joins import join_lookup
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans.metrics import (
    MAX_DELIVERY_DAYS,
    MIN_DELIVERY_DAYS,
    valid_delivery_days,
)
from ordermill.sources.schemas import PROMISED_AT, PURCHASED_AT, Sources

# Features available at purchase time. Numeric nulls count as 0 and have a missing-value indicator.
FEATURE_EXPRS = {
    "promised_days": "promised_days",
    "promise_unknown": "promised_days IS NULL",
    "km": "km",
    "km_root": "sqrt(km)",
    "km_unknown": "km IS NULL",
    "basket": "log1p(item_rows)",
    "destination": "customer_state",
    "origin": "seller_state",
    "same_state": "customer_state = seller_state",
    "season": f"string(month({PURCHASED_AT}))",
}

# Feature hashing keeps the model size fixed regardless of the cardinality of the state columns.
NUM_HASH_FEATURES = 4096


def build_order_features(sources: Sources) -> DataFrame:
    """Return one row per order with its purchase time, `FEATURE_EXPRS` columns and both labels.

    The seller of an order's first item is used as the shipment origin.
    """
    locations = shipments.zip_locations(shipments.zip_points(sources["geoloc"]))
    items = sources["order_items"]
    sort_key = struct(isnull("item_number"), "item_number", get_position_column(items))
    baskets = items.groupBy("order_id").agg(
        count("*").alias("item_rows"), min_by("seller_id", sort_key).alias("seller_id")
    )
    baskets = salt_hot_keys(baskets, "seller_id", counted_in=items)
    sellers = shipments.prepare_party_dimension(sources["sellers"], "seller", locations)
    promised_days = elapsed_days(PURCHASED_AT, PROMISED_AT)
    return (
        shipments.get_order_destinations(sources, locations)
        .join(join_lookup(baskets, sellers, "seller_id"), "order_id", "left")
        .withColumn("km", great_circle_km("seller_location", "customer_location"))
        .withColumn(
            "promised_days",
            when(promised_days.between(0, MAX_DELIVERY_DAYS), promised_days),
        )
        .select(
            "order_id",
            PURCHASED_AT,
            *[expr(sql).alias(name) for name, sql in FEATURE_EXPRS.items()],
            valid_delivery_days().alias("actual_days"),
            (shipments.days_late() > 0).alias("is_late"),
        )
    )


def fit_delivery_days(orders: DataFrame, model_path: str) -> None:
    """Fit and save a linear regression model for `actual_days`.

    Huber loss keeps the fit robust to outliers such as parcels that were lost for months.
    """
    train_df = orders.filter("actual_days IS NOT NULL").withColumn(
        "label", col("actual_days")
    )
    if train_df.isEmpty():
        stages = [build_constant_predictor("prediction", 0)]
    else:
        stages = [
            _build_feature_hasher(),
            LinearRegression(loss="huber", regParam=0.001, maxIter=50),
        ]
    fit_and_save_pipeline(stages, train_df, model_path)


def predict_delivery_days(orders: DataFrame, model_path: str) -> DataFrame:
    """Score orders with the saved model; return `order_id`, `actual_days` and `predicted_days`."""
    clamped_days = (
        f"least(greatest(prediction, {MIN_DELIVERY_DAYS}), {MAX_DELIVERY_DAYS})"
    )
    scored = apply_saved_model(model_path, orders)
    return scored.selectExpr(
        "order_id", "actual_days", f"{clamped_days} AS predicted_days"
    )


def fit_late_risk(orders: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression model for `is_late`."""
    stages = [_build_feature_hasher(), LogisticRegression(regParam=0.003, maxIter=20)]
    fit_classifier(stages, orders, "is_late", model_path)


def predict_late_risk(orders: DataFrame, model_path: str) -> DataFrame:
    """Score orders with the saved model; return `order_id`, `is_late` and `late_risk`."""
    scored = apply_classifier(model_path, orders)
    return scored.selectExpr("order_id", "is_late", "chance AS late_risk")


def _build_feature_hasher() -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(FEATURE_EXPRS),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
