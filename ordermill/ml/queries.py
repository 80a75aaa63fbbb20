"""ML query entry points. Each trains and applies a model on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics.customers import compute_rfm_metrics
from ordermill.analytics.shipments import SHIPMENT_SOURCES
from ordermill.ml import (
    anomalies,
    categories,
    delivery,
    demand,
    freight,
    hubs,
    recommendations,
    segments,
    sentiment,
    topics,
)
from ordermill.ml.common import DEFAULT_CUTOFF, before
from ordermill.operators.cleaning import cast_decimals_to_double
from ordermill.scratch import materialize, new_folder
from ordermill.sources.folder import read_sources, read_tables
from ordermill.sources.schemas import PURCHASED_AT


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on orders before the cutoff and predict delivery days for later orders."""
    train_df, test_df = _load_train_test_orders(spark, data_dir)
    model_path = new_folder(spark, "delivery-days-model")
    delivery.fit_delivery_days(train_df, model_path)
    return delivery.predict_delivery_days(test_df, model_path)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on orders before the cutoff and predict late-delivery risk for later orders."""
    train_df, test_df = _load_train_test_orders(spark, data_dir)
    model_path = new_folder(spark, "late-risk-model")
    delivery.fit_late_risk(train_df, model_path)
    return delivery.predict_late_risk(test_df, model_path)


def review_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on reviews before the cutoff and score later reviews."""
    tokenized_reviews = sentiment.tokenize_reviews(
        *read_tables(spark, data_dir, "order_reviews")
    )
    train_df, test_df = _split_at_cutoff(tokenized_reviews, "created_at")
    model_path = new_folder(spark, "sentiment-model")
    sentiment.fit_sentiment(train_df, model_path)
    return sentiment.predict_sentiment(test_df, model_path)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review message its most likely topic."""
    return topics.review_topics(*read_tables(spark, data_dir, "order_reviews"))


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category, to impute missing values and identify likely mislabels."""
    return categories.predict_categories(
        *read_tables(spark, data_dir, "products", "order_items")
    )


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a freight tariff per destination state: a base fee plus weight and distance rates."""
    sources = read_sources(spark, data_dir, *SHIPMENT_SOURCES, "products")
    return freight.fit_tariffs(freight.build_freight_observations(sources))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily units per category, alongside the actuals."""
    tables = read_tables(spark, data_dir, "order_items", "order_headers", "products")
    return demand.forecast_demand(demand.aggregate_daily_units(*tables))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer based on purchase history."""
    tables = read_tables(spark, data_dir, "order_items", "order_headers")
    return recommendations.recommend(recommendations.get_purchases_before(*tables))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    rfm_metrics = compute_rfm_metrics(
        *read_tables(spark, data_dir, "order_headers", "order_items")
    )
    return cast_decimals_to_double(segments.segment_customers(rfm_metrics))


def delivery_hub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate delivery hubs by k-means on address coordinates, initialized with one per state."""
    return hubs.cluster_hubs(*read_tables(spark, data_dir, "geoloc"))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by anomaly score, using price, freight, basket and payment features."""
    table_names = ("order_headers", "order_items", "order_pymts", "products")
    features = anomalies.build_anomaly_features(
        read_sources(spark, data_dir, *table_names)
    )
    return cast_decimals_to_double(anomalies.rank_anomalies(features))


def _load_train_test_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = read_sources(spark, data_dir, *SHIPMENT_SOURCES)
    return _split_at_cutoff(delivery.build_order_features(sources), PURCHASED_AT)


def _split_at_cutoff(df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets at the cutoff, dropping rows with a null timestamp."""
    materialized_df = materialize(df)
    is_train = before(time_column, DEFAULT_CUTOFF)
    return materialized_df.filter(is_train), materialized_df.filter(~is_train)
