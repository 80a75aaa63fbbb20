"""Sentiment classification: predict low review scores from review text."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from ordermill.analytics.reviews import is_low_score
from ordermill.functions.text import terms
from ordermill.functions.times import parse_timestamp
from ordermill.ml.common import apply_classifier, fit_classifier
from ordermill.operators.cleaning import get_position_column

NUM_HASH_FEATURES = 2**16


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Tokenize the title and message of each review that has a message.

    Returns the columns `source_index`, `created_at`, `is_low` and `terms`.
    """
    return reviews.filter("review_message IS NOT NULL").select(
        col(get_position_column(reviews)).alias("source_index"),
        parse_timestamp("review_creation_date").alias("created_at"),
        is_low_score().alias("is_low"),
        terms(concat_ws(" ", "review_title", "review_message")).alias("terms"),
    )


def fit_sentiment(tokenized_reviews: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression that predicts `is_low` from binary term features."""
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.003, standardization=False, maxIter=30),
    ]
    fit_classifier(stages, tokenized_reviews, "is_low", model_path)


def predict_sentiment(tokenized_reviews: DataFrame, model_path: str) -> DataFrame:
    """Score reviews with the saved model; return `source_index`, `is_low` and `low_probability`."""
    predictions = apply_classifier(model_path, tokenized_reviews)
    return predictions.selectExpr("source_index", "is_low", "chance AS low_probability")
