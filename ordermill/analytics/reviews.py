"""Review scores by delivery delay, product category and message term."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    posexplode,
    size,
    when,
)

from ordermill.analytics.shipments import days_late
from ordermill.functions.numbers import safe_divide, share_true
from ordermill.functions.text import terms
from ordermill.operators.joins import join_lookup, drop_null_keys
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.sources.schemas import (
    CATEGORY,
    DELIVERED_AT,
    ENGLISH_CATEGORY,
    PROMISED_AT,
)

SCORES = range(1, 6)
LOW_SCORE_THRESHOLD = 2


def filter_valid_scores(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose score is in the valid range."""
    return reviews.filter(_is_valid_score())


def is_low_score() -> Column:
    """Return whether the score is at most `LOW_SCORE_THRESHOLD`; null if missing or invalid."""
    return when(_is_valid_score(), col("review_score") <= LOW_SCORE_THRESHOLD)


def review_score_by_delay(
    reviews: DataFrame, headers: DataFrame, max_days: int = 15
) -> DataFrame:
    """Aggregate review scores by delivery delay in days, clamped to `max_days` early or late."""
    delay = days_late()
    clamped_delay = (
        when(delay < -max_days, -max_days)
        .when(delay > max_days, max_days)
        .otherwise(delay)
    )
    orders = star.deduplicate_orders(headers, DELIVERED_AT, PROMISED_AT)
    low_score_count = sum(
        F.sum(f"score_{score}") for score in SCORES if score <= LOW_SCORE_THRESHOLD
    )
    return (
        _score_counts(reviews)
        .join(orders, "order_id")
        .groupBy(clamped_delay.alias("days_late"))
        .agg(
            *_score_summary(),
            safe_divide(low_score_count, F.sum("review_rows")).alias("low_share"),
        )
    )


def category_review_scores(
    reviews: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Compute score distributions by category. A review counts once per category in its order."""
    category_names = drop_null_keys(
        translation.select(CATEGORY, ENGLISH_CATEGORY), ENGLISH_CATEGORY
    ).distinct()
    categories = join_lookup(
        star.build_lookup_table(products, "product_id", CATEGORY),
        category_names,
        CATEGORY,
        "inner",
    )
    order_categories = (
        join_lookup(
            salt_hot_keys(items, "product_id"), categories, "product_id", "inner"
        )
        .select("order_id", col(ENGLISH_CATEGORY).alias("product_category"))
        .distinct()
    )
    return (
        order_categories.join(_score_counts(reviews), "order_id")
        .groupBy("product_category")
        .agg(
            *_score_summary(),
            *[F.sum(f"score_{n}").alias(f"score_{n}") for n in SCORES],
        )
    )


def review_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute frequency and review score statistics for each term in review messages.

    Each message emits its distinct terms followed by all its terms, so that a single aggregation
    counts both the reviews and the occurrences.
    """
    exploded_terms = (
        filter_valid_scores(reviews)
        .filter("review_message IS NOT NULL")
        .select("review_score", terms("review_message").alias("terms"))
        .withColumn("different", array_distinct("terms"))
        .withColumn("different_count", size("different"))
        .select("*", posexplode(concat("different", "terms")).alias("offset", "term"))
    )
    is_distinct_term = expr("offset < different_count")
    return (
        exploded_terms.groupBy("term")
        .agg(
            count_if(is_distinct_term).alias("review_rows"),
            count_if(~is_distinct_term).alias("occurrences"),
            avg(when(is_distinct_term, col("review_score"))).alias("avg_review_score"),
            share_true(when(is_distinct_term, is_low_score())).alias("low_share"),
        )
        .filter(col("review_rows") >= min_reviews)
    )


def _is_valid_score() -> Column:
    return col("review_score").between(SCORES[0], SCORES[-1])


def _score_counts(reviews: DataFrame) -> DataFrame:
    """Return one row per order with its review counts by score."""
    return (
        filter_valid_scores(reviews)
        .groupBy("order_id")
        .agg(
            count("*").alias("review_rows"),
            F.sum("review_score").alias("score_sum"),
            *[
                expr(f"count_if(review_score = {score}) AS score_{score}")
                for score in SCORES
            ],
        )
    )


def _score_summary() -> list[Column]:
    return [
        F.sum("review_rows").alias("review_rows"),
        safe_divide(F.sum("score_sum"), F.sum("review_rows")).alias("avg_review_score"),
    ]
