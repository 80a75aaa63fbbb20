"""Seller performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from ordermill.analytics.reviews import filter_valid_scores
from ordermill.analytics.shipments import days_late, prepare_party_dimension
from ordermill.functions.numbers import safe_divide, share_true
from ordermill.operators.joins import join_lookup, drop_null_keys
from ordermill.plans import star
from ordermill.plans.metrics import valid_delivery_days
from ordermill.sources.schemas import DELIVERED_AT, PROMISED_AT, PURCHASED_AT


def seller_scorecard(
    items: DataFrame, sellers: DataFrame, headers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each seller's revenue, delivery time, late delivery rate and review score.

    An order counts once per seller, regardless of how many of that seller's items it contains.
    """
    seller_orders = (
        drop_null_keys(star.with_item_total(items), "seller_id")
        .groupBy("seller_id", "order_id")
        .agg(F.sum("item_total").alias("revenue"))
    )
    deliveries = star.deduplicate_orders(
        headers, PURCHASED_AT, DELIVERED_AT, PROMISED_AT
    ).select(
        "order_id", valid_delivery_days().alias("days"), (days_late() > 0).alias("late")
    )
    scores = (
        filter_valid_scores(reviews)
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), count("*").alias("review_rows"))
    )
    metrics = (
        join_lookup(
            seller_orders, deliveries.join(scores, "order_id", "full"), "order_id"
        )
        .groupBy("seller_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            count("order_id").alias("order_count"),
            avg("days").alias("avg_delivery_days"),
            share_true("late").alias("late_share"),
            safe_divide(F.sum("score_sum"), F.sum("review_rows")).alias(
                "avg_review_score"
            ),
        )
    )
    return metrics.join(
        prepare_party_dimension(sellers, "seller"), "seller_id", "left"
    ).select("seller_id", "seller_state", *metrics.columns[1:])
