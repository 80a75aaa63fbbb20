"""Aggregations for the four metric tables.

Sales metrics accept either fact rows or pre-aggregated rows from `ordermill.plans.sales`, where
`item_rows` is the number of fact rows that each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    when,
)

from ordermill.functions.numbers import safe_divide
from ordermill.functions.times import UNKNOWN_MONTH, elapsed_days
from ordermill.operators.cleaning import nan_to_null, rename_columns
from ordermill.operators.joins import aggregate_and_join
from ordermill.operators.skew import has_hot_keys
from ordermill.plans import star
from ordermill.sources.schemas import (
    CATEGORY,
    DELIVERED_AT,
    ENGLISH_CATEGORY,
    PURCHASED_AT,
)

NUM_TOP_CATEGORIES = 10
MIN_DELIVERY_DAYS, MAX_DELIVERY_DAYS = 0, 365

# Columns of the parsed order headers that the metrics require.
ORDER_COLUMNS = ("year_month", PURCHASED_AT, DELIVERED_AT)


def delivery_days() -> Column:
    """Return the fractional days from purchase to delivery."""
    return elapsed_days(PURCHASED_AT, DELIVERED_AT)


def valid_delivery_days(
    min_days: float = MIN_DELIVERY_DAYS, max_days: float = MAX_DELIVERY_DAYS
) -> Column:
    """Return `delivery_days` if within the inclusive bounds, otherwise null."""
    days = delivery_days()
    return when(days.between(min_days, max_days), days)


def resolve_category_column(df: DataFrame) -> str:
    """Return the name of the English category column if present, otherwise the original column.

    The choice is made per table: rows with a null English name do not fall back to the original.
    """
    return ENGLISH_CATEGORY if ENGLISH_CATEGORY in df.columns else CATEGORY


def totals(
    fact_df: DataFrame, group_cols: Sequence[str], days: Column | None = None
) -> DataFrame:
    """Sum the additive measures behind the metrics by `group_cols`, allowing further rollups.

    The measures are `item_rows` and `item_total`, plus `delivery_days` and its non-null row count
    `delivered_rows` if both timestamps are present. `days` overrides `valid_delivery_days`.
    """
    row_count = col("item_rows") if "item_rows" in fact_df.columns else lit(1)
    measures = {"item_rows": row_count, "item_total": col("item_total")}
    if {PURCHASED_AT, DELIVERED_AT} <= set(fact_df.columns):
        fact_df = fact_df.withColumn(
            "_days", valid_delivery_days() if days is None else days
        )
        measures["delivery_days"] = row_count * col("_days")
        measures["delivered_rows"] = when(isnotnull("_days"), row_count)
    return fact_df.groupBy(*group_cols).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )


def monthly_revenue(fact_df: DataFrame) -> DataFrame:
    """Return revenue, including freight, by purchase month across all order statuses."""
    totals_df = fact_df.groupBy("year_month").agg(
        F.sum("item_total").alias("item_total")
    )
    return order_by_month(rename_columns(totals_df, ["year_month", "revenue"]))


def summarize_by_month(df: DataFrame) -> DataFrame:
    """Return monthly row counts, order counts and revenue (if available) to validate a table."""
    revenue = F.sum("item_total") if "item_total" in df.columns else lit(None)
    return df.groupBy("year_month").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        revenue.cast("double").alias("revenue"),
    )


def category_revenue(fact_df: DataFrame) -> DataFrame:
    """Return revenue by `product_category`, excluding rows with a null category."""
    category = col(resolve_category_column(fact_df))
    categorized_df = fact_df.filter(category.isNotNull())
    totals_df = categorized_df.groupBy(category).agg(
        F.sum("item_total").alias("item_total")
    )
    return rename_columns(totals_df, ["product_category", "revenue"])


def top_categories(fact_df: DataFrame, limit: int = NUM_TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by revenue, in descending order."""
    return order_by_revenue(category_revenue(fact_df)).limit(limit)


def delivery_metrics(
    fact_df: DataFrame,
    min_days: float = MIN_DELIVERY_DAYS,
    max_days: float = MAX_DELIVERY_DAYS,
) -> DataFrame:
    """Return mean delivery days per item (not per order) by purchase month, excluding outliers."""
    return delivery_metrics_from_totals(
        totals(fact_df, ["year_month"], valid_delivery_days(min_days, max_days))
    )


def delivery_metrics_from_totals(totals_df: DataFrame) -> DataFrame:
    """Compute `delivery_metrics` from `totals` at monthly or finer grain."""
    mean = safe_divide(F.sum("delivery_days"), F.sum("delivered_rows")).alias(
        "delivery_days"
    )
    means_df = totals_df.filter("delivered_rows > 0").groupBy("year_month").agg(mean)
    return order_by_month(rename_columns(means_df, ["year_month", "avg_delivery_days"]))


def reviews_monthly(reviews_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the mean review score by the purchase month of the reviewed order.

    A review counts once per matching header row, or once under the unknown month if there is no
    match. Reviews are pre-aggregated by order before being joined to the headers.
    """
    scores_df = aggregate_and_join(
        nan_to_null(reviews_df.select("order_id", "review_score")),
        ["order_id"],
        [
            F.sum("review_score").alias("score_sum"),
            count("review_score").alias("score_count"),
        ],
        star.count_header_copies(
            star.parse_headers(headers_df), ["year_month"], counted_in=headers_df
        ),
        "left",
        splittable=has_hot_keys(headers_df, "order_id"),
    )
    mean = safe_divide(
        expr("sum(score_sum * copies)"), expr("sum(score_count * copies)")
    )
    monthly_groups = scores_df.fillna(
        {"year_month": UNKNOWN_MONTH, "copies": 1}
    ).groupBy("year_month")
    means_df = monthly_groups.agg(mean.alias("review_score"))
    return order_by_month(rename_columns(means_df, ["year_month", "avg_review_score"]))


def order_by_month(df: DataFrame) -> DataFrame:
    """Sort by month ascending, with the unknown month last."""
    return df.orderBy("year_month")


def order_by_revenue(df: DataFrame) -> DataFrame:
    """Sort by revenue descending, breaking ties by category name ascending."""
    return df.orderBy(desc("revenue"), "product_category")
