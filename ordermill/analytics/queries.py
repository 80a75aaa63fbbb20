"""Business report queries, each computed from a directory of source exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import (
    customers,
    geography,
    orders,
    products,
    revenue,
    reviews,
    sellers,
)
from ordermill.analytics.shipments import ROUTE_SOURCES, SHIPMENT_SOURCES
from ordermill.operators.cleaning import cast_decimals_to_double
from ordermill.plans import metrics
from ordermill.plans.sales import SALES_SOURCES, aggregate_sales
from ordermill.plans.star import FACT_SOURCES
from ordermill.sources.folder import read_sources, read_tables


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its item, payment and review totals."""
    names = ("order_headers", "order_items", "order_pymts", "order_reviews")
    return cast_decimals_to_double(
        orders.order_summary(*read_tables(spark, data_dir, *names))
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts, shares and instalments by purchase month and payment type."""
    tables = read_tables(spark, data_dir, "order_pymts", "order_headers")
    return cast_decimals_to_double(orders.payment_mix_monthly(*tables))


def order_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's approved, shipped and delivered orders, with the mean days per step."""
    return orders.order_funnel_monthly(*read_tables(spark, data_dir, "order_headers"))


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered and overdue orders on every calendar day."""
    return orders.open_orders_daily(*read_tables(spark, data_dir, "order_headers"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by every combination of month, customer state and category."""
    sources = read_sources(spark, data_dir, *FACT_SOURCES)
    return cast_decimals_to_double(revenue.revenue_cube(sources))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue with growth rates and a year-to-date total."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    monthly_revenue = metrics.monthly_revenue(
        aggregate_sales(sources, [], ["year_month"])
    )
    return cast_decimals_to_double(revenue.monthly_revenue_growth(monthly_revenue))


def category_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily revenue with trailing 7-day and 28-day totals."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    return cast_decimals_to_double(revenue.category_rolling_revenue(sources))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten products by revenue, with their share of its total."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    return cast_decimals_to_double(products.top_products_per_category(sources))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    (items,) = read_tables(spark, data_dir, "order_items")
    return cast_decimals_to_double(products.product_abc_classes(items))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spending."""
    tables = read_tables(spark, data_dir, "order_headers", "order_items")
    return cast_decimals_to_double(customers.customer_rfm(*tables))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(
        *read_tables(spark, data_dir, "order_headers", "customers")
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's revenue, delivery time, late delivery rate and review score."""
    names = ("order_items", "sellers", "order_headers", "order_reviews")
    return cast_decimals_to_double(
        sellers.seller_scorecard(*read_tables(spark, data_dir, *names))
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zip prefix's median location with its point and outlier counts."""
    return geography.zip_centroids(*read_tables(spark, data_dir, "geoloc"))


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery-time percentiles and late item counts by seller and customer state."""
    return geography.delivery_by_route(read_sources(spark, data_dir, *ROUTE_SOURCES))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average freight cost and delivery time by the distance between seller and customer."""
    return geography.freight_by_distance(
        read_sources(spark, data_dir, *SHIPMENT_SOURCES)
    )


def seller_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers within 100 km of each customer zip prefix, with the distance to the nearest."""
    tables = read_tables(spark, data_dir, "customers", "sellers", "geoloc")
    return geography.seller_coverage(*tables)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by the number of days that the delivery was early or late."""
    tables = read_tables(spark, data_dir, "order_reviews", "order_headers")
    return reviews.review_score_by_delay(*tables)


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's review score distribution."""
    names = ("order_reviews", "order_items", "products", "category_translation")
    return reviews.category_review_scores(*read_tables(spark, data_dir, *names))


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency and review score statistics for each term in review messages."""
    return reviews.review_terms(*read_tables(spark, data_dir, "order_reviews"))
