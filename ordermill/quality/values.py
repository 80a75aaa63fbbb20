"""Data quality checks for outliers and inconsistent values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from ordermill.functions.text import normalize_name
from ordermill.operators.cleaning import coerce_timestamps, get_position_column
from ordermill.operators.profile import union_all
from ordermill.plans.metrics import MAX_DELIVERY_DAYS, MIN_DELIVERY_DAYS, delivery_days
from ordermill.sources.schemas import DELIVERED_AT, Sources

# City and state columns for each source table that contains addresses.
ADDRESS_COLUMNS = {
    "customers": ("customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
    "geoloc": ("geo_city", "geo_state"),
}


def delivery_outliers(headers: DataFrame) -> DataFrame:
    """Return delivered order headers excluded from the delivery metric, with the `reason`."""
    days = col("delivery_days")
    reason = (
        when(days.isNull(), "no_purchase_time")
        .when(days < MIN_DELIVERY_DAYS, "negative")
        .when(days > MAX_DELIVERY_DAYS, f"over_{MAX_DELIVERY_DAYS}")
    )
    return (
        coerce_timestamps(headers)
        .filter(isnotnull(DELIVERED_AT))
        .select(
            col(get_position_column(headers)).alias("source_index"),
            "order_id",
            delivery_days().alias("delivery_days"),
        )
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def city_spellings(sources: Sources) -> DataFrame:
    """Return the most frequent spelling for each state and normalized city name.

    Normalization ignores case, accents and whitespace. Rows are pre-aggregated by spelling, so
    each spelling is normalized in Python only once.
    """
    addresses = union_all(
        sources[name].select(*columns).toDF("city", "state")
        for name, columns in ADDRESS_COLUMNS.items()
    )
    return (
        addresses.filter("city IS NOT NULL")
        .groupBy("state", "city")
        .agg(count("*").alias("uses"))
        .withColumn("city_key", normalize_name("city"))
        .filter("city_key != ''")
        .groupBy("state", "city_key")
        .agg(
            expr("min_by(city, struct(-uses, city)) AS preferred_city"),
            count("*").alias("spellings"),
            F.sum("uses").alias("row_count"),
        )
    )
