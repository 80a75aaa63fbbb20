"""Delivery time, freight and seller coverage by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, floor, struct, when

from ordermill.analytics import shipments
from ordermill.functions.geo import great_circle_km
from ordermill.functions.numbers import total
from ordermill.operators.joins import join_lookup
from ordermill.operators.ordered import exact_quantiles
from ordermill.operators.skew import salt_hot_keys
from ordermill.operators.spatial import compute_proximity
from ordermill.plans import star
from ordermill.plans.metrics import valid_delivery_days
from ordermill.scratch import materialize
from ordermill.sources.schemas import Sources


def zip_centroids(geoloc: DataFrame, outlier_km: float = 50) -> DataFrame:
    """Return each zip prefix's median location with its point and outlier counts."""
    points = materialize(shipments.zip_points(geoloc))
    is_outlier = great_circle_km(struct("lat", "lng"), "location") > outlier_km
    locations = shipments.zip_locations(points)
    return (
        join_lookup(
            salt_hot_keys(points, "zip_prefix"), locations, "zip_prefix", "inner"
        )
        .groupBy("zip_prefix", "location.lat", "location.lng")
        .agg(count("*").alias("point_count"), count_if(is_outlier).alias("stray_count"))
    )


def delivery_by_route(sources: Sources) -> DataFrame:
    """Compute exact delivery-time percentiles and late item counts by seller and customer state."""
    route_keys = ["seller_state", "customer_state"]
    item_counts = sources["order_items"].groupBy("order_id", "seller_id").count()
    late_item_count = when(shipments.days_late() > 0, col("count"))
    durations = (
        shipments.join_item_routes(item_counts, sources)
        .withColumn("days", valid_delivery_days())
        .filter("days IS NOT NULL")
        .groupBy(*route_keys, "days")
        .agg(F.sum("count").alias("items"), total(late_item_count).alias("late"))
    )
    aggregates = [
        expr("sum(items) AS item_rows"),
        expr("sum(days * items) / sum(items) AS avg_days"),
        expr("sum(late) AS late_rows"),
    ]
    percentiles = {"p50_days": 0.5, "p90_days": 0.9}
    return exact_quantiles(
        durations, route_keys, "days", percentiles, col("items"), aggregates=aggregates
    ).select(*route_keys, "item_rows", "avg_days", *percentiles, "late_rows")


def freight_by_distance(sources: Sources, band_km: int = 250) -> DataFrame:
    """Average freight and delivery time by distance band; unknown distances get a null band."""
    band = (floor(col("km") / band_km) * band_km).cast("int")
    return (
        shipments.join_item_distances(sources["order_items"], sources)
        .groupBy(band.alias("band_km"))
        .agg(
            count("*").alias("item_rows"),
            avg("km").alias("avg_km"),
            avg(col("freight_value").cast("double")).alias("avg_freight"),
            avg(valid_delivery_days()).alias("avg_delivery_days"),
        )
    )


def seller_coverage(
    customers: DataFrame, sellers: DataFrame, geoloc: DataFrame, radius_km: int = 100
) -> DataFrame:
    """Count sellers within `radius_km` of each customer zip prefix, with the nearest distance."""
    locations = shipments.zip_locations(shipments.zip_points(geoloc))

    def build_weighted_locations(df: DataFrame, role: str) -> DataFrame:
        zip_column = f"{role}_zip_prefix"
        zip_counts = (
            star.build_lookup_table(df, f"{role}_id", zip_column)
            .groupBy(zip_column)
            .count()
        )
        return zip_counts.toDF("zip_prefix", "weight").join(locations, "zip_prefix")

    customer_locations = materialize(build_weighted_locations(customers, "customer"))
    proximity = compute_proximity(
        customer_locations,
        "zip_prefix",
        build_weighted_locations(sellers, "seller"),
        radius_km,
    )
    return customer_locations.join(proximity, "zip_prefix", "left").selectExpr(
        "zip_prefix AS customer_zip_prefix",
        "weight AS customer_count",
        f"coalesce(within, 0) AS sellers_within_{radius_km}km",
        "nearest_km",
    )
