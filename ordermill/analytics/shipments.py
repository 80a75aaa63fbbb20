"""Shipment origins, destinations and distances for the delivery and freight reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from ordermill.functions.geo import great_circle_km, is_valid_coordinate
from ordermill.functions.times import calendar_days
from ordermill.operators.joins import join_lookup
from ordermill.operators.ordered import exact_quantiles
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.scratch import materialize
from ordermill.sources.schemas import DELIVERED_AT, PROMISED_AT, PURCHASED_AT, Sources

ROUTE_SOURCES = ("order_items", "order_headers", "customers", "sellers")
SHIPMENT_SOURCES = (*ROUTE_SOURCES, "geoloc")


def days_late() -> Column:
    """Return the calendar days from the promised date to delivery, negative when early."""
    return calendar_days(PROMISED_AT, DELIVERED_AT)


def zip_points(geoloc: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates of each zip prefix."""
    return (
        geoloc.filter(
            isnotnull("geo_zip_prefix") & is_valid_coordinate("geo_lat", "geo_lng")
        )
        .selectExpr("geo_zip_prefix AS zip_prefix", "geo_lat AS lat", "geo_lng AS lng")
        .distinct()
    )


def zip_locations(points: DataFrame) -> DataFrame:
    """Materialize each `zip_prefix`'s `location` as the exact per-axis median of its `zip_points`.

    Medians are robust to swapped and wrongly signed coordinates, which would distort a mean.
    """
    coordinates = points.selectExpr(
        "zip_prefix",
        "stack(2, true, lat, lng, false, lng, lat) AS (is_lat, degrees, other)",
    )
    medians = exact_quantiles(
        coordinates,
        ["zip_prefix", "is_lat"],
        "degrees",
        {"median": 0.5},
        lit(1),
        ["other"],
    )
    location_sql = """struct(
        max(median) FILTER (WHERE is_lat) AS lat, max(median) FILTER (WHERE NOT is_lat) AS lng
    )"""
    return materialize(
        medians.groupBy("zip_prefix").agg(expr(location_sql).alias("location"))
    )


def prepare_party_dimension(
    df: DataFrame, role: str, locations: DataFrame | None = None
) -> DataFrame:
    """Build a `customer` or `seller` state lookup, adding `<role>_location` given `locations`."""
    id_column = f"{role}_id"
    state_column = f"{role}_state"
    zip_column = f"{role}_zip_prefix"
    if locations is None:
        return star.build_lookup_table(df, id_column, state_column)
    role_locations = locations.toDF(zip_column, f"{role}_location")
    return join_lookup(
        star.build_lookup_table(df, id_column, state_column, zip_column),
        role_locations,
        zip_column,
    )


def get_order_destinations(
    sources: Sources, locations: DataFrame | None = None
) -> DataFrame:
    """Return each order with its purchase, delivery and promised times and customer geography."""
    headers = sources["order_headers"]
    orders = star.deduplicate_orders(
        headers, "customer_id", PURCHASED_AT, DELIVERED_AT, PROMISED_AT
    )
    orders = salt_hot_keys(orders, "customer_id", counted_in=headers)
    return join_lookup(
        orders,
        prepare_party_dimension(sources["customers"], "customer", locations),
        "customer_id",
    )


def join_item_routes(
    items: DataFrame, sources: Sources, locations: DataFrame | None = None
) -> DataFrame:
    """Join raw or aggregated item rows to the seller dimension and `get_order_destinations`."""
    items = salt_hot_keys(
        items, "seller_id", "order_id", counted_in=sources["order_items"]
    )
    sellers = prepare_party_dimension(sources["sellers"], "seller", locations)
    items_with_sellers = join_lookup(items, sellers, "seller_id")
    return join_lookup(
        items_with_sellers, get_order_destinations(sources, locations), "order_id"
    )


def join_item_distances(items: DataFrame, sources: Sources) -> DataFrame:
    """Add seller-to-customer `km` to `join_item_routes`, null if either location is unknown."""
    item_routes = join_item_routes(
        items, sources, zip_locations(zip_points(sources["geoloc"]))
    )
    return item_routes.withColumn(
        "km", great_circle_km("seller_location", "customer_location")
    )
