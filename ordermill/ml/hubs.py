"""Choose delivery hub locations by clustering address coordinates with k-means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ordermill.functions.geo import is_valid_coordinate
from ordermill.operators import kmeans
from ordermill.operators.spatial import find_nearest_planar
from ordermill.scratch import cached, materialize
from ordermill.session import create_small_dataframe

COORDINATE_COLUMNS = ("lat", "lng")


def cluster_hubs(
    geoloc: DataFrame, iterations: int = 10, max_inline: int = kmeans.MAX_CENTROIDS
) -> DataFrame:
    """Initialize one hub at each state's mean coordinates, then refine the hubs with k-means.

    Each hub is named after its initial state. `point_count` is the number of points assigned to it
    in the last iteration. Up to `max_inline` hubs are inlined in the query plan as literals; above
    that, the hubs stay in a DataFrame and the nearest one is found with joins.
    """
    addresses = geoloc.filter(is_valid_coordinate("geo_lat", "geo_lng"))
    addresses = addresses.select("geo_state", "geo_lat", "geo_lng").toDF(
        "hub", *COORDINATE_COLUMNS
    )
    hubs = (
        addresses.filter("hub IS NOT NULL")
        .groupBy("hub")
        .avg(*COORDINATE_COLUMNS)
        .toDF("hub", *COORDINATE_COLUMNS)
    )
    initial_hubs = sorted(hubs.take(max_inline + 1))
    if len(initial_hubs) > max_inline:
        return _run_distributed_kmeans(addresses, hubs, iterations)
    with cached(addresses.select(*COORDINATE_COLUMNS)) as points:
        centroids, sizes = kmeans.fit_kmeans(
            points, COORDINATE_COLUMNS, [hub[1:] for hub in initial_hubs], iterations
        )
    return create_small_dataframe(
        geoloc.sparkSession,
        [
            (row.hub, *centroid, size)
            for row, centroid, size in zip(initial_hubs, centroids, sizes)
        ],
        "hub string, lat double, lng double, point_count bigint",
    )


def _run_distributed_kmeans(
    addresses: DataFrame, hubs: DataFrame, iterations: int
) -> DataFrame:
    location = struct(*COORDINATE_COLUMNS).alias("location")
    coordinate_counts = addresses.groupBy(*COORDINATE_COLUMNS).count()
    points = materialize(coordinate_counts.select(struct("*").alias("point"), location))
    for _ in range(iterations):
        hub_totals = (
            find_nearest_planar(points, "point", hubs.select("hub", location), "hub")
            .groupBy("hub")
            .agg(
                F.sum("point.count").alias("served"),
                *[
                    expr(f"sum(point.{axis} * point.count) AS {axis}_sum")
                    for axis in COORDINATE_COLUMNS
                ],
            )
        )
        hubs = materialize(
            hubs.join(hub_totals, "hub", "left").selectExpr(
                "hub",
                *[
                    f"coalesce({axis}_sum / served, {axis}) AS {axis}"
                    for axis in COORDINATE_COLUMNS
                ],
                "coalesce(served, 0) AS point_count",
            )
        )
    return hubs
