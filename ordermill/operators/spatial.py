"""Exact radius counts and nearest-neighbour search without a cross join of points and sites.

Sites are indexed in a hierarchical grid of cubic cells, each with a bounding box and total weight.
Every point traverses the grid with one equi-join per level. A cell entirely within the radius is
counted immediately, and a cell is expanded only if it crosses the radius boundary or may contain
the nearest site. This pruning keeps both dense areas and remote points cheap to process.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from ordermill.functions.geo import chord_km, great_circle_km, to_cartesian
from ordermill.operators.joins import enrich
from ordermill.scratch import materialize

AXES = ("x", "y", "z")

# The root cell is centred on the origin and covers the Earth in either kilometres or degrees.
ROOT_CELL_SIZE = 16_384
SPLITS_PER_AXIS = 4
MAX_DEPTH = 16
SITES_PER_LEAF = 64

# Floating-point tolerance for bounding-box checks; exact site distances are computed afterwards.
MARGIN = 1e-6


def compute_proximity(
    points_df: DataFrame, key: str, sites_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return each point's total site weight `within` the radius and `nearest_km` to any site.

    `points_df` has a unique `key` and a `location`; `sites_df` has a `location` and an integer
    `weight`. Distances are great-circle. The result is empty if there are no sites.
    """
    locations_df = sites_df.groupBy("location").agg(F.sum("weight").alias("weight"))
    candidates_df = _find_candidate_sites(
        points_df, key, locations_df, to_cartesian("location"), chord_km(radius_km)
    )
    return (
        candidates_df.withColumn("km", great_circle_km("location", "site"))
        .groupBy(key)
        .agg(
            expr(
                f"max(within) + sum(if(undecided AND km <= {radius_km}D, weight, 0)) AS within"
            ),
            F.min("km").alias("nearest_km"),
        )
    )


def find_nearest_planar(
    points_df: DataFrame, key: str, sites_df: DataFrame, name_col: str
) -> DataFrame:
    """Return `name_col` of the site nearest to each point, by Euclidean distance in degrees.

    Ties resolve to the smallest name. Both inputs have a `location`; `points_df` has a unique `key`.
    """
    locations_df = sites_df.groupBy("location").agg(
        F.min(name_col).alias(name_col), count("*").alias("weight")
    )
    coordinates = {"x": col("location.lat"), "y": col("location.lng"), "z": lit(0.0)}
    delta_lat, delta_lng = (
        col(f"location.{axis}") - col(f"site.{axis}") for axis in ("lat", "lng")
    )
    nearest = min_by(
        name_col, struct(delta_lat * delta_lat + delta_lng * delta_lng, name_col)
    )
    return (
        _find_candidate_sites(points_df, key, locations_df, coordinates, radius=-1)
        .groupBy(key)
        .agg(nearest.alias(name_col))
    )


def _find_candidate_sites(
    points_df: DataFrame,
    key: str,
    locations_df: DataFrame,
    coordinates: Mapping[str, Column],
    radius: float,
) -> DataFrame:
    """Pair each point with every `site` that may be nearest or needs a radius check (`undecided`).

    `within` is the total weight of the sites already known to be inside the radius.
    """
    locations_df = materialize(locations_df.withColumns(coordinates))
    cells_df = materialize(_summarise_cells(locations_df))
    max_dense_level = (
        cells_df.filter(col("site_count") > SITES_PER_LEAF)
        .agg(F.max("level"))
        .first()[0]
    )
    depth = min((max_dense_level or 0) + 1, MAX_DEPTH)

    frontier_df = points_df.select(key, "location").withColumns(coordinates)
    frontier_df = frontier_df.withColumns(
        {
            "cell": _cell_at_level("0"),
            "undecided": lit(True),
            "within": lit(0).cast("bigint"),
        }
    )
    for level in range(1, depth + 1):
        frontier_df = _expand_frontier(
            frontier_df, key, cells_df.filter(f"level = {level}"), radius
        )
    leaves_df = locations_df.withColumn(
        "cell", _cell_at_level(str(depth))
    ).withColumnRenamed("location", "site")
    return enrich(frontier_df, leaves_df.drop(*AXES), "cell", "inner")


def _cell_at_level(level_sql: str) -> Column:
    """Return the grid cell containing the row's coordinates at the level given by `level_sql`."""
    cell_size = f"{ROOT_CELL_SIZE} / power({SPLITS_PER_AXIS}, {level_sql})"
    indexes = (
        f"floor(({axis} + {ROOT_CELL_SIZE // 2}) / ({cell_size})) AS {axis}"
        for axis in AXES
    )
    return expr(f"struct({', '.join(indexes)})")


def _summarise_cells(locations_df: DataFrame) -> DataFrame:
    return (
        locations_df.withColumn("level", expr(f"explode(sequence(1, {MAX_DEPTH}))"))
        .groupBy(
            "level",
            _cell_at_level("level - 1").alias("cell"),
            _cell_at_level("level").alias("child"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            count("*").alias("site_count"),
            *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
        )
    )


def _expand_frontier(
    frontier_df: DataFrame, key: str, children_df: DataFrame, radius: float
) -> DataFrame:
    """Expand each point's frontier to the child cells, pruning those that need no further search."""

    def compute_box_distance(gap_template: str) -> Column:
        return expr(
            "sqrt("
            + " + ".join(f"power({gap_template.format(axis)}, 2)" for axis in AXES)
            + ")"
        )

    expanded_df = enrich(frontier_df, children_df, "cell", "inner").withColumns(
        {
            "closest": compute_box_distance(
                "greatest(low_{0} - {0}, {0} - high_{0}, 0)"
            )
            - MARGIN,
            "farthest": compute_box_distance("greatest({0} - low_{0}, high_{0} - {0})")
            + MARGIN,
        }
    )
    point_window = Window.partitionBy(key)
    enclosed_weight = expr(f"if(undecided AND farthest <= {radius}D, weight, 0)")
    classified_df = expanded_df.withColumns(
        {
            "cell": col("child"),
            "within": col("within") + F.sum(enclosed_weight).over(point_window),
            "undecided": expr(
                f"undecided AND closest <= {radius}D AND farthest > {radius}D"
            ),
            "nearest_bound": F.min("farthest").over(point_window),
        }
    )
    return classified_df.filter("undecided OR closest <= nearest_bound").select(
        *frontier_df.columns
    )
