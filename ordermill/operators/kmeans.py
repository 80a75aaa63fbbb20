"""Lloyd's k-means with caller-supplied initial centroids.

MLlib initializes centroids from a sample, so its result depends on the partitioning. Explicit
initialization avoids that. Each iteration is a single codegen pass that shuffles k rows per task.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, avg, count, desc, expr

Centroid = tuple[float, ...]

MAX_CENTROIDS = 2_000


class KMeansResult(NamedTuple):
    """The final centroids, and the cluster sizes from just before the last centroid update."""

    centres: list[Centroid]
    sizes: list[int]


def assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the nearest centroid's zero-based index, `cluster`, and the `squared_distance` to it.

    Ties are broken by the lowest index.
    """

    def build_squared_distance_sql(centroid: Centroid) -> str:
        deltas = (
            f"({name} - {float(value)!r}D)"
            for name, value in zip(feature_cols, centroid)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = expr(f"array({', '.join(map(build_squared_distance_sql, centroids))})")
    return (
        points.withColumn("_distances", distances)
        .withColumn("squared_distance", array_min("_distances"))
        .withColumn(
            "cluster", expr("int(array_position(_distances, squared_distance)) - 1")
        )
        .drop("_distances")
    )


def find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    candidates = assign_clusters(points, feature_cols, centroids).filter(
        "squared_distance > 1e-18"
    )
    farthest = (
        candidates.orderBy(desc("squared_distance"), *feature_cols)
        .select(*feature_cols)
        .first()
    )
    return None if farthest is None else tuple(farthest)


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_centroids: Sequence[Centroid],
    iterations: int,
    tolerance: float = 0.0,
) -> KMeansResult:
    """Iteratively update each centroid to its cluster mean. Empty clusters keep their centroid.

    Stops early once no centroid moves by more than `tolerance`. Cache or materialize `points`
    before calling.
    """
    centroids = list(initial_centroids)
    sizes = [0] * len(initial_centroids)
    agg_exprs = [
        count("*").alias("size"),
        *[avg(name).alias(name) for name in feature_cols],
    ]
    for _ in range(iterations if centroids else 0):
        prev_centroids = list(centroids)
        sizes = [0] * len(centroids)
        for row in (
            assign_clusters(points, feature_cols, prev_centroids)
            .groupBy("cluster")
            .agg(*agg_exprs)
            .collect()
        ):
            centroids[row.cluster] = tuple(row[name] for name in feature_cols)
            sizes[row.cluster] = row.size
        if max(map(math.dist, prev_centroids, centroids)) <= tolerance:
            break
    return KMeansResult(centroids, sizes)
