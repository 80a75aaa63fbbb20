"""Cluster customers into five segments by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_pop, struct, when

from ordermill.operators import kmeans
from ordermill.scratch import materialize

# Maps each feature to its source column, which is log1p-transformed and then standardized.
RFM_FEATURES = {"r": "recency_days", "f": "frequency", "m": "monetary"}

# Initial centroids for segments 1 to 5, as z-scores. Using the same initialization on every run
# keeps each segment's number and meaning stable as the data changes.
INITIAL_CENTROIDS = {
    "loyal": (-1.0, 2.0, 1.0),
    "returning": (0.0, 1.0, 0.5),
    "new": (-1.5, -0.5, 0.0),
    "lapsed, spent much": (0.5, -0.5, 0.5),
    "lapsed, spent little": (0.5, -0.5, -1.0),
}

MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 0.02


def segment_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers by their RFM metrics with k-means and add a `segment` from 1 to 5."""
    log_features = {
        feature: F.expr(f"log1p(greatest(double({column}), 0))")
        for feature, column in RFM_FEATURES.items()
    }
    feature_stats = customers.agg(
        *[
            struct(avg(expr), when(F.min(expr) < F.max(expr), stddev_pop(expr))).alias(
                feature
            )
            for feature, expr in log_features.items()
        ]
    ).first()
    points = materialize(
        customers.withColumns(
            {
                feature: (log_features[feature] - mean) / stddev if stddev else lit(0.0)
                for feature, (mean, stddev) in feature_stats.asDict().items()
            }
        )
    )
    feature_cols = list(RFM_FEATURES)
    centroids = list(INITIAL_CENTROIDS.values())
    for _ in INITIAL_CENTROIDS:
        centroids, sizes = kmeans.fit_kmeans(
            points, feature_cols, centroids, MAX_ITERATIONS, CONVERGENCE_TOLERANCE
        )
        farthest_point = (
            None
            if all(sizes)
            else kmeans.find_farthest_point(points, feature_cols, centroids)
        )
        if farthest_point is None:
            break
        centroids[sizes.index(0)] = farthest_point
    assignments = kmeans.assign_clusters(points, feature_cols, centroids)
    return assignments.selectExpr(*customers.columns, "cluster + 1 AS segment")
