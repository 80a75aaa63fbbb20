"""Rank orders by anomaly score for manual review.

The features in `SIGNALS` are modelled as a multivariate Gaussian, and an order's score is its
Mahalanobis distance from the mean. The model is fitted twice, the second time without the outliers
from the first fit, so that anomalies do not distort the estimated distribution.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, bround, desc

from ordermill.functions.numbers import is_positive
from ordermill.operators.joins import join_lookup
from ordermill.operators.ordered import with_rank
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.scratch import materialize
from ordermill.sources.schemas import Sources

# Per-order features. `asinh` acts like a log transform but accepts 0 and negative values (refunds).
SIGNALS = {
    "order_value": "asinh(billed)",
    "basket_size": "asinh(item_rows)",
    "price_gap": "price_gap",
    "freight": "asinh(freight)",
    "weight": "asinh(kg)",
    "payment_gap": "asinh(paid) - asinh(billed)",
    "payment_count": "asinh(payment_rows)",
    "installments": "asinh(installments)",
}

# Approximately the 99.9th percentile of Mahalanobis distance for an eight-dimensional Gaussian.
MAX_INLIER_DISTANCE = 5.1

# Added to every variance so that a feature that is constant among inliers cannot dominate.
MIN_VARIANCE = 0.01


class GaussianModel(NamedTuple):
    """Mean vector and covariance matrix of the features."""

    mean: np.ndarray
    covariance: np.ndarray

    def distance(self) -> Column:
        """Return the Mahalanobis distance of a row's features from the mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened_exprs = (
            " + ".join(f"{w!r}D * {d}" for w, d in zip(row, self._gaps()))
            for row in whitening
        )
        return F.expr(
            "sqrt(" + " + ".join(f"power({expr}, 2)" for expr in whitened_exprs) + ")"
        )

    def main_signal(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = (
            f"named_struct('size', abs({deviation}) / {stddev!r}D, 'name', '{name}')"
            for name, deviation, stddev in zip(SIGNALS, self._gaps(), stddevs)
        )
        return F.expr(f"greatest({', '.join(z_scores)}).name")

    def _gaps(self) -> list[str]:
        return [
            f"({name} - {mean!r}D)" for name, mean in zip(SIGNALS, self.mean.tolist())
        ]


def build_anomaly_features(sources: Sources) -> DataFrame:
    """Return one row per order with its `billed` and `paid` totals and the `SIGNALS` features.

    `price_gap` is the largest absolute deviation of an item's price from its product's mean, on
    the asinh scale.
    """
    items = star.with_item_total(sources["order_items"]).withColumn(
        "level", asinh("price")
    )
    weights = star.build_lookup_table(
        sources["products"], "product_id", "product_weight_g"
    )
    product_stats = (
        items.groupBy("product_id")
        .agg(F.expr("avg(level) FILTER (WHERE price > 0) AS usual_level"))
        .join(weights.filter(is_positive("product_weight_g")), "product_id", "left")
    )
    baskets = (
        join_lookup(salt_hot_keys(items, "product_id"), product_stats, "product_id")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS item_rows"),
            F.expr("sum(item_total) AS billed"),
            F.expr("avg(double(freight_value)) AS freight"),
            F.expr("avg(product_weight_g) / 1000 AS kg"),
            F.expr("max(abs(level - usual_level)) AS price_gap"),
        )
    )
    payments = (
        sources["order_pymts"]
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS payment_rows"),
            F.expr("sum(payment_value) AS paid"),
            F.expr("max(payment_installments) AS installments"),
        )
    )
    return (
        star.deduplicate_orders(sources["order_headers"])
        .join(baskets, "order_id", "left")
        .join(payments, "order_id", "left")
        .fillna(0)
        .selectExpr(
            "order_id",
            "billed",
            "paid",
            *[f"{sql} AS {n}" for n, sql in SIGNALS.items()],
        )
    )


def fit_gaussian(features: DataFrame) -> GaussianModel:
    """Estimate the mean and covariance of the features in one pass."""
    pairs = [(a, b) for i, a in enumerate(SIGNALS) for b in list(SIGNALS)[: i + 1]]
    moments = features.selectExpr(
        *[f"avg({name})" for name in SIGNALS], *[f"avg({a} * {b})" for a, b in pairs]
    ).first()
    mean, cross_moments = np.split(
        np.nan_to_num(np.array(moments, float)), [len(SIGNALS)]
    )
    second_moments = np.zeros((len(SIGNALS), len(SIGNALS)))
    second_moments[np.tril_indices(len(SIGNALS))] = cross_moments
    second_moments += np.tril(second_moments, -1).T
    return GaussianModel(
        mean,
        second_moments - np.outer(mean, mean) + MIN_VARIANCE * np.eye(len(SIGNALS)),
    )


def rank_anomalies(features: DataFrame) -> DataFrame:
    """Return each order with its `anomaly_score`, 1-based `anomaly_rank` and `main_signal`."""
    features = materialize(features)
    model = fit_gaussian(
        features.filter(fit_gaussian(features).distance() <= MAX_INLIER_DISTANCE)
    )
    scored = features.select(
        "order_id",
        "billed",
        "paid",
        model.main_signal().alias("main_signal"),
        bround(model.distance(), 6).alias("anomaly_score"),
    )
    return with_rank(scored, "anomaly_rank", [desc("anomaly_score"), "order_id"])
