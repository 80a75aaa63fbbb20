"""Predict each product's category from its attributes with Gaussian naive Bayes.

The model is a table of sufficient statistics per category. Predictions are leave-one-out: a
product's own contribution is subtracted before it is scored, so its label cannot leak into its
prediction. Attributes are integers, which makes the subtraction exact.
"""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    expr,
    floor,
    least,
    lit,
    ln,
    pandas_udf,
    struct,
    when,
)

from ordermill.functions.numbers import is_positive
from ordermill.operators.joins import drop_null_keys
from ordermill.plans import star
from ordermill.scratch import materialize, release
from ordermill.sources.schemas import CATEGORY, EXPORTS

LISTING_ATTRIBUTES = tuple(EXPORTS["products"].types)
ATTRIBUTES = (*LISTING_ATTRIBUTES, "price")


def predict_categories(
    products: DataFrame, items: DataFrame, categories_per_pass: int = 10_000
) -> DataFrame:
    """Return each product with its listed category and a `predicted_category`.

    Missing attributes are ignored. The prediction is null only if no other product has a category.
    The model is sent to tasks in chunks of `categories_per_pass`, keeping the best match so far.
    """
    prices = items.groupBy("product_id").agg(
        floor(avg(_log_scale("price"))).alias("price")
    )
    features = materialize(
        star.build_lookup_table(products, "product_id", CATEGORY, *LISTING_ATTRIBUTES)
        .withColumns({name: _log_scale(name) for name in LISTING_ATTRIBUTES})
        .join(prices, "product_id", "left")
    )
    moments = array(
        *[expr(f"array(count({n}), sum({n}), sum({n} * {n}))") for n in ATTRIBUTES]
    )
    global_moments = features.agg(moments).first()[0]
    category_stats = (
        drop_null_keys(features, CATEGORY).groupBy(CATEGORY).agg(F.count("*"), moments)
    )
    stats_iter = category_stats.toLocalIterator()

    scored = features.withColumn(
        "best", lit(None).cast("struct<misfit:double,name:string>")
    )
    while chunk := list(islice(stats_iter, categories_per_pass)):
        chunk_best = _make_category_udf(chunk, global_moments)(
            CATEGORY, struct(*ATTRIBUTES)
        )
        previous = scored
        scored = scored.withColumn("best", least("best", chunk_best))
        scored = materialize(scored)
        release(previous)
    return scored.selectExpr("product_id", CATEGORY, "best.name AS predicted_category")


def _log_scale(name: str) -> Column:
    """Return floor(100 * ln(x)) for positive, finite values and null otherwise."""
    return when(is_positive(name), floor(100 * ln(name)))


def _moments_to_matrix(moments: list) -> np.ndarray:
    """Return a matrix with count, sum and sum-of-squares rows and one column per attribute."""
    return np.nan_to_num(np.array(moments, float)).T


def _make_category_udf(
    category_stats: list[Row], global_moments: list
) -> Callable[..., Column]:
    """Build a pandas UDF that maps a listed category and attributes to the most likely category."""
    # Smooth each category with one pseudo-observation based on the global moments, which do not
    # depend on labels. This keeps variances positive and regularises small categories.
    global_counts, *global_sums = _moments_to_matrix(global_moments)
    prior_mean, prior_square = global_sums / np.maximum(global_counts, 1)
    model = [
        (name, size, _moments_to_matrix(moments))
        for name, size, moments in sorted(category_stats)
    ]

    @pandas_udf("misfit double, name string")
    def predict_category(labels: pd.Series, attributes: pd.DataFrame) -> pd.DataFrame:
        values = attributes.to_numpy(float, na_value=np.nan)
        is_observed = ~np.isnan(values)
        values = np.nan_to_num(values)
        best_loss = np.full(len(values), np.inf)
        best_category = np.full(len(values), None, object)
        for name, size, (count, total, sum_squares) in model:
            in_category = (labels == name).to_numpy(bool, na_value=False)[:, None]
            n_obs = count - in_category * is_observed + 1
            mean = (total - in_category * values + prior_mean) / n_obs
            variance = (
                (sum_squares - in_category * values**2 + prior_square) / n_obs
                - mean**2
                + 1
            )
            deviance = is_observed * (
                np.log(variance) + (values - mean) ** 2 / variance
            )
            with np.errstate(divide="ignore"):
                loss = deviance.sum(axis=1) / 2 - np.log(size - in_category[:, 0])
            best_category[loss < best_loss] = name
            best_loss = np.minimum(best_loss, loss)
        return pd.DataFrame({"misfit": best_loss, "name": best_category})

    return predict_category
