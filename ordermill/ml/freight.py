"""Fit a linear freight tariff for each destination state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, var_pop

from ordermill.analytics.shipments import join_item_distances
from ordermill.functions.numbers import is_positive
from ordermill.operators.joins import join_lookup, drop_null_keys
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.sources.schemas import Sources

# Weight and distance are treated as collinear when 1 - correlation^2 falls below this threshold.
COLLINEARITY_THRESHOLD = 1e-12


def build_freight_observations(sources: Sources) -> DataFrame:
    """Return item rows with non-null `customer_state` and `km`, and positive `kg` and `freight`."""
    weights = star.build_lookup_table(
        sources["products"], "product_id", "product_weight_g"
    )
    items = salt_hot_keys(sources["order_items"], "product_id")
    observations = join_lookup(
        join_item_distances(items, sources), weights, "product_id", "inner"
    ).selectExpr(
        "customer_state",
        "km",
        "product_weight_g / 1000 AS kg",
        "double(freight_value) AS freight",
    )
    return drop_null_keys(observations, "customer_state", "km").filter(
        is_positive("freight") & is_positive("kg")
    )


def fit_tariffs(observations: DataFrame, min_rows: int = 30) -> DataFrame:
    """Regress `freight` on `kg` and `km` per state; estimates are null if the fit is not unique.

    With two predictors, least squares has a closed-form solution in the central moments, so one
    aggregation fits all states without collecting any state's rows.
    """
    moments = observations.groupBy("customer_state").agg(
        count("*").alias("item_rows"),
        *[avg(name).alias(f"mean_{name}") for name in ("kg", "km", "freight")],
        *[var_pop(name).alias(f"var_{name}") for name in ("kg", "km", "freight")],
        covar_pop("kg", "km").alias("kg_km"),
        covar_pop("kg", "freight").alias("kg_freight"),
        covar_pop("km", "freight").alias("km_freight"),
        expr("min(kg) < max(kg) AND min(km) < max(km) AS both_vary"),
    )
    determinant = "var_kg * var_km - kg_km * kg_km"
    is_full_rank = (
        f"both_vary AND {determinant} > {COLLINEARITY_THRESHOLD} * var_kg * var_km"
    )
    return (
        moments.filter(col("item_rows") >= min_rows)
        .withColumn("determinant", expr(f"if({is_full_rank}, {determinant}, NULL)"))
        .withColumn(
            "per_kg", expr("(var_km * kg_freight - kg_km * km_freight) / determinant")
        )
        .withColumn(
            "per_km", expr("(var_kg * km_freight - kg_km * kg_freight) / determinant")
        )
        .selectExpr(
            "customer_state",
            "item_rows",
            "mean_freight - per_kg * mean_kg - per_km * mean_km AS base_fee",
            "per_kg",
            "per_km",
            "sqrt(abs(var_freight - per_kg * kg_freight - per_km * km_freight)) AS rmse",
        )
    )
