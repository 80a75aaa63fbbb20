"""Forecast daily unit sales per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
)

from ordermill.ml.common import DEFAULT_CUTOFF
from ordermill.operators.joins import join_lookup, drop_null_keys
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.scratch import materialize
from ordermill.sources.schemas import CATEGORY, PURCHASED_AT

HALF_LIFE_DAYS = 45

# Pseudo-count added to each weekday to shrink the seasonal factors towards 1 for short histories.
WEEKDAY_PRIOR_UNITS = 20


def aggregate_daily_units(
    items: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the `units` sold per category and purchase `day`."""
    items = salt_hot_keys(items, "product_id", "order_id")
    categories = star.build_lookup_table(products, "product_id", CATEGORY)
    categorised_items = join_lookup(items, categories, "product_id", "inner")
    sales = join_lookup(
        categorised_items,
        star.deduplicate_orders(headers, PURCHASED_AT),
        "order_id",
        "inner",
    )
    return (
        drop_null_keys(sales, CATEGORY, PURCHASED_AT)
        .groupBy(CATEGORY, col(PURCHASED_AT).cast("date").alias("day"))
        .agg(count("*").alias("units"))
    )


def forecast_demand(
    daily_sales: DataFrame, cutoff: str = DEFAULT_CUTOFF, horizon_days: int = 28
) -> DataFrame:
    """Forecast `horizon_days` days from `cutoff` using only earlier sales, and join the actuals.

    Each forecast is the category's level times a day-of-week seasonal factor. The level is an
    exponentially weighted mean per calendar day, so it tracks growth. The factors are pooled across
    categories, since most have too little data to estimate their own weekly seasonality.
    """
    daily_sales = materialize(daily_sales)
    start = lit(cutoff).cast("date")
    history = daily_sales.withColumn("age", datediff(start, "day") - 1).filter(
        "age >= 0"
    )
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    total_weight = history.agg((1 - decay ** (F.max("age") + 1)) / (1 - decay)).scalar()
    levels = history.groupBy(CATEGORY).agg(
        F.sum(col("units") * decay ** col("age")).alias("weighted_units")
    )
    prior = WEEKDAY_PRIOR_UNITS
    factors_sql = ", ".join(
        f"7 * (sum(if(weekday(day) = {weekday}, units, 0)) + {prior}) / (sum(units) + {7 * prior})"
        for weekday in range(7)
    )
    weekday_factor = history.selectExpr(f"array({factors_sql})").scalar()[
        F.weekday("day")
    ]
    return (
        levels.withColumn(
            "day", explode(sequence(start, date_add(start, horizon_days - 1)))
        )
        .join(daily_sales, [CATEGORY, "day"], "left")
        .select(
            CATEGORY,
            col("day").alias("forecast_date"),
            expr("coalesce(units, 0) AS actual_units"),
            (col("weighted_units") / total_weight * weekday_factor).alias(
                "forecast_units"
            ),
        )
    )
