"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
)

from ordermill.functions.columns import quoted
from ordermill.functions.times import UNKNOWN_MONTH
from ordermill.operators.cleaning import drop_export_index, nan_to_null
from ordermill.operators.profile import (
    filled_count,
    labelled,
    profile_columns,
    union_all,
)
from ordermill.plans.metrics import valid_delivery_days
from ordermill.plans.sales import aggregate_sales, aggregate_translated_sales
from ordermill.sources.schemas import Sources

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
HLL_PRECISION = 14

DELIVERY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Quantile rank error is at most 1 / QUANTILE_ACCURACY + 0.5 / SKETCH_POINTS, or 0.11%.
QUANTILE_ACCURACY = 10_000
SKETCH_POINTS = 500

# Frequency error is at most about 3 / TRACKED_VALUES of the column's non-null count.
TRACKED_VALUES = 10_000

# Key columns known to be skewed toward a few values.
SKEW_PRONE_COLUMNS = {
    "order_items": ("product_id", "seller_id"),
    "order_headers": ("customer_id",),
    "geoloc": ("geo_zip_prefix",),
}


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    col_sql = quoted(col_name)
    return expr(
        f"hll_sketch_agg(if({col_sql} IS NULL, NULL, xxhash64({col_sql})), {HLL_PRECISION})"
    )


def estimate_source_cardinality(sources: Sources) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    return profile_columns(
        {name: nan_to_null(drop_export_index(df)) for name, df in sources.items()},
        filled_count=filled_count,
        approx_distinct=lambda field: hll_sketch_estimate(distinct_sketch(field.name)),
    ).drop("column_position", "row_count")


def build_monthly_customer_sketches(sources: Sources) -> DataFrame:
    """Return the fact row count and a customer HLL sketch per category and purchase month."""
    return (
        aggregate_translated_sales(sources, order_columns=["year_month", "customer_id"])
        .filter(isnotnull("customer_id") & (col("year_month") != UNKNOWN_MONTH))
        .groupBy("product_category", "year_month")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers per category by month, year and `all`."""
    period = expr("explode(array(year_month, left(year_month, 4), 'all'))")
    return (
        sketches.withColumn("period", period)
        .groupBy("product_category", "period")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_weighted_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the total weight and approximate weighted quantiles of `value_col` per group.

    Weights must be positive integers. Spark's sketch does not support weights, and replicating
    rows could produce billions of copies. Instead, each row is added to one sketch per set bit of
    its weight. Evenly spaced quantiles from these few sketches, weighted by the bit's place value,
    then approximate the group's distribution.
    """
    set_bits = f"filter(sequence(0, length(bin({weight_col})) - 1), n -> getbit({weight_col}, n) = 1)"
    probabilities = ", ".join(
        f"{(i + 0.5) / SKETCH_POINTS}D" for i in range(SKETCH_POINTS)
    )
    points = (
        df.withColumn("digit", explode(expr(set_bits)))
        .groupBy(group_col, "digit")
        .agg(
            expr("shiftleft(count(*), digit) AS mass"),
            expr(
                f"percentile_approx({value_col}, array({probabilities}), {QUANTILE_ACCURACY}) AS points"
            ),
        )
        .selectExpr(group_col, "mass", "posexplode(points) AS (offset, point)")
    )
    window = Window.partitionBy(group_col)
    weight_sum = F.sum(col("mass").cast("double"))
    return (
        points.withColumn(
            "share", weight_sum.over(window.orderBy("point")) / weight_sum.over(window)
        )
        .groupBy(group_col)
        .agg(
            expr(f"sum(mass) FILTER (WHERE offset = 0) AS {weight_col}"),
            *[
                expr(f"min(point) FILTER (WHERE share >= {p}) {name}")
                for name, p in quantiles.items()
            ],
        )
    )


def estimate_delivery_quantiles(sources: Sources) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per month. Each estimate is an observed value."""
    days = valid_delivery_days().alias("days")
    delivered = aggregate_sales(sources, [], ["year_month", days]).filter(
        "days IS NOT NULL"
    )
    return estimate_weighted_quantiles(
        delivered, "year_month", "days", "item_rows", DELIVERY_QUANTILES
    )


def find_frequent_values(
    df: DataFrame, col_name: str, min_support: float = 0.01
) -> DataFrame:
    """Return all values that make up at least `min_support` of a column's non-null rows.

    Values below half of `min_support` are never returned. The threshold is midway between these
    bounds, leaving a margin much larger than the sketch's error.
    """
    max_tracked = max(TRACKED_VALUES, int(100 / min_support))
    top_k = expr(
        f"approx_top_k({quoted(col_name)}, {int(2 / min_support)}, {max_tracked})"
    )
    return (
        df.filter(f"{quoted(col_name)} IS NOT NULL")
        .agg(top_k.alias("leaders"), count("*").alias("filled_count"))
        .selectExpr("inline(leaders) AS (key_value, approx_rows)", "filled_count")
        .filter(col("approx_rows") >= col("filled_count") * (0.75 * min_support))
    )


def find_hot_keys(
    sources: Sources, columns: Mapping[str, Sequence[str]] = SKEW_PRONE_COLUMNS
) -> DataFrame:
    """Run `find_frequent_values` on the given columns of each table and union the results."""
    return union_all(
        labelled(
            find_frequent_values(sources[table], col_name),
            table_name=table,
            column_name=col_name,
        )
        for table, col_names in columns.items()
        for col_name in col_names
    )
