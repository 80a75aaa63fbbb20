"""Aggregation-based deduplication, so each task reduces its rows map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, create_map, expr, lit, max_by, min_by, struct

from ordermill.functions.columns import quoted
from ordermill.functions.numbers import total
from ordermill.operators.cleaning import (
    get_data_columns,
    drop_export_index,
    nan_to_null,
    get_position_column,
)


def deduplicate_by_min(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`. Null keys form a single group."""
    return _deduplicate_by_key(df, key, order_by, min_by, df.columns)


def deduplicate_by_max(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key, sorted by `order_by` with nulls first."""
    return _deduplicate_by_key(df, key, order_by, max_by, df.columns)


def deduplicate_keep_first(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key in export order, dropping the row position columns.

    Pass only the non-key `columns` you need: the row is aggregated as a single struct, so Spark
    cannot apply column pruning afterwards.
    """
    output_columns = get_data_columns(df) if columns is None else [key, *columns]
    return _deduplicate_by_key(
        df, key, [get_position_column(df)], min_by, output_columns
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, treating nulls and NaNs as equal to each other."""
    return nan_to_null(drop_export_index(df)).distinct()


def count_duplicates(df: DataFrame, key: str | None = None) -> DataFrame:
    """Count rows before and after deduplicating on all data columns (`*`) and, if given, on `key`.

    The full-row counts are rolled up by key, so the table is scanned only once.
    """
    groups = nan_to_null(df).groupBy(*map(quoted, get_data_columns(df)))
    counts_df = groups.agg(count("*").alias("_rows"), lit(1).alias("_different"))
    distinct_counts = [lit("*"), total("_different")]
    if key:
        agg_exprs = [F.sum(name).alias(name) for name in ("_rows", "_different")]
        counts_df = counts_df.groupBy(quoted(key)).agg(*agg_exprs)
        distinct_counts += [lit(key), count("*")]
    return (
        counts_df.agg(
            total("_rows").alias("rows_before"),
            create_map(*distinct_counts).alias("after"),
        )
        .selectExpr("rows_before", "explode(after) AS (key_column, rows_after)")
        .select("key_column", "rows_before", "rows_after")
        .withColumn("rows_removed", expr("rows_before - rows_after"))
    )


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    output_columns: Sequence[str],
) -> DataFrame:
    value_columns = [quoted(name) for name in output_columns if name != key]
    if not value_columns:
        return df.select(quoted(key)).distinct()
    deduplicated_df = df.groupBy(quoted(key)).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *[
            quoted(name) if name == key else f"_row.{quoted(name)}"
            for name in output_columns
        ]
    )
