"""Profile multiple tables with a single scan of each."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, lit
from pyspark.sql.types import StringType, StructField

from ordermill.functions.columns import quoted

Measure = Callable[[StructField], Column]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def filled_count(field: StructField) -> Column:
    """Return an aggregate that counts a column's non-null values."""
    return expr(f"count({quoted(field.name)})")


def null_count(field: StructField) -> Column:
    """Return an aggregate that counts a column's null values."""
    return expr(f"count(*) - count({quoted(field.name)})")


def text_length(field: StructField) -> Column:
    """Return an aggregate that counts a string column's code points, or null for other types."""
    if not isinstance(field.dataType, StringType):
        return expr("bigint(NULL)")
    return expr(f"coalesce(sum(length({quoted(field.name)})), 0)")


def profile_columns(tables: Mapping[str, DataFrame], **measures: Measure) -> DataFrame:
    """Return one row per table and column, with each aggregate in `measures`.

    The other columns are `table_name`, `column_name`, `column_position` (1-based) and `row_count`.
    """

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(name).alias("table_name"),
            lit(df.columns).alias("_names"),
            count("*").alias("row_count"),
            *[
                array(*map(measure, df.schema)).alias(key)
                for key, measure in measures.items()
            ],
        )

    return (
        union_all(aggregate_table(name, df) for name, df in tables.items())
        .selectExpr("*", "posexplode(_names) AS (_offset, column_name)")
        .selectExpr(
            "table_name",
            "column_name",
            "_offset + 1 AS column_position",
            "row_count",
            *[f"{key}[_offset] AS {key}" for key in measures],
        )
    )


def profile_table(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row with the table's shape, total null count and any extra `aggregates`."""
    non_null_count_sql = " + ".join(f"count({quoted(name)})" for name in df.columns)
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        lit(",".join(df.columns)).alias("column_names"),
        expr(f"count(*) * {len(df.columns)} - ({non_null_count_sql})").alias(
            "missing_values"
        ),
        *aggregates,
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one `profile_table` row per table, labelled with its `table_name`."""
    return union_all(
        labelled(profile_table(df), table_name=name) for name, df in tables.items()
    )
