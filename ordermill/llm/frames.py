"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from ordermill.functions.columns import to_column, quoted

# Broadcast threshold for rows with a few numeric columns, amounting to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def sanitize_text(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(to_column(text_col), lit("")))


def select_key_and_text(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Select only `key` and sanitized `text`, to avoid name collisions with other columns."""
    return docs.select(
        to_column(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )


def key_field(df: DataFrame, name: str = "key") -> str:
    """Return the DDL for an output column `name` with the same type as the `key` column."""
    return f"{quoted(name)} {df.schema['key'].dataType.simpleString()}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Expects materialized, fixed-width rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def group_by_partition_id(
    df: DataFrame, id_col: str, count: int, *extra_keys: str
) -> GroupedData:
    """Group by `id_col` (0 to `count - 1`) and `extra_keys`, with one partition per id."""
    with_id = df.withColumn(id_col, col(id_col).cast("int"))
    return with_id.repartitionById(count, id_col).groupBy(id_col, *extra_keys)
