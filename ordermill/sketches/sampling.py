"""Deterministic order-level sampling for development and ad hoc analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit, xxhash64

from ordermill.operators.cleaning import FILE_POSITION
from ordermill.operators.joins import join_lookup
from ordermill.operators.profile import labelled, union_all
from ordermill.operators.skew import salt_hot_keys
from ordermill.session import map_concurrently
from ordermill.sinks.tables import write_parquet
from ordermill.sources.schemas import Sources

# Maps each order table to the name of its row count column.
ORDER_TABLES = {
    "order_headers": "header_rows",
    "order_items": "item_rows",
    "order_pymts": "payment_rows",
    "order_reviews": "review_rows",
}


def is_sampled(key: str, fraction: float, seed: str = "sample") -> Column:
    """Return a hash-based predicate that selects each non-null key with probability `fraction`.

    The seed keeps the sample independent of other hashes of the key. A larger fraction with the
    same seed gives a superset.
    """
    normalized_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    return isnotnull(key) & (normalized_hash < fraction)


def write_order_sample(sources: Sources, folder: str, fraction: float = 0.1) -> Sources:
    """Write the sampled orders' rows from all four tables and return the written tables.

    The folder can be passed to any job in place of the full exports. Each table is filtered at
    scan time, so only sampled rows are shuffled for the semi join against the headers.
    """
    sample_filter = is_sampled("order_id", fraction)

    def write_table(name: str, sample: DataFrame) -> DataFrame:
        return write_parquet(sample.drop(FILE_POSITION), f"{folder}/{name}.parquet")

    headers = write_table(
        "order_headers", sources["order_headers"].filter(sample_filter)
    )
    order_ids = headers.select("order_id").distinct()

    def write_child(name: str) -> DataFrame:
        candidates = salt_hot_keys(sources[name].filter(sample_filter), "order_id")
        return write_table(name, join_lookup(candidates, order_ids, "order_id", "semi"))

    child_tables = [name for name in ORDER_TABLES if name != "order_headers"]
    return {
        "order_headers": headers,
        **map_concurrently(headers.sparkSession, write_child, child_tables),
    }


def count_rows_per_order(tables: Sources) -> DataFrame:
    """Count the rows per order in each of the four order tables."""
    rows = union_all(
        labelled(tables[name].select("order_id"), source=name) for name in ORDER_TABLES
    )
    return rows.groupBy("order_id").agg(
        *[
            count_if(col("source") == name).alias(count_col)
            for name, count_col in ORDER_TABLES.items()
        ]
    )
