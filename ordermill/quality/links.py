"""Referential integrity checks for the source tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit

from ordermill.operators.profile import labelled, union_all
from ordermill.sources.schemas import CATEGORY, Sources


class ForeignKey(NamedTuple):
    """A child column whose values should exist in a column of the parent table."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "order_headers", "order_id"),
    ForeignKey("order_pymts", "order_id", "order_headers", "order_id"),
    ForeignKey("order_reviews", "order_id", "order_headers", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("products", CATEGORY, "category_translation", CATEGORY),
    ForeignKey("customers", "customer_zip_prefix", "geoloc", "geo_zip_prefix"),
    ForeignKey("sellers", "seller_zip_prefix", "geoloc", "geo_zip_prefix"),
)


def check_foreign_key(sources: Sources, foreign_key: ForeignKey) -> DataFrame:
    """Return one row counting a foreign key's null and orphan child rows and unused parent keys.

    Both sides are unioned and aggregated instead of joined, so duplicate keys cause no fan-out,
    and partial aggregation reduces a hot key to one row per task before the shuffle.
    """

    def select_keys(table: str, key: str, is_child: bool) -> DataFrame:
        return sources[table].select(
            col(key).alias("key"), lit(is_child).alias("is_child")
        )

    key_stats = (
        select_keys(foreign_key.child_table, foreign_key.child_column, True)
        .union(select_keys(foreign_key.parent_table, foreign_key.parent_column, False))
        .groupBy("key")
        .agg(
            count_if("is_child").alias("children"),
            bool_and("is_child").alias("dangling"),
        )
    )
    return key_stats.selectExpr(
        "coalesce(sum(children), 0) AS row_count",
        "coalesce(sum(children) FILTER (WHERE key IS NULL), 0) AS null_rows",
        "coalesce(sum(children) FILTER (WHERE key IS NOT NULL AND dangling), 0) AS orphan_rows",
        "count(key) FILTER (WHERE dangling) AS orphan_keys",
        "count(key) FILTER (WHERE children = 0) AS unused_keys",
    )


def referential_integrity(
    sources: Sources, foreign_keys: tuple[ForeignKey, ...] = FOREIGN_KEYS
) -> DataFrame:
    """Run `check_foreign_key` for each foreign key and union the results."""
    return union_all(
        labelled(
            check_foreign_key(sources, fk),
            child_table=fk.child_table,
            child_column=fk.child_column,
        )
        for fk in foreign_keys
    )
