"""Compute sales aggregates without building the fact table.

Each side is pre-aggregated and the counts are multiplied after the join. A join key that occurs m
times in the items and n times in the headers, such as the null key, therefore costs m + n rows
rather than the m * n rows it produces in the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ordermill.functions.columns import ColumnOrName
from ordermill.operators.dedup import deduplicate_keep_first
from ordermill.operators.joins import enrich, aggregate_and_join
from ordermill.operators.skew import has_hot_keys, salt_hot_keys
from ordermill.plans import star
from ordermill.plans.metrics import resolve_category_column
from ordermill.sources.schemas import CATEGORY, ENGLISH_CATEGORY, Sources

SALES_SOURCES = ("order_items", "order_headers", "products", "category_translation")


def aggregate_sales(
    sources: Sources,
    item_columns: Sequence[str] = (),
    order_columns: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Aggregate fact rows into `item_rows` and `item_total` by `order_id` and the given columns.

    `item_columns` may include `product_id` and the two category columns. `order_columns` come from
    the parsed headers. Duplicate headers may produce multiple rows for the same group.
    """
    headers = sources["order_headers"]
    return aggregate_items(
        sources["order_items"],
        build_product_lookup(sources, item_columns),
        star.count_header_copies(
            star.parse_headers(headers), order_columns, counted_in=headers
        ),
        item_columns,
        splittable=has_hot_keys(headers, "order_id"),
    )


def aggregate_sales_by_category(sources: Sources) -> DataFrame:
    """Aggregate sales by order and the category column used to rank these sources."""
    return aggregate_sales(
        sources, [resolve_category_column(sources["category_translation"])]
    )


def aggregate_translated_sales(
    sources: Sources,
    item_columns: Sequence[str] = (),
    order_columns: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Aggregate sales that have an English category name, returned as `product_category`."""
    return (
        aggregate_sales(sources, [ENGLISH_CATEGORY, *item_columns], order_columns)
        .withColumnRenamed(ENGLISH_CATEGORY, "product_category")
        .filter("product_category IS NOT NULL")
    )


def build_product_lookup(
    sources: Sources, item_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each product's translation row count and the category columns in `item_columns`."""
    category_columns = [
        name for name in (CATEGORY, ENGLISH_CATEGORY) if name in item_columns
    ]
    translation_counts = (
        sources["category_translation"]
        .groupBy(*dict.fromkeys([CATEGORY, *category_columns]))
        .agg(count("*").alias("listings"))
    )
    products = enrich(
        deduplicate_keep_first(sources["products"], "product_id", [CATEGORY]),
        translation_counts,
        CATEGORY,
    )
    # Without category columns, only products that fan out matter; unique translations yield none.
    return products if category_columns else products.filter("listings > 1")


def aggregate_items(
    items: DataFrame,
    product_lookup: DataFrame,
    header_counts: DataFrame,
    item_columns: Sequence[str] = (),
    splittable: bool = True,
) -> DataFrame:
    """Aggregate items using the outputs of `build_product_lookup` and `star.count_header_copies`."""
    enriched_items = enrich(
        star.with_item_total(salt_hot_keys(items, "product_id")),
        product_lookup,
        "product_id",
    )
    agg_exprs = [
        expr("sum(coalesce(listings, 1)) AS item_rows"),
        expr("sum(coalesce(listings, 1) * item_total) AS item_total"),
    ]
    return (
        aggregate_and_join(
            enriched_items,
            ["order_id", *item_columns],
            agg_exprs,
            header_counts,
            "inner",
            splittable,
        )
        .withColumns(
            {name: expr(f"{name} * copies") for name in ("item_rows", "item_total")}
        )
        .drop("copies")
    )
