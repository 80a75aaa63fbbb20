"""Build the star schema: three dimensions and a fact table with one row per unit sold.

Dimensions keep the first exported row per key. Headers and translations are not deduplicated, so
their duplicate keys fan out fact rows; `ordermill.quality` measures the impact.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from ordermill.functions.columns import ColumnOrName, quoted
from ordermill.functions.numbers import MONEY, add_amounts
from ordermill.functions.times import year_month
from ordermill.operators.cleaning import clean, coerce_timestamps, drop_export_index
from ordermill.operators.dedup import deduplicate_keep_first
from ordermill.operators.joins import enrich, drop_null_keys
from ordermill.operators.profile import labelled
from ordermill.operators.skew import has_hot_keys, salt_hot_keys
from ordermill.sources.schemas import (
    APPROVED_AT,
    CATEGORY,
    ENGLISH_CATEGORY,
    PURCHASED_AT,
    Sources,
)

FACT_SOURCES = (
    "order_items",
    "order_headers",
    "products",
    "category_translation",
    "customers",
)
DIMENSION_SOURCES = ("customers", "sellers", "products", "category_translation")
CUSTOMER_LOCATION_COLUMNS = ("customer_city", "customer_state")


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, with one row per `customer_id`."""
    return clean(deduplicate_keep_first(customers, "customer_id"))


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension, with one row per `seller_id`."""
    return clean(deduplicate_keep_first(sellers, "seller_id"))


def dim_products(
    products: DataFrame, translation: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate products, optionally selecting `columns`, and join every matching translation."""
    return translate(
        clean(deduplicate_keep_first(products, "product_id", columns)), translation
    )


def build_dimensions(sources: Sources) -> dict[str, DataFrame]:
    """Return the three dimensions keyed by table name."""
    return {
        "dim_customers": dim_customers(sources["customers"]),
        "dim_sellers": dim_sellers(sources["sellers"]),
        "dim_products": dim_products(
            sources["products"], sources["category_translation"]
        ),
    }


def union_dimensions(tables: Sources) -> DataFrame:
    """Union the dimensions, with IDs in `key_value` and addresses in shared columns."""
    renames = {
        f"{entity}_id": "key_value" for entity in ("customer", "seller", "product")
    }
    for field in ("zip_prefix", "city", "state"):
        renames |= {f"customer_{field}": field, f"seller_{field}": field}
    labelled_dfs = [
        labelled(df.withColumnsRenamed(renames), result_name=name)
        for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def translate(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name, or null if the category has no translation."""
    return enrich(products, clean(drop_export_index(translation)), CATEGORY)


def with_item_total(items: DataFrame) -> DataFrame:
    """Add `item_total`: price plus freight, or price alone if there is no freight column."""
    items = clean(items)
    amount_columns = [
        name for name in ("price", "freight_value") if name in items.columns
    ]
    columns_to_cast = [
        name
        for name in amount_columns
        if not isinstance(items.schema[name].dataType, DecimalType)
    ]
    if columns_to_cast:
        items = items.withColumns(
            {name: col(name).try_cast(MONEY) for name in columns_to_cast}
        )
    return items.withColumn("item_total", add_amounts(*amount_columns))


def parse_headers(headers: DataFrame) -> DataFrame:
    """Parse header timestamps and add `year_month` if the purchase timestamp column exists."""
    return _with_purchase_month(clean(drop_export_index(headers)))


def count_header_copies(
    headers: DataFrame,
    columns: Sequence[ColumnOrName] = (),
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Return `order_id`, `columns` and `copies`, the number of header rows each row represents.

    Duplicates are aggregated, which requires a shuffle. If the source `counted_in` is given and
    has no hot keys, the aggregation is skipped and `copies` is 1 for every row.
    """
    if counted_in is None or has_hot_keys(counted_in, "order_id"):
        return headers.groupBy("order_id", *columns).agg(count("*").alias("copies"))
    return headers.select("order_id", *columns, lit(1).cast("long").alias("copies"))


def deduplicate_orders(headers: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the first header per non-null `order_id`, with timestamps parsed.

    Adds `year_month` if `columns` includes the purchase timestamp.
    """
    orders = build_lookup_table(headers, "order_id", *columns)
    return _with_purchase_month(coerce_timestamps(orders, include=[APPROVED_AT]))


def build_lookup_table(source: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `columns` from the first exported row for each non-null `key`."""
    return deduplicate_keep_first(drop_null_keys(source, key), key, columns)


def join_customer_location(
    headers: DataFrame, customer_dimension: DataFrame
) -> DataFrame:
    """Parse the headers and join each customer's city and state."""
    locations = customer_dimension.select("customer_id", *CUSTOMER_LOCATION_COLUMNS)
    return enrich(parse_headers(headers), locations, "customer_id")


def select_product_categories(product_dimension: DataFrame) -> DataFrame:
    """Select `product_id` and the category columns used by the fact table."""
    return product_dimension.select(
        "product_id",
        *[c for c in (CATEGORY, ENGLISH_CATEGORY) if c in product_dimension.columns],
    )


def build_order_side(sources: Sources, *salt_keys: str) -> DataFrame:
    """Run `join_customer_location` on the sources, also salting `salt_keys` for later joins."""
    headers = salt_hot_keys(sources["order_headers"], "customer_id", *salt_keys)
    return join_customer_location(headers, _get_customer_locations(sources))


def build_product_side(sources: Sources) -> DataFrame:
    """Build the product category lookup from the sources, deduplicating only the needed column."""
    products = dim_products(
        sources["products"], sources["category_translation"], [CATEGORY]
    )
    return select_product_categories(products)


def assemble_fact(
    items: DataFrame, headers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join batch or streaming items to enriched headers and categories, dropping orphan items.

    Customer locations are joined to headers, and categories to items, while those rows are still
    narrow, so the full-width row is never shuffled.
    """
    items = drop_export_index(salt_hot_keys(items, "product_id", "order_id"))
    enriched_items = enrich(with_item_total(items), categories, "product_id")
    fact = enrich(enriched_items, headers, "order_id", "inner")
    trailing = [*CUSTOMER_LOCATION_COLUMNS, CATEGORY, ENGLISH_CATEGORY, "year_month"]
    columns = [c for c in fact.columns if c not in trailing] + [
        c for c in trailing if c in fact.columns
    ]
    return fact.selectExpr(*map(quoted, columns))


def fact_order_items(sources: Sources, dimensions: Sources | None = None) -> DataFrame:
    """Build the fact table, with one row per item, matching header and matching translation.

    Pass materialized `dimensions` to avoid deduplicating customers and products again.
    """
    if dimensions is None:
        customers = _get_customer_locations(sources)
        categories = build_product_side(sources)
    else:
        customers = dimensions["dim_customers"]
        categories = select_product_categories(dimensions["dim_products"])
    headers = salt_hot_keys(sources["order_headers"], "customer_id", "order_id")
    return assemble_fact(
        sources["order_items"], join_customer_location(headers, customers), categories
    )


def _get_customer_locations(sources: Sources) -> DataFrame:
    return deduplicate_keep_first(
        sources["customers"], "customer_id", CUSTOMER_LOCATION_COLUMNS
    )


def _with_purchase_month(headers: DataFrame) -> DataFrame:
    if PURCHASED_AT not in headers.columns:
        return headers
    return headers.withColumn("year_month", year_month(PURCHASED_AT))
