"""Entry points that run each graph analysis on a directory of exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.graph import baskets, communities, identity, itemsets, pagerank
from ordermill.sources.folder import read_tables


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer accounts into identities, linked transitively by shared person ids."""
    return identity.customer_identity_groups(*read_tables(spark, data_dir, "customers"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that share at least two orders, with their lift."""
    return baskets.products_bought_together(
        *read_tables(spark, data_dir, "order_items")
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return pagerank.product_pagerank(*read_tables(spark, data_dir, "order_items"))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of co-purchased products alongside their catalogue categories."""
    return communities.product_communities(
        *read_tables(spark, data_dir, "order_items", "products")
    )


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of categories bought in the same order."""
    return itemsets.category_itemsets(
        *read_tables(spark, data_dir, "order_items", "products")
    )
