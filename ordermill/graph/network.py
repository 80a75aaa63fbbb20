"""The product co-purchase graph, indexed and packed into blocks for iterative algorithms.

Edges are (`node`, `mate`, `weight`) rows, stored in both directions. Only small baskets are
expanded into pairs. A large basket is instead a negative `node` with an edge to each member.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, monotonically_increasing_id

from ordermill.graph.blocks import BLOCK_SCHEMA, Block
from ordermill.operators.joins import enrich
from ordermill.operators.ordered import with_rank
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize, release

WIDEST_PAIRED_BASKET = 16

# Target number of edges per block. Blocks are made smaller only to give every core one.
BLOCK_LINKS = 1_500_000
MIN_BLOCK_LINKS = 50_000


@dataclass(frozen=True)
class Network:
    """A graph partitioned by node id modulo `count`, with one materialized row per block."""

    blocks: DataFrame
    count: int

    @classmethod
    def of_baskets(cls, members: DataFrame) -> "Network":
        """Build the graph from the basket members returned by `index_products`."""
        is_small = col("basket_size") <= WIDEST_PAIRED_BASKET
        small = members.filter(is_small).groupBy("order_id")
        pairs = (
            small.agg(collect_list("product_id").alias("nodes"))
            .selectExpr("explode(nodes) AS node", "nodes")
            .selectExpr("node", "explode(nodes) AS mate")
            .filter("node != mate")
        )
        large = members.filter(~is_small)
        basket_id = -1 - monotonically_increasing_id()
        baskets = materialize(
            large.select("order_id").distinct().withColumn("node", basket_id)
        )
        basket_edges = enrich(
            salt_hot_keys(large, "order_id"), baskets, "order_id", "inner"
        )
        edges = pairs.union(basket_edges.select("node", "product_id"))
        network = cls.of_links(edges.selectExpr("*", "1L AS weight"))
        release(baskets)
        return network

    @classmethod
    def of_links(cls, edges: DataFrame) -> "Network":
        """Sum the weights of duplicate edges and pack the edges into blocks.

        A large basket is replicated to every block that holds one of its members.
        """
        edges = materialize(
            edges.groupBy("node", "mate").agg(F.sum("weight").alias("weight"))
        )
        size = edges.count()
        cores = edges.sparkSession.sparkContext.defaultParallelism
        count = (
            min(
                cores * math.ceil(size / (cores * BLOCK_LINKS)), size // MIN_BLOCK_LINKS
            )
            or 1
        )
        large = edges.filter("node < 0")
        basket_blocks = large.selectExpr(
            "node", f"int(mate % {count}) AS block"
        ).distinct()
        routed = edges.filter("node >= 0").selectExpr(
            "*", f"int(node % {count}) AS block"
        )
        routed = routed.union(
            enrich(salt_hot_keys(large, "node"), basket_blocks, "node", "inner")
        )

        def pack(rows: pa.Table) -> pa.Table:
            block = Block.of_links(rows, rows["block"][0].as_py(), count)
            return pa.table({"block": rows["block"][:1], **block.columns()})

        blocks = materialize(
            _group_by_block(routed, count).applyInArrow(pack, BLOCK_SCHEMA)
        )
        release(edges)
        return cls(blocks, count)

    def meet(self, df: DataFrame):
        """Cogroup the graph's blocks with `df` on the `block` column."""
        blocks = self.blocks.toDF(*self.blocks.columns)
        return _group_by_block(blocks, self.count).cogroup(
            _group_by_block(df, self.count)
        )


def index_products(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign node ids to the co-purchased products of `basket_members`, in `product_id` order.

    Returns two materialized DataFrames: each `product_id` with its `degree` and `node` id, and the
    members of multi-product baskets with `product_id` replaced by the node id.
    """
    linked = members.filter("basket_size > 1")
    degrees = linked.groupBy("product_id").agg(expr("sum(basket_size - 1) AS degree"))
    products = materialize(with_rank(degrees, "node", ["product_id"]))
    indexed = enrich(
        salt_hot_keys(linked, "product_id"), products, "product_id", "inner"
    )
    indexed = indexed.selectExpr("order_id", "node AS product_id", "basket_size")
    return products, materialize(indexed)


def _group_by_block(df: DataFrame, count: int) -> GroupedData:
    return df.repartitionById(count, "block").groupBy("block")
