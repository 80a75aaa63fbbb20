"""Connected components of a graph with integer node ids.

Edges are hashed into partitions of bounded size, and each task finds its partition's components.
Every node then merges into its best root across all partitions, which contracts the graph at least
as fast as merging into a neighbour would. This repeats until the edges fit in one partition.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, pmod, xxhash64

from ordermill.llm.batches import mix64
from ordermill.llm.frames import group_by_partition_id
from ordermill.operators.components import relabel_edges
from ordermill.operators.joins import enrich
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize, release

LINKS_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`'s smallest id, given materialized edges (`a`, `b`)."""
    return _contract(edges, links_per_task, seed=0)


def _contract(edges: DataFrame, links_per_task: int, seed: int) -> DataFrame:
    num_partitions = math.ceil(edges.count() / links_per_task)
    if num_partitions <= 1:
        return materialize(
            _find_local_roots(edges, 1, None).select("node", "component")
        )

    leader = min_by("component", "priority").alias("leader")
    roots = materialize(
        _find_local_roots(edges, num_partitions, seed).groupBy("node").agg(leader)
    )
    reduced = relabel_edges(edges, roots, "leader").filter("a != b")
    reduced = materialize(
        reduced.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    root_labels = _contract(reduced, links_per_task, seed + 1)
    merged = enrich(
        salt_hot_keys(roots, "leader"), root_labels.toDF("leader", "top"), "leader"
    )
    merged = materialize(merged.selectExpr("node", "coalesce(top, leader) AS top"))
    min_ids = merged.groupBy("top").agg(F.min("node").alias("component"))
    labels = materialize(
        enrich(salt_hot_keys(merged, "top"), min_ids, "top").drop("top")
    )
    release(roots, reduced, root_labels, merged)
    return labels


def _find_local_roots(
    edges: DataFrame, num_partitions: int, seed: int | None
) -> DataFrame:
    """Map each node to the reachable node with the lowest `priority`, within each partition.

    The priority is a seeded hash of the node id, or the id itself if `seed` is None.
    """

    def find_roots(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        priorities = (
            endpoints if seed is None else mix64(endpoints ^ seed).view(np.int64)
        )
        priorities, indices, inverse = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = _union_find(*inverse.reshape(2, -1), len(indices))
        nodes = endpoints[indices]
        return pa.table(
            {"node": nodes, "component": nodes[roots], "priority": priorities[roots]}
        )

    routed = edges.withColumn("part", pmod(xxhash64("a", "b"), lit(num_partitions)))
    schema = "node long, component long, priority long"
    return group_by_partition_id(routed, "part", num_partitions).applyInArrow(
        find_roots, schema
    )


def _union_find(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorized union-find: attach roots to smaller roots, compress paths, and repeat."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents
