"""Connected components by randomized contraction.

In each iteration, every node merges into the node with the smallest hash among itself and its
neighbors. This roughly halves a path, so the iteration count is logarithmic in the size of the
largest component, and each iteration processes a smaller graph than the last.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.operators.joins import enrich
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edge list (`a`, `b`) with its `component`.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    graphs = [materialize(_normalize_edges(edges))]
    merges = []
    while not merges or not graphs[-1].isEmpty():
        merges.append(_find_merge_targets(graphs[-1], seed=len(merges)))
        graphs.append(
            materialize(
                _normalize_edges(relabel_edges(graphs[-1], merges[-1], "component"))
            )
        )

    labels = merges.pop()
    for merge in reversed(merges):
        final_labels = labels.toDF("component", "final")
        labels = enrich(
            salt_hot_keys(merge, "component"), final_labels, "component"
        ).selectExpr("node", "coalesce(final, component) AS component")
    labels = materialize(labels)
    release(*graphs)
    return labels


def relabel_edges(edges: DataFrame, nodes: DataFrame, label_column: str) -> DataFrame:
    """Replace both endpoints of each edge with their `label_column` value from `nodes`."""
    edges = salt_hot_keys(edges, "a", "b")
    for endpoint in ("a", "b"):
        labels = nodes.select("node", label_column).toDF(endpoint, "_label")
        edges = (
            enrich(edges, labels, endpoint, "inner")
            .withColumn(endpoint, col("_label"))
            .drop("_label")
        )
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_priority_sql(endpoint: str) -> str:
        return f"struct(xxhash64({endpoint}, {seed}) AS hash, {endpoint} AS id)"

    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({build_priority_sql('a')}, {build_priority_sql('b')}) AS target",
        )
        .groupBy("node")
        .agg(F.min("target")["id"].alias("component"))
    )
