"""Weighted PageRank on the product co-purchase graph.

An edge's weight is the number of baskets its two products share. Large baskets are never expanded
into pairs: scores propagate through a basket node instead, which gives the same sum. Each block
pre-aggregates its contributions by target node and shuffles them as one array per target block.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ordermill.graph.baskets import basket_members, count_neighbours
from ordermill.graph.blocks import Block, pack_array, scatter_add, unpack_array
from ordermill.graph.network import Network, index_products
from ordermill.scratch import materialize, release

STEPS_PER_CHECK = 3


def product_pagerank(
    items: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Return each co-purchased product's `neighbour_count` and PageRank `score`. Scores sum to 1.

    Iterates until the relative error of every score is guaranteed to be within `tolerance`.
    """
    if not 0 < damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be at least 1e-9"
        )
    members = basket_members(items)
    products, indexed_members = index_products(members)
    release(members)
    network = Network.of_baskets(indexed_members)
    num_nodes, total_strength = products.selectExpr("count(*)", "sum(degree)").first()
    restart = (1 - damping) / (num_nodes or 1)
    # In a well-mixed graph, scores are nearly proportional to strength (weighted degree).
    initial_score = restart + col("degree") * (damping / (total_strength or 1))
    state = products.select(
        "node", initial_score.alias("score"), initial_score.alias("previous")
    )
    weight_iter = _chebyshev_weights(damping)
    while True:
        previous_state = state
        weights = list(islice(weight_iter, STEPS_PER_CHECK))
        state = materialize(
            _run_power_iterations(state, network, damping, restart, weights)
        )
        release(previous_state)
        if _error_bound(state, damping, restart) <= tolerance:
            break
    release(network.blocks)
    counts = count_neighbours(indexed_members).withColumnRenamed("product_id", "node")
    ranked = products.join(counts, "node").join(state, "node")
    return ranked.selectExpr("product_id", "neighbour_count", "plain AS score")


def _run_power_iterations(
    state: DataFrame,
    network: Network,
    damping: float,
    restart: float,
    weights: Sequence[float],
) -> DataFrame:
    """Run one power iteration per weight, extrapolating its result (`plain`) to the next `score`.

    Each block includes its scores in its message to itself, so iterations chain in one query plan.
    """
    num_blocks = network.count
    message_schema = (
        "block int, receivers binary, flows binary, score binary, previous binary"
    )

    def send(block: Block, score: np.ndarray, previous: np.ndarray) -> pa.Table:
        owned = np.flatnonzero(block.degree)
        num_nodes = len(block.nodes)
        per_weight = scatter_add(owned, score / block.degree[owned], num_nodes)
        contributions = per_weight[block.member]
        basket_totals = scatter_add(block.basket, contributions, len(block.baskets))
        flows = scatter_add(
            block.mate, block.weight * per_weight[block.source], num_nodes
        )
        flows += scatter_add(
            block.member, basket_totals[block.basket] - contributions, num_nodes
        )
        block_ids = (block.nodes % num_blocks).astype(np.int32)
        order = np.argsort(block_ids, kind="stable")
        messages = []
        for indices in np.split(order, 1 + np.flatnonzero(np.diff(block_ids[order]))):
            num_scores = len(owned) if block.degree[indices[0]] else 0
            columns = {
                "block": block_ids[indices[:1]],
                "receivers": pack_array(block.nodes[indices] // num_blocks, np.uint32),
                "flows": pack_array(flows[indices], float),
                "score": pack_array(score[:num_scores], float),
                "previous": pack_array(previous[:num_scores], float),
            }
            messages.append(pa.record_batch(columns))
        return pa.Table.from_batches(messages)

    def receive(
        block: Block, messages: pa.Table, weight: float
    ) -> dict[str, np.ndarray]:
        owned = np.flatnonzero(block.degree)
        flows = unpack_array(messages["flows"], float)
        inflow = np.bincount(unpack_array(messages["receivers"], np.uint32), flows)
        raw_score = restart + damping * inflow[block.nodes[owned] // num_blocks]
        return {
            "node": block.nodes[owned],
            "strength": block.degree[owned],
            "plain": raw_score,
            "score": weight * raw_score
            + (1 - weight) * unpack_array(messages["previous"], float),
            "previous": unpack_array(messages["score"], float),
        }

    def send_initial_scores(row: pa.Table, scores: pa.Table) -> pa.Table:
        scores = scores.sort_by("node")
        return send(
            Block.of_row(row), scores["score"].to_numpy(), scores["previous"].to_numpy()
        )

    def make_superstep(weight: float):
        def run_superstep(row: pa.Table, messages: pa.Table) -> pa.Table:
            block = Block.of_row(row)
            scores = receive(block, messages, weight)
            return send(block, scores["score"], scores["previous"])

        return run_superstep

    def finalize_scores(row: pa.Table, messages: pa.Table) -> pa.Table:
        return pa.table(receive(Block.of_row(row), messages, weights[-1]))

    routed = state.selectExpr(
        "node", "score", "previous", f"int(node % {num_blocks}) AS block"
    )
    messages_df = network.meet(routed).applyInArrow(send_initial_scores, message_schema)
    for weight in weights[:-1]:
        messages_df = network.meet(messages_df).applyInArrow(
            make_superstep(weight), message_schema
        )
    state_schema = (
        "node long, strength long, plain double, score double, previous double"
    )
    return network.meet(messages_df).applyInArrow(finalize_scores, state_schema)


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights (Golub and Varga, 1961).

    They cut the number of iterations to about a third. The method applies because the graph is
    undirected, so all eigenvalues of the iteration matrix are real.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _error_bound(state: DataFrame, damping: float, restart: float) -> float:
    """Bound the relative error of every `plain` score using the last iteration's residual.

    Propagated through all later iterations, a uniform residual of `restart` sums to the solution,
    and a residual of `(1 - damping) * min_ratio * strength` sums to `min_ratio * strength`, which
    never exceeds a score. So if every residual is within e times the sum of those two residuals,
    the relative errors are within 2e.
    """
    min_ratio = state.selectExpr("min(abs(plain) / strength)").scalar()
    scale = restart + (1 - damping) * min_ratio * col("strength")
    return state.agg(2 * F.max(expr("abs(plain - previous)") / scale)).first()[0] or 0.0
