"""Community detection on the co-purchase graph using the Louvain method (Blondel et al., 2008).

Each sweep moves nodes to a neighbouring community if that increases modularity. On convergence,
each community is aggregated into a single node and the process repeats on the resulting graph.
Weights are integers and all randomness is hash-based, so the result is deterministic.

Joins label each graph block with the communities of the nodes it references. Most sweeps move only
a few nodes, so their moves are broadcast instead and the sweep runs as a scan without a shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ordermill.graph.baskets import basket_members
from ordermill.graph.blocks import BLOCK_SCHEMA, iter_rows, pack_array, unpack_array
from ordermill.graph.moves import MOVE_COLUMNS, LabelledBlock, Moves, sample_moves
from ordermill.graph.network import Network, index_products
from ordermill.operators.joins import enrich
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.scratch import materialize, release
from ordermill.sources.schemas import CATEGORY

MIN_MODULARITY_GAIN = 0.02

# Moves are broadcast until this fraction of the nodes has moved, clamped to the bounds below.
BROADCAST_SHARE = 1 / 4
MIN_BROADCAST_MOVES = 5_000
MAX_BROADCAST_MOVES = 500_000


def product_communities(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each co-purchased product's category and community, keyed by its lowest product id."""
    labels = louvain(basket_members(items)).withColumnRenamed("node", "product_id")
    communities = labels.groupBy("community").agg(
        F.min("product_id").alias("community_id"), count("*").alias("community_size")
    )
    category_lookup = star.build_lookup_table(products, "product_id", CATEGORY)
    categorised = salt_hot_keys(labels, "community").join(
        category_lookup, "product_id", "left"
    )
    return enrich(categorised, communities, "community", "inner").drop("community")


def louvain(members: DataFrame) -> DataFrame:
    """Materialize the `community` of each non-isolated product (`node`) in `basket_members`."""
    products, indexed_members = index_products(members)
    network = Network.of_baskets(indexed_members)
    nodes = products
    levels = []
    total_weight = products.agg(F.sum("degree")).first()[0] or 1
    while network is not None:
        singletons = materialize(
            nodes.selectExpr("node", "degree", "node AS community")
        )
        broadcast_limit = max(
            MIN_BROADCAST_MOVES, int(BROADCAST_SHARE * singletons.count())
        )
        broadcast_limit = min(broadcast_limit, MAX_BROADCAST_MOVES)
        assignment, quality = _run_local_moving(
            _Split(
                network,
                total_weight,
                broadcast_limit,
                _label_blocks(network, singletons),
            )
        )
        levels.append(assignment.communities())
        nodes = levels[-1].groupBy("community").sum("degree").toDF("node", "degree")
        network = (
            assignment.merged()
            if quality / total_weight**2 >= MIN_MODULARITY_GAIN
            else None
        )
        release(assignment.labelled, assignment.network.blocks)

    labels = levels[-1].select("node", "community")
    for level in reversed(levels[:-1]):
        labels = _remap_communities(level, labels)
    final_labels = materialize(labels)
    product_ids = products.select("node", "product_id")
    product_labels = _remap_communities(final_labels, product_ids).join(
        product_ids, "node"
    )
    labels = materialize(product_labels.selectExpr("product_id AS node", "community"))
    release(products, indexed_members, final_labels, *levels)
    return labels


@dataclass(frozen=True)
class _SweepResult:
    """The result of one `sweep`. `quality` increases with modularity.

    `keenest` is the node with the highest gain. `wishes` holds the proposed moves, or None if
    there are too many to broadcast.
    """

    sweep: int
    quality: int
    keenest: int | None
    is_settled: bool
    wishes: pd.DataFrame | None


@dataclass(frozen=True)
class _Split:
    """A community assignment: the `labelled` blocks plus at most `room` subsequent `moves`."""

    network: Network
    total_weight: int
    room: int
    labelled: DataFrame
    moves: Moves = field(default_factory=Moves)

    def survey(self, sweep: int) -> _SweepResult:
        """Evaluate the candidate moves of all nodes, collecting one summary row per block."""
        total_weight = self.total_weight
        max_block_moves = self.room // self.network.count

        def summarize_block(block: LabelledBlock) -> pa.RecordBatch:
            proposals, quality, is_exhaustive = block.weigh(total_weight, sweep)
            best_move = proposals[proposals.gain == proposals.gain.max()].nlargest(
                1, "node"
            )
            serialized = proposals[list(MOVE_COLUMNS)].to_numpy().tobytes()
            columns = {
                "quality": [str(quality)],
                "gain": best_move.gain.tolist() or [0.0],
                "keenest": pa.array(best_move.node.tolist() or [None], pa.int64()),
                "is_settled": [is_exhaustive and proposals.empty],
                "wishes": pa.array(
                    [serialized if len(proposals) <= max_block_moves else None],
                    pa.binary(),
                ),
            }
            return pa.record_batch(columns)

        schema = "quality string, gain double, keenest long, is_settled boolean, wishes binary"
        summaries, proposals = (
            self._scan(summarize_block, schema, lambda df: df.collect()),
            None,
        )
        if all(row.wishes is not None for row in summaries):
            values = np.frombuffer(b"".join(row.wishes for row in summaries), np.int64)
            proposals = pd.DataFrame(
                values.reshape(-1, len(MOVE_COLUMNS)), columns=MOVE_COLUMNS
            )
        gains = [(row.gain, row.keenest) for row in summaries if row.gain]
        quality = sum(int(row.quality) for row in summaries)
        best_node = max(gains or [(0, None)])[1]
        return _SweepResult(
            sweep,
            quality,
            best_node,
            all(row.is_settled for row in summaries),
            proposals,
        )

    def moved(self, result: _SweepResult, percent: int) -> "_Split":
        """Return the assignment after applying the best move and a `percent` sample of the rest."""
        total_weight = self.total_weight
        sweep = result.sweep
        best_node = result.keenest
        if result.wishes is not None:
            moves = self.moves.granting(
                sample_moves(result.wishes, sweep, percent, best_node)
            )
            if len(moves.communities) <= self.room:
                return replace(self, moves=moves)
        nodes = self.communities(
            lambda block: sample_moves(
                block.weigh(total_weight, sweep)[0], sweep, percent, best_node
            )
        )
        return replace(self, labelled=_label_blocks(self.network, nodes), moves=Moves())

    def communities(
        self, select_moves: Callable[[LabelledBlock], pd.DataFrame] | None = None
    ) -> DataFrame:
        """Materialize `node`, `degree` and `community`, applying any moves from `select_moves`."""

        def get_owned_nodes(labelled: LabelledBlock) -> pa.RecordBatch:
            block = labelled.block
            community = labelled.community.copy()
            if select_moves:
                accepted = select_moves(labelled)
                community[np.searchsorted(block.nodes, accepted.node)] = (
                    accepted.community
                )
            columns = {
                "node": block.nodes,
                "degree": block.degree,
                "community": community,
            }
            return pa.record_batch(columns).filter(block.degree > 0)

        return self._scan(
            get_owned_nodes, "node long, degree long, community long", materialize
        )

    def merged(self) -> Network:
        """Return the aggregated graph in which each community is a single node."""
        schema = "node long, mate long, weight long"
        return self._scan(LabelledBlock.merged_links, schema, Network.of_links)

    def _scan(
        self,
        map_block: Callable[[LabelledBlock], pa.RecordBatch],
        schema: str,
        action: Callable,
    ):
        """Apply `map_block` to every block and run `action` on the resulting DataFrame."""
        broadcast_moves = self.labelled.sparkSession.sparkContext.broadcast(
            vars(self.moves)
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                yield map_block(Moves(**broadcast_moves.value).applied_to(row))

        try:
            return action(self.labelled.mapInArrow(scan, schema))
        finally:
            broadcast_moves.destroy()


def _run_local_moving(assignment: _Split) -> tuple[_Split, int]:
    """Move nodes until no move increases modularity, then return the assignment and its quality.

    Simultaneous moves can conflict. A sweep that fails to improve is rolled back and retried with
    fewer moves, down to the single best move, whose gain is guaranteed. Modularity therefore never
    decreases and the loop terminates.
    """
    result = assignment.survey(0)
    percent = 100
    sweep = 0
    while not result.is_settled:
        sweep += 1
        trial = assignment.moved(result, percent)
        trial_result = trial.survey(sweep)
        if trial_result.quality > result.quality or result.keenest is None:
            assignment, trial, result = trial, assignment, trial_result
            percent = min(2 * percent + 1, 100)
        else:
            percent //= 2
        if trial.labelled is not assignment.labelled:
            release(trial.labelled)
    return assignment, result.quality


def _label_blocks(network: Network, nodes: DataFrame) -> DataFrame:
    """Materialize blocks with each referenced node's `community` and `volume`; release `nodes`."""

    def explode_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            node_ids = unpack_array(row["nodes"], np.int64)
            yield pa.record_batch(
                {"block": pa.repeat(row["block"][0], len(node_ids)), "node": node_ids}
            )

    def attach_labels(block: pa.Table, labels: pa.Table) -> pa.Table:
        labels = labels.sort_by("node")
        for name in ("community", "volume"):
            block = block.append_column(
                name, pack_array(labels[name].to_numpy(), np.int64)
            )
        return block

    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    node_labels = enrich(
        salt_hot_keys(nodes, "community"), volumes, "community", "inner"
    ).drop("degree")
    block_nodes = network.blocks.select("block", "nodes").mapInArrow(
        explode_nodes, "block int, node long"
    )
    # Spark underestimates the unpacked size, but it never broadcasts the left side of a left join.
    block_labels = block_nodes.join(node_labels, "node", "left")
    schema = f"{BLOCK_SCHEMA}, community binary, volume binary"
    labelled = materialize(
        network.meet(block_labels).applyInArrow(attach_labels, schema)
    )
    release(nodes)
    return labelled


def _remap_communities(nodes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each node's `community` using a two-column `mapping` of old to new values."""
    lookup = mapping.toDF("community", "final")
    joined = enrich(salt_hot_keys(nodes, "community"), lookup, "community", "inner")
    return joined.selectExpr("node", "final AS community")
