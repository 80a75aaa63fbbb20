"""Per-block computation for one Louvain sweep: modularity gains and each node's best move."""

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from ordermill.graph.blocks import Block, scatter_add, unpack_array

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of candidate communities per wide basket in the first sweep. Doubles with each sweep.
PROPOSALS_PER_BASKET = 4
MAX_CANDIDATES_PER_BATCH = 2_000_000

MOVE_COLUMNS = ("node", "degree", "home", "home_volume", "community", "volume")


@dataclass(frozen=True)
class Moves:
    """Updates to node `communities` and community `volumes` since the blocks were labelled."""

    communities: pd.Series = field(
        default_factory=lambda: pd.Series([], dtype=np.int64)
    )
    volumes: pd.Series = field(default_factory=lambda: pd.Series([], dtype=np.int64))

    def granting(self, accepted: pd.DataFrame) -> "Moves":
        """Return a new `Moves` with the `accepted` moves applied on top of the existing ones."""
        volume_changes = pd.DataFrame(
            {
                "volume": np.concatenate([accepted.home_volume, accepted.volume]),
                "change": np.concatenate([-accepted.degree, accepted.degree]),
            }
        ).groupby(np.concatenate([accepted.home, accepted.community]))
        return Moves(
            _upsert(self.communities, accepted.set_index("node").community),
            _upsert(
                self.volumes,
                volume_changes.volume.first() + volume_changes.change.sum(),
            ),
        )

    def applied_to(self, row: pa.RecordBatch) -> "LabelledBlock":
        """Deserialize a block and apply these updates to its communities and volumes."""
        block = Block.of_row(row)
        community = _apply_updates(
            unpack_array(row["community"], np.int64), block.nodes, self.communities
        )
        volume = _apply_updates(
            unpack_array(row["volume"], np.int64), community, self.volumes
        )
        return LabelledBlock(block, community, volume)


@dataclass(frozen=True)
class LabelledBlock:
    """A block with the `community` of every node it references, and that community's `volume`."""

    block: Block
    community: np.ndarray
    volume: np.ndarray

    def weigh(self, total_weight: int, sweep: int) -> tuple[pd.DataFrame, int, bool]:
        """Find the best move for each owned node that has a positive modularity `gain`.

        Return the proposed moves, the block's contribution to the modularity gain over singleton
        communities (scaled by `total_weight` squared), and whether every community in the wide
        baskets was considered.
        """
        block, num_nodes = self.block, len(self.community)
        labels, community_ids = pd.factorize(self.community)
        volumes = np.empty_like(community_ids)
        tie_breaker = hash_for_sweep(community_ids, sweep)
        volumes[labels] = self.volume
        volume_without_node = self.volume - block.degree

        basket, basket_labels, label_counts = sum_by_pair(
            block.basket, labels[block.member], block.products
        )
        is_owned = block.degree[block.member] > 0
        member_basket = block.basket[is_owned]
        member = block.member[is_owned]
        products = block.products[is_owned]
        stride = np.int64(len(community_ids))
        same_label_counts = label_counts[
            np.searchsorted(
                basket * stride + basket_labels, member_basket * stride + labels[member]
            )
        ]
        neighbour_labels = labels[block.mate]
        is_internal = labels[block.source] == neighbour_labels
        internal_weights = block.weight * (is_internal & (block.source != block.mate))
        internal_degree = scatter_add(block.source, internal_weights, num_nodes)
        internal_degree += scatter_add(
            member, products * (same_label_counts - products), num_nodes
        )

        largest_first = np.lexsort((tie_breaker[basket_labels], -label_counts, basket))
        num_labels = np.bincount(basket)
        num_candidates = np.minimum(
            num_labels, min(PROPOSALS_PER_BASKET << sweep, num_nodes)
        )
        num_batches = (
            1 + num_candidates[member_basket].sum() // MAX_CANDIDATES_PER_BATCH
        )
        best_moves = []
        for batch_idx in range(num_batches):
            in_batch = np.arange(num_nodes) % num_batches == batch_idx
            counts = num_candidates[member_basket] * in_batch[member]
            member_idx = np.repeat(np.arange(len(member_basket)), counts)
            offsets = (num_labels.cumsum() - num_labels)[member_basket] - (
                counts.cumsum() - counts
            )
            candidate_idx = largest_first[
                offsets[member_idx] + np.arange(len(member_idx))
            ]
            edge_idx = np.flatnonzero(in_batch[block.source] & ~is_internal)
            node, label, target_weight = sum_by_pair(
                np.concatenate([block.source[edge_idx], member[member_idx]]),
                np.concatenate(
                    [neighbour_labels[edge_idx], basket_labels[candidate_idx]]
                ),
                np.concatenate(
                    [
                        block.weight[edge_idx],
                        products[member_idx] * label_counts[candidate_idx],
                    ]
                ),
            )
            volume_delta = volumes[label] - volume_without_node[node]
            gain = _modularity_gain(
                target_weight - internal_degree[node],
                total_weight,
                block.degree[node],
                volume_delta,
            )
            improving_idx = np.flatnonzero((gain > 0) & (label != labels[node]))
            improving_idx = improving_idx[
                np.lexsort(
                    (
                        tie_breaker[label[improving_idx]],
                        -gain[improving_idx],
                        node[improving_idx],
                    )
                )
            ]
            best_idx = improving_idx[np.diff(node[improving_idx], prepend=-1) > 0]
            best_moves.append((node[best_idx], label[best_idx], gain[best_idx]))

        node, label, gain = map(np.concatenate, zip(*best_moves))
        node_attrs = (block.nodes, block.degree, self.community, self.volume)
        columns = [
            *(values[node] for values in node_attrs),
            community_ids[label],
            volumes[label],
        ]
        proposals = pd.DataFrame(dict(zip(MOVE_COLUMNS, columns), gain=gain))
        owned_idx = np.flatnonzero(block.degree)
        expected = block.degree[owned_idx].astype(object) @ volume_without_node[
            owned_idx
        ].astype(object)
        quality = int(internal_degree.sum()) * total_weight - expected
        return proposals, quality, bool((num_candidates == num_labels).all())

    def merged_links(self) -> pa.RecordBatch:
        """Return the edges and wide basket memberships of owned nodes, mapped to communities."""
        block = self.block
        labels, community_ids = pd.factorize(self.community)
        source, target, weight = sum_by_pair(
            labels[block.source], labels[block.mate], block.weight
        )
        is_owned = block.degree[block.member] > 0
        columns = {
            "node": np.concatenate(
                [community_ids[source], block.baskets[block.basket[is_owned]]]
            ),
            "mate": np.concatenate(
                [community_ids[target], self.community[block.member[is_owned]]]
            ),
            "weight": np.concatenate([weight, block.products[is_owned]]),
        }
        return pa.record_batch(columns)


def sample_moves(
    proposals: pd.DataFrame, sweep: int, percent: int, best_node: int | None
) -> pd.DataFrame:
    """Sample `percent` of the proposed moves, seeded by `sweep` and always including `best_node`.

    Moves to a smaller community are sampled at half that rate to stop neighbours from oscillating.
    """
    is_target_larger = (
        proposals.volume
        - proposals.home_volume
        + (proposals.community > proposals.home)
    ) > 0
    buckets = hash_for_sweep(~proposals.node.to_numpy(), sweep) % 200
    return proposals[
        (buckets < percent * (1 + is_target_larger)) | (proposals.node == best_node)
    ]


def hash_for_sweep(values: np.ndarray, sweep: int) -> np.ndarray:
    """Return a distinct hash for each distinct value, seeded by `sweep`."""
    return pd.util.hash_array(pd.util.hash_array(values) + np.uint64(sweep))


def sum_by_pair(
    first: np.ndarray, second: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by two index arrays and return the sorted distinct pairs with their summed `values`."""
    keys = first.astype(np.int64) * (second.max(initial=0) + 1) + second
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return (
        first[order[starts]],
        second[order[starts]],
        np.add.reduceat(values[order], starts),
    )


def _modularity_gain(
    weight_delta: np.ndarray,
    total_weight: int,
    degree: np.ndarray,
    volume_delta: np.ndarray,
) -> np.ndarray:
    """Compute the scaled modularity gain, with the correct sign even if the products overflow."""
    approx = weight_delta * float(total_weight) - degree * volume_delta.astype(float)
    return np.where(
        np.abs(approx) < 2.0**62,
        weight_delta * total_weight - degree * volume_delta,
        approx,
    )


def _upsert(existing: pd.Series, updates: pd.Series) -> pd.Series:
    combined = pd.Series(
        np.concatenate([existing, updates]),
        np.concatenate([existing.index, updates.index]),
    )
    return combined[~combined.index.duplicated(keep="last")]


def _apply_updates(
    values: np.ndarray, keys: np.ndarray, updates: pd.Series
) -> np.ndarray:
    values = values.copy()
    indices = updates.index.get_indexer(keys)
    values[indices >= 0] = updates.to_numpy()[indices[indices >= 0]]
    return values
