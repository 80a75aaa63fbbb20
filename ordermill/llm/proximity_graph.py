"""Build a robust-pruned directed graph over one shard of vectors and query it with beam search.

See Subramanya et al., "DiskANN" (NeurIPS 2019). Nodes are inserted in batches of doubling size, and
searches are vectorized across each batch. The inner product is not a distance metric, so the first
pass links vectors by cosine similarity. The second pass searches by inner product and adds edges to
high-norm vectors. A graph is a matrix of adjacency lists, whose last node is a padding sentinel.
"""

from dataclasses import dataclass, replace

import numpy as np

BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Pruning and beam width settings. Pruning keeps up to `degree` edges; `alpha` > 1 relaxes it."""

    degree: int = 32
    alpha: float = 1.2
    build_beam: int = 64
    search_beam: int = 128


def as_points(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors by a common factor, append a zero sentinel row and cast to float32."""
    return np.pad(vectors / np.abs(vectors).max(), ((0, 1), (0, 0))).astype(np.float32)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return the L2-normalized vectors as float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build(
    vectors: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a graph over distinct non-zero vectors, and entry nodes that can reach every node."""
    sentinel = len(vectors)
    points = as_points(vectors)
    unit_vectors = np.pad(normalize_vectors(vectors), ((0, 1), (0, 0)))
    graph = np.full((sentinel + 1, 2 * settings.degree), sentinel, np.int32)
    cosine_edges, dot_edges = np.hsplit(graph, [settings.degree * 11 // 8])

    medoid = np.argmax(unit_vectors[:-1] @ unit_vectors.mean(axis=0), keepdims=True)
    order = np.random.default_rng(0).permutation(sentinel)
    order, num_inserted = order[order != medoid], 0
    while num_inserted < len(order):
        nodes = order[num_inserted : num_inserted + min(num_inserted + 1, BATCH_SIZE)]
        candidates = search(
            unit_vectors, cosine_edges, medoid, unit_vectors[nodes], settings.build_beam
        )
        cosine_edges[nodes, : settings.degree] = prune_edges(
            unit_vectors, unit_vectors, nodes, candidates, settings
        )
        _add_reverse_edges(unit_vectors, cosine_edges, nodes, settings)
        num_inserted += len(nodes)

    by_norm_desc = np.argsort(-np.linalg.norm(points[:-1], axis=1), kind="stable")
    entry_nodes = np.union1d(by_norm_desc[: settings.degree], medoid)
    dot_settings = replace(settings, degree=dot_edges.shape[1])
    for nodes in np.split(by_norm_desc, range(BATCH_SIZE, sentinel, BATCH_SIZE)):
        candidates = search(
            points, graph, entry_nodes, unit_vectors[nodes], settings.build_beam
        )
        candidates[
            (candidates[:, :, None] == cosine_edges[nodes, None, :]).any(axis=2)
        ] = sentinel
        dot_edges[nodes] = prune_edges(
            points, unit_vectors, nodes, candidates, dot_settings
        )
    return graph, _extend_entry_points(graph, entry_nodes)


def search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the nodes expanded by each query's beam search, including the top `beam_width` seen."""
    sentinel = len(graph) - 1
    seen = np.zeros((len(queries), len(graph)), bool)
    seen[:, [*entry_nodes, sentinel]] = True
    beam = np.tile(entry_nodes, (len(queries), 1))
    scores = queries @ points[entry_nodes].T
    is_open = np.ones(beam.shape, bool)
    active, expanded = np.arange(len(queries)), []
    while len(active):
        rows = np.arange(len(active))
        best = np.where(is_open, scores, -np.inf).argmax(axis=1)
        is_open[rows, best] = False
        expanded.append(np.full(len(queries), sentinel))
        expanded[-1][active] = beam[rows, best]

        neighbours = graph[beam[rows, best]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        products = (points.take(neighbours, axis=0) @ queries[active, :, None])[..., 0]
        scores = np.hstack([scores, np.where(is_new, products, -np.inf)])
        beam = np.hstack([beam, neighbours])
        is_open = np.hstack([is_open, is_new])
        if beam.shape[1] > beam_width:
            top_idx = np.argpartition(-scores, beam_width, axis=1)[:, :beam_width]
            top_idx = top_idx + rows[:, None] * beam.shape[1]
            beam = beam.take(top_idx)
            scores = scores.take(top_idx)
            is_open = is_open.take(top_idx)
        has_open = is_open.any(axis=1)
        active = active[has_open]
        beam = beam[has_open]
        scores = scores[has_open]
        is_open = is_open[has_open]
    return np.column_stack(expanded)


def prune_edges(
    points: np.ndarray,
    unit_vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select directionally diverse edges for each node, by descending inner product of `points`.

    A candidate is pruned if a selected neighbour is `alpha` times closer to it than the node is.
    A strict pass (alpha = 1) runs first, so that the few edges leaving a tight cluster are kept.
    """
    sentinel = len(points) - 1
    candidates = np.sort(candidates, axis=1)
    is_invalid = (np.diff(candidates, prepend=-1) == 0) | (candidates == nodes[:, None])
    candidates = np.where(is_invalid, sentinel, candidates)
    products = (points[candidates] @ points[nodes, :, None])[..., 0]
    order = np.argsort(np.where(candidates == sentinel, np.inf, -products), axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    vectors = unit_vectors[candidates]
    node_dist = 1 - (vectors @ unit_vectors[nodes, :, None])[..., 0]

    # Cosine distance is half the squared Euclidean distance between unit vectors. `min_dist` is
    # each candidate's distance to the closest selected candidate that ranks above it.
    pairwise_dist = 1 - vectors @ vectors.transpose(0, 2, 1)
    min_dist = np.full(node_dist.shape, np.inf, np.float32)
    is_available = candidates != sentinel
    degrees = np.zeros(len(nodes), int)
    edges = np.full((len(nodes), settings.degree), sentinel)
    for alpha in (1, settings.alpha):
        for i in range(candidates.shape[1]):
            is_diverse = alpha**2 * min_dist[:, i] > node_dist[:, i]
            rows = np.flatnonzero(
                is_available[:, i] & is_diverse & (degrees < settings.degree)
            )
            edges[rows, degrees[rows]] = candidates[rows, i]
            degrees[rows] += 1
            is_available[rows, i] = False
            min_dist[rows, i:] = np.minimum(
                min_dist[rows, i:], pairwise_dist[rows, i, i:]
            )
    return edges


def _add_reverse_edges(
    unit_vectors: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add the reverse of each new edge in place, pruning nodes that exceed the maximum degree."""
    sentinel = len(graph) - 1
    max_degree = graph.shape[1]
    sources = np.repeat(nodes, max_degree)
    targets = graph[nodes].ravel()
    order = np.argsort(targets, kind="stable")[: np.count_nonzero(targets != sentinel)]
    sources, targets = sources[order], targets[order]
    while len(targets):
        unique_targets, group_starts, rows = np.unique(
            targets, return_index=True, return_inverse=True
        )
        slots = np.arange(len(targets)) - group_starts[rows]
        in_bounds = slots < max_degree
        reverse_edges = np.full((len(unique_targets), max_degree), sentinel)
        reverse_edges[rows[in_bounds], slots[in_bounds]] = sources[in_bounds]
        merged = np.sort(np.hstack([graph[unique_targets], reverse_edges]), axis=1)
        graph[unique_targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != sentinel)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            batch = overflow_rows[start : start + BATCH_SIZE]
            max_candidates = (merged[batch] != sentinel).sum(axis=1).max()
            edges = prune_edges(
                unit_vectors,
                unit_vectors,
                unique_targets[batch],
                merged[batch, :max_candidates],
                settings,
            )
            graph[unique_targets[batch]] = sentinel
            graph[unique_targets[batch], : settings.degree] = edges
        sources = sources[~in_bounds]
        targets = targets[~in_bounds]


def _extend_entry_points(graph: np.ndarray, entry_nodes: np.ndarray) -> np.ndarray:
    """Add entry nodes until every node is reachable."""
    visited = np.zeros(len(graph), bool)
    frontier = entry_nodes
    visited[-1] = True
    while len(frontier):
        visited[frontier] = True
        neighbours = np.unique(graph[frontier])
        frontier = neighbours[~visited[neighbours]]
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entry_nodes = np.append(entry_nodes, frontier)
    return entry_nodes
