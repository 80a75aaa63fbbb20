"""Tests for the approximate nearest-neighbour graph index against brute-force search."""

import numpy as np
import pytest

from ordermill.llm import proximity_graph
from ordermill.llm.neighbours import build_index, measure_recall, search_index
from ordermill.llm.proximity_graph import GraphSettings
from ordermill.llm.queries import nearest_neighbours, read_table
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, rows


def table(spark, records):
    schema = "vec_id long, embedding array<double>"
    return with_clashing_columns(spark.createDataFrame(records, schema))


def find_exact_neighbours(vectors, queries, top_k):
    for query in queries:
        candidates = [
            k for k in vectors if k != query and len(vectors[k]) == len(vectors[query])
        ]
        scored = sorted(
            (-float(np.dot(vectors[query], vectors[key])), key) for key in candidates
        )
        yield from (
            (query, n + 1, key, -score) for n, (score, key) in enumerate(scored[:top_k])
        )


def test_nearest_neighbours_query_has_high_recall_and_exact_scores(spark, large):
    input_rows = rows(
        read_table(spark, large, "embeddings").select("vec_id", "embedding")
    )
    vectors = {key: np.array(vector) for key, vector in input_rows}
    expected = {
        (q, k)
        for q, _, k, _ in find_exact_neighbours(
            vectors, [k for k in vectors if k % 20 == 0], 20
        )
    }
    actual = rows(nearest_neighbours(spark, large))
    assert len(actual) == len(expected)
    assert len(expected & {(query, key) for query, _, key, _ in actual}) >= 0.98 * len(
        expected
    )
    assert all(
        score == pytest.approx(vectors[q] @ vectors[k], 1e-12)
        for q, _, k, score in actual
    )


@pytest.mark.parametrize("shape", ["uneven lengths", "tight clusters"])
def test_single_graph_has_high_recall_without_visiting_most_nodes(shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2_500, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (len(vectors), 1))
    else:
        vectors = vectors[rng.integers(12, size=len(vectors))] + 0.05 * vectors
    graph, entry_points = proximity_graph.build(vectors, GraphSettings())
    queries = proximity_graph.normalize_vectors(vectors[:100])
    points = proximity_graph.as_points(vectors)
    visited = proximity_graph.search(points, graph, entry_points, queries, 64)
    exact_neighbours = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, candidates)
                for expected, candidates in zip(exact_neighbours, visited)
            ]
        )
        >= 0.95
    )
    assert len(entry_points) + visited.shape[1] < len(vectors) / 10


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_key(spark):
    rng = np.random.default_rng(4)
    vectors = {key: rng.integers(1, 4, 3).astype(float).tolist() for key in range(90)}
    vectors |= {key: [3.0, 3.0, 3.0] for key in range(100, 160)}
    vectors |= {200: [1.0], 201: [-2.0], 202: [-1e150, 0.0, 0.0], 203: [5.0, 5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [np.nan] * 3,
        [1.0, 1.0, -np.inf],
    ]
    records = [
        *vectors.items(),
        *enumerate(invalid_vectors, 300),
        (None, [9.0] * 3),
        (7, vectors[7]),
    ]
    embeddings = table(spark, records)
    actual = search_index(
        build_index(embeddings, shard_rows=60), embeddings, 5, block_rows=100
    )
    assert_same_rows(actual, find_exact_neighbours(vectors, vectors, 5))


def test_recall_is_measured_against_exact_neighbours(spark):
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(400, 24)).tolist()))
    low_recall_settings = GraphSettings(degree=4, build_beam=4, search_beam=4)
    embeddings = table(spark, list(vectors.items()))
    index = build_index(embeddings, low_recall_settings)
    queries = embeddings.filter("vec_id < 50")
    expected = {
        (query, key)
        for query, _, key, _ in find_exact_neighbours(vectors, range(50), 5)
    }
    actual = {
        (query, key)
        for query, _, key, _ in rows(
            search_index(index, queries, 5, low_recall_settings)
        )
    }
    assert 0 < len(expected & actual) < len(expected)
    assert measure_recall(index, queries, 5, low_recall_settings) == pytest.approx(
        len(expected & actual) / len(expected)
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert rows(search_index(build_index(empty_df), single_row_df)) == []
    assert rows(search_index(build_index(single_row_df), empty_df)) == []


@pytest.mark.parametrize("spread", [1, 0.01])
def test_deduplicates_neighbours_by_key(spark, spread):
    vectors = np.random.default_rng(8).normal(size=(300, 8))
    vectors[:100] = vectors[100] + spread * vectors[:100]
    keys = np.array([0] * 100 + list(range(1, 201)))
    records = list(zip(keys.tolist(), vectors.tolist()))
    expected = []
    for query, vector in (records[0], records[100]):
        scores = vectors @ vector
        ranked = sorted(
            (-scores[keys == key].max(), key) for key in range(201) if key != query
        )
        expected += [
            (query, n + 1, key, -float(score))
            for n, (score, key) in enumerate(ranked[:20])
        ]
    queries = table(spark, [records[0], records[100]])
    assert_same_rows(
        search_index(build_index(table(spark, records)), queries), expected
    )
