"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.components import find_connected_components
from ordermill.llm.jaccard import JaccardJoin
from ordermill.llm.queries import near_duplicate_groups, read_table
from ordermill.llm.shingles import compute_bitmap_signatures, build_shingle_sets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower, generate_text, words
from tests.support import assert_same_rows, rows

# Limit tiles to a few sets, and keep counting tasks small so shingles in shared passages become hot keys.
SMALL_TILE_JOIN = JaccardJoin(shingles_per_tile=1_500, shingles_per_task=2_000)


def compute_reference_shingles(text):
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def compute_reference_edges(shingle_sets):
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (
            union_size := len(left) + len(right) - overlap
        ):
            yield min(a, b), max(a, b), overlap / union_size


def compute_reference_components(records):
    labels = {key: key for key, _ in records}
    for a, b, _ in compute_reference_edges(
        [(k, compute_reference_shingles(text)) for k, text in records if k is not None]
    ):
        min_label, max_label = sorted([labels[a], labels[b]])
        labels = {
            key: min_label if label == max_label else label
            for key, label in labels.items()
        }
    return [
        (key, len(compute_reference_shingles(text)), labels[key])
        for key, text in records
    ]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(11)

    def apply_random_edits(text, num_edits):
        tokens = text.split()
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = generate_text(rng, rng.randint(0, 2))
        return " ".join(tokens)

    base_text = generate_text(rng, 130)
    shared_passage = generate_text(rng, 60)
    long_text = generate_text(rng, 5_000)
    unique_tokens = [f"n{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[apply_random_edits(base_text, rng.randint(0, 4)) for _ in range(150)],
        *[
            f"{shared_passage} {generate_text(rng, rng.randint(0, 40))}"
            for _ in range(80)
        ],
        *[" ".join(unique_tokens[start : start + 94]) for start in range(0, 200, 10)],
        *[" ".join(unique_tokens[300:stop]) for stop in (308, 309, 384, 400)],
        long_text,
        apply_random_edits(long_text, 90).upper(),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -20),
        (None, base_text),
        (-20, texts[0]),
        (7, base_text),
        (7, "one"),
    ]


@pytest.mark.parametrize(
    "join", [JaccardJoin(), SMALL_TILE_JOIN], ids=["roomy", "cramped"]
)
def test_components_match_brute_force_reference(spark, records, join):
    assert_same_rows(
        join.components(documents(spark, records)),
        compute_reference_components(records),
    )


def test_pairs_returns_all_edges_between_distinct_shingle_sets(spark, records):
    unique_records = records[:-4]
    representative_ids = {
        compute_reference_shingles(text): key for key, text in reversed(unique_records)
    }
    edges, members = SMALL_TILE_JOIN.pairs(documents(spark, unique_records))
    assert_same_rows(
        edges,
        compute_reference_edges(
            [(key, shingles) for shingles, key in representative_ids.items()]
        ),
    )
    assert_same_rows(
        members,
        [
            (k, representative_ids[compute_reference_shingles(t)] if words(t) else k)
            for k, t in unique_records
        ],
    )


def test_deduplicate_keeps_one_full_row_per_component(spark):
    records = [
        (2, "a b"),
        (1, "A  B"),
        (1, "A  B"),
        (3, None),
        (4, None),
        (None, "a b"),
    ]
    docs = documents(spark, records)
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), records[2:])


def test_near_duplicate_groups_query_matches_brute_force_reference(spark, typical):
    input_rows = rows(read_table(spark, typical, "documents").select("doc_id", "text"))
    assert_same_rows(
        near_duplicate_groups(spark, typical), compute_reference_components(input_rows)
    )


@pytest.mark.parametrize("few", [[], [(1, None)]])
def test_handles_input_without_shingles(spark, few):
    assert rows(
        JaccardJoin().components(documents(spark, few))
    ) == compute_reference_components(few)


def test_signatures_give_tight_lower_bound_on_symmetric_difference(records):
    shingles, offsets = build_shingle_sets(
        pa.array([text or "" for _, text in records[:60]]), 5
    )
    shingle_sets = np.split(shingles, offsets[1:-1])
    signatures = compute_bitmap_signatures(shingles, offsets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        difference = len(np.setxor1d(shingle_sets[a], shingle_sets[b]))
        assert (
            difference / 2
            <= np.bitwise_count(signatures[a] ^ signatures[b]).sum()
            <= difference
        )


def test_connected_components_match_for_single_and_multiple_partitions(spark):
    path = spark.range(600).selectExpr("id * 37 % 601 AS a", "(id + 1) * 37 % 601 AS b")
    star = spark.range(1_000, 1_300).selectExpr("5000L AS a", "id AS b")
    expected = [(n, 0) for n in range(601)] + [
        (n, 1_000) for n in (*range(1_000, 1_300), 5_000)
    ]
    assert_same_rows(find_connected_components(path.union(star)), expected)
    assert_same_rows(
        find_connected_components(path.union(star), links_per_task=150), expected
    )
