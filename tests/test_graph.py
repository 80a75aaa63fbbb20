"""Test the graph algorithms against brute-force references built from explicit pairs."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from ordermill.graph import baskets, communities, network, pagerank, queries
from ordermill.session import changed_settings
from tests.support import assert_same_rows, connect_duckdb, rows, measure_shuffle_bytes


@pytest.fixture(params=["odd", "typical"])
def folder(request):
    if request.param == "odd":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(request.param)


def load_order_product_pairs(folder):
    return (
        connect_duckdb(folder)
        .sql("SELECT order_id, product_id FROM order_items")
        .fetchall()
    )


def load_categories(folder):
    sql = "SELECT product_id, product_category_name FROM products ORDER BY index DESC"
    return dict(connect_duckdb(folder).sql(sql).fetchall()) | {None: None}


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, member in pairs:
        if key is not None and member is not None:
            groups[key].add(member)
    return groups


def compute_edge_weights(items):
    return Counter(
        pair
        for basket in group_by_key(items).values()
        for pair in permutations(basket, 2)
    )


def compute_modularity(weights, labels):
    total, volumes = sum(weights.values()), Counter()
    for (a, _), weight in weights.items():
        volumes[labels.get(a)] += weight
    internal_weight = sum(
        w for (a, b), w in weights.items() if labels.get(a) == labels.get(b)
    )
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def assert_is_pagerank(result_df, items):
    weights = compute_edge_weights(items)
    node_index = {product: n for n, product in enumerate({a for a, _ in weights})}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in weights.items():
        adjacency[node_index[a], node_index[b]] = weight
    system_matrix = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(
        system_matrix, np.full(len(node_index), 0.15 / len(node_index))
    )
    assert {product: (count, score) for product, count, score in rows(result_df)} == {
        product: (
            np.count_nonzero(adjacency[n]),
            pytest.approx(exact_scores[n], rel=1e-3),
        )
        for product, n in node_index.items()
    }


@pytest.fixture(scope="module")
def wholesale_items():
    """Return items for overlapping multi-tile, duplicate and small baskets, plus isolated path and star graphs."""
    rng = random.Random(5)
    large = [range(300), range(200, 500), range(200, 500), range(450, 600)]
    small = [rng.sample(range(700), rng.randint(1, 4)) for _ in range(400)]
    isolated = [(n, n + 1) for n in range(800, 806)] + [
        (900, n) for n in range(901, 930)
    ]
    return [
        (f"o{o}", f"p{p}")
        for o, basket in enumerate([*large, *small, *isolated])
        for p in basket
    ]


def test_pagerank_matches_exact_solution(spark, folder):
    assert_is_pagerank(
        queries.product_pagerank(spark, folder), load_order_product_pairs(folder)
    )


def test_large_baskets_are_not_truncated(spark, wholesale_items):
    items = spark.createDataFrame(wholesale_items, "order_id string, product_id string")
    expected = [
        (a, b, n)
        for (a, b), n in compute_edge_weights(wholesale_items).items()
        if a < b and n >= 2
    ]
    pairs = baskets.products_bought_together(items).select(
        "product_a", "product_b", "baskets_both"
    )
    assert_same_rows(pairs, expected)
    assert_is_pagerank(pagerank.product_pagerank(items), wholesale_items)


def test_single_large_basket_avoids_pair_explosion(spark):
    size = 200_000
    large_basket = spark.range(size).selectExpr(
        "'all' AS order_id", "string(id) AS product_id"
    )
    items = large_basket.union(
        spark.sql("VALUES ('o', '1'), ('o', '2'), ('o', 'other')")
    )
    assert rows(baskets.products_bought_together(items)) == [("1", "2", 2, 2, 2, 1.0)]
    counts = baskets.count_neighbours(baskets.basket_members(items)).groupBy(
        "neighbour_count"
    )
    assert_same_rows(counts.count(), [(size - 1, size - 2), (size, 2), (2, 1)])


def test_overlapping_large_baskets_avoid_pair_explosion(spark):
    def make_items(order_id_expr, start, stop):
        return spark.range(start, stop).selectExpr(
            f"{order_id_expr} AS order_id", "string(id) product_id"
        )

    # Two-item baskets pair product n with product n + 100,000.
    pairs = make_items("string(id % 100000)", 0, 200_000)
    items = (
        make_items("'a'", 0, 100_000)
        .union(make_items("'b'", 50_000, 150_000))
        .union(pairs)
    )
    counts = baskets.count_neighbours(baskets.basket_members(items)).groupBy(
        "neighbour_count"
    )
    assert_same_rows(
        counts.count(), [(100_000, 100_000), (150_000, 50_000), (1, 50_000)]
    )


def test_community_modularity_is_at_least_category_baseline(spark, folder):
    actual = rows(queries.product_communities(spark, folder))
    weights = compute_edge_weights(load_order_product_pairs(folder))
    categories = load_categories(folder)
    members = group_by_key((community, product) for product, _, community, _ in actual)
    expected = [
        (p, categories.get(p), min(ids), len(ids))
        for ids in members.values()
        for p in ids
    ]
    assert_same_rows(actual, expected)
    assert sorted(row[0] for row in actual) == sorted({a for a, _ in weights})
    assert compute_modularity(
        weights, {row[0]: row[2] for row in actual}
    ) >= compute_modularity(weights, categories)


def test_louvain_recovers_planted_communities_regardless_of_partitioning(spark):
    groups = [
        [f"{letter}{n}" for n in range(size)] for letter, size in zip("abc", (6, 6, 9))
    ]
    orders = [
        groups[0],
        groups[0],
        groups[1],
        groups[1],
        groups[2],
        ["a0", "b0"],
        ["b1", "c0"],
    ]
    items = [
        (str(order_id), product)
        for order_id, basket in enumerate(orders)
        for product in basket
    ]
    members = baskets.basket_members(
        spark.createDataFrame(items, ["order_id", "product_id"])
    )
    labels = communities.louvain(members)
    actual = group_by_key((community, node) for node, community in rows(labels))
    assert sorted(map(sorted, actual.values())) == groups
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(communities.louvain(members), rows(labels))


def test_louvain_uses_exact_edge_weights_for_large_baskets(spark, wholesale_items):
    items = spark.createDataFrame(wholesale_items, "order_id string, product_id string")
    labels = dict(rows(communities.louvain(baskets.basket_members(items))))
    reference_labels = {
        f"p{n}": sum(n >= start for start in (200, 500, 800, 900)) for n in range(930)
    }
    weights = compute_edge_weights(wholesale_items)
    assert labels.keys() == {a for a, _ in weights}
    assert (
        compute_modularity(weights, labels)
        >= compute_modularity(weights, reference_labels) - 0.02
    )


def test_louvain_level_converges_to_local_optimum(spark, wholesale_items, monkeypatch):
    # An infinite gain threshold prevents a second level, so the first level's labels are returned.
    monkeypatch.setattr(communities, "MIN_MODULARITY_GAIN", np.inf)
    items = spark.createDataFrame(wholesale_items, "order_id string, product_id string")
    labels = dict(rows(communities.louvain(baskets.basket_members(items))))
    community_weights = defaultdict(Counter)
    volumes = Counter()
    for (a, b), weight in compute_edge_weights(wholesale_items).items():
        community_weights[a][labels[b]] += weight
        volumes[labels[a]] += weight
    for product, weights in community_weights.items():
        current, degree, total = labels[product], weights.total(), volumes.total()
        current_gain = weights[current] * total - degree * (volumes[current] - degree)
        assert all(
            weights[other] * total - degree * volumes[other] <= current_gain
            for other in weights
        )


def test_louvain_sweeps_with_few_moves_do_not_shuffle_graph(spark, wholesale_items):
    items = spark.createDataFrame(wholesale_items, "order_id string, product_id string")
    members = baskets.basket_members(items)
    assert measure_shuffle_bytes(
        spark, lambda: communities.louvain(members)
    ) < 200 * len(wholesale_items)


def test_louvain_is_independent_of_block_size_and_broadcast_threshold(
    spark, wholesale_items, monkeypatch
):
    monkeypatch.setattr(communities, "MIN_MODULARITY_GAIN", np.inf)
    items = spark.createDataFrame(wholesale_items, "order_id string, product_id string")
    members = baskets.basket_members(items)
    expected = rows(communities.louvain(members))
    monkeypatch.setattr(network, "MIN_BLOCK_LINKS", 700)
    monkeypatch.setattr(communities, "MAX_BROADCAST_MOVES", 150)
    assert_same_rows(communities.louvain(members), expected)


def test_category_itemsets_returns_all_frequent_itemsets(spark, folder):
    categories = load_categories(folder)
    transactions = list(
        group_by_key(
            (order, categories.get(p)) for order, p in load_order_product_pairs(folder)
        ).values()
    )
    orders_by_category = group_by_key(
        (category, n) for n, basket in enumerate(transactions) for category in basket
    )

    def mine_itemsets(prefix, orders):
        for category in sorted(orders_by_category):
            matching = orders & orders_by_category[category]
            if (not prefix or category > prefix[-1]) and len(matching) >= max(
                5, len(transactions) / 1000
            ):
                itemset = [*prefix, category]
                yield "|".join(itemset), len(itemset), len(matching), len(
                    matching
                ) / len(transactions)
                yield from mine_itemsets(itemset, matching)

    assert_same_rows(
        queries.category_itemsets(spark, folder),
        mine_itemsets([], set(range(len(transactions)))),
    )


def test_identity_groups_match_connected_components(spark, folder):
    edges = connect_duckdb(folder).sql(
        "SELECT customer_id, customer_unique_id FROM customers"
    )
    edges = edges.fetchall()
    persons_by_account = group_by_key(edges)
    accounts_by_person = group_by_key((person, account) for account, person in edges)
    expected = []
    for account in {account for account, _ in edges} - {None}:
        component, reachable = set(), {account}
        while reachable != component:
            component = reachable
            person_ids = {
                person for member in component for person in persons_by_account[member]
            }
            reachable = component.union(
                *(accounts_by_person[person] for person in person_ids)
            )
        expected.append((account, min(component), len(component), len(person_ids)))
    assert_same_rows(queries.customer_identity_groups(spark, folder), expected)
