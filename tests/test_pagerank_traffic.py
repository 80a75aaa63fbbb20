"""Test the shuffle volume of PageRank iterations."""

from ordermill.graph import network, pagerank
from tests.support import rows, measure_shuffle_bytes
from tests.test_graph import assert_is_pagerank


def test_additional_iterations_do_not_reshuffle_baskets(spark, spread_out, monkeypatch):
    monkeypatch.setattr(network, "MIN_BLOCK_LINKS", 25)
    # Many orders repeat the edges of a single path graph, on which PageRank converges slowly.
    items = spark.range(40_000).selectExpr(
        "string(id DIV 2) AS order_id", "string(id DIV 2 % 40 + id % 2) AS product_id"
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: pagerank.product_pagerank(items, tolerance=0.5)
    )
    results = []
    converged_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(pagerank.product_pagerank(items))
    )
    assert converged_bytes - baseline_bytes < 10 * 40_000
    assert_is_pagerank(*results, rows(items))
