"""Test the recommender's shuffle volume using synthetic IDs."""

from ordermill.ml.recommendations import recommend
from tests.support import rows, measure_shuffle_bytes


def test_candidates_are_not_shuffled_individually_with_full_ids(spark, spread_out):
    purchases = spark.range(12_000).selectExpr(
        "md5(string(id DIV 6)) AS customer_id",
        "sha2(string(pmod(xxhash64(id), 500) * 6 + id % 6), 256) AS product_id",
        "timestamp_ntz'2024-01-01' AS bought_at",
    )
    results = []
    assert (
        measure_shuffle_bytes(spark, lambda: results.extend(rows(recommend(purchases))))
        < 1_500 * 12_000
    )
    assert len(results) == 10 * 2_000
