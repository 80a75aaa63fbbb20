"""Test the topic model's join between messages and term totals, using synthetic reviews."""

import pytest

from ordermill.ml import topics
from tests.support import assert_same_rows, rows, measure_shuffle_bytes

MESSAGES, WORDS = 2_000, 40


@pytest.fixture
def reviews(spark):
    word_expr = "'term' || translate(string(pmod(xxhash64(id, n), 20 * n)), '0123456789', 'abcdefghij')"
    message_expr = f"array_join(transform(sequence(1, {WORDS}), n -> {word_expr}), ' ') AS review_message"
    return spark.range(MESSAGES).selectExpr(
        "id index", "'r' review_id", "5L review_score", message_expr
    )


def test_iteration_avoids_shuffling_each_frequent_term_occurrence(
    spark, spread_out, reviews
):
    one_iteration_bytes = measure_shuffle_bytes(
        spark, lambda: topics.review_topics(reviews, iterations=1)
    )
    two_iteration_bytes = measure_shuffle_bytes(
        spark, lambda: topics.review_topics(reviews, iterations=2)
    )
    assert two_iteration_bytes - one_iteration_bytes < 15 * MESSAGES * WORDS


def test_results_are_unchanged_when_terms_exceed_broadcast_limit(reviews, monkeypatch):
    expected = rows(topics.review_topics(reviews, iterations=1))
    monkeypatch.setattr(topics, "BROADCAST_BYTES", 20_000)
    assert_same_rows(topics.review_topics(reviews, iterations=1), expected)
