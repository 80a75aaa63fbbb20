"""Tests for the language model: exact counts, normalised probabilities and held-out performance."""

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ordermill.llm import language_model
from ordermill.llm.language_model import (
    SUFFIX_BUCKETS,
    TRAINING_ROUNDS,
    _learn_side_by_side,
    score_texts,
)
from ordermill.llm.log_bilinear import (
    CONTEXT_SIZE,
    DIMENSIONS,
    END_TOKEN,
    NOISE_TABLE_SIZE,
    LogBilinear,
    _add_rows,
)
from ordermill.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower, generate_text, words
from tests.support import (
    assert_same_rows,
    find_leaked_shuffle_files,
    rows,
    list_shuffle_files,
    measure_shuffle_bytes,
)


def compute_reference_unigram_scores(records, is_held_out):
    tokenized = [(key, [*words(lower(text)), None]) for key, text in records]
    counts = Counter(
        token for key, tokens in tokenized if not is_held_out(key) for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    for key, tokens in tokenized:
        score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield key, is_held_out(key), len(tokens), sum(
            t in counts for t in tokens
        ), counts.total(), score


def make_random_model(vocab_size):
    model = LogBilinear.untrained(1e6 / np.arange(1, 1 + vocab_size), seed=0)
    params = (
        np.random.default_rng(9)
        .normal(0, 0.3, model.parameters.shape)
        .astype(np.float32)
    )
    return replace(model, parameters=params)


def compute_reference_log_probabilities(model, tokens):
    input_embeddings, output_embeddings, context_weights = (
        matrix.astype(float) for matrix in model._matrices()
    )
    (classes, class_priors), context = model._classes(), [END_TOKEN] * CONTEXT_SIZE
    for token in tokens:
        weights = np.exp(
            output_embeddings @ (input_embeddings[context].ravel() @ context_weights)
        )
        weights *= np.concatenate([model.shares, class_priors])
        (token_weights, class_weights), class_id = (
            np.split(weights, [len(input_embeddings)]),
            classes[token],
        )
        prob_given_class = (
            token_weights[token] / token_weights[classes == class_id].sum()
        )
        yield math.log(prob_given_class * class_weights[class_id] / class_weights.sum())
        context = [token, *context[:-1]]


def test_counts_are_exact_and_scores_are_independent_of_partitioning(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 60) for _ in range(80)),
        "z" * 500,
        generate_text(rng, 40_000),
    ]
    records = [*enumerate(texts), (4, "ONE"), (None, "z" * 500)]
    docs = documents(spark, records)
    held_out = col("doc_id") % 3 == 0
    small_limits = {"own_tokens": 100, "shard_tokens": 9_000}
    actual = rows(score_texts(docs, held_out, broadcast_words=300, **small_limits))
    expected = compute_reference_unigram_scores(
        records, lambda key: key is not None and key % 3 == 0
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row[-1] < 0 for row in actual)
    assert_same_rows(score_texts(docs.repartition(3), held_out, **small_limits), actual)


def test_hot_word_too_long_to_broadcast_is_counted_exactly(spark, spread_out):
    records = [
        (key, f"w{key % 7} {'=' * 60} {'x' * (41 + key % 150)}") for key in range(300)
    ]
    scored = score_texts(documents(spark, records), col("doc_id") < 20).drop("score")
    assert_same_rows(
        scored, compute_reference_unigram_scores(records, lambda key: key < 20)
    )


def test_model_learns_word_order_and_probabilities_sum_to_one():
    rng, vocab_size = np.random.default_rng(6), 60
    tokens = (np.cumsum(rng.integers(1, 3, 300_000)) % vocab_size).astype(np.uint16)
    model = LogBilinear.untrained(np.bincount(tokens) + 1.0, seed=0)
    model = replace(
        model, parameters=model.learn(tokens[1_000:], np.array([299_000]), seed=0)
    )
    assert model.log_probabilities(
        tokens[:1_000], np.array([1_000])
    ).mean() > -math.log(6)
    continuations = np.array(
        [[7, 8, 10, next_token] for next_token in range(vocab_size)], np.uint16
    )
    log_probs = model.log_probabilities(continuations.ravel(), np.full(vocab_size, 4))
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, typical):
    held_out = language_model_scores(spark, typical).where("held_out").toPandas()
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_every_frequent_word_has_dedicated_embedding(spark, monkeypatch):
    num_words = 70_000
    original_untrained = LogBilinear.untrained
    vocab_sizes = []

    def untrained_spy(counts, seed):
        vocab_sizes.append(len(counts))
        return original_untrained(counts, seed)

    monkeypatch.setattr(LogBilinear, "untrained", untrained_spy)
    text = " ".join(f"w{i}" for i in range(num_words))
    scored = score_texts(
        documents(spark, [(key, text) for key in range(8)]), lit(False)
    )
    assert all(-math.inf < row.score < 0 for row in scored.collect())
    assert vocab_sizes == [1 + SUFFIX_BUCKETS + num_words]


def test_shard_averaging_keeps_shuffle_size_close_to_update_size(spark):
    vocab_size, models = 20_000, []
    model = LogBilinear.untrained(np.ones(vocab_size), seed=0)
    shards = [
        np.random.default_rng(n).permutation(vocab_size).astype(np.uint32)
        for n in range(2)
    ]
    texts = spark.createDataFrame(
        [(tokens.tobytes(), n, n) for n, tokens in enumerate(shards)],
        ["tokens", "draw", "shard"],
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: models.append(_learn_side_by_side(texts, model, 2))
    )
    shard_params = np.array(
        [
            model.learn(tokens, np.array([vocab_size]), n)
            for n, tokens in enumerate(shards)
        ]
    )
    np.testing.assert_allclose(
        models[0].parameters, shard_params.mean(axis=0), atol=1e-6
    )
    num_updated_rows = (
        (shard_params != model.parameters).reshape(-1, DIMENSIONS).any(axis=1).sum()
    )
    assert shuffle_bytes < 1.2 * 4 * DIMENSIONS * num_updated_rows


def test_completed_steps_do_not_leak_shuffle_files(spark, spread_out, monkeypatch):
    rng = random.Random(7)
    existing_files = list_shuffle_files(spark)
    leak_counts = []

    def train_spy(texts, model, shards):
        leak_counts.append(len(find_leaked_shuffle_files(spark, existing_files)))
        return _learn_side_by_side(texts, model, shards)

    monkeypatch.setattr(language_model, "_learn_side_by_side", train_spy)
    docs = documents(spark, [(key, generate_text(rng, 59)) for key in range(200)])
    original_conf = spark.conf.getAll
    scored = score_texts(docs, lit(False), broadcast_words=100, shard_tokens=2_000)
    leak_counts.append(len(find_leaked_shuffle_files(spark, existing_files)))
    assert leak_counts == [0] * (TRAINING_ROUNDS + 1)
    assert spark.conf.getAll == original_conf
    # The result's shuffle files are retained because it may be read again.
    assert len(rows(scored)) == 200 and find_leaked_shuffle_files(spark, existing_files)


def test_add_rows_accumulates_updates_for_duplicate_indices():
    rng = np.random.default_rng(8)
    row_indices = np.array([[4, 0], [4, 4], [2, 0]], np.uint32)
    steps = rng.random(row_indices.shape, np.float32)
    directions = rng.random((6, DIMENSIONS), np.float32)
    matrix, expected = np.ones((2, 5, DIMENSIONS), np.float32)
    _add_rows(matrix, row_indices, steps, directions)
    for row, step, vector in zip(row_indices.ravel(), steps.ravel(), directions):
        expected[row] += step * vector
    np.testing.assert_array_equal(matrix, expected)


def test_softmax_is_numerically_stable_for_large_logits():
    vocab_size = 60
    model = LogBilinear.untrained(np.arange(1.0, 1 + vocab_size), seed=0)
    large_params = (
        np.random.default_rng(1).normal(0, 2, model.parameters.shape).astype(np.float32)
    )
    continuations = np.array(
        [[7, 8, 10, next_token] for next_token in range(vocab_size)], np.uint16
    )
    model = replace(model, parameters=large_params)
    log_probs = model.log_probabilities(continuations.ravel(), np.full(vocab_size, 4))
    assert np.isfinite(log_probs).all() and np.exp(
        log_probs[3::4]
    ).sum() == pytest.approx(1, abs=1e-3)


def test_scoring_uses_float32_matmul_and_matches_full_softmax():
    matmul_dtypes = set()

    class MatmulSpyArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *operands, **kwargs):
            result = getattr(ufunc, method)(*map(np.asarray, operands), **kwargs)
            if ufunc is np.matmul:
                matmul_dtypes.add(result.dtype.name)
            return result

    model = make_random_model(3_000)
    tokens = np.random.default_rng(10).integers(3_000, size=700)
    instrumented_model = replace(
        model, parameters=model.parameters.view(MatmulSpyArray)
    )
    log_probs = instrumented_model.log_probabilities(tokens, np.array([len(tokens)]))
    np.testing.assert_allclose(
        log_probs,
        list(compute_reference_log_probabilities(model, tokens)),
        rtol=0,
        atol=1e-5,
    )
    assert matmul_dtypes == {"float32"}


def test_batched_and_unbatched_scores_are_identical():
    model = make_random_model(3_000)
    lengths = np.array([1, 15, 0, 16, 17, 600_000, 333])
    tokens = np.random.default_rng(11).integers(
        3_000, size=lengths.sum(), dtype=np.uint32
    )
    texts = np.split(tokens, np.cumsum(lengths)[:-1])
    unbatched = [model.log_probabilities(text, np.array([len(text)])) for text in texts]
    np.testing.assert_array_equal(
        model.log_probabilities(tokens, lengths), np.concatenate(unbatched)
    )


def test_noise_tables_match_frequencies_and_are_built_without_copies():
    model = make_random_model(20_000)
    tracemalloc.start()
    try:
        tables = model._noise_tables(np.random.default_rng(12))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    classes, class_priors = model._classes()
    expected = NOISE_TABLE_SIZE * np.concatenate(
        [model.shares / class_priors[classes], class_priors]
    )
    assert (
        np.abs(np.bincount(tables.ravel(), minlength=len(expected)) - expected).max()
        <= 1
    )
    assert peak_bytes < 1.5 * tables.nbytes


def test_shared_lookup_returns_correct_ranks_per_batch():
    texts = [" b A x", "", "a\tb c " * 500_000, " ", "y b", "c " * 1_200_000, "A"]
    batches = [pa.record_batch({"text": texts})]
    vocab = ["a", "b", "c"]
    ranked_batches = list(language_model._ranked_words(batches, pa.array(vocab)))
    actual = [
        ranks[row_indices == n].tolist()
        for batch, _, row_indices, ranks in ranked_batches
        for n in range(len(batch))
    ]
    rank_by_word = {word: rank for rank, word in enumerate(vocab)}
    assert len(ranked_batches) > 1
    assert actual == [
        [rank_by_word.get(word, 3) for word in words(lower(text))] for text in texts
    ]


def test_handles_empty_training_set(spark, spread_out):
    assert rows(score_texts(documents(spark, []), lit(False))) == []
    (row,) = rows(score_texts(documents(spark, [(1, "a b")]), lit(True)))
    assert row[:-1] == (1, True, 3, 0, 0, 0.0) and row[-1] < 0
