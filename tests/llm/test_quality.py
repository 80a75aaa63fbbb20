"""Tests for quality metrics against a pure-Python reference, and the classifier on held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm.quality import (
    QualityModel,
    calibrate,
    fit_quality_model,
    evaluate_quality,
    filter_by_quality,
)
from ordermill.llm.queries import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import assert_same_rows, rows


def compute_reference_quality_result(key, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    failed = len(tokens) < 50 or 100 * num_repeated_words > 50 * len(tokens)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    metrics = (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return key, *metrics, failed, not failed


def test_metrics_and_rules_match_reference(spark):
    rng = random.Random(7)
    random_texts = [
        "".join(rng.choices("ab é#|\n\n\r ", k=rng.randint(0, 300))) for _ in range(300)
    ]
    vocab = [f"w{n}" for n in range(75)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab + vocab[:25],
        vocab[1:] + vocab[1:26],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *map(" ".join, boundary_cases),
        "a b",
        "c",
        "a b",
        "c",
        generate_text(rng, 200_000),
    ]
    records = [*enumerate(texts), (None, texts[-1]), (3, "one")]
    docs = documents(spark, records)
    expected = [compute_reference_quality_result(*record) for record in records]
    assert_same_rows(
        evaluate_quality(docs, QualityModel.constant()).drop("probability"), expected
    )
    filtered = filter_by_quality(docs, QualityModel.constant())
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, large):
    docs, labels = (read_table(spark, large, name) for name in ("documents", "labels"))
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"), max_examples=1_200)
    held_out = evaluate_quality(docs, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    held_out = held_out.where("NOT base_failed").toPandas()
    assert held_out.kept[held_out.quality == 1].mean() > 0.995
    assert held_out.kept[held_out.quality == 0].mean() < 0.05
    assert ((held_out.probability - held_out.quality) ** 2).mean() < 0.005


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(8)
    true_logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(true_logits)) < 1 / (1 + np.exp(-true_logits))).astype(
        float
    )
    assert calibrate(4 * true_logits + 2, labels) == pytest.approx(
        (0.25, -0.5), abs=0.05
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 0), (2, 1), (2, 1), (3, 0), (99, 0)]]
)
def test_falls_back_to_rules_when_training_data_lacks_a_class(spark, labels):
    rng = random.Random(9)
    docs = documents(
        spark, [(1, generate_text(rng, 80)), (2, generate_text(rng, 80)), (3, None)]
    )
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert_same_rows(filter_by_quality(docs, model).select("doc_id"), [(1,), (2,)])
    assert rows(evaluate_quality(documents(spark, []), model)) == []
