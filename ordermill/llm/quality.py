"""Evaluate document quality with heuristic rules and a calibrated hashed n-gram classifier.

The rules reject documents that are too short or too repetitive; a logistic regression classifies
the rest. Its features are the relative frequencies of word unigrams and bigrams and of character
bigrams and trigrams, so scoring only averages looked-up weights and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordermill.functions.columns import to_column
from ordermill.llm.batches import (
    Words,
    slice_by_bytes,
    expand_ranges,
    lengths_to_offsets,
    mix64,
)
from ordermill.llm.frames import key_field, select_key_and_text
from ordermill.scratch import materialize, release

FEATURE_BITS = 17
BATCH_BYTES = 1 << 19
SYMBOL = r"[#*$%&|<>]"
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CALIBRATION_ONE_IN = 4
REGULARISATION = 0.02
LASSO_SHARE = 0.2
ITERATIONS = 20


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5

    def breaks_rules(self) -> Column:
        """Return a predicate on the metric columns that flags short or repetitive texts."""
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeated_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | too_repetitive


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log odds, with one weight per hashed n-gram and an intercept."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def constant(cls, n_positive: int = 0, n_negative: int = 0) -> "QualityModel":
        """Return an intercept-only model that predicts the smoothed class prior."""
        return cls(
            np.zeros(1 << FEATURE_BITS),
            float(np.log((n_positive + 1) / (n_negative + 1))),
        )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, metrics, `base_failed`, `kept` and `probability` of good quality.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (characters in
    words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in any repeated trigram). `base_failed` flags a heuristic rule failure.

    A null text has no words and is not kept. Each input row yields one output row, even with a
    duplicate or null key; other columns are ignored. Long texts are not truncated.
    """
    failed = thresholds.breaks_rules()
    probability = 1 / (1 + exp(-col("log_odds")))
    return _compute_metrics_and_log_odds(
        select_key_and_text(docs, key, text), model
    ).select(
        col("key").alias(key),
        *METRICS,
        failed.alias("base_failed"),
        (~failed & (probability >= thresholds.min_probability)).alias("kept"),
        probability.alias("probability"),
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    packed_df = docs.select(struct("*").alias("row"), to_column(text).alias("text"))
    return (
        evaluate_quality(packed_df, model, thresholds, key="row")
        .where("kept")
        .select("row.*")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit on a deterministic sample of at most `max_examples` labelled keys (1 = good, 0 = bad).

    A quarter of the sample is held out for probability calibration. Texts that fail the rules are
    excluded, since the model never decides their outcome. Null keys and invalid labels are also
    dropped. Keys are deduplicated by taking the minimum label and the minimum text. If a class is
    missing, the model is constant; with no labels at all, it keeps whatever passes the rules.
    """
    valid_labels = labels.select(
        to_column(key).alias("id"), to_column(label).cast("double").alias("label")
    )
    valid_labels = (
        valid_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .min("label")
    )
    sample = (
        valid_labels.toDF("id", "label").orderBy(xxhash64("id")).limit(max_examples)
    )
    texts = (
        select_key_and_text(docs, key, text)
        .toDF("id", "text")
        .join(broadcast(sample), "id")
    )
    texts = texts.groupBy("id", "label").agg(F.min("text").alias("text"))
    held_out = pmod(F.hash("id"), lit(CALIBRATION_ONE_IN)) == 0
    packed_df = texts.select(
        struct("label", held_out.alias("held_out"), "text").alias("key"), "text"
    )
    eligible_df = _compute_metrics_and_log_odds(
        packed_df, QualityModel.constant()
    ).where(~thresholds.breaks_rules())
    examples = materialize(
        eligible_df.select("key.*").withColumnRenamed("label", "key")
    )

    train_df = examples.where("NOT held_out").drop("held_out")
    n_positive, n_negative = train_df.selectExpr(
        "count_if(key = 1)", "count_if(key = 0)"
    ).first()
    model = QualityModel.constant(n_positive, n_negative)
    if n_positive and n_negative:
        model = _fit_logistic_regression(train_df)
        scored = _compute_metrics_and_log_odds(
            examples.where("held_out").drop("held_out"), model
        )
        scores = scored.select("log_odds", "key").toArrow()
        slope, intercept = calibrate(*(values.to_numpy() for values in scores.columns))
        model = QualityModel(slope * model.weights, slope * model.intercept + intercept)
    release(examples)
    return model


def calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on held-out log odds and smoothed labels.

    A prior shrinks the fit towards the identity transform and dominates on small samples.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    # The second derivative of the logistic loss is at most 1/4, so this step guarantees descent.
    step = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    prior = params = np.array([1.0, 0.0])
    for _ in range(500):
        errors = 0.5 + 0.5 * np.tanh(inputs @ params / 2) - targets
        params = params - step @ (inputs.T @ errors + params - prior)
    return float(params[0]), float(params[1])


def _fit_logistic_regression(examples: DataFrame) -> QualityModel:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, limit=BATCH_BYTES):
            yield pa.record_batch(
                {"label": batch["key"], "features": _vectorize_texts(batch["text"])}
            )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    estimator = LogisticRegression(
        maxIter=ITERATIONS, regParam=REGULARISATION, elasticNetParam=LASSO_SHARE
    )
    model = estimator.fit(examples.mapInArrow(featurise, schema))
    return QualityModel(model.coefficients.toArray(), model.intercept)


def _compute_metrics_and_log_odds(texts: DataFrame, model: QualityModel) -> DataFrame:
    """Compute the quality metrics and `log_odds` for each (`key`, `text`) row."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, limit=BATCH_BYTES):
            words = Words.of(batch["text"])
            log_odds = np.full(len(batch), model.intercept)
            for features, counts in _hash_ngrams(batch["text"], words):
                has_ngrams = counts > 0
                sums = np.add.reduceat(
                    model.weights[features], lengths_to_offsets(counts)[:-1][has_ngrams]
                )
                log_odds[has_ngrams] += sums / counts[has_ngrams]
            columns = [batch["key"], *_compute_metrics(batch["text"], words), log_odds]
            yield pa.record_batch(columns, ["key", *METRICS, "log_odds"])

    metric_fields = ", ".join(f"{name} long" for name in METRICS)
    return texts.mapInArrow(
        score_batches, f"{key_field(texts)}, {metric_fields}, log_odds double"
    )


def _compute_metrics(texts: pa.Array, words: Words) -> list[np.ndarray]:
    char_counts = words.sum_per_row(pc.utf8_length(words.distinct).to_numpy())
    symbol_counts = words.sum_per_row(
        pc.count_substring_regex(words.distinct, SYMBOL).to_numpy()
    )

    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.from_lists(
        line_lists, pc.not_equal(pc.ascii_trim_whitespace(line_lists.flatten()), "")
    )
    _, first_indices = np.unique(
        _factorize_pairs(lines.rows, lines.ids), return_index=True
    )
    duplicate_lines = lines.per_row - np.bincount(
        lines.rows[first_indices], minlength=len(texts)
    )

    # Word IDs are scoped to one text, so a trigram that spans two texts never matches another.
    word_ids = _factorize_pairs(words.rows, words.ids)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[np.concatenate([starts, starts + 1, starts + 2])] = True
    repeated_words = np.bincount(words.rows[is_repeated], minlength=len(texts))

    metrics = [
        words.per_row,
        char_counts,
        symbol_counts,
        duplicate_lines,
        repeated_words,
    ]
    return [values.astype(np.int64) for values in metrics]


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode (`left`, `right`) pairs as dense integer IDs."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _hash_ngrams(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per n-gram type, the feature index of each occurrence and the count per text."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    ngram_specs = (
        (words.hashes(), words.per_row, (1, 2)),
        (code_points, pc.utf8_length(texts).to_numpy(), (2, 3)),
    )
    for tokens, lengths, orders in ngram_specs:
        for order in orders:
            multipliers = mix64(np.arange(order) + 16 * order) | np.uint64(1)
            n_windows = max(len(tokens) - order + 1, 0)
            hashes = sum(
                tokens[i : i + n_windows] * multiplier
                for i, multiplier in enumerate(multipliers)
            )
            counts = np.maximum(lengths - order + 1, 0)
            valid_hashes = hashes[
                expand_ranges(lengths_to_offsets(lengths)[:-1], counts)
            ]
            yield (valid_hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64), counts


def _vectorize_texts(texts: pa.Array) -> pa.Array:
    """Encode each text's n-gram frequencies as a Spark ML sparse vector."""
    flat_indices, frequencies = [], []
    for features, counts in _hash_ngrams(texts, Words.of(texts)):
        rows = np.repeat(np.arange(len(texts)), counts)
        flat_indices.append(rows << FEATURE_BITS | features)
        frequencies.append(1 / counts[rows])
    flat_indices, inverse = np.unique(np.concatenate(flat_indices), return_inverse=True)
    offsets = np.searchsorted(
        flat_indices >> FEATURE_BITS, np.arange(len(texts) + 1)
    ).astype(np.int32)
    field_arrays = [
        pa.array(np.zeros(len(texts), np.int8)),
        pa.array(np.full(len(texts), 1 << FEATURE_BITS, np.int32)),
        pa.ListArray.from_arrays(
            offsets, (flat_indices % (1 << FEATURE_BITS)).astype(np.int32)
        ),
        pa.ListArray.from_arrays(
            offsets, np.bincount(inverse, np.concatenate(frequencies)).astype(float)
        ),
    ]
    schema = VectorUDT.sqlType()
    return pa.StructArray.from_arrays(field_arrays, schema.names).cast(
        to_arrow_type(schema)
    )
