"""Train a log-bilinear language model on a corpus and use it to score every text.

1. Count all training words. Each frequent word gets a dedicated token. Every other word maps to
   a suffix token, within which its probability is proportional to its add-one smoothed count.
2. Encode the texts as token ids. Counts of frequent words come from a size-limited broadcast and
   the rest from a join, so the vocabulary can be arbitrarily large.
3. Assign each training text to one shard of bounded size. In each training round, every task
   trains on one shard from the same starting model, and the resulting models are averaged.
4. Score the encoded texts with the final model.

Each step or round materializes a table or a model, so only its own shuffle files are on disk.
"""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from ordermill.functions.columns import to_column
from ordermill.llm.batches import (
    Words,
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from ordermill.llm.floods import explode_copies, split_hot_rows
from ordermill.llm.frames import key_field, group_by_partition_id, sanitize_text
from ordermill.llm.log_bilinear import DIMENSIONS, END_TOKEN, LogBilinear
from ordermill.operators.joins import enrich
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize, release, eager_shuffle_cleanup

SUFFIX_BUCKETS = 255
MIN_COUNT_FOR_OWN_TOKEN = 8
BROADCAST_WORDS = 250_000
MAX_BROADCAST_WORD_LENGTH = 40
SHARD_TOKENS = 2_000_000
# Duplicate rows are salted across shards once they would fill this fraction of a shard.
HOT_ROW_SHARE = 1 / 4
TRAINING_ROUNDS = 3
# Shards emit their parameter deltas in blocks of this many rows.
PARCEL_ROWS = 1 << 12
WORD_BATCH_BYTES = 6 << 20
# Every lookup rehashes all broadcast words, so amortize the cost over this much text.
LOOKUP_BYTES = 16 << 20


def score_texts(
    docs: DataFrame,
    held_out: Column,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    own_tokens: int | None = None,
    broadcast_words: int = BROADCAST_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on all rows that are not `held_out`, and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end token.
    The result has `key`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    and two log10 probabilities of the text: the add-one unigram `base_score`, and the model's
    `score`. Scores are deterministic for the same rows and seed, regardless of partitioning.

    Every sufficiently frequent broadcast word gets its own embedding, up to a limit of `own_tokens`.

    A null text is treated as empty and has only the end token. A null in `held_out` is treated as
    false. Duplicate rows and rows with null keys count in training and each produce one output row;
    other columns are ignored. With no training rows, the base score is 0 and the model is uniform.
    """
    own_tokens = broadcast_words if own_tokens is None else own_tokens
    if not 0 <= own_tokens <= broadcast_words:
        raise ValueError("own_tokens is at most broadcast_words")
    texts = docs.select(
        to_column(key).alias("key"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text(text).alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        word_counts = materialize(
            _count_words(texts.where("NOT held_out").select("text"))
        )
        vocabulary = _Vocabulary.of(word_counts, own_tokens, broadcast_words)
        encoded = _encode(texts, vocabulary).withColumn(
            "row", monotonically_increasing_id()
        )
        encoded = materialize(encoded)

        # A word that is too long to broadcast, such as a footer URL, can still be a hot join key.
        salted_words = salt_hot_keys(
            encoded.select("row", explode("unlisted").alias("word")), "word"
        )
        unlisted_stats = enrich(salted_words, word_counts, "word", "inner")
        unlisted_stats = unlisted_stats.groupBy("row").agg(
            count("*").alias("more_known"),
            F.sum(log10(col("count") + 1)).alias("more_logs"),
        )
        unlisted_stats = materialize(unlisted_stats)
        release(word_counts)

        shards = TRAINING_ROUNDS * math.ceil(
            vocabulary.total / (TRAINING_ROUNDS * shard_tokens)
        )
        model = LogBilinear.untrained(vocabulary.token_counts, seed)
        model = _train(
            _assign_shard_keys(encoded.where("NOT held_out"), seed, shard_tokens),
            model,
            shards,
        )

    scored = _score(encoded.drop("unlisted"), model, vocabulary.token_logs())
    scored = scored.join(unlisted_stats, "row", "left").fillna(
        0, ["more_known", "more_logs"]
    )
    log_normalizer = math.log10(vocabulary.total + vocabulary.distinct + 1)
    return scored.select(
        col("key").alias(key),
        "held_out",
        "n_tokens",
        expr("n_known + more_known AS n_known"),
        lit(vocabulary.total).cast("long").alias("train_tokens"),
        (expr("logs + more_logs") - col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        expr("model_logs + shared_logs + more_logs AS score"),
    )


@dataclass(frozen=True)
class _Vocabulary:
    """The frequent `words` and their `counts` in descending order, plus totals over all words.

    Token ids cover the end token, the suffix buckets and then the most frequent `words`.
    `token_counts` holds their add-one counts; each suffix bucket gets one more for unknown words.
    """

    words: pa.Array
    counts: np.ndarray
    token_counts: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(
        cls, word_counts: DataFrame, own_tokens: int, max_words: int
    ) -> "_Vocabulary":
        is_broadcastable = octet_length("word").between(1, MAX_BROADCAST_WORD_LENGTH)
        binned = word_counts.withColumn(
            "level", when(is_broadcastable, floor(8 * log2("count")))
        )
        # Safe to collect: each suffix bucket has at most 512 levels, regardless of vocabulary size.
        histogram = binned.groupBy("level", "ending").agg(
            count("*").alias("words"), F.sum("count").alias("tokens")
        )
        histogram = histogram.toArrow().to_pandas()
        cumulative_words = (
            histogram.groupby("level")["words"]
            .sum()
            .sort_index(ascending=False)
            .cumsum()
        )
        min_level = min(
            cumulative_words.index[cumulative_words <= max_words], default=math.inf
        )
        top_words = (
            binned.where(col("level") >= float(min_level)).drop("level").toArrow()
        )
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])

        top_counts = top_words["count"].to_numpy()
        dedicated_counts = (
            top_counts[top_counts >= MIN_COUNT_FOR_OWN_TOKEN][:own_tokens] + 1
        )
        suffix_counts = np.ones(1 + SUFFIX_BUCKETS)
        np.add.at(
            suffix_counts, histogram["ending"], histogram["words"] + histogram["tokens"]
        )
        np.subtract.at(
            suffix_counts,
            top_words["ending"].to_numpy()[: len(dedicated_counts)],
            dedicated_counts,
        )
        suffix_counts[END_TOKEN] = max(suffix_counts[END_TOKEN] - 1, 1)
        return cls(
            top_words["word"].combine_chunks(),
            top_counts,
            np.concatenate([suffix_counts, dedicated_counts]),
            int(histogram["tokens"].sum()),
            int(histogram["words"].sum()),
        )

    def token_logs(self) -> np.ndarray:
        """Return each token's normalization term: -log10(count) for suffix tokens, otherwise 0."""
        log_offsets = np.zeros(len(self.token_counts))
        log_offsets[1 : 1 + SUFFIX_BUCKETS] = -np.log10(
            self.token_counts[1 : 1 + SUFFIX_BUCKETS]
        )
        return log_offsets


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Map each word to a suffix token by hashing its last two characters."""
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    tokens = [
        1 + zlib.crc32(suffix.encode()) % SUFFIX_BUCKETS
        for suffix in suffixes.dictionary.tolist()
    ]
    return np.array(tokens, np.int32)[suffixes.indices.to_numpy()]


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each `word`, its suffix token (`ending`) and `count`. The empty word marks end of text."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, limit=WORD_BATCH_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"]))
            columns = {
                "word": pa.concat_arrays(
                    [words.distinct, pa.array([""], words.distinct.type)]
                ),
                "ending": np.append(
                    _hash_suffixes(words.distinct), np.int32(END_TOKEN)
                ),
                "count": np.append(np.bincount(words.ids), len(batch)),
            }
            yield pa.record_batch(columns)

    partial_counts = texts.mapInArrow(
        count_batches, "word string, ending int, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _ranked_words(
    batches: Iterator[pa.RecordBatch], top_words: pa.Array
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (batch, words, row indices, ranks in `top_words`). Missing words rank `len(top_words)`."""
    for lookup_batch in slice_by_bytes(batches, limit=LOOKUP_BYTES):
        tokenized = []
        for batch in slice_by_bytes([lookup_batch]):
            word_lists = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
            is_word = pc.not_equal(word_lists.flatten(), "")
            row_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
            tokenized.append((batch, word_lists.flatten().filter(is_word), row_indices))
        all_words = pa.chunked_array([words for _, words, _ in tokenized])
        ranks = pc.index_in(all_words, top_words).fill_null(len(top_words)).to_numpy()
        for batch, words, row_indices in tokenized:
            yield batch, words, row_indices, ranks[: len(words)].astype(np.int64)
            ranks = ranks[len(words) :]


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as `tokens`, with totals for its broadcast words and the rest in `unlisted`.

    `logs` sums log10(count + 1), and `shared_logs` does so only for words without a dedicated token.
    """
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.words, vocabulary.counts)
    )
    own_tokens = len(vocabulary.token_counts) - 1 - SUFFIX_BUCKETS
    end_count = int(vocabulary.token_counts[END_TOKEN]) - 1

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_words, counts = vocab_broadcast.value
        log_counts = np.log10(np.append(counts, 0) + 1)
        rank_to_id = np.append(
            1 + SUFFIX_BUCKETS + np.arange(own_tokens),
            _hash_suffixes(top_words[own_tokens:]),
        )
        rank_to_id = np.append(rank_to_id, END_TOKEN).astype(np.uint32)
        for batch, words, row_indices, ranks in _ranked_words(batches, top_words):
            is_broadcast = ranks < len(top_words)
            ids = rank_to_id[ranks]
            word_log_counts = log_counts[ranks]
            unlisted_words = words.filter(~is_broadcast)
            ids[~is_broadcast] = _hash_suffixes(unlisted_words)
            n_words = np.bincount(row_indices, minlength=len(batch))
            n_unlisted = np.bincount(row_indices[~is_broadcast], minlength=len(batch))
            tokens = np.insert(ids, np.cumsum(n_words), END_TOKEN)
            shared_log_sums = np.bincount(
                row_indices, word_log_counts * (ranks >= own_tokens), len(batch)
            )
            unlisted_offsets = lengths_to_offsets(n_unlisted).astype(np.int32)
            columns = {
                "key": batch["key"],
                "held_out": batch["held_out"],
                "n_known": n_words - n_unlisted + (end_count > 0),
                "logs": np.bincount(row_indices, word_log_counts, len(batch))
                + math.log10(end_count + 1),
                "shared_logs": shared_log_sums.astype(float),
                "tokens": to_binary_array(tokens, lengths_to_offsets(n_words + 1)),
                "unlisted": pa.ListArray.from_arrays(unlisted_offsets, unlisted_words),
            }
            yield pa.record_batch(columns)

    stats_fields = "held_out boolean, n_known long, logs double, shared_logs double"
    schema = (
        f"{key_field(texts)}, {stats_fields}, tokens binary, unlisted array<string>"
    )
    return texts.mapInArrow(encode_batches, schema)


def _token_ids(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(tokens)
    return data.view(np.uint32), np.diff(offsets) // 4


def _assign_shard_keys(encoded: DataFrame, seed: int, shard_tokens: int) -> DataFrame:
    """Return each text's `tokens` and shard key (`draw`), salting heavily duplicated rows."""
    keyed_texts = encoded.select(
        "tokens", xxhash64(lit(seed), "key", "tokens").alias("draw")
    )
    hot_split = split_hot_rows(
        keyed_texts, octet_length("tokens") / 4, HOT_ROW_SHARE * shard_tokens
    )
    if hot_split is None:
        return keyed_texts
    hot_rows = explode_copies(hot_split.merged)
    return hot_split.others.union(hot_rows.select("tokens", xxhash64("draw", "copy")))


def _train(keyed_texts: DataFrame, model: LogBilinear, shards: int) -> LogBilinear:
    for round_index in range(TRAINING_ROUNDS if shards else 0):
        round_texts = keyed_texts.where(
            f"pmod(draw, {TRAINING_ROUNDS}) = {round_index}"
        )
        round_texts = round_texts.withColumn(
            "shard", expr(f"pmod(draw, {shards}) DIV {TRAINING_ROUNDS}")
        )
        model = _learn_side_by_side(round_texts, model, shards // TRAINING_ROUNDS)
    return model


def _learn_side_by_side(
    texts: DataFrame, model: LogBilinear, shards: int
) -> LogBilinear:
    """Train on the shards in parallel and average their models using sparse parameter deltas.

    Each block of deltas holds a bitmap of updated parameter rows and the deltas for only those rows.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        seed = abs(shard["draw"][0].as_py())
        trained_params = model.learn(
            *_token_ids(shard["tokens"].combine_chunks()), seed
        )
        deltas = (trained_params - model.parameters).reshape(-1, DIMENSIONS)
        is_updated = deltas.any(axis=1)
        block_starts = np.arange(0, len(deltas), PARCEL_ROWS)
        bitmap = np.packbits(is_updated)
        sizes = DIMENSIONS * np.add.reduceat(is_updated, block_starts, dtype=int)
        columns = {
            "start": block_starts,
            "met": to_binary_array(bitmap, np.append(block_starts // 8, len(bitmap))),
            "changes": to_binary_array(
                deltas[is_updated].ravel(), lengths_to_offsets(sizes)
            ),
        }
        return pa.table(columns)

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta_sums = defaultdict(lambda: np.zeros((PARCEL_ROWS, DIMENSIONS)))
        shard_counts = Counter()
        for batch in batches:
            for start, bitmap, deltas in zip(
                batch["start"].tolist(), batch["met"], batch["changes"]
            ):
                updated_rows = np.flatnonzero(
                    np.unpackbits(np.frombuffer(bitmap.as_buffer(), np.uint8))
                )
                deltas = np.frombuffer(deltas.as_py(), np.float32)
                delta_sums[start][updated_rows] += deltas.reshape(-1, DIMENSIONS)
                shard_counts[start] += 1
        for start, total in delta_sums.items():
            mean = total.astype(np.float32) / shard_counts[start]
            yield pa.record_batch({"start": [start], "mean": [mean.tobytes()]})

    schema = "start long, met binary, changes binary"
    shard_deltas = group_by_partition_id(texts, "shard", shards).applyInArrow(
        train_shard, schema
    )
    block_means = (
        shard_deltas.repartition("start")
        .mapInArrow(average_deltas, "start long, mean binary")
        .toArrow()
    )
    if not len(block_means):
        return model
    mean_delta = flatten_bytes(block_means.sort_by("start")["mean"].combine_chunks())[
        0
    ].view(np.float32)
    return replace(
        model, parameters=model.parameters + mean_delta[: len(model.parameters)]
    )


def _score(
    encoded: DataFrame, model: LogBilinear, log_offsets: np.ndarray
) -> DataFrame:
    """Replace `tokens` with the token count and the sum of the tokens' log10 probabilities."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "tokens", 1 << 20):
            tokens, lengths = _token_ids(batch["tokens"])
            log_probs = (
                model.log_probabilities(tokens, lengths) / math.log(10)
                + log_offsets[tokens]
            )
            text_log_probs = np.add.reduceat(
                log_probs, lengths_to_offsets(lengths)[:-1]
            )
            output_batch = batch.drop_columns("tokens").append_column(
                "n_tokens", pa.array(lengths)
            )
            yield output_batch.append_column("model_logs", pa.array(text_log_probs))

    schema = (
        f"{encoded.drop('tokens').schema.toDDL()}, n_tokens long, model_logs double"
    )
    return encoded.mapInArrow(score_batches, schema)
