"""Tests for subword segmentation sampling: distribution, determinism and round-trip decoding."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ordermill.llm.piece_lattice import PieceLattice
from ordermill.llm.pieces import decode_pieces, encode_pieces
from ordermill.llm.queries import PIECE_MODEL, sampled_pieces, tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(PIECE_MODEL)


def test_texts_round_trip_through_decode_pieces_and_sentencepiece(spark, model):
    rng = random.Random(12)
    random_texts = [
        "".join(rng.choices([*EDGE_CASE_TEXTS[1:], " ", "ﬁ①"], k=5)) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ",
        " " * 100,
        "a" * 20_000,
        generate_text(rng, 300_000),
    ]
    records = [*enumerate(texts), (None, "no id"), (3, "one")]
    encoded = encode_pieces(documents(spark, records), model)
    expected = [(key, text or "") for key, text in records]
    assert_same_rows(decode_pieces(encoded, model), expected)
    processor = SentencePieceProcessor(model_file=model)
    encoded_rows = rows(encoded)
    decoded = [
        (key, processor.decode(ids) if ids else "") for key, ids, *_ in encoded_rows
    ]
    assert_same_rows(decoded, expected)
    assert all(
        round_trip and count == len(ids) for _, ids, count, round_trip in encoded_rows
    )


def test_sampled_segmentations_match_exact_distribution(model):
    lattice = PieceLattice.load(model, alpha=0.2)
    processor = SentencePieceProcessor(model_file=model)

    def enumerate_segmentations(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := processor.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *suffix_ids)
                    for suffix_ids in enumerate_segmentations(text[end:])
                )

    segmentations = enumerate_segmentations("▁there▁is")
    weights = {
        ids: math.exp(lattice.log_weights[list(ids)].sum()) for ids in segmentations
    }
    num_samples = 60_000
    sampled = lattice.sample(
        pa.array(["there is"] * num_samples), np.arange(num_samples)
    )
    counts = Counter(map(tuple, sampled.to_pylist()))
    total_weight = sum(weights.values())
    assert counts.keys() <= weights.keys() and len(counts) > 30
    assert (
        sum(
            abs(counts[s] / num_samples - weight / total_weight)
            for s, weight in weights.items()
        )
        < 0.03
    )


def test_sampling_depends_only_on_seed_and_key(spark, model):
    text = generate_text(random.Random(13), 200)
    docs = documents(
        spark, [(key, text if key % 2 else f"other {key}") for key in range(20)]
    )
    first_run = rows(encode_pieces(docs, model).filter("doc_id % 2 = 1"))
    assert_same_rows(
        encode_pieces(docs.filter("doc_id % 2 = 1").repartition(3), model), first_run
    )
    reseeded = rows(encode_pieces(docs, model, seed=1).filter("doc_id % 2 = 1"))
    assert len({tuple(ids) for _, ids, *_ in first_run + reseeded}) == 20


def test_handles_invalid_piece_ids_and_empty_input(spark, model):
    id_lists = [None, [], [1, None, -5, 10**6, 2], [3 + 0xFF]]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    )
    assert_same_rows(decode_pieces(encoded, model), enumerate(["", "", "", "\ufffd"]))
    assert rows(encode_pieces(documents(spark, []), model)) == []
    assert rows(encode_pieces(documents(spark, [(1, None)]), model)) == [
        (1, [], 0, True)
    ]


def test_sampled_pieces_query_is_lossless(spark, typical):
    assert rows(sampled_pieces(spark, typical).select("round_trip").distinct()) == [
        (True,)
    ]
