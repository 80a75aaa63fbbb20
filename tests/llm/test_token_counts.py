"""Test token counts against each tokenizer library's encoding of the full text."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm.queries import read_table, token_counts, tokenizer_file
from ordermill.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, rows


def make_reference_token_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng, path = random.Random(2), tokenizer_file(name)
    fragments = [*EDGE_CASE_TEXTS[1:], *" \n\t'.1", "  ", "'s", "\u0301", "\x85", "Σ"]
    random_texts = ["".join(rng.choices(fragments, k=8)) for _ in range(1_000)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(rng, 250_000), "x" * 20_000]
    records = [*enumerate(texts), (3, "one"), (None, "no id")]
    count = make_reference_token_counter(path)
    expected = [
        (doc_id, len((text or "").encode()), count(text or ""))
        for doc_id, text in records
    ]
    assert_same_rows(count_tokens(documents(spark, records), path), expected)
    assert TokenCounter(Path(path).suffix, Path(path).read_bytes()).boundary is not None


def test_token_with_space_disables_chunking_and_truncation_is_ignored():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens(["ad hoc"])
    tokenizer.enable_truncation(2)
    assert TokenCounter(".json", tokenizer.to_str().encode()).count(["ad hoc" * 5]) == [
        5
    ]


def test_token_counts_query_flags_long_documents(spark, typical):
    count = make_reference_token_counter(tokenizer_file("word_bpe_49k.json"))
    texts = rows(read_table(spark, typical, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, len(text.encode()), n := count(text), n > 2048)
        for doc_id, text in texts
    ]
    assert_same_rows(token_counts(spark, typical), expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The invalid UTF-8 is synthetic test data.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    path = tokenizer_file("word_bpe_49k.json")
    assert rows(count_tokens(invalid_df, path)) == [
        (1, 5, make_reference_token_counter(path)("a\ufffdb"))
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json")))
        == []
    )
