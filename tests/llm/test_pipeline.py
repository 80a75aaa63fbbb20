"""End-to-end pipeline tests on a synthetic corpus with known duplicates and low-quality texts."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ordermill.llm.pieces import decode_pieces
from ordermill.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from ordermill.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import assert_same_rows, rows


def write_corpus(spark, data_dir, records, labels):
    docs = spark.createDataFrame(records, "doc_id long, text string, source string")
    with_clashing_columns(docs).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    clean = {key: generate_text(rng, 120) for key in range(80)} | {
        80: generate_text(rng, 30_000)
    }
    low_quality = {
        key: generate_text(rng, 120).upper().replace(" ", "!! ")
        for key in range(100, 140)
    }
    duplicates = {200: clean[0], 201: clean[1] + " and more", 202: clean[80]}
    texts = clean | low_quality | duplicates | dict(enumerate(EDGE_CASE_TEXTS, 300))
    records = [
        (key, text, ["a", "b", "c", None][key % 4]) for key, text in texts.items()
    ]
    labels = [(key, int(key in clean)) for key in [*range(60), *range(100, 130)]]
    data_dir = write_corpus(spark, tmp_path, [*records, records[5]], labels)

    outputs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    docs, filtered, deduplicated, mixed, encoded = outputs
    assert filtered.columns == deduplicated.columns == mixed.columns == docs.columns
    assert_same_rows(filtered.select("doc_id"), zip([*clean, *duplicates, 5]))
    assert_same_rows(deduplicated.select("doc_id"), zip(clean))
    sampled = rows(mixed.select("doc_id", "text"))
    assert max(Counter(sampled).values()) == 2 and set(sampled) <= set(clean.items())
    assert_same_rows(decode_pieces(encoded, tokenizer_file(PIECE_MODEL)), sampled)


@pytest.mark.parametrize("records", [[], [(None, None, None)]])
def test_corpus_without_valid_documents_returns_no_rows(spark, tmp_path, records):
    assert (
        rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, records, [])))
        == []
    )
