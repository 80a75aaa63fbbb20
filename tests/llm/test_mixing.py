"""Tests for source mixing: hand-computed water-filling allocations and sampling accuracy."""

import pytest

from ordermill.llm import mixing
from ordermill.llm.mixing import cyclic_weights, named_weights, plan_mix
from ordermill.llm.queries import read_table, source_mix, training_mix
from tests.llm.corpora import with_clashing_columns, words
from tests.support import assert_same_rows, get_physical_plan, rows


def make_corpus(spark, records):
    schema = "doc_id long, source string, text string"
    return with_clashing_columns(spark.createDataFrame(records, schema).coalesce(2))


def make_one_word_documents(spark, counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return make_corpus(
        spark, [(doc_id, source, "word") for doc_id, source in enumerate(sources)]
    )


def get_source_targets(mix):
    return dict(rows(mix.sources.select("source", "target")))


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # B is capped at 40 of the 1,500 words. Redistributing its excess pushes the null source
    # over its cap of 600, leaving 860 words to split 2:1 between the other sources.
    mix = training_mix(
        make_one_word_documents(spark, {"B": 20, "a": 340, "é": 340, None: 300})
    )
    assert get_source_targets(mix) == pytest.approx(
        {"B": 40, "a": 1720 / 3, "é": 860 / 3, None: 600}
    )
    sampled_counts = mix.documents().groupBy("source").count()
    assert_same_rows(sampled_counts, [("B", 40), ("a", 573), ("é", 287), (None, 600)])


def test_weighted_sources_are_capped_when_budget_exceeds_all_caps(spark):
    docs = make_one_word_documents(spark, {"a": 4, "b": 6, "unlisted": 5})
    mix = plan_mix(
        docs, named_weights({"a": 1, "b": 9}), budget_share=10, max_epochs=2.5
    )
    assert get_source_targets(mix) == {"a": 10, "b": 15, "unlisted": 0}
    assert mix.documents().count() == 25


def test_mix_handles_edge_case_rows_and_is_unchanged_without_broadcast(
    spark, spread_out, monkeypatch
):
    records = [
        (1, "a", None),
        (2, "a", " "),
        (None, "b", "x y"),
        (5, "c", "w " * 300_000),
    ]
    records += [(9, None, "same\trow")] * 2 + [
        (n, "b", "x " * n) for n in range(10, 60)
    ]
    docs = make_corpus(spark, records)
    mix = plan_mix(docs, cyclic_weights([1, 2]), budget_share=0.004)
    decisions = rows(mix.decisions())
    assert_same_rows(
        [row[:3] for row in decisions], [(k, s, len(words(t))) for k, s, t in records]
    )
    assert mix.documents().columns == docs.columns
    assert mix.documents().count() == sum(row[-1] for row in decisions)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    mix_without_broadcast = plan_mix(
        docs.repartition(5), cyclic_weights([1, 2]), budget_share=0.004
    )
    assert_same_rows(mix_without_broadcast.decisions(), decisions)


def test_rows_with_duplicate_or_null_keys_are_sampled_individually(spark):
    docs = make_corpus(spark, [((None, 7)[i % 2], "a", f"w{i}") for i in range(400)])
    assert (
        plan_mix(docs, named_weights({"a": 1}), budget_share=0.3).documents().count()
        == 120
    )


def test_each_source_is_within_half_a_document_of_target(spark, typical):
    result = source_mix(spark, typical)
    mixed = result.join(read_table(spark, typical, "documents"), "doc_id").toPandas()
    sources = mixed.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert sources.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (mixed.taken <= 2 * mixed["size"]).all()
    assert "Python" not in get_physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert rows(training_mix(make_corpus(spark, [])).documents()) == []
