"""Tests for hot rows (heavily duplicated full rows). All texts and pages are synthetic."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length, lit, spark_partition_id

from ordermill.llm import html_extraction, language_model
from ordermill.llm.floods import COPIES_PER_BLOCK, explode_copies, split_hot_rows
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, rows


def test_merges_only_duplicates_above_threshold(spark):
    regular_rows = [(1, "ab"), (1, "ab"), (2, "abc"), (3, "x" * 99), (None, None)]
    records = [*regular_rows, *[(None, "abc")] * 4, *[(1, "abc")] * 30]
    df = spark.createDataFrame(records, "key long, text string")
    result = split_hot_rows(df, length("text"), 10)
    assert_same_rows(result.merged, [(None, "abc", 4), (1, "abc", 30)])
    assert_same_rows(result.others, regular_rows)
    assert split_hot_rows(df, length("text"), 90) is None
    assert split_hot_rows(df.limit(0), length("text"), 0) is None


def test_exploded_copies_are_numbered_consecutively_and_spread_across_partitions(spark):
    counts = [1, COPIES_PER_BLOCK, 40 * COPIES_PER_BLOCK + 1]
    copies = explode_copies(
        spark.createDataFrame(list(enumerate(counts)), "key long, copies long")
    )
    summary = copies.groupBy("key").agg(
        F.count("*"), count_distinct("copy"), F.max("copy")
    )
    assert_same_rows(summary, [(key, n, n, n - 1) for key, n in enumerate(counts)])
    partition_counts = rows(copies.groupBy(spark_partition_id()).count())
    assert max(count for _, count in partition_counts) < sum(counts) / 3


def test_hot_page_is_extracted_once_and_duplicates_are_preserved(spark, monkeypatch):
    rng = random.Random(1)
    original_extract = html_extraction._extract_in_cohorts
    page_counts = []

    def extract_spy(pages, cohort_bytes):
        page_counts.append(pages.count())
        return original_extract(pages, cohort_bytes)

    monkeypatch.setattr(html_extraction, "_extract_in_cohorts", extract_spy)
    articles = [(n, f"https://a.example/{n}", generate_text(rng, 30)) for n in range(6)]
    articles += [articles[0]] * 5_000 + [articles[1]] + [(None, None, "")] * 200
    layout = "<nav>Home</nav><div><p>{}</p></div><footer>Imprint</footer>"
    records = [
        (key, url, layout.format(text) if text else None) for key, url, text in articles
    ]
    pages = spark.createDataFrame(records, "page_id long, url string, html string")
    extracted = html_extraction.extract_articles(with_clashing_columns(pages))
    assert extracted.columns == ["page_id", "url", "text"]
    assert Counter(map(tuple, extracted.collect())) == Counter(articles)
    assert page_counts == [8]


def test_hot_text_is_spread_across_training_shards_deterministically(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_train = language_model._learn_side_by_side
    shard_row_counts = []

    def train_spy(texts, model, shards):
        shard_row_counts.extend(
            count for _, count in rows(texts.groupBy("shard").count())
        )
        return original_train(texts, model, shards)

    def collect_scores(docs):
        scored = language_model.score_texts(docs, lit(False), shard_tokens=2_000)
        return scored.orderBy("doc_id").collect()

    monkeypatch.setattr(language_model, "_learn_side_by_side", train_spy)
    records = [(n, generate_text(rng, 9)) for n in range(100)] + [
        (None, generate_text(rng, 9))
    ] * 1_000
    first_run = collect_scores(documents(spark, records))
    assert len(first_run) == sum(shard_row_counts) == len(records)
    assert max(shard_row_counts) < len(records) / 4
    second_run = collect_scores(documents(spark, records[::-1]).repartition(3))
    assert all(
        math.isclose(a.score, b.score, rel_tol=1e-6)
        for a, b in zip(first_run, second_run)
    )
