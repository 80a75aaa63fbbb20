"""Tests for comparing large tables that differ in a few rows."""

from ordermill.plans import compare
from tests.support import assert_same_rows, rows, measure_shuffle_bytes


def test_unchanged_rows_are_not_shuffled(spark, spread_out):
    before_df = spark.range(20_000).selectExpr("id", "sha2(string(id), 512) AS note")
    after_df = before_df.selectExpr("id", "if(id = 7, NULL, note) AS note")
    diff_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: diff_rows.extend(rows(compare.compare_tables(before_df, after_df))),
    )
    assert diff_rows == [("7", "changed", 1, 1, "note")]
    assert shuffle_bytes < 128 * 20_000


def test_keys_in_same_hash_bucket_are_compared_separately(spark, monkeypatch):
    monkeypatch.setattr(compare, "SLOTS", 1)
    before_df = spark.sql("VALUES ('same', 'a', 'b'), ('shifted', 'a', NULL)")
    after_df = spark.sql("VALUES ('same', 'a', 'b'), ('shifted', NULL, 'a')")
    expected = [("shifted", "changed", 1, 1, "col2,col3")]
    assert_same_rows(compare.compare_tables(before_df, after_df), expected)
