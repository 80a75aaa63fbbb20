from datetime import datetime

import pytest

from ordermill.operators import cleaning, dedup, joins, profile
from tests.support import assert_same_rows, rows

NAN = float("nan")


def test_drop_export_index_is_case_sensitive(spark):
    assert cleaning.drop_export_index(
        spark.sql("SELECT 1 AS index, 2 AS a")
    ).columns == ["a"]
    assert cleaning.drop_export_index(spark.sql("SELECT 1 AS Index")).columns == [
        "Index"
    ]
    result_df = cleaning.drop_export_index(spark.sql("SELECT 1 AS Index, 2 AS index"))
    assert (result_df.columns, rows(result_df)) == (["Index"], [(1,)])


def test_columns_are_renamed_by_position(spark):
    df = spark.sql("SELECT 1 AS a, 'x' AS A, NULL AS a")
    renamed_df = cleaning.rename_columns(df, ["b", "a", "c.d"])
    assert renamed_df.dtypes == [("b", "int"), ("a", "string"), ("c.d", "void")]
    assert rows(renamed_df) == [(1, "x", None)]
    for names in ("ab", "abcd"):
        with pytest.raises(ValueError, match="names"):
            cleaning.rename_columns(df, list(names))


def test_timestamp_columns_are_detected_by_name_with_overrides(spark):
    df = spark.createDataFrame(
        [("2020-01-02", "2020-01-02", "ann", 5, "02.01.2020")],
        "Ship_DATE string, approved_at string, updated_by string, lead_time int, due string",
    )
    day = datetime(2020, 1, 2)
    assert rows(cleaning.coerce_timestamps(df)) == [
        (day, "2020-01-02", None, 5, "02.01.2020")
    ]
    coerced_df = cleaning.coerce_timestamps(
        df,
        include=["approved_at"],
        exclude=["updated_by"],
        patterns={"due": "dd.MM.yyyy"},
    )
    assert rows(coerced_df) == [(day, day, "ann", 5, day)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_entire_first_row_and_groups_null_keys(spark, partitions):
    df = spark.createDataFrame(
        [
            (9, "late", "a"),
            (2, None, "a"),
            (5, "x", None),
            (4, "y", None),
            (7, "z", "A"),
        ],
        "index long, value string, key string",
    ).repartition(partitions)
    assert_same_rows(
        dedup.deduplicate_keep_first(df, "key"), [(None, "a"), ("y", None), ("z", "A")]
    )
    assert rows(dedup.count_duplicates(df, "key")) == [("*", 5, 5, 0), ("key", 5, 3, 2)]


def test_deduplicate_keep_first_requires_position_column(spark):
    with pytest.raises(ValueError, match="index"):
        dedup.deduplicate_keep_first(spark.range(1), "id")


def test_full_row_deduplication_treats_nan_as_null_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(0, NAN), (1, None), (2, 0.0), (3, -0.0), (4, 1.5)], "index long, value double"
    )
    deduplicated_df = dedup.drop_duplicate_rows(df)
    assert_same_rows(deduplicated_df, [(None,), (0.0,), (1.5,)])
    assert_same_rows(dedup.drop_duplicate_rows(deduplicated_df), rows(deduplicated_df))


@pytest.fixture
def sides(spark):
    left_df = spark.createDataFrame(
        [("l1", 1), ("l2", None), ("l3", 3)], "note string, key int"
    )
    right_df = spark.createDataFrame(
        [(1, "r1", 10), (1, "r2", 20), (None, "r3", 30)],
        "key int, note string, size int",
    )
    return left_df, right_df


@pytest.mark.parametrize("join", [joins.enrich, joins.enrich_from_repeats])
def test_enrich_is_null_safe_fans_out_duplicate_keys_and_suffixes_overlapping_columns(
    sides, join
):
    joined_df = join(*sides, "key")
    assert joined_df.columns == ["note_x", "key", "note_y", "size"]
    assert_same_rows(
        joined_df,
        [
            ("l1", 1, "r1", 10),
            ("l1", 1, "r2", 20),
            ("l2", None, "r3", 30),
            ("l3", 3, None, None),
        ],
    )


def test_lookup_join_does_not_match_null_keys(sides):
    assert_same_rows(
        joins.join_lookup(*sides, "key", "anti"), [("l2", None), ("l3", 3)]
    )
    assert_same_rows(joins.enrich(*sides, "key", "anti"), [("l3", 3)])


def test_operators_support_special_characters_in_column_names(spark):
    df = spark.createDataFrame(
        [(0, "k", "2020-01-02", NAN)], ["index", "a b", "due.date", "x`y"]
    )
    cleaned_df = cleaning.clean(dedup.deduplicate_keep_first(df, "a b"))
    joined_df = joins.enrich(cleaned_df, cleaned_df, "a b")
    assert joined_df.columns == ["a b", "due.date_x", "x`y_x", "due.date_y", "x`y_y"]
    assert rows(profile.profile_table(cleaned_df)) == [(1, 3, "a b,due.date,x`y", 1)]
