"""Test query plan properties that matter at scale: skew handling, column pruning and shuffles."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from ordermill.operators.cleaning import drop_export_index
from ordermill.operators.dedup import deduplicate_keep_first
from ordermill.operators.joins import enrich, enrich_from_repeats, join_lookup
from ordermill.operators.skew import has_hot_keys, salt_hot_keys
from ordermill.plans import metrics, queries
from ordermill.plans.sales import aggregate_sales
from ordermill.plans.transform import transform
from ordermill.quality.queries import dedup_audit
from ordermill.session import changed_settings
from ordermill.sources.folder import read_sources
from ordermill.sources.schemas import PURCHASED_AT
from tests.support import assert_same_rows, get_physical_plan, rows


@pytest.fixture
def tiny_skew_threshold(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with changed_settings(spark, overrides):
        yield


@pytest.fixture
def hot_and_even(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    return skewed_df, spark.range(60_000).selectExpr(
        "id AS index", "id AS key", "id % 5 AS kind"
    )


def test_skew_join_applies_between_deduplication_and_aggregation(
    tiny_skew_threshold, hot_and_even
):
    skewed_df, uniform_df = hot_and_even
    joined_df = join_lookup(skewed_df, deduplicate_keep_first(uniform_df, "key"), "key")
    grouped_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("kind"))
    assert len(grouped_df.collect()) == 40_001
    assert "skew=true" in get_physical_plan(grouped_df)


def test_skew_join_applies_to_right_side_of_left_join(
    tiny_skew_threshold, hot_and_even
):
    skewed_df, uniform_df = hot_and_even
    joined_df = enrich_from_repeats(uniform_df, skewed_df, "key")
    assert len(joined_df.collect()) == 79_999
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture
def floods(spark):
    """Return two skewed DataFrames: a third of the keys are 0 on the left and null on the right."""
    indexed_df = spark.range(30_000, numPartitions=2).withColumnRenamed("id", "index")
    return (
        indexed_df.withColumn("key", expr("if(index % 3 = 0, 0, nullif(index, 1))")),
        indexed_df.withColumn("key", expr("if(index % 3 = 1, NULL, index)")),
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salting_preserves_join_results(spread_out, floods, how):
    salted_df = enrich(*(salt_hot_keys(df, "key") for df in floods), "key", how)
    unsalted_df = enrich(*floods, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(salted_df, rows(unsalted_df))


def test_salting_balances_partitions_with_skew_on_either_side(spread_out, floods):
    def get_partition_sizes(join_inputs):
        joined_df = enrich(*map(drop_export_index, join_inputs), "key", "inner")
        return [
            size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
        ]

    assert max(get_partition_sizes(floods)) > 10_000
    sizes = get_partition_sizes(salt_hot_keys(df, "key") for df in floods)
    assert sum(sizes) == 30_000 and max(sizes) < 8_000


def test_salted_join_matches_keys_of_different_types(spread_out, floods):
    left_df, right_df = floods
    int_key_df = right_df.withColumn("key", col("key").cast("int"))
    assert (
        enrich(salt_hot_keys(left_df, "key"), int_key_df, "key", "inner").count()
        == 30_000
    )


def test_metrics_avoid_join_explosion_on_null_keys(spark, empty):
    null_keys_df = spark.range(300_000).selectExpr("string(NULL) AS order_id")
    sources = {
        **read_sources(spark, empty),
        "order_items": null_keys_df.selectExpr(
            "*", "'p' AS product_id", "1.00 AS price"
        ),
        "order_headers": null_keys_df.selectExpr(
            "*", f"'2024-01-01' AS {PURCHASED_AT}"
        ),
    }
    revenue_df = metrics.monthly_revenue(aggregate_sales(sources, [], ["year_month"]))
    assert rows(revenue_df) == [("2024-01", 300_000**2)]
    reviews_df = null_keys_df.selectExpr("*", "4L AS review_score")
    assert rows(metrics.reviews_monthly(reviews_df, sources["order_headers"])) == [
        ("2024-01", 4.0)
    ]


def test_monthly_revenue_prunes_unused_columns(spark, typical):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(queries.monthly_revenue(spark, typical))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    scanned_columns = {tuple(re.findall(r"(\w+):", schema)) for schema in schemas}
    assert scanned_columns == {
        ("order_id", "product_id", "price", "freight_value"),
        ("order_id", PURCHASED_AT),
        ("index", "product_id", "product_category_name"),
        ("product_category_name",),
    }


def test_monthly_revenue_shuffles_each_side_by_order_id_once(
    spark, spread_out, typical
):
    plan = get_physical_plan(queries.monthly_revenue(spark, typical))
    assert (
        len(re.findall(r"Exchange hashpartitioning\((?!.*product|year_month)", plan))
        == 2
    )


def test_results_read_materialized_fact_and_audit_scans_each_table_once(spark, typical):
    for result_df in transform(read_sources(spark, typical)).values():
        assert not any("order_items" in path for path in result_df.inputFiles())
    assert get_physical_plan(dedup_audit(spark, typical)).count("FileScan") == 9


def test_hot_key_threshold_decreases_with_more_partitions(spark, spread_out):
    keys_df = spark.range(100_000).selectExpr("if(id % 200 = 0, 0, id) AS key")
    assert not has_hot_keys(keys_df, "key")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert has_hot_keys(keys_df, "key")
