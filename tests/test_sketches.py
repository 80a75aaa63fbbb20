"""Test approximate queries against exact results."""

import math
from bisect import bisect_left, bisect_right
from functools import partial

import pytest
from pyspark.sql.functions import count_distinct

from ordermill.plans import star
from ordermill.plans.metrics import valid_delivery_days
from ordermill.sketches import estimates, queries, sampling
from ordermill.sources.folder import read_sources
from tests.support import assert_same_rows, connect_duckdb, rows


@pytest.fixture(params=["odd", "large"])
def folder(request):
    if request.param == "odd":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_cardinalities_are_within_five_percent(spark, folder):
    connection = connect_duckdb(folder)
    actual = rows(queries.approx_source_cardinality(spark, folder))
    assert len(actual) == 52
    for table, column, non_missing_count, estimate in actual:
        values = [
            value
            for (value,) in connection.sql(f"SELECT {column} FROM {table}").fetchall()
        ]
        non_missing = [
            value for value in values if value is not None and value == value
        ]
        assert non_missing_count == len(non_missing) and is_within_tolerance(
            estimate, len(set(non_missing))
        ), (table, column)


def test_empty_columns_have_zero_cardinality(spark, empty):
    assert {
        row[2:] for row in rows(queries.approx_source_cardinality(spark, empty))
    } == {(0, 0)}


def test_distinct_customers_per_period_are_within_tolerance(spark, folder):
    fact_df = star.fact_order_items(read_sources(spark, folder)).filter(
        "year_month != 'NaT'"
    )
    customers_by_group = {}
    for category, month, customer_id in rows(
        fact_df.select(
            "product_category_name_english", "year_month", "customer_id"
        ).dropna()
    ):
        for period in (month, month[:4], "all"):
            customers_by_group.setdefault((category, period), []).append(customer_id)
    actual = rows(queries.approx_distinct_customers(spark, folder))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(ids)) for key, ids in customers_by_group.items()],
    )
    assert all(
        is_within_tolerance(row[3], len(set(customers_by_group[row[:2]])))
        for row in actual
    )


def test_delivery_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    fact_df = star.fact_order_items(read_sources(spark, folder))
    days_by_month = {}
    delivery_days_df = fact_df.select(
        "year_month", valid_delivery_days().alias("days")
    ).dropna()
    for month, value in sorted(rows(delivery_days_df)):
        days_by_month.setdefault(month, []).append(value)
    actual = rows(queries.approx_delivery_quantiles(spark, folder))
    assert_same_rows(
        [row[:2] for row in actual],
        [(month, len(days)) for month, days in days_by_month.items()],
    )
    for month, count, *quantiles in actual:
        for probability, value in zip(estimates.DELIVERY_QUANTILES.values(), quantiles):
            lower_rank = bisect_left(days_by_month[month], value)
            upper_rank = bisect_right(days_by_month[month], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count <= probability + 0.005
                and upper_rank / count >= probability - 0.005
            )


def test_weighted_quantiles_scale_to_large_weights(spark):
    weighted_df = spark.range(1, 1001).selectExpr(
        "'all' AS kind", "id", "id * 1000003 AS copies"
    )
    quantiles_df = estimates.estimate_weighted_quantiles(
        weighted_df, "kind", "id", "copies", {"a": 0.25, "b": 0.81}
    )
    approx = partial(pytest.approx, abs=2)
    assert rows(quantiles_df) == [
        ("all", 500_500 * 1_000_003, approx(500), approx(900))
    ]


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, folder):
    connection = connect_duckdb(folder)
    actual = rows(queries.approx_hot_keys(spark, folder))
    for table, columns in estimates.SKEW_PRONE_COLUMNS.items():
        for column in columns:
            sql = f"SELECT {column} AS key, count(*) FROM {table} WHERE key IS NOT NULL GROUP BY 1"
            exact_counts = dict(connection.sql(sql).fetchall())
            total_count = sum(exact_counts.values())
            hot_keys = {row[2]: row[3:] for row in actual if row[:2] == (table, column)}
            assert {
                key
                for key, count in exact_counts.items()
                if count >= 0.01 * total_count
            } <= set(hot_keys)
            for key, (estimate, non_null_count) in hot_keys.items():
                assert (
                    non_null_count == total_count
                    and exact_counts[key] >= 0.005 * total_count
                )
                assert abs(estimate - exact_counts[key]) <= 0.005 * total_count


def test_sample_contains_complete_orders_at_expected_rate(spark, folder, tmp_path):
    sources = read_sources(spark, folder, *sampling.ORDER_TABLES)
    sampled_tables = sampling.write_order_sample(sources, str(tmp_path))
    sampled_ids = {row.order_id for row in sampled_tables["order_headers"].collect()}
    population_size = (
        sources["order_headers"].agg(count_distinct("order_id")).first()[0]
    )
    assert None not in sampled_ids
    assert (
        abs(len(sampled_ids) - population_size / 10)
        <= 1.2 * math.sqrt(population_size) + 1
    )
    for name, sampled_df in sampled_tables.items():
        source_rows = spark.read.parquet(f"{folder}/{name}.parquet").collect()
        assert_same_rows(
            sampled_df, [row for row in source_rows if row.order_id in sampled_ids]
        )
    assert_same_rows(
        queries.order_sample_extract(spark, folder),
        [
            row
            for row in rows(sampling.count_rows_per_order(sources))
            if row[0] in sampled_ids
        ],
    )
