"""Compare every exact query with its reference SQL and check its physical plan."""

import re

import pytest

from ordermill.catalog import QUERIES
from ordermill.plain_sql import plain_sql
from tests.support import assert_matches_sql, get_physical_plan

EXACT_QUERIES = [name for name, query in QUERIES.items() if plain_sql(query)]
TEXT_NORMALISING_QUERIES = ("city_spellings", "review_terms")


@pytest.mark.parametrize("tables", ["odd", "typical"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    if tables == "odd":
        request.getfixturevalue("spread_out")
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, plain_sql(QUERIES[name]), folder)

    plan = get_physical_plan(result_df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\([^,]* (ASC|DESC) ", plan
    ), "unpartitioned window"
    assert "Python" not in plan or name in TEXT_NORMALISING_QUERIES


@pytest.mark.parametrize(
    "name",
    [
        "etl_report",
        "revenue_bridge",
        "referential_integrity",
        "monthly_revenue_growth",
        "open_orders_daily",
        "customer_rfm",
        "seller_coverage",
        "fact_incremental_refresh",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), plain_sql(QUERIES[name]), empty)


@pytest.mark.parametrize(
    "name", sorted({*QUERIES} - {*EXACT_QUERIES, "approx_source_cardinality"})
)
def test_query_without_reference_sql_returns_no_rows_on_empty_tables(
    spark, empty, name
):
    assert QUERIES[name](spark, empty).collect() == []
