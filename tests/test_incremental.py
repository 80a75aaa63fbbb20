from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import dayofyear

from ordermill.catalog import QUERIES
from ordermill.incremental import queries
from ordermill.incremental.changes import split_into_batches
from ordermill.incremental.fact_store import FactStore
from ordermill.incremental.order_table import OrderTable
from ordermill.plain_sql import plain_sql
from ordermill.plans import star
from ordermill.plans.transform import RESULT_TABLES
from ordermill.sources.folder import read_sources, read_tables
from tests.odd_tables import write_tables
from tests.support import (
    copy_tables_with_transform,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    failing_commit,
    rows,
)


def test_merge_handles_out_of_order_batches_failed_commit_compaction_and_replay(
    spark, odd, tmp_path
):
    headers, changes = read_tables(spark, odd, "order_headers", "order_changes")
    table = OrderTable(spark, str(tmp_path))
    table.initialize(headers)
    oldest, middle, newest = split_into_batches(changes, dayofyear("changed_at"), 3)
    table.merge(newest)
    committed_rows = rows(table.read())
    with failing_commit("batches"), pytest.raises(InterruptedError):
        table.merge(middle)
    assert_same_rows(table.read(), committed_rows)

    table.initialize(headers.limit(0))
    for batch in (middle, oldest, middle):
        table.compact()
        table.merge(batch)
    assert_matches_sql(table.read(), plain_sql(queries.orders_upsert), odd)


def test_status_history_handles_hot_key_spanning_partitions(spark, spread_out, odd):
    history = queries.order_status_history(spark, odd)
    assert_matches_sql(history, plain_sql(queries.order_status_history), odd)


def test_run_diff_lists_keys_with_changed_sql_results(spark, odd, tmp_path):
    upserted = connect_duckdb(odd).sql(plain_sql(queries.orders_upsert)).fetchall()
    changed_orders = dict(
        connect_duckdb(odd)
        .sql("SELECT order_id, change_id FROM order_changes")
        .fetchall()
    )

    def apply_changes(name, table):
        if name != "order_headers":
            return table
        updated = [
            dict(zip(table.column_names, (0, *row)))
            for row in upserted
            if row[0] in changed_orders
        ]
        unchanged = [
            row for row in table.to_pylist() if row["order_id"] not in changed_orders
        ]
        return pa.Table.from_pylist(unchanged + updated, table.schema)

    def count_row_occurrences(folder, name):
        sql_rows = connect_duckdb(folder).sql(plain_sql(QUERIES[name])).fetchall()
        return Counter(
            tuple(round(v, 6) if type(v) is float else v for v in row)
            for row in sql_rows
        )

    expected = []
    folders = (odd, copy_tables_with_transform(odd, tmp_path, apply_changes))
    for name in RESULT_TABLES:
        before, after = runs = [
            count_row_occurrences(folder, name) for folder in folders
        ]
        for key in {row[0] for row in (before - after) + (after - before)}:
            row_counts = [
                sum(n for row, n in run.items() if row[0] == key) for run in runs
            ]
            expected.append((name, key, *row_counts))
    actual = QUERIES["etl_run_diff"](spark, odd)
    assert_same_rows(actual.drop("change_kind", "changed_columns"), expected)


def make_order_header(order_id, purchased_at):
    return (order_id, "c1", "created", purchased_at, None, None, None, None)


@pytest.fixture
def shop(spark, tmp_path):
    """Return the source tables before and after the order changes are applied.

    January's order is unchanged, February's moves to March, April's is deleted,
    and a new order is inserted in May.
    """
    items = [(f"o{n}", 1, "p1", "s1", None, Decimal(n), None) for n in range(1, 6)]
    initial_headers = [make_order_header(f"o{n}", f"2024-0{n}-01") for n in range(1, 5)]
    changes = [
        (
            1,
            "upsert",
            datetime(2025, 1, 9),
            datetime(2025, 2, 1),
            *make_order_header("o2", "2024-03-09"),
        ),
        (
            2,
            "delete",
            datetime(2025, 1, 9),
            datetime(2025, 2, 2),
            *make_order_header("o4", None),
        ),
        (
            3,
            "upsert",
            datetime(2025, 1, 1),
            datetime(2025, 2, 3),
            *make_order_header("o4", "2024-04-01"),
        ),
        (
            4,
            "upsert",
            datetime(2025, 1, 9),
            datetime(2025, 2, 4),
            *make_order_header("o5", "2024-05-01"),
        ),
    ]
    final_headers = [
        initial_headers[0],
        changes[0][4:],
        initial_headers[2],
        changes[3][4:],
    ]

    def make_sources(name, headers):
        (tmp_path / name).mkdir()
        tables = {
            "order_items": items,
            "order_headers": headers,
            "order_changes": changes,
        }
        folder = write_tables(tmp_path / name, tables)
        return read_sources(spark, folder, *star.FACT_SOURCES, "order_changes")

    return make_sources("exported", initial_headers), make_sources(
        "final", final_headers
    )


def test_refresh_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, shop, tmp_path
):
    sources, final_sources = shop
    store = FactStore(spark, str(tmp_path / "store"))
    store.build(sources)
    original_rows = rows(store.fact())

    with failing_commit("monthly_revenue"), pytest.raises(InterruptedError):
        store.refresh(sources, sources["order_changes"])
    assert_same_rows(store.fact(), original_rows)

    assert sorted(rows(store.refresh(sources, sources["order_changes"]))) == [
        ("2024-01", 1, 1, 1, 1, False),
        ("2024-02", 1, 0, 2, 0, True),
        ("2024-03", 1, 2, 3, 5, True),
        ("2024-04", 1, 0, 4, 0, True),
        ("2024-05", 0, 1, 0, 5, True),
    ]
    store.refresh(sources, sources["order_changes"])
    assert_same_rows(store.fact(), rows(star.fact_order_items(final_sources)))
    assert rows(store.monthly_revenue()) == [
        ("2024-01", 1),
        ("2024-03", 5),
        ("2024-05", 5),
    ]
    assert len(list(tmp_path.glob("store/fact_order_items/*/year_month=2024-01"))) == 1


def test_refresh_with_received_after_skips_orders_without_new_changes(
    spark, shop, tmp_path
):
    sources, final_sources = shop
    change_log = sources["order_changes"]
    store = FactStore(spark, str(tmp_path / "store"))
    store.build(sources)
    store.refresh(sources, change_log.filter("change_id <= 2"))
    months = store.refresh(sources, change_log, received_after="2025-02-02")
    assert rows(months.filter("touched").select("year_month")) == [("2024-05",)]
    assert_same_rows(store.fact(), rows(star.fact_order_items(final_sources)))
