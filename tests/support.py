"""Helpers for comparing results."""

import csv
import math
import os
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermill.sinks.versioned import VersionedTable

# Maps each Spark type that a query may return to its DuckDB equivalent.
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def get_data_folder(name: str) -> str:
    """Return the path of a generated test dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every Parquet table in `folder`."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def copy_tables_with_transform(
    folder: str, target: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Copy every table in `folder` to `target`, applying `transform(name, table)` to each."""
    for table_path in Path(folder).glob("*.parquet"):
        pq.write_table(
            transform(table_path.stem, pq.read_table(table_path)),
            target / table_path.name,
        )
    return str(target)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
        return left == right

    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` has the same column names, types and rows as `sql` run on `folder`."""
    connection = connect_duckdb(folder)
    expected_schema = [
        column[:2] for column in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == expected_schema, expected_schema
    assert_same_rows(df, connection.sql(sql).fetchall())


def read_csv_parts(folder: Path) -> list[list[str]]:
    """Read the CSV part files in `folder` with the standard library, skipping headers."""
    records = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    return records


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. It is the final plan only once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the shuffle bytes written, from the local executor's metrics."""
    sources = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
    )
    counter = sources.head().metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    action()
    return counter.getCount() - bytes_before


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the shuffle files on the local executor's disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    names = (
        name
        for local_dir in disk_manager.localDirsString()
        for *_, files in os.walk(local_dir)
        for name in files
    )
    return {name for name in names if name.startswith("shuffle_")}


def find_leaked_shuffle_files(spark: SparkSession, baseline: set[str]) -> set[str]:
    """Return the remaining shuffle files that are not in `baseline`.

    Spark deletes shuffle files asynchronously, so this polls for up to five seconds.
    """
    deadline = time.monotonic() + 5
    while (
        remaining := list_shuffle_files(spark) - baseline
    ) and time.monotonic() < deadline:
        time.sleep(0.05)
    return remaining


@contextmanager
def failing_commit(table: str) -> Iterator[None]:
    """Inject a failure just before a commit to the versioned table in the folder named `table`."""
    original_commit = VersionedTable.commit

    def commit_or_fail(self, *args, **kwargs):
        if Path(self.location).name == table:
            raise InterruptedError(f"stopped before writing {table}")
        return original_commit(self, *args, **kwargs)

    with patch.object(VersionedTable, "commit", commit_or_fail):
        yield
