import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from ordermill import files, scratch
from ordermill.operators.dedup import deduplicate_by_max
from ordermill.quality.quarantine import split_items
from ordermill.sinks.tables import (
    Warehouse,
    create_scratch_warehouse,
    generate_database_name,
    write_jdbc,
    write_parquet,
)
from ordermill.sinks.versioned import (
    AppendOnlyTable,
    UpsertTable,
    NoCommittedVersionError,
    VersionedTable,
)
from ordermill.sources.folder import read_sources
from tests.support import assert_same_rows, rows


def test_publish_overwrites_table_and_schema_and_preserves_types(spark):
    warehouse = create_scratch_warehouse(spark)
    warehouse.publish("t", spark.range(5))
    expected = [(datetime(2018, 11, 4, 0, 30), Decimal("1.10"))]
    warehouse.publish(
        "t", spark.createDataFrame(expected, "time timestamp_ntz, amount decimal(9,2)")
    )
    assert rows(spark.sql(f"SELECT * FROM {warehouse.database}.t")) == expected


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    location = os.path.relpath(tmp_path / "my tables")
    Warehouse(spark, generate_database_name(), location).publish("t", spark.range(5))
    assert spark.read.parquet(str(tmp_path / "my tables" / "t")).count() == 5


def test_write_jdbc_overwrites_existing_tables(spark, tmp_path):
    # Spark's bundled Derby runs inside this process and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:results;create=true"
    write_jdbc({"totals": spark.range(9)}, url)
    write_jdbc(
        {"totals": spark.sql("SELECT '2017-01' AS year_month, 1.50 AS revenue")}, url
    )
    assert rows(spark.read.jdbc(url, "totals")) == [("2017-01", Decimal("1.50"))]


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(NoCommittedVersionError):
        table.latest()
    table.commit(0, spark.range(1))
    with pytest.raises(PySparkException):
        table.commit(1, spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    Path(table.path(1)).mkdir(exist_ok=True)
    Path(table.path(1), "part-0.parquet").write_text(
        "half a file, made up for the test"
    )
    assert rows(table.latest()) == [(0,)]

    table.commit(1, spark.range(5, 6))
    table.commit(1, spark.range(100))
    assert rows(table.latest()) == [(5,)]
    assert_same_rows(table.read(table.versions()), [(0,), (5,)])


def test_upsert_table_is_consistent_across_compaction(spark, tmp_path):
    def get_latest_records(df):
        return deduplicate_by_max(df, "key", ["age"])

    table = UpsertTable(
        spark, str(tmp_path), "key", get_latest_records, compact_after=2
    )
    max_age_by_key = {}
    batches = [
        [("a", 5), (None, 1)],
        [("a", 3), ("b", 1)],
        [(None, 2)],
        [],
        [("b", 4), ("b", 9)],
    ]
    for version, batch in enumerate(batches):
        upserted_df = table.upsert(
            version, spark.createDataFrame(batch, "key string, age int")
        )
        previous_rows = [
            (key, max_age_by_key[key]) for key in dict(batch) if key in max_age_by_key
        ]
        assert_same_rows(table.predecessors(upserted_df, version), previous_rows)
        for key, age in batch:
            max_age_by_key[key] = max(age, max_age_by_key.get(key, 0))
        assert_same_rows(table.read(), max_age_by_key.items())
    assert VersionedTable(spark, f"{tmp_path}/base").versions() == [3]
    assert VersionedTable(spark, f"{tmp_path}/batches").versions() == [4]


def test_replace_expires_only_old_snapshots_from_current_run(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    spark.range(1).write.parquet(table.path(0))
    for version in range(1, 6):
        table.replace(version, spark.range(version))
    assert table.versions() == [0, 3, 4, 5]


def test_append_only_table_compaction_tolerates_replays_and_interruptions(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, str(tmp_path), compact_after=3)
    for version in (0, 1, 2, 3, 3, 1, 4):
        table.append(version, spark.range(10 * version, 10 * version + 10))
    assert len(list(tmp_path.iterdir())) == 3

    with monkeypatch.context() as patch:
        patch.setattr(scratch, "remove_own", lambda *_: None)
        table.compact()
    assert_same_rows(table.read(), zip(range(50)))
    table.compact()
    table.append(4, spark.range(999))
    assert files.count_data_files(spark, str(tmp_path)) == 1
    assert_same_rows(table.read(), zip(range(50)))


def test_split_items_routes_each_row_unchanged_to_exactly_one_output(
    spark, odd, tmp_path
):
    sources = read_sources(spark, odd)
    accepted_df, quarantined_df = split_items(sources, str(tmp_path))
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")), rows(sources["order_items"])
    )


def test_scratch_uses_shared_folder_and_release_skips_external_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    external_df = write_parquet(spark.range(3), str(tmp_path))
    scratch_file = scratch_df.inputFiles()[0]
    assert scratch.shared_folder(spark).removeprefix("file:") in scratch_file
    scratch.release(scratch_df, external_df)
    assert not files.exists(spark, scratch_file)
    assert external_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
