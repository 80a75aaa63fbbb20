"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

Writing a table cuts its lineage and survives the loss of any executor. It also gives the planner
the table's true size, so later joins broadcast it only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ordermill import files
from ordermill.session import changed_settings

# IDs and other high-entropy strings take about half the space they do with Spark's default codec,
# which has no entropy coding.
PARQUET_CODEC = "zstd"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_written_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    `spark.checkpoint.dir` may be left unset only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/ordermill/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back in the `spark` session."""
    spark = spark or df.sparkSession
    path = new_folder(spark, "table")
    df.write.parquet(path, compression=PARQUET_CODEC)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize` in this run; ignore other DataFrames."""
    for table in tables:
        path = _materialized_paths.pop(table, None)
        if path is not None:
            file_system, hadoop_path = files.get_fs_and_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)


def register_written_folder(folder: str) -> None:
    """Record that this process has just written the Parquet table in `folder`."""
    _written_folders.add(folder)


def remove_own(spark: SparkSession, *folders: str) -> None:
    """Delete the given table folders, skipping any that this process did not write.

    The `_SUCCESS` marker is deleted first, so a partially deleted table is never read.
    """
    for folder in _written_folders.intersection(folders):
        for path in (f"{folder}/_SUCCESS", folder):
            file_system, hadoop_path = files.get_fs_and_path(spark, path)
            file_system.delete(hadoop_path, True)
        _written_folders.remove(folder)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files after each action.

    Otherwise they remain until garbage collection, so the disk must hold the shuffle output of all
    steps of a job at once. Build any reused DataFrame after the block exits, or Spark has to
    recompute its shuffles.
    """
    return changed_settings(spark, {SHUFFLE_CLEANUP: "true"})


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
