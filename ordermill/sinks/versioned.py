"""Versioned Parquet tables that are updated incrementally and stay readable after a failed write.

Each batch is written to its own folder, which becomes visible to readers once Spark writes the
`_SUCCESS` marker. Committed folders are immutable, and writes are idempotent: a replayed batch is
skipped. Each table supports one writer at a time. Superseded folders are deleted only if this
process wrote them; those from earlier runs are ignored by readers and left for their owner to remove.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import files, scratch
from ordermill.operators.joins import enrich

# A replayed batch needs the previous snapshot, and a reader may still be using the one before that.
RETAINED_SNAPSHOTS = 3
TARGET_FILE_BYTES = 128 << 20


class NoCommittedVersionError(LookupError):
    """Raised when a table is read before its first version is committed."""


class VersionedTable:
    """A sequence of numbered Parquet folders, each containing a full snapshot or a single batch."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def path(self, version: int) -> str:
        """Return the folder path for `version`."""
        return f"{self.location}/v{version:010d}"

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those below `before`."""
        committed = (
            int(name[1:])
            for name in files.list_completed_subfolders(self.spark, self.location)
        )
        return sorted(
            version for version in committed if before is None or version < before
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.versions(), default=-1) + 1

    def commit(
        self, version: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as `version` unless it is already committed, and return the committed rows."""
        _write_if_absent(df, self.path(version), partition_by)
        return self.read([version], df.schema)

    def replace(self, version: int, snapshot: DataFrame) -> DataFrame:
        """Commit a full snapshot and expire those beyond the retention limit."""
        committed = self.commit(version, snapshot)
        self.expire(self.versions()[:-RETAINED_SNAPSHOTS])
        return committed

    def expire(self, versions: Sequence[int]) -> None:
        """Delete superseded versions, skipping any that this process did not write."""
        scratch.remove_own(self.spark, *map(self.path, versions))

    def read(
        self, versions: Sequence[int], schema: StructType | None = None
    ) -> DataFrame:
        """Read the union of `versions`. With a `schema`, an empty list gives an empty DataFrame."""
        return _read_parquet(
            self.spark,
            self.location,
            [self.path(version) for version in versions],
            schema,
        )

    def latest(
        self, before: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the latest snapshot."""
        return self.read(self.versions(before)[-1:], schema)

    def add_totals(
        self, version: int, increments: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Commit the previous snapshot plus `increments`, summed per key.

        Keys whose totals are all zero are dropped.
        """
        measures = [field for field in increments.schema if field.name not in keys]
        totals = (
            self.latest(version, increments.schema)
            .unionByName(increments)
            .groupBy(*keys)
            .agg(
                *[
                    F.sum(field.name).cast(field.dataType).alias(field.name)
                    for field in measures
                ]
            )
            .filter(" OR ".join(f"{field.name} != 0" for field in measures))
        )
        return self.replace(version, totals)


class AppendOnlyTable:
    """An append-only table of numbered batches, with periodic compaction.

    A compacted folder is named after its batch range and, once committed, supersedes every folder
    within that range. Large folders are compacted only with a comparable amount of newer data, so
    each row is rewritten a logarithmic number of times.
    """

    def __init__(self, spark: SparkSession, location: str, compact_after: int = 24):
        self.spark = spark
        self.location = location
        self.compact_after = compact_after
        self._batches = VersionedTable(spark, location)

    def append(self, version: int, df: DataFrame) -> DataFrame:
        """Idempotently append a batch under an increasing `version`, and return its rows.

        Only earlier batches are compacted here, so the latest one can always be replayed.
        """
        if len(self._visible(version)) >= self.compact_after:
            self.compact(before=version)
        if any(version in segment and len(segment) > 1 for segment in self._visible()):
            return df
        return self._batches.commit(version, df)

    def read(
        self, before: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read all batches, or only those with a version below `before`.

        If no batches match and a `schema` is given, return an empty DataFrame.
        """
        paths = [self._path(segment) for segment in self._visible(before)]
        return _read_parquet(self.spark, self.location, paths, schema)

    def compact(self, before: int | None = None) -> None:
        """Compact the most recent small folders and delete superseded ones."""
        segments, total_bytes = [], 0
        for segment in reversed(self._visible(before)):
            segment_bytes = sum(files.sizes(self.spark, self._path(segment)))
            if segments and segment_bytes > max(TARGET_FILE_BYTES, 2 * total_bytes):
                break
            segments = [segment, *segments]
            total_bytes = total_bytes + segment_bytes
        if len(segments) > 1:
            df = self.spark.read.parquet(*map(self._path, segments))
            compacted = range(segments[0].start, segments[-1].stop)
            _write_if_absent(
                df.coalesce(math.ceil(total_bytes / TARGET_FILE_BYTES)),
                self._path(compacted),
            )
        superseded = set(self._complete()) - set(self._visible())
        scratch.remove_own(self.spark, *map(self._path, superseded))

    def _path(self, segment: range) -> str:
        return self._batches.path(segment[0]) + (
            f"-{segment[-1]:010d}" if len(segment) > 1 else ""
        )

    def _complete(self) -> list[range]:
        names = files.list_completed_subfolders(self.spark, self.location)
        return [
            range(int(name[1:].split("-")[0]), int(name[-10:]) + 1) for name in names
        ]

    def _visible(self, before: int | None = None) -> list[range]:
        segments: list[range] = []
        for segment in sorted(
            self._complete(), key=lambda segment: (segment.start, -segment.stop)
        ):
            if not segments or segment.start >= segments[-1].stop:
                segments.append(segment)
        return [
            segment for segment in segments if before is None or segment.start < before
        ]


class UpsertTable:
    """A merge-on-read table with one row per key, where upsert cost scales with batch size.

    `resolve` deduplicates rows to one per key, regardless of input order. Each batch stores only
    its own deduplicated rows, which are merged with the base table on read. Every `compact_after`
    batches are compacted into a new base, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
        compact_after: int = 24,
    ):
        self.key = key
        self.resolve = resolve
        self.compact_after = compact_after
        self._bases = VersionedTable(spark, f"{location}/base")
        self._batches = VersionedTable(spark, f"{location}/batches")

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self._bases.next_version(), self._batches.next_version())

    def schema(self) -> StructType:
        """Return the schema of the stored table."""
        return (
            (self._bases if self._bases.versions() else self._batches).latest().schema
        )

    def initialize(self, df: DataFrame) -> None:
        """Write `df` as the initial base unless the table exists. Keys must already be unique."""
        if self.next_version() == 0:
            self._bases.commit(0, df)

    def upsert(self, version: int, df: DataFrame) -> DataFrame:
        """Upsert a batch under an increasing `version`, and return the deduplicated batch."""
        if len(self._unfolded(version)) >= self.compact_after:
            self.compact(before=version)
        return self._batches.commit(version, self.resolve(df))

    def compact(self, before: int | None = None) -> None:
        """Compact all batches, or those below `before`, into a new base and delete superseded data."""
        if uncompacted := self._unfolded(before):
            self._bases.commit(uncompacted[-1], self.read(before).hint("rebalance"))
        if base_versions := self._bases.versions(before):
            self._bases.expire(base_versions[:-1])
            self._batches.expire(self._batches.versions(base_versions[-1] + 1))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before a version. Only upserted keys are resolved."""
        base, batches = self._parts(before, self.schema())
        if not self._bases.versions(before):
            return self.resolve(batches)
        upserted_keys = batches.select(self.key).distinct()
        candidates = enrich(base, upserted_keys, self.key, "semi").unionByName(batches)
        return enrich(base, upserted_keys, self.key, "anti").unionByName(
            self.resolve(candidates)
        )

    def predecessors(self, updates: DataFrame, version: int) -> DataFrame:
        """Return the rows for the keys in `updates` as they were before `version`."""
        base, batches = self._parts(version, updates.schema)
        keys = updates.select(self.key)
        return self.resolve(enrich(base.unionByName(batches), keys, self.key, "semi"))

    def _unfolded(self, before: int | None) -> list[int]:
        """List the batch versions not yet compacted into the latest base."""
        base_version = max(self._bases.versions(before), default=-1)
        return [
            version
            for version in self._batches.versions(before)
            if version > base_version
        ]

    def _parts(
        self, before: int | None, schema: StructType
    ) -> tuple[DataFrame, DataFrame]:
        batches = self._batches.read(self._unfolded(before), schema)
        return self._bases.latest(before, schema), batches


def _write_if_absent(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    if not files.exists(df.sparkSession, f"{path}/_SUCCESS"):
        (
            df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .option("partitionOverwriteMode", "static")
            .parquet(path, mode="overwrite", partitionBy=list(partition_by))
        )
        scratch.register_written_folder(path)


def _read_parquet(
    spark: SparkSession, location: str, paths: Sequence[str], schema: StructType | None
) -> DataFrame:
    if schema is not None:
        return spark.read.schema(schema).parquet(*paths)
    if not paths:
        raise NoCommittedVersionError(f"Nothing is stored in {location} yet")
    return spark.read.parquet(*paths)
