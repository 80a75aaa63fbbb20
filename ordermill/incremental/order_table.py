"""The current state of every order: the export with the change log merged into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.functions.columns import quoted
from ordermill.incremental.changes import deciding_changes, is_delete
from ordermill.operators.dedup import deduplicate_keep_first
from ordermill.operators.joins import drop_null_keys
from ordermill.sinks.versioned import UpsertTable


class OrderTable:
    """A persistent orders table that merges change batches idempotently and in any order.

    Each row records the change that wrote it, and deleted orders are kept as tombstones, so a
    late-arriving older change cannot overwrite a newer one or restore a deleted order.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = UpsertTable(spark, location, "order_id", deciding_changes)

    def initialize(self, headers: DataFrame) -> None:
        """Load the first header of each order. Does nothing if the table already exists."""
        snapshot = deduplicate_keep_first(
            drop_null_keys(headers, "order_id"), "order_id"
        ).selectExpr(
            "*",
            "cast(NULL AS timestamp_ntz) AS changed_at",
            "cast(NULL AS bigint) AS change_id",
            "false AS deleted",
        )
        self._table.initialize(snapshot)

    def merge(self, changes: DataFrame) -> None:
        """Upsert one batch atomically. Readers see the previous version until it commits."""
        flagged = changes.withColumn("deleted", is_delete())
        columns = [
            (col(quoted(field.name)) if field.name in flagged.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self._table.schema()
        ]
        self._table.upsert(self._table.next_version(), flagged.select(*columns))

    def compact(self) -> None:
        """Compact all batches into one set of files, retaining tombstones."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the non-deleted orders with their `last_change_id` (null if never changed)."""
        current = self._table.read().filter("NOT deleted").drop("deleted", "changed_at")
        return current.withColumnRenamed("change_id", "last_change_id")
