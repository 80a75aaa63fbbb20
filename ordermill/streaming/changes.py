"""Streaming views over the order change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.times import hour_start, parse_timestamp, year_month
from ordermill.incremental.changes import CHANGE_ORDER, deciding_changes, is_delete
from ordermill.operators.joins import enrich
from ordermill.scratch import materialize, release
from ordermill.sinks.versioned import AppendOnlyTable, UpsertTable, VersionedTable
from ordermill.sources.schemas import PURCHASED_AT
from ordermill.streaming.job import StreamingJob, build_time_range_filter

# Use RocksDB to keep state that grows with the feed off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class OrderStatusCounts(StreamingJob):
    """Count orders by purchase month and current status.

    Each order in a batch decrements the count for its previous state and increments the count for
    its new state. For a change older than the stored state, the two deltas cancel out.
    """

    GROUP = ("year_month", "order_status")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._states = UpsertTable(
            spark, f"{location}/order_states", "order_id", deciding_changes
        )
        self._counts = VersionedTable(spark, f"{location}/status_counts")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        month = year_month(parse_timestamp(PURCHASED_AT)).alias("year_month")
        states = stream.select(
            "order_id", *CHANGE_ORDER, "change_type", month, "order_status"
        )
        return states.writeStream.foreachBatch(self.absorb)

    def absorb(self, states: DataFrame, batch_id: int) -> None:
        """Upsert one batch of order states and update the status counts."""

        def to_count_deltas(df: DataFrame, delta: int) -> DataFrame:
            order_count = lit(delta).cast("bigint").alias("order_count")
            return df.filter(~is_delete()).select(*self.GROUP, order_count)

        incoming_states = self._states.upsert(batch_id, states)
        old_states = self._states.predecessors(incoming_states, batch_id)
        new_states = deciding_changes(old_states.unionByName(incoming_states))
        self._counts.add_totals(
            batch_id,
            to_count_deltas(new_states, 1).union(to_count_deltas(old_states, -1)),
            self.GROUP,
        )

    def result(self) -> DataFrame:
        return self._counts.latest()


class HourlyActivity(StreamingJob):
    """Count deduplicated changes per hour of `changed_at`, storing late changes separately.

    Files may arrive out of order and arbitrarily late, so there is no watermark. Seen IDs are
    stored instead. Duplicates share the same `received_at`, so a batch only reads the IDs within
    its own `received_at` range. Lateness is a property of the change itself, so the counts do not
    depend on batch boundaries and no later event is needed to close the last windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        allowed_lateness: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, location)
        self.late_after = allowed_lateness
        self._seen = AppendOnlyTable(spark, f"{location}/seen_changes")
        self._counts = VersionedTable(spark, f"{location}/hourly_counts")
        self._late = AppendOnlyTable(spark, f"{location}/late_changes")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate one batch, count its on-time changes and store its late ones."""
        ids = batch_df.select("change_id", "received_at")
        seen_ids = self._seen.read(batch_id, ids.schema).filter(
            build_time_range_filter(ids, "received_at")
        )
        unseen_changes = enrich(
            batch_df.distinct(), seen_ids.select("change_id"), "change_id", "anti"
        )
        changes = materialize(unseen_changes, self.spark)
        self._seen.append(batch_id, changes.select(*ids.columns))
        is_late = col("received_at") > col("changed_at") + lit(self.late_after)
        status = when(~is_delete(), col("order_status"))
        hourly_counts = (
            changes.filter(~is_late)
            .groupBy(hour_start("changed_at").alias("window_start"))
            .agg(
                count("*").alias("change_count"),
                count_if(is_delete()).alias("delete_count"),
                count_if(status == "created").alias("created_count"),
                count_if(status == "delivered").alias("delivered_count"),
            )
        )
        self._late.append(batch_id, changes.filter(is_late))
        self._counts.add_totals(batch_id, hourly_counts, ["window_start"])
        release(changes)

    def result(self) -> DataFrame:
        return self._counts.latest()

    def late_changes(self) -> DataFrame:
        """Return the deduplicated late changes with all their columns."""
        return self._late.read()


class OverdueShipments(StreamingJob):
    """Alert on shipped orders that are not delivered or deleted within `delivery_sla`.

    Spark's state store keeps three timestamps per order, without a watermark, because a change of
    any age may invalidate an alert. Shipments not closed by their deadline are kept in a watchlist.
    Every batch checks it against the feed's maximum event time, so an alert fires even if the
    order receives no further changes.
    """

    SETTINGS = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        delivery_sla: timedelta = timedelta(days=14),
    ):
        super().__init__(spark, location)
        self.allowed = delivery_sla
        self._clock = VersionedTable(spark, f"{location}/clock")
        self._watchlist = VersionedTable(spark, f"{location}/watchlist")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        status = col("order_status")
        changed_at = col("changed_at")
        milestones = stream.groupBy("order_id").agg(
            F.min(when(status == "shipped", changed_at)).alias("shipped_at"),
            F.min(when((status == "delivered") | is_delete(), changed_at)).alias(
                "closed_at"
            ),
            F.max(changed_at).alias("latest"),
        )
        return milestones.writeStream.outputMode("update").foreachBatch(self.absorb)

    def absorb(self, milestones: DataFrame, batch_id: int) -> None:
        """Advance the maximum event time and merge one batch of orders into the watchlist."""
        updated_orders = materialize(milestones, self.spark)
        event_times = updated_orders.select("latest")
        event_times = self._clock.latest(batch_id, event_times.schema).union(
            event_times
        )
        max_event_time = self._clock.replace(
            batch_id, event_times.agg(F.max("latest").alias("latest"))
        )
        deadline = (col("shipped_at") + lit(self.allowed)).alias("deadline")
        new_entries = updated_orders.select(
            "order_id", "shipped_at", deadline, "closed_at"
        ).filter(
            "shipped_at IS NOT NULL AND (closed_at IS NULL OR closed_at > deadline)"
        )
        previous_entries = self._watchlist.latest(batch_id, new_entries.schema)
        unchanged_entries = enrich(previous_entries, updated_orders, "order_id", "anti")
        is_overdue = col("deadline") < max_event_time.scalar()
        self._watchlist.replace(
            batch_id,
            unchanged_entries.union(new_entries).withColumn("overdue", is_overdue),
        )
        release(updated_orders)

    def result(self) -> DataFrame:
        return self._watchlist.latest().filter("overdue").drop("overdue")
