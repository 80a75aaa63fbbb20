"""Join the review stream to the order stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, floor, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.times import (
    truncate_to_hour,
    elapsed_days,
    parse_timestamp,
    year_month,
)
from ordermill.operators.cleaning import EXPORT_INDEX
from ordermill.operators.joins import enrich, drop_null_keys
from ordermill.operators.skew import salt_hot_keys
from ordermill.sinks.versioned import AppendOnlyTable
from ordermill.sources.schemas import PURCHASED_AT
from ordermill.streaming.job import StreamingJob, build_time_range_filter


def union_order_review_events(headers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union order headers and reviews into the single event stream that `ReviewMatcher` reads."""

    def to_events(
        stream: DataFrame, time_column: str, is_review: bool, *extra_columns: str
    ) -> DataFrame:
        event_time = parse_timestamp(time_column).alias("happened_at")
        review_flag = lit(is_review).alias("is_review")
        return stream.select(
            EXPORT_INDEX, "order_id", event_time, review_flag, *extra_columns
        )

    events = to_events(headers, PURCHASED_AT, False).unionByName(
        to_events(reviews, "review_answer_timestamp", True, "review_score"),
        allowMissingColumns=True,
    )
    return drop_null_keys(events, "order_id", "happened_at")


class ReviewMatcher(StreamingJob):
    """Match each order header to its reviews answered at most `within` after the purchase.

    Either side may arrive first and arbitrarily late, so no watermark is safe, and Spark's
    stream-stream join would retain both streams in full in its state store. Events are stored as
    Parquet instead, and each batch is joined to the stored events near its own time range. Each
    pair is written exactly once, by the batch in which its second row arrives.
    """

    def __init__(
        self, spark: SparkSession, location: str, within: timedelta = timedelta(days=30)
    ):
        super().__init__(spark, location)
        self.within = within
        self._events = AppendOnlyTable(spark, f"{location}/events")
        self._pairs = AppendOnlyTable(spark, f"{location}/pairs")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.absorb)

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Append one batch of events and the newly matched pairs."""
        new_events = self._events.append(batch_id, events)
        in_time_range = build_time_range_filter(new_events, "happened_at", self.within)
        old_events = self._events.read(batch_id, new_events.schema).filter(
            in_time_range
        )
        self._pairs.append(
            batch_id,
            self._match(new_events, new_events.union(old_events)).union(
                self._match(old_events, new_events)
            ),
        )

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _match(self, order_events: DataFrame, review_events: DataFrame) -> DataFrame:
        """Join on the salted order ID and a time bucket, so only nearby events are compared."""
        epoch_seconds = unix_seconds(truncate_to_hour("happened_at"))
        time_bucket = floor(epoch_seconds / (self.within.total_seconds() + 1))
        headers = salt_hot_keys(order_events.filter("NOT is_review"), "order_id")
        headers = headers.withColumn(
            "period", explode(array(time_bucket, time_bucket + 1))
        )
        headers = headers.drop("is_review", "review_score").withColumnsRenamed(
            {EXPORT_INDEX: "header_index", "happened_at": "bought"}
        )
        reviews = salt_hot_keys(review_events.filter("is_review"), "order_id")
        reviews = reviews.withColumn("period", time_bucket).withColumnsRenamed(
            {EXPORT_INDEX: "review_index", "happened_at": "answered"}
        )
        return (
            enrich(headers, reviews, ["order_id", "period"], "inner")
            .filter(
                col("answered").between(col("bought"), col("bought") + lit(self.within))
            )
            .select(
                "header_index",
                "review_index",
                "order_id",
                year_month("bought").alias("year_month"),
                "review_score",
                elapsed_days("bought", "answered").alias("days_to_review"),
            )
        )
