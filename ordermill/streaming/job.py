"""Base class and helpers for streaming jobs: file source, checkpointing and stored results."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordermill.session import changed_settings


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_path`.

    By default, a batch reads all new files. Set `max_bytes_per_trigger` to process a backlog in
    smaller batches, oldest files first.
    """
    options = (
        {"maxBytesPerTrigger": max_bytes_per_trigger} if max_bytes_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(input_path)


def build_time_range_filter(
    batch_df: DataFrame, time_column: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a filter on the batch's time range, widened by `margin`, to enable data skipping."""
    bounds = batch_df.selectExpr(
        f"string(min({time_column}))", f"string(max({time_column}))"
    ).first()
    min_time, max_time = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return col(time_column).between(min_time - lit(margin), max_time + lit(margin))


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint and tables in the shared folder `location`.

    A job created with an existing `location` resumes from its checkpoint.
    """

    SETTINGS: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as `1 minute`, or `availableNow` if unset.

        `partitions` overrides the session's shuffle partitions. For a stateful job, the number is
        fixed at the first start, and each partition writes a file per batch; aim for one per core.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with changed_settings(self.spark, {**self.SETTINGS, **shuffle_settings}):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, blocking until it is written."""
        self.start(stream, partitions=partitions).awaitTermination()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""
