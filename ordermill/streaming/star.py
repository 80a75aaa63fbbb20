"""Incrementally maintain the star schema and its metrics from item and customer streams.

Late data is never dropped: an item for an old month still counts. Static tables are materialized
once, when a job is created, so recreate the job to pick up changes to them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.numbers import safe_divide
from ordermill.operators.cleaning import EXPORT_INDEX
from ordermill.operators.dedup import deduplicate_by_min
from ordermill.plans import metrics, star
from ordermill.plans.sales import build_product_lookup, aggregate_items
from ordermill.scratch import materialize
from ordermill.sinks.versioned import AppendOnlyTable, UpsertTable, VersionedTable
from ordermill.sources.schemas import Sources
from ordermill.streaming.job import StreamingJob


class FactAppender(StreamingJob):
    """Enrich incoming items and append them to the fact table with their `source_index`.

    Each batch is joined as a batch query, with hot product and order keys salted. It is stored
    under its batch ID, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, location: str, static_sources: Sources):
        super().__init__(spark, location)
        self._headers = materialize(star.build_order_side(static_sources, "order_id"))
        self._categories = materialize(star.build_product_side(static_sources))
        self.table = appended_fact(spark, location)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        items = stream.withColumnRenamed(EXPORT_INDEX, "source_index")
        return items.writeStream.foreachBatch(self.absorb)

    def absorb(self, items: DataFrame, batch_id: int) -> None:
        """Append the fact rows for one batch of items."""
        self.table.append(
            batch_id, star.assemble_fact(items, self._headers, self._categories)
        )

    def result(self) -> DataFrame:
        return self.table.read()


def appended_fact(spark: SparkSession, location: str) -> AppendOnlyTable:
    """Return the `FactAppender` table at `location`, to read or compact without its sources."""
    return AppendOnlyTable(spark, f"{location}/fact_order_items")


class MonthlyRevenue(StreamingJob):
    """Maintain the fact row count, revenue and average delivery days for each month.

    Each batch is aggregated as a batch query and then added to the stored totals. This lets Spark
    split skewed keys, which it cannot do in a query with a stateful aggregation.
    """

    def __init__(self, spark: SparkSession, location: str, static_sources: Sources):
        super().__init__(spark, location)
        headers = star.parse_headers(static_sources["order_headers"])
        self._copies = materialize(
            star.count_header_copies(headers, metrics.ORDER_COLUMNS)
        )
        self._listings = materialize(build_product_lookup(static_sources))
        self._totals = VersionedTable(spark, f"{location}/monthly_revenue")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.absorb)

    def absorb(self, items: DataFrame, batch_id: int) -> None:
        """Add one batch of items to the totals."""
        increments = metrics.totals(
            aggregate_items(items, self._listings, self._copies), ["year_month"]
        )
        self._totals.add_totals(batch_id, increments, ["year_month"])

    def result(self) -> DataFrame:
        avg_delivery_days = safe_divide("delivery_days", "delivered_rows").alias(
            "avg_delivery_days"
        )
        monthly_totals = self._totals.latest().withColumnRenamed(
            "item_total", "revenue"
        )
        return metrics.order_by_month(
            monthly_totals.select(
                "year_month", "item_rows", "revenue", avg_delivery_days
            )
        )


class CustomerDimension(StreamingJob):
    """Keep each customer's row with the lowest export index, even if rows arrive out of order."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = UpsertTable(
            spark, f"{location}/dim_customers", "customer_id", _deduplicate_customers
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        customers = stream.withColumn("source_index", col(EXPORT_INDEX)).drop(
            EXPORT_INDEX
        )
        return customers.writeStream.foreachBatch(self.absorb)

    def absorb(self, customers: DataFrame, batch_id: int) -> None:
        """Upsert one batch of customers."""
        self._table.upsert(batch_id, customers)

    def result(self) -> DataFrame:
        return self._table.read()


def _deduplicate_customers(customers: DataFrame) -> DataFrame:
    return deduplicate_by_min(customers, "customer_id", ["source_index"])
