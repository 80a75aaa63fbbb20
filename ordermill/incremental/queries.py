"""Entry points that run each incremental job once on a directory of exports and its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from ordermill import scratch
from ordermill.functions.times import truncate_to_hour
from ordermill.incremental.changes import split_into_batches, status_history
from ordermill.incremental.fact_store import FactStore
from ordermill.incremental.order_table import OrderTable
from ordermill.operators.cleaning import cast_decimals_to_double
from ordermill.plans.star import FACT_SOURCES
from ordermill.sinks.tables import write_parquet
from ordermill.sources.folder import read_sources, read_tables

CATCH_UP_BATCHES = 3


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported orders, merge the change log in batches, and return the table."""
    headers, changes = read_tables(spark, data_dir, "order_headers", "order_changes")
    table = OrderTable(spark, scratch.new_folder(spark, "orders"))
    table.initialize(headers)
    arrival_hour = unix_micros(truncate_to_hour("received_at"))
    for batch in split_into_batches(changes, arrival_hour, CATCH_UP_BATCHES):
        table.merge(batch)
    return table.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 order status history."""
    history = status_history(*read_tables(spark, data_dir, "order_changes"))
    return write_parquet(history, scratch.new_folder(spark, "status-history"))


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, apply the change log, and return monthly totals before and after."""
    sources = read_sources(spark, data_dir, *FACT_SOURCES, "order_changes")
    store = FactStore(spark, scratch.new_folder(spark, "fact"))
    store.build(sources)
    return cast_decimals_to_double(store.refresh(sources, sources["order_changes"]))
