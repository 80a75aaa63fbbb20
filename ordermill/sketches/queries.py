"""Entry points for running approximate queries and sampling on a folder of exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import scratch
from ordermill.plans.sales import SALES_SOURCES
from ordermill.sinks.tables import write_parquet
from ordermill.sketches import estimates, sampling
from ordermill.sources.folder import read_sources


def approx_source_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in every export."""
    return estimates.estimate_source_cardinality(read_sources(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct customers per category and period."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    folder = scratch.new_folder(spark, "customer-sketches")
    sketches = write_parquet(estimates.build_monthly_customer_sketches(sources), folder)
    return estimates.estimate_customers_by_period(sketches)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per purchase month."""
    return estimates.estimate_delivery_quantiles(
        read_sources(spark, data_dir, *SALES_SOURCES)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, sellers, customers and zip prefixes in at least 1% of their table's rows."""
    return estimates.find_hot_keys(
        read_sources(spark, data_dir, *estimates.SKEW_PRONE_COLUMNS)
    )


def order_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of whole orders and return row counts per sampled order."""
    sources = read_sources(spark, data_dir, *sampling.ORDER_TABLES)
    sample = sampling.write_order_sample(sources, scratch.new_folder(spark, "sample"))
    return sampling.count_rows_per_order(sample)
