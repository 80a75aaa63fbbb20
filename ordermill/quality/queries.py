"""Entry points that run each data quality audit on a directory of exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill import scratch
from ordermill.operators.cleaning import cast_decimals_to_double, get_position_column
from ordermill.operators.dedup import drop_duplicate_rows
from ordermill.plans.sales import SALES_SOURCES
from ordermill.quality import links, profiles, quarantine, revenue, values
from ordermill.sources.folder import read_sources, read_tables


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and timestamp columns of every source table and count parse failures."""
    return profiles.profile_timestamp_parsing(read_sources(spark, data_dir))


def missing_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the report's missing value counts by column."""
    return profiles.missing_values_by_column(read_sources(spark, data_dir))


def dedup_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the geolocation table."""
    return drop_duplicate_rows(*read_tables(spark, data_dir, "geoloc"))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows deduplication would remove from each source table, by full row and by key."""
    return profiles.duplicate_counts(read_sources(spark, data_dir))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting dimension values that are lost by keeping the first row per key."""
    sources = read_sources(spark, data_dir, *profiles.DIMENSION_KEYS)
    return profiles.dimension_conflicts(sources)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphan and unused keys for every foreign key relationship."""
    return links.referential_integrity(read_sources(spark, data_dir))


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split items into accepted and quarantined outputs and return the quarantined rows."""
    table_names = ("order_items", "order_headers", "products", "sellers")
    sources = read_sources(spark, data_dir, *table_names)
    quarantined = quarantine.split_items(
        sources, scratch.new_folder(spark, "items")
    ).quarantined
    position = col(get_position_column(quarantined)).alias("source_index")
    return quarantined.select(position, "order_id", "reasons")


def csv_parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV review records, quarantining those with too many fields."""
    (records,) = read_tables(spark, data_dir, "review_csv")
    return quarantine.split_review_records(
        records, scratch.new_folder(spark, "reviews")
    ).accepted


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue dropped or duplicated by each join and filter before the category ranking."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    return cast_decimals_to_double(revenue.revenue_bridge(sources))


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories excluded from the ranking for lack of an English name, with revenue."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    return cast_decimals_to_double(revenue.untranslated_categories(sources))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not match their item totals."""
    tables = read_tables(spark, data_dir, "order_items", "order_pymts")
    return cast_decimals_to_double(revenue.payment_reconciliation(*tables))


def delivery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders excluded from the delivery metric, with the reason."""
    return values.delivery_outliers(*read_tables(spark, data_dir, "order_headers"))


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of each city across the customer, seller and geolocation tables."""
    return values.city_spellings(read_sources(spark, data_dir, *values.ADDRESS_COLUMNS))
