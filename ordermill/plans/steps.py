"""Run individual steps of the batch job in isolation on a directory of exports.

Use these to debug an incorrect total by inspecting the output of a single parse, join or filter.
`source_index` is the row number in the source export.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from ordermill import scratch
from ordermill.functions import numbers, times
from ordermill.operators import cleaning
from ordermill.operators.cleaning import cast_decimals_to_double, clean
from ordermill.operators.dedup import deduplicate_keep_first
from ordermill.operators.joins import enrich, enrich_from_repeats
from ordermill.operators.profile import profile_tables
from ordermill.operators.skew import salt_hot_keys, select_and_salt
from ordermill.plans import metrics, queries, report, star
from ordermill.plans.sales import SALES_SOURCES, aggregate_sales
from ordermill.sinks.csv import read_export, write_csv
from ordermill.sinks.tables import create_scratch_warehouse
from ordermill.sources.folder import read_sources, read_tables
from ordermill.sources.schemas import DELIVERED_AT, PURCHASED_AT


def drop_export_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer rows without the index column added by the export."""
    return cleaning.drop_export_index(*read_tables(spark, data_dir, "customers"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's raw and parsed purchase timestamp."""
    (headers,) = read_tables(spark, data_dir, "order_headers")
    parsed = times.parse_timestamp(PURCHASED_AT)
    return _select_with_position(
        headers, col(PURCHASED_AT).alias("exported"), parsed.alias("parsed")
    )


def null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag headers that lack a valid purchase timestamp and those with a delivery timestamp."""
    return _select_with_position(
        _read_parsed_headers(spark, data_dir),
        isnull(PURCHASED_AT).alias("lacks_purchase_time"),
        isnotnull(DELIVERED_AT).alias("has_delivery_time"),
    )


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's purchase month, as used in the monthly aggregates."""
    month = times.year_month(PURCHASED_AT).alias("year_month")
    return _select_with_position(_read_parsed_headers(spark, data_dir), month)


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's fractional days from purchase to delivery, including outliers."""
    return _select_with_position(
        _read_parsed_headers(spark, data_dir),
        metrics.delivery_days().alias("delivery_days"),
    )


def range_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each header's delivery duration is in the valid range (false if null)."""
    in_range = metrics.valid_delivery_days().isNotNull().alias("in_range")
    return _select_with_position(_read_parsed_headers(spark, data_dir), in_range)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price and freight, with missing values replaced by 0."""
    (items,) = read_tables(spark, data_dir, "order_items")
    filled_columns = [
        numbers.zero_if_missing(name).alias(name) for name in ("price", "freight_value")
    ]
    return _select_with_position(items, *filled_columns)


def add_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price, freight and their exact sum."""
    (items,) = read_tables(spark, data_dir, "order_items")
    amount = numbers.add_amounts("price", "freight_value").alias("amount")
    return _select_with_position(items, col("price"), col("freight_value"), amount)


def item_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare items for the fact table by parsing the shipping deadline and adding `item_total`."""
    return cast_decimals_to_double(
        _prepare_items(*read_tables(spark, data_dir, "order_items"))
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products before translation, keeping the first exported row per ID."""
    return clean(
        deduplicate_keep_first(*read_tables(spark, data_dir, "products"), "product_id")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product dimension columns used by the fact table."""
    sources = read_sources(spark, data_dir, "products", "category_translation")
    return star.build_product_side(sources)


def category_column_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category used to rank each product and the name of its source column."""
    products = project_columns(spark, data_dir)
    category_column = metrics.resolve_category_column(products)
    return products.select(
        "product_id",
        col(category_column).alias("product_category"),
        lit(category_column).alias("taken_from"),
    )


def join_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join English category names to all product rows, including duplicates."""
    products, translation = read_tables(
        spark, data_dir, "products", "category_translation"
    )
    return star.translate(clean(cleaning.drop_export_index(products)), translation)


def join_items_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join items to headers, dropping orphan items and orders without items."""
    tables = read_tables(spark, data_dir, "order_items", "order_headers")
    items, headers = (salt_hot_keys(table, "order_id") for table in tables)
    joined = enrich(
        _prepare_items(items), star.parse_headers(headers), "order_id", "inner"
    )
    return cast_decimals_to_double(joined)


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer city and state to headers, keeping unmatched headers."""
    return star.build_order_side(
        read_sources(spark, data_dir, "order_headers", "customers")
    )


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both category names to items, keeping items with no matching product."""
    (items,) = read_tables(spark, data_dir, "order_items")
    prepared_items = _prepare_items(salt_hot_keys(items, "product_id"))
    categories = project_columns(spark, data_dir)
    return cast_decimals_to_double(enrich(prepared_items, categories, "product_id"))


def join_reviews_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order purchase timestamps to reviews, keeping unmatched reviews."""
    reviews, headers = read_tables(spark, data_dir, "order_reviews", "order_headers")
    purchases = clean(select_and_salt(headers, "order_id", ["order_id", PURCHASED_AT]))
    reviews = cleaning.drop_export_index(salt_hot_keys(reviews, "order_id"))
    return enrich_from_repeats(clean(reviews), purchases, "order_id")


def delivered_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a non-null delivery timestamp."""
    return queries.fact_order_items(spark, data_dir).filter(isnotnull(DELIVERED_AT))


def delivery_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows included in the delivery metric, with their `delivery_days`."""
    fact = queries.fact_order_items(spark, data_dir)
    fact_with_days = fact.withColumn("delivery_days", metrics.valid_delivery_days())
    return fact_with_days.filter("delivery_days IS NOT NULL")


def sort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headers per month, sorted like the monthly tables with the unknown month last."""
    headers = star.parse_headers(*read_tables(spark, data_dir, "order_headers"))
    monthly_counts = headers.groupBy("year_month").agg(count("*").alias("header_rows"))
    return metrics.order_by_month(monthly_counts)


def format_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly item counts and revenue in the report's display format."""
    sales = aggregate_sales(
        read_sources(spark, data_dir, *SALES_SOURCES), [], ["year_month"]
    )
    return sales.groupBy("year_month").agg(
        numbers.format_figure(F.sum("item_rows")).alias("item_rows"),
        numbers.format_figure(F.sum("item_total"), 2).alias("revenue"),
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of each source table."""
    return _profile_sources(spark, data_dir).drop("missing_values")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per source table, including NaN and unparsable timestamps."""
    return _profile_sources(spark, data_dir).select("table_name", "missing_values")


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total revenue shown in the report."""
    monthly_revenue = metrics.monthly_revenue(
        aggregate_sales(
            read_sources(spark, data_dir, *SALES_SOURCES), [], ["year_month"]
        )
    )
    return cast_decimals_to_double(
        monthly_revenue.agg(report.total_revenue().alias("total_revenue"))
    )


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue category shown in the report."""
    return queries.top_categories(spark, data_dir).agg(
        report.top_category().alias("top_category")
    )


def mean_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's delivery duration as the unweighted mean of the monthly averages."""
    delivery_metrics = queries.delivery_metrics(spark, data_dir)
    return delivery_metrics.agg(report.mean_delivery_days().alias("mean_delivery_days"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension to CSV and read it back."""
    dimension = queries.dim_customers(spark, data_dir)
    path = scratch.new_folder(spark, "csv")
    write_csv(dimension, path)
    return read_export(spark, path, dimension.schema)


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension to a SQL table and read it back."""
    return create_scratch_warehouse(spark).publish(
        "dim_products", queries.dim_products(spark, data_dir)
    )


def _select_with_position(source: DataFrame, *columns: Column) -> DataFrame:
    position = col(cleaning.get_position_column(source)).alias("source_index")
    return cast_decimals_to_double(source.select(position, "order_id", *columns))


def _read_parsed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(*read_tables(spark, data_dir, "order_headers"))


def _prepare_items(items: DataFrame) -> DataFrame:
    return star.with_item_total(cleaning.drop_export_index(items))


def _profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_tables(report.prepare_for_profiling(read_sources(spark, data_dir)))
