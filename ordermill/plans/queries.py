"""The batch job's results, each computed from a folder of exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import scratch
from ordermill.incremental.changes import apply_changes
from ordermill.operators.cleaning import cast_decimals_to_double
from ordermill.operators.joins import enrich_from_repeats
from ordermill.operators.profile import labelled, null_count, profile_columns, union_all
from ordermill.operators.skew import select_and_salt
from ordermill.plans import metrics, star
from ordermill.plans.compare import compare_runs
from ordermill.plans.etl import register_result_tables
from ordermill.plans.published import sales_by_month_and_seller_state
from ordermill.plans.report import compute_report, write_report
from ordermill.plans.sales import (
    SALES_SOURCES,
    aggregate_sales,
    aggregate_sales_by_category,
)
from ordermill.plans.transform import TRANSFORM_SOURCES, summarize_results, transform
from ordermill.session import run_concurrently
from ordermill.sinks.csv import export_csv, read_export
from ordermill.sinks.tables import (
    Warehouse,
    create_scratch_warehouse,
    generate_database_name,
)
from ordermill.sources.folder import read_sources, read_tables
from ordermill.sources.schemas import DELIVERED_AT, Sources


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first exported row of each customer."""
    return star.dim_customers(*read_tables(spark, data_dir, "customers"))


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first exported row of each seller."""
    return star.dim_sellers(*read_tables(spark, data_dir, "sellers"))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first exported row of each product, with its English category name."""
    return star.dim_products(
        *read_tables(spark, data_dir, "products", "category_translation")
    )


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit sold, with its total, its order, its customer's place and its category."""
    sources = read_sources(spark, data_dir, *star.FACT_SOURCES)
    return cast_decimals_to_double(star.fact_order_items(sources))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, freight included, by purchase month."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    return cast_decimals_to_double(
        metrics.monthly_revenue(aggregate_sales(sources, [], ["year_month"]))
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every category."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    return cast_decimals_to_double(
        metrics.category_revenue(aggregate_sales_by_category(sources))
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most revenue."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    return cast_decimals_to_double(
        metrics.top_categories(aggregate_sales_by_category(sources))
    )


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days per item by purchase month, without outliers."""
    sources = read_sources(spark, data_dir, *SALES_SOURCES)
    return metrics.delivery_metrics(aggregate_sales(sources, [], metrics.ORDER_COLUMNS))


def reviews_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score by the purchase month of the reviewed order."""
    return metrics.reviews_monthly(
        *read_tables(spark, data_dir, "order_reviews", "order_headers")
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the four metric tables, with the published names of its columns."""

    def listed(name: str, table: DataFrame) -> DataFrame:
        names = ",".join(table.columns)
        return labelled(
            table.toDF("label", "value"), result_name=name, column_names=names
        )

    tables = (monthly_revenue, top_categories, delivery_metrics, reviews_monthly)
    return union_all(listed(query.__name__, query(spark, data_dir)) for query in tables)


def transform_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight results in one call, and summarise each of them."""
    results = transform(read_sources(spark, data_dir, *TRANSFORM_SOURCES))
    return summarize_results(results).drop("column_count")


def etl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report on the sources and results, and return it as stored."""
    sources = read_sources(spark, data_dir)
    report = compute_report(sources, transform(sources))
    return write_report(report, scratch.new_folder(spark, "report"))


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight results as CSV, and return the fact as read back from its files."""
    results = transform(read_sources(spark, data_dir, *TRANSFORM_SOURCES))
    folder = scratch.new_folder(spark, "csv")
    export_csv(spark, results, folder)
    fact = read_export(
        spark, f"{folder}/fact_order_items", results["fact_order_items"].schema
    )
    return cast_decimals_to_double(fact)


def publish_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight results as SQL tables, replace them once, and describe their columns."""
    sources = read_sources(spark, data_dir, *TRANSFORM_SOURCES)
    warehouse = create_scratch_warehouse(spark)
    transform(sources, store=warehouse.publish_all)
    replaced = transform(sources, store=warehouse.publish_all)
    return profile_columns(replaced, null_count=null_count)


def reopen_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results, reopen them from their folder alone, and query all eight in SQL."""
    output_folder = _publish(spark, read_sources(spark, data_dir, *TRANSFORM_SOURCES))
    register_result_tables(spark, output_folder)
    return sales_by_month_and_seller_state(spark)


def etl_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything in the eight results that a rerun with the change log applied would alter."""
    sources = read_sources(spark, data_dir, *TRANSFORM_SOURCES, "order_changes")
    headers = scratch.materialize(
        apply_changes(sources["order_headers"], sources["order_changes"])
    )
    before, after = run_concurrently(
        spark,
        lambda: _publish(spark, sources),
        lambda: _publish(spark, {**sources, "order_headers": headers}),
    )
    return compare_runs(spark, before, after)


def join_with_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order change (`_x`) beside the exported header that it changes (`_y`)."""
    changes, headers = read_tables(spark, data_dir, "order_changes", "order_headers")
    compared = ["order_status", DELIVERED_AT]
    return enrich_from_repeats(
        select_and_salt(changes, "order_id", ["change_id", "order_id", *compared]),
        select_and_salt(headers, "order_id", ["order_id", "customer_id", *compared]),
        "order_id",
    )


def _publish(spark: SparkSession, sources: Sources) -> str:
    """Publish the results in a database of their own, and return the new output folder."""
    folder = scratch.new_folder(spark, "run")
    transform(
        sources,
        store=Warehouse(
            spark, generate_database_name(), f"{folder}/tables"
        ).publish_all,
    )
    return folder
