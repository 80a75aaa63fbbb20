"""Build the data quality report: source profiles, result row counts and three headline metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, inline, lit, struct

from ordermill.functions.columns import ColumnOrName, to_column
from ordermill.functions.numbers import format_figure, total
from ordermill.operators.cleaning import clean, drop_export_index
from ordermill.operators.profile import profile_tables, union_all
from ordermill.plans.transform import Results
from ordermill.session import create_small_dataframe
from ordermill.sinks.csv import read_export, write_csv
from ordermill.sources.schemas import Sources

SECTIONS = ("source", "result", "headline")


def prepare_for_profiling(sources: Sources) -> dict[str, DataFrame]:
    """Drop the export index, parse timestamps and convert NaN to null, without deduplicating."""
    return {name: clean(drop_export_index(df)) for name, df in sources.items()}


def total_revenue() -> Column:
    """Return an aggregate that sums `monthly_revenue`, including the unknown month."""
    return total("revenue")


def top_category() -> Column:
    """Return an aggregate for the highest-revenue category in `top_categories`, null if empty."""
    return expr("min_by(product_category, struct(-revenue, product_category))")


def mean_delivery_days() -> Column:
    """Return an aggregate for the unweighted mean of the monthly averages in `delivery_metrics`."""
    return avg("avg_delivery_days")


def build_report(sources: Sources, results: Results) -> DataFrame:
    """Return one row per `section`, `table_name` and `metric`, with its `value` and `display` text.

    Each table is scanned once: headline metrics are computed in the same pass as the row counts.
    """
    source_rows = [
        _build_report_row(
            "source", col("table_name"), metric, *_value_and_display(column_name)
        )
        for metric, column_name in [
            ("rows", "row_count"),
            ("columns", "column_count"),
            ("missing_values", "missing_values"),
        ]
    ]
    report_dfs = [
        profile_tables(prepare_for_profiling(sources)).select(
            inline(array(*source_rows))
        )
    ]
    headline_metrics = {
        "monthly_revenue": ("total_revenue", *_value_and_display(total_revenue(), 2)),
        "top_categories": ("top_category", lit(None).cast("double"), top_category()),
        "delivery_metrics": (
            "mean_delivery_days",
            *_value_and_display(mean_delivery_days(), 1),
        ),
    }
    row_count = _value_and_display(count("*"))
    for name, df in results.items():
        rows = [_build_report_row("result", lit(name), "rows", *row_count)]
        if name in headline_metrics:
            rows.append(
                _build_report_row("headline", lit(name), *headline_metrics[name])
            )
        report_dfs.append(
            df.agg(array(*rows).alias("lines")).selectExpr("inline(lines)")
        )
    return union_all(report_dfs)


def compute_report(sources: Sources, results: Results) -> DataFrame:
    """Collect `build_report` into a small DataFrame sorted by section, table and metric."""
    report = build_report(sources, results)
    rows = sorted(
        report.collect(), key=lambda row: (SECTIONS.index(row.section), *row[1:3])
    )
    return create_small_dataframe(report.sparkSession, rows, report.schema)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the report as a single CSV file and read it back."""
    write_csv(report.coalesce(1), path)
    return read_export(report.sparkSession, path, report.schema)


def _value_and_display(
    column: ColumnOrName, decimal_places: int = 0
) -> tuple[Column, Column]:
    return to_column(column).cast("double"), format_figure(column, decimal_places)


def _build_report_row(
    section: str, table: Column, metric: str, value: Column, display: Column
) -> Column:
    return struct(
        lit(section).alias("section"),
        table.alias("table_name"),
        lit(metric).alias("metric"),
        value.alias("value"),
        display.alias("display"),
    )
