"""Entry point for the end-to-end batch ETL job."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill import files
from ordermill.plans.report import compute_report, write_report
from ordermill.plans.transform import (
    RESULT_TABLES,
    Results,
    sort_metric_tables,
    transform,
)
from ordermill.session import map_concurrently, run_concurrently
from ordermill.sinks.csv import read_export, write_csv
from ordermill.sinks.tables import Warehouse, write_parquet
from ordermill.sources.schemas import SourceError
from ordermill.sources.staging import StagedExports, stage_exports

log = logging.getLogger(__name__)

BAD_RECORD_POLICIES = ("quarantine", "fail")


@dataclass(frozen=True)
class EtlOutput:
    """The stored outputs of a completed ETL run."""

    tables: Results
    csv_folder: str
    report: DataFrame
    quarantine: DataFrame
    exports: StagedExports

    def csv_tables(self) -> Results:
        """Read the result tables back from their CSV files."""
        return {
            name: read_export(df.sparkSession, f"{self.csv_folder}/{name}", df.schema)
            for name, df in self.tables.items()
        }


def log_progress(sink: str, name: str) -> None:
    """Log that an output has been written."""
    log.info("Stored %s as %s", name, sink)


def run_etl(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    database: str = "ordermill",
    infer_types: bool = False,
    on_stored: Callable[[str, str], None] = log_progress,
    bad_records: str = "quarantine",
    date_formats: Sequence[str] = (),
) -> EtlOutput:
    """Transform the nine CSV exports in `input_folder` into SQL tables, CSV files and a report.

    Outputs are written to `tables/`, `csv/` and `report/` in `output_folder`, and the tables are
    registered in `database`. `on_stored` is called with the sink (`table` or `csv`) and name of
    each result written. With `infer_types`, extra numeric columns are stored with numeric types.
    Timestamps must be ISO strings or match one of `date_formats`, such as `DD/MM/YYYY HH:MM:SS`.

    Records with too many fields or an unparseable number are excluded from all results. They are
    written to `quarantine/` with their source and reason, or fail the job if `bad_records="fail"`.

    Input errors are raised before any output is overwritten. The job is idempotent: every output
    depends only on this run's input and overwrites the previous version, so an interrupted run can
    be recovered by rerunning it. The report is written last, so a new report marks a complete run.
    """
    if bad_records not in BAD_RECORD_POLICIES:
        raise ValueError(
            f"bad_records is one of {BAD_RECORD_POLICIES}; got '{bad_records}'"
        )
    exports = stage_exports(spark, input_folder, infer_types, date_formats)
    if bad_records == "fail":
        exports.require_sound()
    sources = exports.sources()
    warehouse = Warehouse(spark, database, f"{output_folder}/tables")
    csv_folder = f"{output_folder}/csv"

    def publish_layer(layer: Results) -> Results:
        def publish_table(name: str) -> DataFrame:
            published_df = warehouse.publish(name, layer[name])
            on_stored("table", name)
            return published_df

        return map_concurrently(spark, publish_table, layer)

    def export_results(results: Results) -> None:
        def export_table(name: str) -> None:
            write_csv(results[name], f"{csv_folder}/{name}")
            on_stored("csv", name)

        map_concurrently(spark, export_table, results)

    tables = transform(sources, store=publish_layer)
    placeholders = publish_layer(
        _build_stale_result_placeholders(spark, warehouse, tables)
    )
    _, quarantine_df, report_df = run_concurrently(
        spark,
        lambda: export_results(sort_metric_tables({**tables, **placeholders})),
        lambda: write_parquet(exports.rejected(), f"{output_folder}/quarantine"),
        lambda: compute_report(sources, tables),
    )
    report_df = write_report(report_df, f"{output_folder}/report")
    return EtlOutput(tables, csv_folder, report_df, quarantine_df, exports)


def read_results(spark: SparkSession, output_folder: str) -> dict[str, DataFrame]:
    """Read a run's eight tables. Raise `SourceError` listing any that are missing or incomplete."""
    paths = {name: f"{output_folder}/tables/{name}" for name in RESULT_TABLES}
    missing = [
        name
        for name, path in paths.items()
        if not files.exists(spark, f"{path}/_SUCCESS")
    ]
    if missing:
        raise SourceError(f"{output_folder} lacks the table(s) {', '.join(missing)}")
    return map_concurrently(spark, lambda name: spark.read.parquet(paths[name]), paths)


def register_result_tables(spark: SparkSession, output_folder: str) -> None:
    """Register a run's eight tables as temporary views. No data is scanned or written."""
    for name, df in read_results(spark, output_folder).items():
        df.createOrReplaceTempView(name)


def _build_stale_result_placeholders(
    spark: SparkSession, warehouse: Warehouse, built_tables: Results
) -> Results:
    """Build empty replacements for results this input cannot produce, to avoid serving stale data."""
    paths = {
        name: warehouse.path(name) for name in RESULT_TABLES if name not in built_tables
    }
    return {
        name: spark.createDataFrame([], spark.read.parquet(path).schema)
        for name, path in paths.items()
        if files.exists(spark, f"{path}/_SUCCESS")
    }
