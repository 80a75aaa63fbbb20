"""Parse each CSV export once into Parquet, quarantining invalid records to avoid data loss."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from ordermill.operators.cleaning import coerce_timestamps
from ordermill.operators.profile import labelled, union_all
from ordermill.scratch import materialize
from ordermill.session import map_concurrently
from ordermill.sources.csv import ERROR_COLUMN, PARSE_ERRORS
from ordermill.sources.folder import read_csv_sources_with_errors
from ordermill.sources.records import RECORD_COLUMN
from ordermill.sources.schemas import SourceError, Sources


@dataclass(frozen=True)
class StagedExports:
    """Staged records of every export. Each record appears in either `sources` or `rejected`."""

    records: Sources

    def sources(self) -> dict[str, DataFrame]:
        """Return the valid records, with types applied and timestamps parsed."""
        return {
            name: df.filter(isnull(ERROR_COLUMN)).drop(ERROR_COLUMN, RECORD_COLUMN)
            for name, df in self.records.items()
        }

    def rejected(self) -> DataFrame:
        """Return the `source`, `reason` and raw text (`record`) of each rejected record."""
        return union_all(
            labelled(
                df.filter(isnotnull(ERROR_COLUMN)).select(ERROR_COLUMN, RECORD_COLUMN),
                source=name,
            )
            for name, df in self.records.items()
        ).toDF("source", "reason", "record")

    def counts(self) -> DataFrame:
        """Count `records` by `source` and `outcome`, which is `loaded` or a rejection reason."""
        error_counts_sql = ", ".join(
            f"'{error}', count_if({ERROR_COLUMN} = '{error}')" for error in PARSE_ERRORS
        )
        counts_sql = f"map('loaded', count_if({ERROR_COLUMN} IS NULL), {error_counts_sql}) AS counts"
        return union_all(
            labelled(df.selectExpr(counts_sql), source=name)
            for name, df in self.records.items()
        ).selectExpr("source", "explode(counts) AS (outcome, records)")

    def require_sound(self) -> None:
        """Raise a `SourceError` listing every source with rejected records, if there are any."""
        counts = self.rejected().groupBy("source", "reason").count().collect()
        errors = [
            f"source '{source}' has {count} record(s) rejected for {reason}"
            for source, reason, count in counts
        ]
        if errors:
            raise SourceError("; ".join(sorted(errors)))


def stage_exports(
    spark: SparkSession,
    folder: str,
    infer_types: bool = False,
    date_formats: Sequence[str] = (),
) -> StagedExports:
    """Validate and stage the nine CSV exports. Timestamps may be ISO or any of `date_formats`."""
    sources = read_csv_sources_with_errors(spark, folder, infer_others=infer_types)

    def stage_source(name: str) -> DataFrame:
        parsed_df = coerce_timestamps(sources[name], formats=date_formats)
        return materialize(
            parsed_df.withColumn(
                RECORD_COLUMN, when(isnotnull(ERROR_COLUMN), col(RECORD_COLUMN))
            )
        )

    return StagedExports(map_concurrently(spark, stage_source, sources))
