"""Load exports by name from one folder. Each may be a single file or a folder of part files."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from ordermill import files
from ordermill.functions.columns import quoted
from ordermill.operators.cleaning import (
    EXPORT_INDEX,
    FILE_POSITION,
    get_data_columns,
    drop_export_index,
    get_position_column,
    get_time_columns,
)
from ordermill.operators.ordered import with_rank
from ordermill.operators.profile import null_count, profile_columns, text_length
from ordermill.session import map_concurrently
from ordermill.sources.csv import (
    ERROR_COLUMN,
    cast_columns,
    read_csv,
    read_fields,
    with_inferred_types,
)
from ordermill.sources.records import RECORD_COLUMN
from ordermill.sources.schemas import (
    ENGLISH_CATEGORY,
    EXPORTS,
    Sources,
    validate_sources,
    get_source_spec,
)

Reader = Callable[[str, str], DataFrame]


def read_sources(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read each `<name>.parquet`, falling back to `<name>.csv`. Defaults to all nine exports."""

    def read_typed_csv(name: str, path: str) -> DataFrame:
        raw_df = read_csv(spark, path)
        return cast_columns(raw_df, _get_declared_types(name, raw_df))

    readers = {
        ".parquet": lambda _, path: spark.read.parquet(path),
        ".csv": read_typed_csv,
    }
    return _read_all(spark, folder, names or EXPORTS, readers)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Like `read_sources`, but return a list in the order of `names`."""
    return list(read_sources(spark, folder, *names).values())


def read_csv_sources(
    spark: SparkSession, folder: str, *names: str, infer_others: bool = False
) -> dict[str, DataFrame]:
    """Read each `<name>.csv` or CSV folder `<name>`. Defaults to all nine exports.

    Undeclared columns remain strings unless `infer_others` is set. Inferring numeric types costs
    an extra scan and strips the leading zeros from zip prefixes.
    """
    sources = read_csv_sources_with_errors(
        spark, folder, *names, infer_others=infer_others
    )
    return {name: df.drop(ERROR_COLUMN, RECORD_COLUMN) for name, df in sources.items()}


def read_csv_sources_with_errors(
    spark: SparkSession, folder: str, *names: str, infer_others: bool = False
) -> dict[str, DataFrame]:
    """Like `read_csv_sources`, but include each row's raw text and parse error, if any."""
    raw_sources = _read_csv_texts(spark, folder, names, read_fields)
    declared_types = {
        name: _get_declared_types(name, df) for name, df in raw_sources.items()
    }
    if infer_others:
        return with_inferred_types(raw_sources, declared_types)[0]
    return {
        name: cast_columns(df, declared_types[name]) for name, df in raw_sources.items()
    }


def infer_csv_sources(
    spark: SparkSession, folder: str, *names: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Like `read_csv_sources`, but infer every data column's type from its values alone.

    Returns the typed sources and a DataFrame listing the inferred type of each data column.
    """
    raw_sources = _read_csv_texts(spark, folder, names, read_csv)
    return with_inferred_types(
        raw_sources, dict.fromkeys(raw_sources, {EXPORT_INDEX: "bigint"})
    )


def with_record_numbers(df: DataFrame) -> DataFrame:
    """Prepend `record_no`, a consecutive 1-based row number in export order."""
    ranked_df = with_rank(df, "record_no", [get_position_column(df)])
    return ranked_df.select("record_no", *map(quoted, get_data_columns(df)))


def describe_sources(sources: Sources) -> DataFrame:
    """Profile row count, null count and text length per data column for source reconciliation."""
    tables = {name: drop_export_index(df) for name, df in sources.items()}
    return profile_columns(tables, null_count=null_count, text_length=text_length)


def _read_csv_texts(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    reader: Callable[..., DataFrame],
) -> dict[str, DataFrame]:
    readers = dict.fromkeys([".csv", ""], lambda _, path: reader(spark, path))
    return _read_all(spark, folder, names or EXPORTS, readers)


def _get_declared_types(name: str, raw_df: DataFrame) -> dict[str, str]:
    """Return the types of the columns the jobs use. Timestamps are parsed later."""
    spec = get_source_spec(name)
    string_columns = [*spec.required, ENGLISH_CATEGORY, *get_time_columns(raw_df)]
    return {
        **dict.fromkeys(string_columns, "string"),
        **spec.types,
        EXPORT_INDEX: "bigint",
    }


def _read_all(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    readers: Mapping[str, Reader],
) -> dict[str, DataFrame]:
    def read_source(name: str) -> DataFrame | None:
        for file_name in (name, *get_source_spec(name).other_names):
            for extension, reader in readers.items():
                path = f"{folder}/{file_name}{extension}"
                if files.exists(spark, path):
                    return _with_position(reader(name, path))
        return None

    results = map_concurrently(spark, read_source, names)
    sources = {name: df for name, df in results.items() if df is not None}
    validate_sources(sources, results)
    return sources


def _with_position(scan_df: DataFrame) -> DataFrame:
    """Capture each row's file position at scan time if the export has no index column."""
    if EXPORT_INDEX in scan_df.columns:
        return scan_df.drop(FILE_POSITION)
    if FILE_POSITION in scan_df.columns:
        return scan_df
    row_id = monotonically_increasing_id().alias("row")
    return scan_df.withColumn(
        FILE_POSITION,
        struct("_metadata.file_path", "_metadata.file_block_start", row_id),
    )
