"""Column-level cleaning of raw exports. Each step is a single schema-driven projection."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from ordermill.functions.columns import to_column
from ordermill.functions.times import parse_any_format, parse_timestamp

# The row number written by the source system, and the fallback for exports without one.
EXPORT_INDEX = "index"
FILE_POSITION = "_file_position"

TIME_NAME_PARTS = ("date", "time")


def get_data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the row position columns."""
    return [name for name in df.columns if name not in (EXPORT_INDEX, FILE_POSITION)]


def get_position_column(df: DataFrame) -> str:
    """Return the name of the column that records the export order of the rows."""
    for name in (FILE_POSITION, EXPORT_INDEX):
        if name in df.columns:
            return name
    raise ValueError(
        f"Keeping the first row needs a column '{EXPORT_INDEX}'; got {df.columns}"
    )


def drop_export_index(df: DataFrame) -> DataFrame:
    """Drop the row position columns. Matching is case-sensitive, so `Index` is kept as data."""
    data_columns = get_data_columns(df)
    position_columns = set(df.columns) - set(data_columns)
    if position_columns.isdisjoint(map(str.lower, data_columns)):
        return df.drop(*position_columns) if position_columns else df
    # Spark resolves column names case-insensitively, so select by position to avoid ambiguity.
    alias_to_name = {f"_{i}": name for i, name in enumerate(df.columns)}
    selected_df = rename_columns(df, list(alias_to_name)).select(
        *[alias for alias in alias_to_name if alias_to_name[alias] in data_columns]
    )
    return rename_columns(selected_df, data_columns)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position, leaving their types and values unchanged."""
    if len(names) != len(df.columns):
        raise ValueError(f"Got {len(names)} names for the columns {df.columns}")
    return df.toDF(*names)


def get_time_columns(df: DataFrame) -> list[str]:
    """Return the string columns whose names contain "date" or "time", ignoring case."""
    return [
        name
        for name in _get_columns_by_type(df, StringType)
        if any(part in name.lower() for part in TIME_NAME_PARTS)
    ]


def coerce_timestamps(
    df: DataFrame,
    include: Collection[str] = (),
    exclude: Collection[str] = (),
    patterns: Mapping[str, str] | None = None,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Parse date and time columns, detected by name. Unparseable values become null.

    Name-based detection misses `approved_at` and wrongly matches `updated_by`; use `include` and
    `exclude` to override it. Values must be ISO strings or match one of `formats`, such as
    `DD/MM/YYYY`, unless `patterns` maps their column to a Spark datetime pattern.
    """
    patterns = patterns or {}
    target_columns = {*get_time_columns(df), *include, *patterns} - set(exclude)
    names = [
        name for name in _get_columns_by_type(df, StringType) if name in target_columns
    ]
    parsed = {
        name: parse_any_format(name, formats) for name in names if name not in patterns
    }
    parsed |= {
        name: parse_timestamp(name, patterns[name])
        for name in names
        if name in patterns
    }
    return _replace_columns(df, parsed)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that it is not counted and does not propagate through sums."""
    names = _get_columns_by_type(df, DoubleType, FloatType)
    return _replace_columns(
        df, {name: when(~isnan(to_column(name)), to_column(name)) for name in names}
    )


def clean(df: DataFrame) -> DataFrame:
    """Apply the standard source cleaning: parse timestamps and replace NaN with null."""
    return nan_to_null(coerce_timestamps(df))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply after aggregation and ranking so those stay exact."""
    names = _get_columns_by_type(df, DecimalType)
    return _replace_columns(
        df, {name: to_column(name).cast("double") for name in names}
    )


def _get_columns_by_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def _replace_columns(df: DataFrame, columns: dict) -> DataFrame:
    return df.withColumns(columns) if columns else df
