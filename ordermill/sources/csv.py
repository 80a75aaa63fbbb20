"""CSV reader for spreadsheet and database exports: doubled quotes, literal backslashes, no trimming.

The same parser handles files of every size. `ordermill.sources.records` finds record boundaries,
and this module splits records into string fields, converts null tokens to null, then casts columns.
"""

import csv
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField

from ordermill.functions.columns import to_column, quoted
from ordermill.operators.cleaning import EXPORT_INDEX, drop_export_index
from ordermill.operators.profile import filled_count, profile_columns
from ordermill.session import create_small_dataframe
from ordermill.sources.records import RECORD_COLUMN, read_records

# Values parsed as null in CSV exports. Matching is case-sensitive and on the whole field.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

INTEGER = r"^ *[+-]?\d+ *\z"
FLOAT_PATTERN = r"(?i)^ *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d+)?|inf|infinity) *\z"
SPARK_TYPES = {"integer": "bigint", "float": "double", "text": "string"}

FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'

# The column that holds a record's parse error, and its possible error codes.
ERROR_COLUMN = "_fault"
PARSE_ERRORS = TOO_MANY_FIELDS, BAD_NUMBER = "too_many_fields", "bad_number"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Read a CSV file or a folder of part files, taking column names from the header.

    Row order is not guaranteed, so each row includes its file position. Columns in `types` are
    cast and the rest remain strings. Parsing is permissive: short records are padded, long ones
    are truncated, and failed casts become null. `ordermill.sources.staging` quarantines malformed
    records instead.
    """
    return cast_columns(read_fields(spark, path, null_tokens), types or {}).drop(
        ERROR_COLUMN, RECORD_COLUMN
    )


def read_fields(
    spark: SparkSession, path: str, null_tokens: Collection[str] = NULL_TOKENS
) -> DataFrame:
    """Read each record's fields as strings, followed by its position, raw text and parse error."""
    header, records = read_records(spark, path)
    names = _parse_column_names(header)
    parsed = parse_records(records, RECORD_COLUMN, names, null_tokens)
    return parsed.selectExpr(*map(quoted, names), *records.columns, ERROR_COLUMN)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types.

    Tools without nullable integers write `4.0`, which is parsed as 4 in `bigint` columns. Failed
    casts become null and are flagged in `ERROR_COLUMN` if that column is present.
    """

    def build_cast_sql(name: str) -> str:
        col_sql = quoted(name)
        if types[name] == "bigint":
            integer_sql = rf"regexp_replace({col_sql}, r'\.0* *\z', '')"
            col_sql = f"if(contains({col_sql}, '.'), {integer_sql}, {col_sql})"
        return f"try_cast({col_sql} AS {types[name]})"

    casts = {
        name: build_cast_sql(name)
        for name in df.columns
        if types.get(name, "string") != "string"
    }
    if casts and ERROR_COLUMN in df.columns:
        cast_failed = " OR ".join(
            f"{quoted(name)} IS NOT NULL AND {sql} IS NULL"
            for name, sql in casts.items()
        )
        casts[ERROR_COLUMN] = (
            f"coalesce({ERROR_COLUMN}, if({cast_failed}, '{BAD_NUMBER}', NULL))"
        )
    return (
        df.withColumns({name: expr(sql) for name, sql in casts.items()})
        if casts
        else df
    )


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer `integer`, `float` or `text` for each string column by scanning all its values.

    A single non-conforming value widens the type, and an all-null column is `float`. The result has
    `table_name`, `column_name`, `inferred_type` and `filled_count`.
    """

    def widest_type_rank(field: StructField) -> Column:
        col_sql = quoted(field.name)
        return expr(f"""max(CASE
                WHEN {col_sql} RLIKE r'{INTEGER}' AND try_cast({col_sql} AS bigint) IS NOT NULL THEN 1
                WHEN {col_sql} RLIKE r'{FLOAT_PATTERN}' THEN 2
                WHEN {col_sql} IS NOT NULL THEN 3
            END)""")

    return profile_columns(
        tables, widest=widest_type_rank, filled_count=filled_count
    ).selectExpr(
        "table_name",
        "column_name",
        "elt(coalesce(widest, 2), 'integer', 'float', 'text') AS inferred_type",
        "filled_count",
    )


def with_inferred_types(
    tables: Mapping[str, DataFrame],
    declared_types: Mapping[str, Mapping[str, str]] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Cast string columns to their inferred types; return the tables and the `infer_types` report.

    Column types in `declared_types` take precedence over inferred ones.
    """
    data_tables = {
        name: drop_export_index(df).drop(ERROR_COLUMN, RECORD_COLUMN)
        for name, df in tables.items()
    }
    report = infer_types(data_tables)
    report_rows = report.collect()
    types = {name: dict((declared_types or {}).get(name, {})) for name in tables}
    for row in report_rows:
        types[row.table_name].setdefault(
            row.column_name, SPARK_TYPES[row.inferred_type]
        )
    typed_tables = {name: cast_columns(df, types[name]) for name, df in tables.items()}
    return typed_tables, create_small_dataframe(
        report.sparkSession, report_rows, report.schema
    )


def parse_records(
    records: DataFrame,
    record_col: str,
    field_names: Sequence[str],
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse `record_col`, which holds one CSV record per row, into string columns `field_names`.

    Null and empty records are skipped, and short ones are padded with nulls. Records with extra
    fields, even empty ones, are flagged with a parse error. `from_csv` is unsuitable: it cannot
    distinguish too many fields from too few, and one unexpected character can make it carry part
    of a record into the next row.
    """

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    record = to_column(record_col)
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(FIELD_PATTERN))
    fields = when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
    null_tokens_sql = ", ".join(
        "'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in null_tokens
    )
    field_exprs = [
        f"if(get(_fields, {i}) IN ({null_tokens_sql or 'NULL'}), NULL, get(_fields, {i})) {quoted(name)}"
        for i, name in enumerate(field_names)
    ]
    error_expr = f"if(size(_fields) > {len(field_names)}, '{TOO_MANY_FIELDS}', NULL) AS {ERROR_COLUMN}"
    with_fields = records.filter(record != "").withColumn("_fields", fields)
    return with_fields.selectExpr(
        *map(quoted, records.columns), *field_exprs, error_expr
    )


def _parse_column_names(header: str) -> list[str]:
    """Parse a header, suffixing empty and duplicate (case-insensitive) names with their position."""
    names = next(csv.reader([header]), [])
    name_counts = Counter(map(str.lower, [*names, ""]))
    return [
        (
            name
            if name_counts[name.lower()] == 1 or name == EXPORT_INDEX
            else f"{name}_{position}"
        )
        for position, name in enumerate(names)
    ]
