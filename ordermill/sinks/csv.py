"""CSV output compatible with spreadsheets and databases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from ordermill.functions.columns import to_column
from ordermill.session import map_concurrently
from ordermill.sources.csv import DIALECT

# Gzip is not splittable (one task reads each file), so cap the number of records per file.
RECORDS_PER_GZIP_FILE = 250_000


def write_csv(
    df: DataFrame, path: str, header: bool = True, gzip: bool = False
) -> None:
    """Overwrite `path` with CSV part files, each with a header by default.

    Whitespace is preserved, nulls become empty fields, and timestamps use `YYYY-MM-DD HH:MM:SS`
    plus any fractional seconds. Sort order is preserved when the parts are read in filename order.
    """
    timestamp_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    if timestamp_cols:
        df = df.withColumns(
            {name: to_column(name).cast("string") for name in timestamp_cols}
        )
    writer = df.write.options(**DIALECT)
    if gzip:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=RECORDS_PER_GZIP_FILE
        )
    writer.csv(path, mode="overwrite", header=header, emptyValue="")


def export_csv(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    gzip: bool = False,
) -> None:
    """Write each table to `<folder>/<name>`, creating the folder if it does not exist."""
    map_concurrently(
        spark,
        lambda name: write_csv(tables[name], f"{folder}/{name}", gzip=gzip),
        tables,
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. Values round-trip, except that empty strings become null."""
    return spark.read.options(**DIALECT).csv(path, schema, header=True, multiLine=True)
