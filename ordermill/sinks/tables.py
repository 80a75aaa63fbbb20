"""Typed output: Parquet folders, catalog tables and JDBC tables. All writes use overwrite mode."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill import files
from ordermill.functions.columns import quoted
from ordermill.scratch import PARQUET_CODEC, new_folder
from ordermill.session import map_concurrently


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` and return a DataFrame backed by the written files."""
    df.write.parquet(path, mode="overwrite", compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """A catalog database, created if needed, whose tables are stored under one shared location."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = files.qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :location",
            args={"location": self.location},
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema of table `name`, and read it back from the catalog."""
        writer = df.write.option("compression", PARQUET_CODEC)
        writer.saveAsTable(
            self._full_name(name), "parquet", "overwrite", path=self.path(name)
        )
        return self.table(name)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish every table under its name."""
        return map_concurrently(
            self.spark, lambda name: self.publish(name, tables[name]), tables
        )

    def table(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.spark.table(self._full_name(name))

    def path(self, name: str) -> str:
        """Return the folder containing a table's Parquet files."""
        return f"{self.location}/{name}"

    def _full_name(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"


def generate_database_name() -> str:
    """Generate a unique database name."""
    return f"ordermill_{uuid.uuid4().hex}"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a uniquely named database in the scratch folder, so no other tables are overwritten."""
    return Warehouse(spark, generate_database_name(), new_folder(spark, "tables"))


def write_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write `tables` sequentially to an external database, overwriting existing tables.

    Set `numPartitions` in `properties` to limit concurrent connections for large tables.
    """
    for name, df in tables.items():
        df.write.jdbc(url, name, mode="overwrite", properties=dict(properties or {}))
