"""Test the storage size of published warehouse tables."""

from ordermill import files
from ordermill.sinks.tables import create_scratch_warehouse


def test_publish_compresses_hex_ids(spark):
    ids_df = spark.range(20_000).selectExpr("md5(string(id)) AS id")
    published_df = create_scratch_warehouse(spark).publish("ids", ids_df)
    assert (
        sum(sum(files.sizes(spark, path)) for path in published_df.inputFiles())
        < 24 * 20_000
    )
