"""Test the storage size of materialized intermediate tables."""

from ordermill import files
from ordermill.scratch import materialize


def test_materialize_compresses_hex_ids(spark):
    materialized_df = materialize(
        spark.range(20_000).selectExpr("md5(string(id)) AS id")
    )
    assert (
        sum(sum(files.sizes(spark, path)) for path in materialized_df.inputFiles())
        < 24 * 20_000
    )
