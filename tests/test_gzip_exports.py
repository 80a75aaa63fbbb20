"""Test gzip-compressed CSV exports."""

from ordermill.sinks import csv
from ordermill.sources.csv import read_csv
from tests.support import assert_same_rows, rows


def test_gzip_export_limits_records_per_file_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv, "RECORDS_PER_GZIP_FILE", 100)
    df = spark.range(300, numPartitions=1).selectExpr(
        "string(id) AS id", "'a,\\nb' AS note"
    )
    csv.write_csv(df, str(tmp_path / "notes"), gzip=True)
    assert len(list((tmp_path / "notes").glob("*.csv.gz"))) == 3
    assert_same_rows(
        read_csv(spark, str(tmp_path / "notes")).select("id", "note"), rows(df)
    )
