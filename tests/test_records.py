"""Test that multiline CSV records are reassembled without shuffling single-line records."""

import pytest

from ordermill.session import changed_settings
from ordermill.sources.records import read_records
from tests.support import rows, measure_shuffle_bytes


def read_records_in_order(spark, path):
    return [text for _, text in sorted(rows(read_records(spark, str(path))[1]))]


def test_single_multiline_field_does_not_shuffle_entire_file(spark, tmp_path):
    records = [*(f"{n},{n**7}" for n in range(20_000)), '0,"two\nlines"']
    path, actual = tmp_path / "notes.csv", []
    path.write_text("\n".join(["id,note", *records]))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(read_records_in_order(spark, path))
    )
    assert actual == records
    assert shuffle_bytes < path.stat().st_size / 10


@pytest.mark.parametrize("batch_rows", ["1", "3"])
def test_records_can_span_arrow_batches_and_file_splits(spark, tmp_path, batch_rows):
    notes = ["plain", '"a\n\nb\nc\nd"', '"a\n","b\n"', '"""\n"""', 'in"side']
    records = [f"{n},{notes[n % len(notes)]}" for n in range(40)]
    path = tmp_path / "notes.csv"
    path.write_text("\n".join(["", "", "", "", "id,note", *records]))
    conf_overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.files.maxPartitionBytes": "97",
    }
    with changed_settings(spark, conf_overrides):
        assert read_records_in_order(spark, path) == records
