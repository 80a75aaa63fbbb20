"""Tests for reading and writing CSV. All edge-case and malformed text is synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ordermill.operators.cleaning import FILE_POSITION, drop_export_index
from ordermill.operators.dedup import deduplicate_keep_first
from ordermill.quality.quarantine import split_review_records
from ordermill.quality.queries import csv_parse_records
from ordermill.session import changed_settings
from ordermill.sinks.csv import read_export, write_csv
from ordermill.sources.csv import NULL_TOKENS, read_csv, with_inferred_types
from ordermill.sources.folder import read_csv_sources, with_record_numbers
from tests.support import assert_same_rows, read_csv_parts, rows

EDGE_CASE_FIELDS = [
    "a,b",
    'say "hi"',
    '"',
    "a\nb",
    "cr\r\nlf",
    " padded ",
    "back\\",
    '\\"',
    "#x",
    "é😀",
]
EDGE_CASE_FIELDS += ["lone\rcr", "a\n   \nb"]


def format_csv_record(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv_file(path, records, quoting=csv.QUOTE_MINIMAL, line_end="\n"):
    text = "".join(format_csv_record(record, quoting) + line_end for record in records)
    path.write_bytes(text.encode())
    return str(path)


def sort_by_file_position(df):
    return drop_export_index(df.orderBy(FILE_POSITION))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_preserves_fields_and_converts_null_tokens(spark, tmp_path, quoting):
    values = [*EDGE_CASE_FIELDS, "none", " NA", "x" * 100_000, *NULL_TOKENS]
    path = write_csv_file(
        tmp_path / "t.csv", [("n", "value"), *enumerate(values)], quoting
    )
    expected = [
        (n, None if value in NULL_TOKENS else value) for n, value in enumerate(values)
    ]
    assert (
        rows(sort_by_file_position(read_csv(spark, path, {"n": "bigint"}))) == expected
    )


def test_read_accepts_crlf_line_endings_and_bom(spark, tmp_path):
    records = [("\ufeffzip", "count"), ("01037", "4.0"), ("7",), ("8", "many")]
    path = write_csv_file(tmp_path / "t.csv", records, line_end="\r\n")
    df = sort_by_file_position(read_csv(spark, path, {"count": "bigint"}))
    assert df.columns == ["zip", "count"]
    assert rows(df) == [("01037", 4), ("7", None), ("8", None)]


@pytest.fixture
def tiny_splits(spark, monkeypatch):
    """Simulate a large cluster and split files of a few kilobytes into many partitions."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1000)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield


@pytest.mark.usefixtures("tiny_splits")
def test_deduplication_uses_file_order_when_export_has_no_index(spark, tmp_path):
    write_csv_file(
        tmp_path / "sellers.csv",
        [("seller_id", "n"), *((n % 7, n) for n in range(5000))],
    )
    sellers_df = read_csv_sources(spark, str(tmp_path), "sellers")["sellers"]
    assert sellers_df.rdd.getNumPartitions() > 10
    assert_same_rows(
        deduplicate_keep_first(sellers_df, "seller_id"), zip("0123456", "0123456")
    )


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_file_is_read_in_parallel(spark, tmp_path, line_end):
    rng = random.Random(9)
    field_pool = [*EDGE_CASE_FIELDS, "\n\n", 'x",y\n"z', "NA"]
    records = [(str(n % 7), *rng.choices(field_pool, k=2)) for n in range(3000)]
    records[1000] = ("0", "longer than a split\n" * 300, "end")
    write_csv_file(
        tmp_path / "sellers.csv",
        [("seller_id", "a", "b.c"), *records],
        line_end=line_end,
    )
    sellers_df = read_csv_sources(spark, str(tmp_path), "sellers")["sellers"]
    assert sellers_df.rdd.getNumPartitions() > 1
    sorted_df = sort_by_file_position(sellers_df)
    assert sorted_df.columns == ["seller_id", "a", "b.c"]
    assert rows(sorted_df) == [
        tuple(None if f == "NA" else f for f in row) for row in records
    ]


@pytest.mark.usefixtures("tiny_splits")
def test_unescaped_quotes_in_large_file_do_not_merge_records(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "n,text\n" + '1,5" nail\n2,plain\n3,"a\nb"\n' * 2000
    )
    actual = rows(sort_by_file_position(read_csv(spark, str(tmp_path / "t.csv"))))
    assert actual == [("1", '5" nail'), ("2", "plain"), ("3", "a\nb")] * 2000


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "breaks", [[], ['"a\r\nb"', '"\n  \n\n"', '"x,y\nn,a,b\n""z"",\n"']]
)
def test_read_matches_stdlib_for_every_split_size(spark, tmp_path, line_end, breaks):
    rng = random.Random(3)
    fields = ['"a\rb"', '5" nail', '"half"quoted', '""""', "é😀", " ", "plain", *breaks]
    lines = [",".join([str(n), *rng.choices(fields, k=2)]) for n in range(150)]
    lines = [
        line
        for record in lines
        for line in [record, *rng.choice([[], [], [""], ["  "]])]
    ]
    text = line_end.join(["n,a,b", *lines, *["n,a,b"] * len(breaks)])
    (tmp_path / "t.csv").write_bytes(text.encode())
    records = [
        record
        for record in csv.reader(io.StringIO(text, newline=""))
        if len(record) > 1
    ]
    expected = [(record_no, *record) for record_no, record in enumerate(records)][1:]
    for max_partition_bytes, min_partitions in [(2**27, 1), (500, 3), (61, 64)]:
        settings = {
            "maxPartitionBytes": max_partition_bytes,
            "minPartitionNum": min_partitions,
        }
        with changed_settings(
            spark, {f"spark.sql.files.{k}": str(v) for k, v in settings.items()}
        ):
            numbered_df = with_record_numbers(read_csv(spark, str(tmp_path / "t.csv")))
        assert_same_rows(numbered_df, expected)


@pytest.mark.usefixtures("tiny_splits")
def test_unclosed_quote_does_not_consume_subsequent_records(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        '"n","two\nlines"\n0,"a\nb"\n1,"open\n' + "2,plain\n" * 3000
    )
    df = sort_by_file_position(read_csv(spark, str(tmp_path / "t.csv")))
    assert df.columns == ["n", "two\nlines"]
    assert rows(df) == [("0", "a\nb"), ("1", "open"), *[("2", "plain")] * 3000]


def test_part_files_are_ordered_by_name_and_require_matching_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("k,v\n1,first\n")
    (tmp_path / "b.csv").write_text("k,v\n" + "1,later\n" * 50)
    (tmp_path / "c.csv").write_text("")
    assert rows(deduplicate_keep_first(read_csv(spark, str(tmp_path)), "k")) == [
        ("1", "first")
    ]
    (tmp_path / "c.csv").write_text("v,k\nswapped,2\n")
    with pytest.raises(PySparkException, match="different header.*c.csv"):
        read_csv(spark, str(tmp_path)).collect()


def test_types_are_inferred_from_every_value(spark, tmp_path):
    columns = {
        "whole": (["01037", " -5 ", "NA"], "integer", [1037, -5, None]),
        "too_big": (["1", "2", "9223372036854775808"], "float", [1.0, 2.0, 2.0**63]),
        "real": (["1e3", ".5", "-Infinity"], "float", [1000.0, 0.5, float("-inf")]),
        "nothing": (["", "NULL", "nan"], "float", [None, None, None]),
        "suffixed": (["1", "2", "3d"], "text", ["1", "2", "3d"]),
        "day": (["2020-01-02"] * 3, "text", ["2020-01-02"] * 3),
    }
    raw_values, expected_types, expected_values = zip(*columns.values())
    path = write_csv_file(tmp_path / "t.csv", [list(columns), *zip(*raw_values)])
    typed_tables, report_df = with_inferred_types({"t": read_csv(spark, path)})
    assert [row.inferred_type for row in report_df.collect()] == list(expected_types)
    assert rows(sort_by_file_position(typed_tables["t"])) == list(zip(*expected_values))


def test_written_files_are_standard_csv_and_round_trip(spark, tmp_path):
    timestamp = datetime(2018, 11, 4, 0, 30)
    original = [
        *[
            (value, Decimal("15843553.24"), timestamp)
            for value in [*EDGE_CASE_FIELDS, "N/A"]
        ],
        (None, None, timestamp.replace(microsecond=731)),
        (None, None, None),
    ]
    df = spark.createDataFrame(
        original, "text string, amount decimal(18,2), time timestamp_ntz"
    )
    path = tmp_path / "new" / "table"
    write_csv(df.limit(1), str(path))
    write_csv(df, str(path))
    assert read_csv_parts(path) == [
        ["" if v is None else str(v) for v in row] for row in original
    ]
    assert_same_rows(read_export(spark, str(path), df.schema), original)


def parse_with_stdlib(records):
    """Parse numbered records with the standard library and return `(accepted, rejected)`."""
    accepted, rejected = [], []
    for record_no, text in records:
        fields = next(csv.reader(io.StringIO(text or "", newline="")), [])
        if len(fields) > 7:
            rejected.append((record_no, text))
        elif fields:
            values = [None if f in NULL_TOKENS else f for f in fields] + [None] * (
                7 - len(fields)
            )
            score = (values[2] or "").removesuffix(".0")
            digits = score.removeprefix("-")
            values[2] = int(score) if digits.isdigit() and len(digits) <= 18 else None
            accepted.append((record_no, *values))
    return accepted, rejected


def test_record_parsing_matches_stdlib(spark, tmp_path):
    rng = random.Random(4)
    scores = ["4", "4.0", "-3", "4.5", "9" * 19]
    field_pool = [
        *EDGE_CASE_FIELDS,
        "",
        "",
        "NA",
        *scores,
        "\uffff",
        "\0",
        '""' * 20_000,
    ]
    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    texts = [
        format_csv_record(
            rng.choices(field_pool, k=rng.randint(1, 9)), rng.choice(quoting_modes)
        )
        for _ in range(300)
    ]
    records = list(enumerate([*texts, None, "", ",,,,,,", ",,,,,,,", " "]))
    df = spark.createDataFrame(records, "record_no long, csv_text string")
    result = split_review_records(df, str(tmp_path))
    accepted, rejected = parse_with_stdlib(records)
    assert_same_rows(result.accepted, accepted)
    assert_same_rows(result.quarantined, rejected)


def test_malformed_quoting_does_not_affect_next_record(spark, tmp_path):
    records = list(
        enumerate(['r0,"never closed', "r1,o1,5", 'r2,a"b\nc,"d"e', "r3,o3,1"])
    )
    df = spark.createDataFrame(records, "record_no long, csv_text string").coalesce(1)
    valid_df = split_review_records(df, str(tmp_path)).accepted.filter(
        "record_no IN (1, 3)"
    )
    assert_same_rows(valid_df, parse_with_stdlib(records[1::2])[0])


def test_record_parsing_matches_stdlib_on_generated_dataset(spark, large):
    records = rows(spark.read.parquet(f"{large}/review_csv.parquet"))
    assert_same_rows(csv_parse_records(spark, large), parse_with_stdlib(records)[0])
