import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, struct, unix_seconds

from ordermill.functions import geo, numbers, text, times
from ordermill.session import changed_settings


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parse_timestamp_accepts_iso_and_returns_null_otherwise(spark):
    timestamp = datetime(2022, 1, 5, 10, 20, 30)
    cases = {
        "2022-01-05 10:20:30": timestamp,
        "2022-01-05T10:20:30Z": timestamp,
        "2022-01-05T10:20:30-03:00": timestamp,
        "2022-01-05 10:20:30+0530": timestamp,
        "  2022-01-05 10:20:30 ": timestamp,
        "2022-01-05 10:20:30.123456789": timestamp.replace(microsecond=123456),
        "2022-01-05": datetime(2022, 1, 5),
        "2024-02-29": datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                None,
                "",
                "now",
                "12345",
                "05/01/2022",
                "2023-02-29",
                "0000-00-00 00:00:00",
                "2022-01-05 24:00:00",
                "2022-01-05 10:20:60",
                "2022-01-05 10:20:30 later",
            ]
        ),
    }
    assert evaluate_expression(spark, times.parse_timestamp("value"), cases) == list(
        cases.values()
    )


def test_parse_timestamp_with_custom_pattern_handles_dst_gap(spark):
    parsed = times.parse_timestamp("value", "dd/MM/yyyy HH:mm")
    values = [
        "04/11/2018 00:30",
        "31/02/2018 10:00",
        "04/11/2018 00:30 or so",
        "",
        None,
    ]
    assert evaluate_expression(spark, parsed, values) == [
        datetime(2018, 11, 4, 0, 30),
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati", "Asia/Kolkata"]
)
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    start, end, skipped_day = (
        times.parse_timestamp(lit(value))
        for value in (
            "2018-11-03 00:30:00",
            "2018-11-04 00:30:00",
            "1994-12-31 12:00:00",
        )
    )
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = spark.range(1).select(
            times.elapsed_days(start, end),
            times.calendar_days(start, end),
            times.hour_start(end),
            times.year_month(skipped_day),
            unix_seconds(times.truncate_to_hour(end)),
        )
        assert tuple(result_df.first()) == (
            1.0,
            1,
            datetime(2018, 11, 4),
            "1994-12",
            1_541_291_400,
        )


def test_year_month_uses_configurable_null_label(spark):
    assert evaluate_expression(
        spark, times.year_month("value"), [None], "timestamp_ntz"
    ) == ["NaT"]
    assert evaluate_expression(
        spark, times.year_month("value", None), [None], "timestamp_ntz"
    ) == [None]


def test_add_amounts_is_exact_and_treats_null_as_zero(spark):
    amounts = [
        (Decimal("0.10"), Decimal("0.20")),
        (None, Decimal("5.00")),
        (None, None),
    ]
    df = spark.createDataFrame(amounts, "a decimal(18,2), b decimal(18,2)")
    sums = [row[0] for row in df.select(numbers.add_amounts("a", "b")).collect()]
    assert sums == [Decimal("0.30"), Decimal("5.00"), Decimal("0.00")]


def test_safe_divide_by_zero_returns_null(spark):
    inverse = numbers.safe_divide(lit(1), "value")
    assert evaluate_expression(spark, inverse, [0, 4, None], "int") == [
        None,
        0.25,
        None,
    ]


def test_format_figure_adds_thousands_separators_and_rounds_half_even(spark):
    formatted = evaluate_expression(
        spark, numbers.format_figure("value", 1), [14.25, 14.75, 1234567.0], "double"
    )
    assert formatted == ["14.2", "14.8", "1,234,567.0"]


def test_terms_normalizes_case_and_unicode_without_truncating(spark):
    message = (
        unicodedata.normalize("NFD", "ÓTIMO, é ok! ab1cde ") + "xx " * 50_000 + "Ótimo"
    )
    assert evaluate_expression(spark, text.terms("value"), [message, "", None]) == [
        ["ótimo", "cde", "ótimo"],
        [],
        None,
    ]


def test_normalize_name_strips_accents_and_extra_whitespace_but_keeps_punctuation(
    spark,
):
    keys = evaluate_expression(
        spark, text.normalize_name("value"), [" SÃO\r\n\tLuís-d'Oeste ", "Łódź", " "]
    )
    assert keys == ["sao luis-d'oeste", "łodz", ""]


def test_great_circle_distances(spark):
    origin = struct(lit(0.0).alias("lat"), lit(179.5).alias("lng"))
    destinations = [(0.0, 179.5), (0.0, -179.5), (0.0, -0.5), None]
    distance = geo.great_circle_km(origin, "value")
    km = evaluate_expression(
        spark, distance, destinations, "struct<lat:double,lng:double>"
    )
    assert km == [0.0, pytest.approx(111.194927), pytest.approx(20015.086796), None]


def test_parse_any_format_prefers_iso_then_first_full_match(spark):
    cases = {
        "2018-11-04T00:30:00Z": "2018-11-04 00:30:00",
        " 04/11/2018 00:30:05 ": "2018-11-04 00:30:05",
        "01/02/2024": "2024-02-01 00:00:00",
        "02/13/2024": "2024-02-13 00:00:00",
        **dict.fromkeys(
            ["31/02/2024", "01/02/2024 25:00:00", "01/02/2024 x", "", None]
        ),
    }
    formats = ["DD/MM/YYYY HH:MM:SS", "DD/MM/YYYY", "MM/DD/YYYY"]
    input_df = spark.createDataFrame(zip(cases), "text string")
    parsed_df = input_df.select(
        "text", times.parse_any_format("text", formats).cast("string")
    )
    assert dict(parsed_df.collect()) == cases
    with pytest.raises(ValueError, match="YYYY"):
        times.parse_any_format("text", ["DD/MM"])
