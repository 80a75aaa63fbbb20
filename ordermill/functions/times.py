"""Column expressions for timezone-naive timestamps.

Exports contain local times without a time zone, so these expressions use `timestamp_ntz`. They
avoid Spark's `date_format`, `date_trunc` and `timestampdiff`, which convert through the session
time zone and are off by an hour around daylight-saving transitions.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    from_json,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    struct,
    substring,
    timestamp_seconds,
    to_json,
    trim,
    when,
)

from ordermill.functions.columns import ColumnOrName, to_column

UNKNOWN_MONTH = "NaT"
SECONDS_PER_DAY = 86_400

# A full date, optionally followed by a time, fractional seconds and a UTC offset.
ISO_TIME = (
    r"^ *(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)? *\z"
)

# Date format tokens. MM means minutes when it follows HH, and the month otherwise.
FORMAT_FIELD = re.compile(
    r"(?P<minute>(?<=HH)MM|(?<=HH.)MM)|YYYY|MM|DD|HH|SS|(?P<literal>.)"
)


def parse_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a string as ISO 8601, or with a Spark datetime `pattern`. Invalid input becomes null.

    A date without a time parses as midnight, and UTC offsets are ignored. The format is validated
    first because a plain cast would interpret a number such as `12345` as a year.
    """
    text = to_column(text)
    if pattern is not None:
        # Only the JSON and CSV readers parse a pattern leniently without a time zone.
        options = {"timestampNTZFormat": pattern}
        record = to_json(struct(trim(text).alias("time")))
        return from_json(record, "time timestamp_ntz", options)["time"]
    return when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_any_format(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse ISO text, or else the first of `formats`, such as `DD/MM/YYYY HH:MM:SS`, that fits.

    A format must fit the whole text but for surrounding spaces, and give a possible time.
    """
    candidates = [
        to_column(text),
        *(_rewrite_as_iso(to_column(text), fmt) for fmt in formats),
    ]
    return coalesce(*map(parse_timestamp, candidates))


def _rewrite_as_iso(text: Column, fmt: str) -> Column:
    regex, fields = "", []
    for token in FORMAT_FIELD.finditer(fmt):
        if token["literal"]:
            regex += re.escape(token[0])
        else:
            fields.append(token.lastgroup or token[0])
            regex += rf"(?<{fields[-1]}>\d{{{len(token[0])}}})"
    if not {"YYYY", "MM", "DD"} <= set(fields) or len(set(fields)) < len(fields):
        raise ValueError(
            f"A date format names YYYY, MM and DD, and no field twice; got '{fmt}'"
        )
    values = dict.fromkeys(["HH", "minute", "SS"], "00") | {
        name: f"${{{name}}}" for name in fields
    }
    replacement = "{YYYY}-{MM}-{DD} {HH}:{minute}:{SS}".format(**values)
    return regexp_replace(text, rf"^ *{regex} *\z", replacement)


def year_month(timestamp: ColumnOrName, default: str | None = UNKNOWN_MONTH) -> Column:
    """Format as `YYYY-MM`, using `default` for nulls. `UNKNOWN_MONTH` sorts after every month."""
    month = substring(to_column(timestamp).cast("date").cast("string"), 1, 7)
    return coalesce(month, lit(default))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of 86,400-second days from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_column(end).cast("date"), to_column(start).cast("date"))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    timestamp = to_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks require timezone-aware timestamps."""
    return timestamp_seconds(
        elapsed_seconds(lit("1970-01-01").cast("timestamp_ntz"), timestamp)
    )
