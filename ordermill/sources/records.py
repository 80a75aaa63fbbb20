"""Split CSV files of any size into complete records, using one task per file split.

A line alone does not reveal whether it starts inside a quoted field, so each line is treated as a
state transition. Two flags give whether it ends inside quotes: `opens` if it starts outside, and
`stays` if it starts inside. Composing these transitions within each split, and then across splits,
determines the quote state of every line.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, struct, when

from ordermill.operators.cleaning import FILE_POSITION
from ordermill.scratch import materialize

RECORD_COLUMN = "_record"

# Matches any number of complete fields followed by an unclosed quoted field.
UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'
)
STRIP_LINE_END_SQL = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
IS_NON_BLANK_SQL = r"btrim(value, ' \r') != ''"

FILE_WINDOW_SQL = "PARTITION BY file ORDER BY split"
CUMULATIVE_FRAME_SQL = "ROWS UNBOUNDED PRECEDING"


def read_records(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the header and the data records, with positions, of a file or folder of part files.

    Records end at LF or CRLF outside quotes, and a quote opens only at the start of a field. Empty
    and space-only lines are skipped. After a quote that is never closed, each remaining line of
    the file is a separate record. Reading fails if a part file has a different header.
    """
    scan_df = spark.read.text(path, lineSep="\n")
    lines = scan_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        "value",
    )
    text = expr(STRIP_LINE_END_SQL).alias(RECORD_COLUMN)
    position = struct("file", "split", "row").alias(FILE_POSITION)
    (header,) = lines.filter(f"split = 0 AND {IS_NON_BLANK_SQL}").select(
        text
    ).first() or [""]

    # Fast path: if no line leaves a quote open and each file has one header, lines are records.
    input_files = scan_df.inputFiles()
    ends_in_quotes = _ends_inside_quotes(col("value"))
    is_header = col("value").isin(header, f"{header}\r")
    matches = (
        lines.filter(ends_in_quotes | is_header)
        .select("file", ends_in_quotes)
        .take(len(input_files) + 1)
    )
    if (
        len(matches)
        == len(input_files)
        == len({file for file, is_open in matches if not is_open})
    ):
        return header, lines.filter(IS_NON_BLANK_SQL).filter(~is_header).select(
            position, text
        )

    records = _reassemble_records(lines)
    if '"' in header or not header:
        (header,) = records.filter("is_header").select(text).first() or [""]
    error_message = concat(lit("A part file has a different header: "), "file")
    is_data = when(~col("is_header"), True).when(
        text != header, raise_error(error_message)
    )
    return header, records.filter(is_data).select(position, text)


def _ends_inside_quotes(text: Column) -> Column:
    return text.contains('"') & text.rlike(UNCLOSED_QUOTE_PATTERN)


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record, keyed by the position of its first line (`head`)."""
    value = col("value")
    transitions = {
        "opens": _ends_inside_quotes(value),
        "stays": ~value.contains('"') | _ends_inside_quotes(concat(lit('"'), value)),
    }
    # Materialize the lines because a second scan might use different split boundaries.
    tracked_lines = materialize(
        _track_quote_state(
            lines.withColumns({**transitions, "is_filled": expr(IS_NON_BLANK_SQL)})
        )
    )

    local_head_sql = _position_sql(
        "(row - if(starts_inside, back_if_inside, back_if_outside))"
    )
    preceding_window = (
        f"{FILE_WINDOW_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    full_window = (
        f"{FILE_WINDOW_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    split_states = (
        _compose_transitions(tracked_lines.filter("is_last"), FILE_WINDOW_SQL)
        .selectExpr(
            "*", f"lag(opens, 1, false) OVER ({FILE_WINDOW_SQL}) AS starts_inside"
        )
        .selectExpr(
            "file",
            "split",
            "starts_inside",
            f"max({local_head_sql}) OVER ({preceding_window}) AS carried_head",
            f"if(last(opens) OVER ({full_window}), max({local_head_sql}) OVER ({full_window}), NULL) AS unclosed",
            f"min({_position_sql('first_filled')}) OVER ({full_window}) AS header",
        )
    )
    resolved_lines = tracked_lines.join(materialize(split_states), ["file", "split"])
    resolved_lines = resolved_lines.withColumn(
        "head", expr(f"coalesce({local_head_sql}, carried_head)")
    )
    is_multiline = expr(
        f"(head != {_position_sql('row')} OR if(starts_inside, stays, opens)) AND NOT head <=> unclosed"
    )
    resolved_lines = resolved_lines.withColumn("is_header", expr("header = head"))
    multiline_records = (
        resolved_lines.filter(is_multiline)
        .groupBy("file", "head.split", "head.row", "is_header")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(split, row, value))).value, '\n')"
            )
        )
    )
    single_line_records = resolved_lines.filter(~is_multiline & expr(IS_NON_BLANK_SQL))
    # Spark may reorder filters, so the flag must also be correct for lines of multiline records.
    single_line_records = single_line_records.withColumn(
        "is_header", ~is_multiline & expr(f"header = {_position_sql('row')}")
    )
    return single_line_records.select(
        "file", "split", "row", "is_header", "value"
    ).union(multiline_records)


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Compose the quote state transitions within each split during the scan, avoiding a shuffle.

    Each line gets its offset from the start of its record for both initial states of the split,
    outside and inside quotes. `first_filled` is the split's first non-blank row so far, and
    `is_last` marks the split's last line.
    """

    def chunk_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch | None]]:
        for batch in filter(len, batches):
            file, split = batch["file"], batch["split"]
            is_boundary = pc.or_(
                pc.not_equal(file[1:], file[:-1]), pc.not_equal(split[1:], split[:-1])
            )
            for start, stop in pairwise(
                [0, *(1 + np.flatnonzero(is_boundary)).tolist(), len(batch)]
            ):
                yield (file[start], split[start]), batch.slice(start, stop - start)
        yield (), None

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_split_boundary = True
        for (split, chunk), (next_split, _) in pairwise(chunk_by_split(batches)):
            if at_split_boundary:
                prev_states = np.array([[False], [True]])
                prev_starts = np.full((2, 1), -1)
                first_non_blank = []
            at_split_boundary = split != next_split
            row_ids, opens, stays, is_non_blank = (
                np.asarray(chunk[name])
                for name in ("row", "opens", "stays", "is_filled")
            )
            flips = np.cumsum(opens & ~stays)
            last_reset = np.maximum.accumulate(
                np.where(opens == stays, np.arange(len(row_ids)), -1)
            )
            ends_inside = (
                np.where(last_reset < 0, prev_states, (opens + flips)[last_reset])
                + flips
            ) % 2 == 1
            starts_inside = np.hstack([prev_states, ends_inside[:, :-1]])
            record_starts = np.maximum.accumulate(
                np.where(starts_inside, prev_starts, row_ids), axis=1
            )
            prev_states = ends_inside[:, -1:]
            prev_starts = record_starts[:, -1:]
            first_non_blank = first_non_blank or row_ids[is_non_blank][:1].tolist()
            first_non_blank_ids = np.full(
                len(row_ids), first_non_blank or row_ids[-1] + 1
            )
            columns = {
                **{name: chunk[name] for name in ("file", "split", "row", "value")},
                "opens": ends_inside[0],
                "stays": ends_inside[1],
                "back_if_outside": pa.array(
                    row_ids - record_starts[0], mask=record_starts[0] < 0
                ),
                "back_if_inside": pa.array(
                    row_ids - record_starts[1], mask=record_starts[1] < 0
                ),
                "first_filled": pa.array(
                    first_non_blank_ids, mask=row_ids < first_non_blank_ids
                ),
                "is_last": (row_ids == row_ids[-1]) & at_split_boundary,
            }
            yield pa.record_batch(columns)

    schema = """file string, split long, row long, value binary, opens boolean, stays boolean,
        back_if_outside long, back_if_inside long, first_filled long, is_last boolean"""
    # Pass lines as binary because they may not be valid UTF-8.
    tracked_lines = lines.withColumn("value", col("value").cast("binary")).mapInArrow(
        annotate_batches, schema
    )
    return tracked_lines.withColumn("value", col("value").cast("string"))


def _compose_transitions(transitions: DataFrame, window_sql: str) -> DataFrame:
    """Replace `opens` and `stays` with the cumulative transition through the current row.

    A transition preserves the state, flips it or resets it to a fixed value. The current state is
    therefore determined by the last reset and the parity of the flips since then.
    """
    over_clause = f"OVER ({window_sql} {CUMULATIVE_FRAME_SQL})"
    flips = expr(f"sum(int(opens AND NOT stays)) {over_clause}")
    base = expr(
        f"last(if(opens = stays, int(opens) + flips, NULL), true) {over_clause}"
    )
    states = {
        name: expr(f"(coalesce(base, {initial_state}) + flips) % 2 = 1")
        for initial_state, name in enumerate(["opens", "stays"])
    }
    return (
        transitions.withColumn("flips", flips)
        .withColumn("base", base)
        .withColumns(states)
    )


def _position_sql(row_sql: str) -> str:
    return (
        f"if({row_sql} IS NULL, NULL, named_struct('split', split, 'row', {row_sql}))"
    )
