"""Diff the stored result tables of two ETL runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    expr,
    lit,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
)

from ordermill.operators.joins import enrich
from ordermill.operators.profile import labelled, union_all
from ordermill.plans.etl import read_results
from ordermill.scratch import materialize
from ordermill.session import map_concurrently

# Floating-point averages depend on summation order, so they are compared with these tolerances.
TOLERANCES = {"avg_delivery_days": 1e-6, "avg_review_score": 1e-6}

# Number of hash buckets for keys. One bit per bucket records whether any of its rows differ.
SLOTS = 1 << 25


def compare_runs(
    spark: SparkSession, before_folder: str, after_folder: str
) -> DataFrame:
    """Run `compare_tables` on the eight results in two output folders, without modifying either."""
    before_tables = read_results(spark, before_folder)
    after_tables = read_results(spark, after_folder)

    def compare_result(name: str) -> DataFrame:
        return labelled(
            compare_tables(before_tables[name], after_tables[name]), result_name=name
        )

    return union_all(map_concurrently(spark, compare_result, before_tables).values())


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per key (first column) whose rows differ, counting duplicates but not order.

    The output has `key_value`, `change_kind` (added, removed or changed), `rows_before` and
    `rows_after`. If the row counts match, `changed_columns` lists the columns that differ when
    compared independently. Nulls compare equal, and a column missing on one side is null there.
    """
    combined_df = labelled(before, _side="before").unionByName(
        labelled(after, _side="after"), allowMissingColumns=True
    )
    column_names = combined_df.columns[1:]
    cols = [f"cell_{index}" for index in range(len(column_names))]
    combined_df = combined_df.toDF("side", *cols)
    for col, name in zip(cols, column_names):
        if name in TOLERANCES:
            # Tables of averages have only one or two rows per key, so a window is safe here.
            min_value = F.min(col).over(Window.partitionBy(cols[0]))
            is_close = F.col(col) - min_value <= TOLERANCES[name]
            combined_df = combined_df.withColumn(
                col, when(is_close, min_value).otherwise(F.col(col))
            )

    combined_df = _filter_mismatched_buckets(combined_df, cols)
    count_exprs = [
        expr(f"count_if(side = '{side}') AS rows_{side}")
        for side in ("before", "after")
    ]
    row_diff_df = materialize(
        combined_df.groupBy(*cols).agg(*count_exprs).filter("rows_before != rows_after")
    )
    exploded_values = posexplode(array(*[F.col(col).cast("string") for col in cols]))
    column_diff_df = (
        row_diff_df.select(cols[0], "rows_before", "rows_after", exploded_values)
        .groupBy(cols[0], "pos", "col")
        .agg(expr("sum(rows_after - rows_before) AS surplus"))
        .groupBy(cols[0])
        .agg(
            expr(
                "sort_array(collect_set(pos) FILTER (WHERE surplus != 0)) AS positions"
            )
        )
    )
    changed_columns = array_join(
        transform("positions", lambda position: lit(column_names)[position]), ","
    )
    change_kind_sql = "CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END"
    return enrich(
        column_diff_df, combined_df.groupBy(cols[0]).agg(*count_exprs), cols[0], "inner"
    ).select(
        F.col(cols[0]).cast("string").alias("key_value"),
        expr(change_kind_sql).alias("change_kind"),
        "rows_before",
        "rows_after",
        when(expr("rows_before = rows_after"), changed_columns).alias(
            "changed_columns"
        ),
    )


def _filter_mismatched_buckets(combined_df: DataFrame, cols: list[str]) -> DataFrame:
    """Return all rows for keys that differ between sides, and the few keys sharing their buckets.

    Only a 128-bit checksum is shuffled per bucket: the sum of its `after` row hashes minus the sum
    of its `before` row hashes. Buckets with a nonzero checksum are broadcast as a bounded bitmap.
    """
    # Spark's hash skips nulls, including inside nested values, so hash the null positions too.
    nested_cols = [col for col, dtype in combined_df.dtypes if "<" in dtype]
    hash_inputs = [
        *cols,
        *(f"isnull({col})" for col in cols),
        *(f"string({col})" for col in nested_cols),
    ]
    hashes = [f"xxhash64({seed}, {', '.join(hash_inputs)})" for seed in (1, 2)]
    mismatch_exprs = [
        f"sum(cast({h} AS decimal(19,0)) * if(side = 'after', 1, -1)) != 0"
        for h in hashes
    ]
    bucketed_df = combined_df.withColumn("slot", pmod(xxhash64(cols[0]), lit(SLOTS)))
    word_index = expr("slot DIV 64")
    bit_mask = expr("shiftleft(1L, int(slot % 64))")
    mismatched_df = (
        bucketed_df.groupBy("slot")
        .agg(expr(" OR ".join(mismatch_exprs)).alias("differs"))
        .filter("differs")
    )
    bitmap_df = materialize(
        mismatched_df.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
    )
    joined_df = bucketed_df.withColumn("word", word_index).join(
        broadcast(bitmap_df), "word"
    )
    return joined_df.filter(bit_mask.bitwiseAND(F.col("bits")) != 0).select(
        *combined_df.columns
    )
