"""Running sums, lag values and exact quantiles that scale to arbitrarily large groups.

A window function processes each group in a single task. Here the rows are first range-partitioned
into slices of roughly equal size, so a large group is distributed across many tasks. Each slice is
aggregated to one row per group, and those aggregates carry state from preceding slices forward.
Windows over the input rows therefore never span more than one slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ordermill.functions.columns import ColumnOrName
from ordermill.functions.numbers import zero_if_missing
from ordermill.scratch import materialize


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into slices by group and sort key. Create with `OrderedRows.of`."""

    sliced: DataFrame
    order: Sequence[ColumnOrName]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[ColumnOrName],
        group_cols: Sequence[str] = (),
    ) -> "OrderedRows":
        """Range-partition `df`. `order` must be unique within a group, as ties cannot be split.

        The result is materialized because Spark resamples the range boundaries for every job.
        """
        partition_key = struct(
            struct(lit(0).alias("_all"), *group_cols).alias("group"),
            spark_partition_id().alias("slice"),
        )
        partitioned_df = df.repartitionByRange(*group_cols, *order)
        return cls(
            materialize(partitioned_df.withColumn("_part", partition_key)), order
        )

    def running_sums(self, **measures: ColumnOrName) -> "OrderedRows":
        """Add each measure's inclusive running sum, and its group total as `<name>_total`."""
        sum_exprs = [F.sum(value).alias(name) for name, value in measures.items()]
        preceding_window = _cross_slice_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        group_window = preceding_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_sums_df = self.sliced.groupBy("_part").agg(*sum_exprs)
        slice_sums_df = slice_sums_df.select(
            "_part",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_exprs = {
            name: zero_if_missing(f"_before_{name}")
            + zero_if_missing(F.sum(value).over(running_window))
            for name, value in measures.items()
        }
        result_df = self.sliced.join(slice_sums_df, "_part").withColumns(running_exprs)
        return replace(
            self, sliced=result_df.drop(*[f"_before_{name}" for name in measures])
        )

    def previous(self, output_col: str, *columns: str) -> "OrderedRows":
        """Add the previous row's `columns` as struct `output_col`, null in a group's first row."""
        is_last = lead(lit(True)).over(self._within_slice()).isNull()
        last_rows_df = self.sliced.select(
            "_part", struct(*columns).alias("_value"), is_last.alias("_is_last")
        ).filter("_is_last")
        boundary_df = last_rows_df.select(
            "_part", lag("_value").over(_cross_slice_window()).alias(output_col)
        )
        lag_value = coalesce(
            lag(struct(*columns)).over(self._within_slice()), output_col
        )
        return replace(
            self,
            sliced=self.sliced.join(boundary_df, "_part").withColumn(
                output_col, lag_value
            ),
        )

    def rows(self) -> DataFrame:
        """Return the rows with all added columns, dropping the internal ones."""
        return self.sliced.drop("_part", "_row")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_part").orderBy(*self.order)


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_part.group").orderBy("_part.slice")


def with_rank(
    df: DataFrame, output_col: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a global 1-based row number. The sort key `order` must be unique."""
    ranked = OrderedRows.of(df, order).running_sums(**{output_col: lit(1)})
    return ranked.rows().drop(f"{output_col}_total")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: Column,
    tiebreak_cols: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the named quantiles of `value_col` per group, interpolated at position `p * (n - 1)`.

    Each row represents `weight` observations of a non-null value. Within a group, rows must be
    unique on `value_col` plus `tiebreak_cols`. Extra `aggregates` are computed in the same pass.
    """
    cumulative_df = (
        OrderedRows.of(df, [value_col, *tiebreak_cols], group_cols)
        .running_sums(_seen=weight)
        .rows()
    )

    def get_value_at(position: Column) -> Column:
        contains_position = position.between(col("_seen") - weight, col("_seen") - 1)
        return F.max(when(contains_position, col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("_seen_total") - 1) * probability
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    quantile_exprs = [
        interpolate_quantile(p).alias(name) for name, p in quantiles.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(*quantile_exprs, *aggregates)
