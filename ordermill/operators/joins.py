"""Equi-joins that preserve the left side's column order and allow skew join optimization.

Adaptive query execution (AQE) can split a skewed join only if both sides come directly from a
shuffle and no downstream step relies on the join's partitioning. A plain equi-join to a
deduplicated table violates the first condition, and grouping by the join key afterwards violates
the second. Null-safe equality gives a join its own shuffle keys, so every join here is null-safe,
whether or not nulls should match. Inputs salted with `ordermill.operators.skew.salt_hot_keys` are
also joined on the salt.

No broadcast hints are used. Spark broadcasts a side only if its size is below
`spark.sql.autoBroadcastJoinThreshold`, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from ordermill.functions.columns import quoted
from ordermill.operators.skew import align_salts

Keys = str | Sequence[str]

LEFT_SUFFIX, RIGHT_SUFFIX = "_x", "_y"


def enrich(left: DataFrame, right: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Join using null-safe key equality. `how` is left, inner, semi or anti.

    The left columns keep their order, followed by the right non-key columns. Overlapping non-key
    columns are suffixed with `_x` on the left and `_y` on the right. Duplicate keys multiply rows.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"Unsupported join type '{how}'")
    left, right, salt_columns = align_salts(
        left, right, _normalize_keys(on), repeat_left=how == "inner"
    )
    right_keys = {key: f"_right_{key}" for key in [*_normalize_keys(on), *salt_columns]}
    overlapping = set(left.columns) & set(right.columns) - set(right_keys)
    if overlapping and how in ("left", "inner"):
        left = left.withColumnsRenamed(
            {name: name + LEFT_SUFFIX for name in overlapping}
        )
    right = right.withColumnsRenamed(
        right_keys | {name: name + RIGHT_SUFFIX for name in overlapping}
    )
    join_condition = " AND ".join(
        f"{quoted(a)} <=> {quoted(b)}" for a, b in right_keys.items()
    )
    return left.join(right, expr(join_condition), how).drop(
        *right_keys.values(), *salt_columns
    )


def join_lookup(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join like `enrich`, except that null keys never match."""
    return enrich(left, drop_null_keys(right, *_normalize_keys(on)), on, how)


def enrich_from_repeats(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Left join like `enrich`, for a right side that may have heavily skewed keys.

    Both sides of an inner join can be split or salted, but the right side of a left outer join
    cannot, so matched and unmatched rows are computed separately.
    """
    unmatched_df = enrich(
        left, right.select(*_normalize_keys(on)).distinct(), on, "anti"
    )
    return enrich(left, right, on, "inner").union(
        enrich(unmatched_df, right.limit(0), on)
    )


def aggregate_and_join(
    df: DataFrame,
    group_keys: Sequence[str],
    agg_exprs: Sequence[Column],
    right: DataFrame,
    how: str,
    splittable: bool,
) -> DataFrame:
    """Aggregate `df` by `group_keys`, then null-safe join the result to `right` on the first key.

    Aggregating by a single key removes the skew in `df`. In that case both steps share one shuffle
    on a struct-wrapped key, which makes nulls compare equal, unless the join must stay
    `splittable` to handle skew in `right`.
    """
    join_key, *other_keys = group_keys
    if splittable or other_keys:
        return enrich(df.groupBy(*group_keys).agg(*agg_exprs), right, join_key, how)
    struct_key = struct(join_key).alias("_key")
    aggregated_df = df.groupBy(struct_key).agg(*agg_exprs)
    joined_df = aggregated_df.join(
        right.select(struct_key, "*").drop(join_key), "_key", how
    )
    return joined_df.select(
        col("_key")[join_key].alias(join_key), *map(quoted, joined_df.columns[1:])
    )


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of `keys` is null, using a filter that supports predicate pushdown."""
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def _normalize_keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
