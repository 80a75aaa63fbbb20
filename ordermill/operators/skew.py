"""Key salting for skewed joins: distribute the rows of a hot join key across many tasks.

Adaptive query execution also splits skewed joins, but it detects skew by compressed size. Heavily
duplicated rows compress so well that they go undetected, so joins on export rows use key counts.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import product
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from ordermill.functions.columns import quoted
from ordermill.operators.cleaning import get_data_columns

# A key is hot if it has at least this fraction of the rows, or enough to fill an average partition.
HOT_KEY_FRACTION = 0.01
TRACKED_PER_HOT_KEY = 20
MAX_TRACKED_KEYS = 1_000_000
SALTS_PER_PARTITION = 4

# SQL expressions for a key's salt count, cached by DataFrame, key column and partition count.
_salt_count_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, int], str | None]] = (
    WeakKeyDictionary()
)


def salt_hot_keys(
    df: DataFrame, *keys: str, counted_in: DataFrame | None = None
) -> DataFrame:
    """Salt `df` for one join on each of `keys` using `ordermill.operators.joins`.

    Hot keys are detected in one scan of the key columns. If `df` is expensive to compute, pass its
    source export as `counted_in`. Each column with hot keys gets a salt column, which the join uses
    and then drops. Streaming DataFrames and those small enough to broadcast are returned unchanged.

    The salt is a hash of the row's position, falling back to its values. It is deterministic, so a
    retried task sends every row to the same partition.
    """
    counted_in = df if counted_in is None else counted_in
    salt_count_exprs = {} if df.isStreaming else _get_salt_count_exprs(counted_in, keys)
    hash_cols = [
        name for name in df.columns if name not in get_data_columns(df)
    ] or df.columns
    salt_cols = [
        pmod(F.hash(*map(quoted, hash_cols)), expr(salt_count_sql)).alias(
            _salt_column_name(key), metadata={"spread": salt_count_sql}
        )
        for key, salt_count_sql in salt_count_exprs.items()
    ]
    return df.select("*", *salt_cols) if salt_cols else df


def has_hot_keys(df: DataFrame, key: str) -> bool:
    """Return whether `salt_hot_keys` would salt this column."""
    return bool(_get_salt_count_exprs(df, [key]))


def select_and_salt(
    export_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Salt an export on `key` while it has its row positions, then select `columns` and the salt."""
    salted_df = salt_hot_keys(export_df, key)
    return salted_df.select(
        *map(quoted, [*columns, *salted_df.columns[len(export_df.columns) :]])
    )


def align_salts(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], repeat_left: bool
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Convert the salts of `keys` into extra join keys, and return both sides and the new keys.

    Hot-key rows on the opposite side are replicated once per salt value. Salts on the right are
    dropped unless `repeat_left` allows replicating left rows, which is only valid for inner joins.
    """
    sides = {"left": left_df, "right": right_df}
    salt_keys = []
    for key, (side, other_side) in product(
        keys, [("left", "right"), ("right", "left")]
    ):
        salt_col = _salt_column_name(key)
        salt_key = f"_salt_of_{side}_{key}"
        if salt_col not in sides[side].columns:
            continue
        # Equal keys of different types have different hashes, so their salts cannot be matched.
        types_match = left_df.schema[key].dataType == right_df.schema[key].dataType
        if types_match and (side == "left" or repeat_left):
            salt_count_sql = sides[side].schema[salt_col].metadata["spread"]
            exploded_salts = expr(f"explode(sequence(0, {salt_count_sql} - 1))")
            sides[other_side] = sides[other_side].withColumn(salt_key, exploded_salts)
            sides[side] = sides[side].withColumnRenamed(salt_col, salt_key)
            salt_keys.append(salt_key)
        else:
            sides[side] = sides[side].drop(salt_col)
    return sides["left"], sides["right"], salt_keys


def _get_salt_count_exprs(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Return the salt count SQL for each column with hot keys, sketching each column only once."""
    if _is_broadcastable(df):
        return {}
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cache = _salt_count_cache.setdefault(df, {})
    if uncached_keys := [key for key in keys if (key, num_partitions) not in cache]:
        top_k = min(
            max(round(1 / HOT_KEY_FRACTION), num_partitions), MAX_TRACKED_KEYS // 4
        )
        max_tracked = min(TRACKED_PER_HOT_KEY * top_k, MAX_TRACKED_KEYS)
        sketches = [
            f"approx_top_k(xxhash64({quoted(key)}), {top_k}, {max_tracked})"
            for key in uncached_keys
        ]
        row_count, *top_k_counts = df.selectExpr("count(*)", *sketches).first()
        for key, counts in zip(uncached_keys, top_k_counts):
            key_fractions = {
                key_hash: count / row_count
                for key_hash, count in counts
                if count * top_k >= row_count
            }
            cache[key, num_partitions] = _build_salt_count_sql(
                key, key_fractions, SALTS_PER_PARTITION * num_partitions
            )
    return {
        key: cache[key, num_partitions] for key in keys if cache[key, num_partitions]
    }


def _build_salt_count_sql(
    key: str, key_fractions: dict[int, float], total_salts: int
) -> str | None:
    """Build the salt count SQL, rounding up to powers of two so it needs only a few set lookups."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, fraction in key_fractions.items():
        hashes_by_salt_count[
            1 << (math.ceil(total_salts * fraction) - 1).bit_length()
        ].append(f"{key_hash}L")
    cases = " ".join(
        f"WHEN xxhash64({quoted(key)}) IN ({', '.join(key_hashes)}) THEN {salt_count}"
        for salt_count, key_hashes in hashes_by_salt_count.items()
    )
    return f"CASE {cases} ELSE 1 END" if cases else None


def _salt_column_name(key: str) -> str:
    return f"_salt_{key}"


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
