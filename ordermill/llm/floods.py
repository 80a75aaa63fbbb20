"""Skew handling for hot rows: heavily duplicated rows that hash partitioning cannot spread out.

Salting by row number would spread them, but is not deterministic across task retries. Instead, each
hot row is stored once with its count, and expanded into numbered copies where needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from ordermill.llm.frames import broadcast_if_small
from ordermill.scratch import materialize, release

COPIES_PER_BLOCK = 4_096


@dataclass(frozen=True)
class HotRowSplit:
    """Deduplicated hot rows with a `copies` count (`merged`), and the remaining rows (`others`)."""

    merged: DataFrame
    others: DataFrame


def split_hot_rows(
    df: DataFrame, weight: Column, threshold: float
) -> HotRowSplit | None:
    """Split off duplicate rows whose total `weight` exceeds `threshold`; return None if none do.

    Detection shuffles only hashes, and hot rows are aggregated map-side before they are shuffled.
    """
    hashed = df.withColumn("row_hash", xxhash64(*df.columns))
    is_hot = ((count("*") > 1) & (F.sum(weight) > threshold)).alias("is_flood")
    hot_hashes = materialize(hashed.groupBy("row_hash").agg(is_hot).filter("is_flood"))
    if hot_hashes.isEmpty():
        release(hot_hashes)
        return None
    hot_hashes = broadcast_if_small(hot_hashes)
    hot_groups = hashed.join(hot_hashes, "row_hash", "semi").groupBy(*df.columns)
    others = hashed.join(hot_hashes, "row_hash", "anti").select(*df.columns)
    return HotRowSplit(materialize(hot_groups.agg(count("*").alias("copies"))), others)


def explode_copies(merged: DataFrame) -> DataFrame:
    """Explode each row into `copies` rows with a zero-based `copy` index, spread across tasks."""
    block_starts = expr(f"explode(sequence(0, copies - 1, {COPIES_PER_BLOCK}))")
    blocks = merged.withColumn("first_copy", block_starts)
    num_partitions = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = blocks.repartition(num_partitions, *blocks.columns)
    indices = f"explode(sequence(first_copy, least(first_copy + {COPIES_PER_BLOCK}, copies) - 1))"
    return repartitioned.withColumn("copy", expr(indices)).drop("copies", "first_copy")
