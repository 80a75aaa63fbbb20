"""Block a corpus with prefix filtering so that every similar pair of shingle sets shares a block.

Shingles are ordered by ascending frequency. A set of n shingles overlaps any set with Jaccard
similarity t in at least t * n shingles, so in both sets the suffix starting at their first common
shingle is at least that long. Sets are linked by every shingle that passes this filter. Boilerplate
sorts last and creates no links, and a set with enough unique shingles belongs to no block.

Shingles that occur in the same sets are collapsed into one `group`. Both a shingle and its `owner`
(the set containing it) are shuffled as truncated hashes; collisions can add links, never drop them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftrightunsigned

from ordermill.llm.batches import to_binary_array, slice_by_bytes, flatten_bytes, mix64
from ordermill.llm.frames import group_by_partition_id
from ordermill.llm.shingles import compute_digests, build_shingle_sets

OWNER_SHIFT = 64 - 40
MAX_HOT_SHINGLES = 1_000_000
# A shingle is hot if it would fill this fraction of a counting task, estimated from this many sample hits.
HOT_SHARE = 1 / 8
HOT_MIN_SAMPLE_COUNT = 8
HOT_FREQUENCY = 1 << 50


def build_blocking_links(
    texts: DataFrame,
    classes: DataFrame,
    shingle_length: int,
    threshold_pct: int,
    shingles_per_task: int,
) -> DataFrame:
    """Return edges (`a`, `b`) from each class representative to the shared shingle groups in its prefix."""
    total_shingles = classes.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    num_buckets = max(math.ceil(total_shingles / shingles_per_task), 1)
    postings = _postings(
        texts,
        shingle_length,
        num_buckets,
        _find_hot_shingles(texts, shingle_length, shingles_per_task),
    )
    schema = "owner long, frequency long, group long, shingles long"
    shared_counts = group_by_partition_id(postings, "bucket", num_buckets).applyInArrow(
        _count_shared_postings, schema
    )
    shared_counts = (
        shared_counts.repartition("owner")
        .groupBy("owner", "frequency", "group")
        .sum("shingles")
    )
    suffix_window = Window.partitionBy("owner").orderBy(
        desc("frequency"), desc("group")
    )
    return (
        shared_counts.withColumn(
            "from_here", F.sum("sum(shingles)").over(suffix_window)
        )
        .join(
            classes.withColumn("owner", shiftrightunsigned("digest", OWNER_SHIFT)),
            "owner",
        )
        .filter(f"100 * from_here >= {threshold_pct} * size * copies")
        .selectExpr("representative AS a", "group AS b")
    )


def _find_hot_shingles(
    texts: DataFrame, shingle_length: int, shingles_per_task: int
) -> np.ndarray:
    """Return the sorted hashes of shingles too frequent for one task to count, based on a sample.

    Hot shingles are ordered last. Prefix filtering is valid under any global order, so sampling
    affects only load balancing, never correctness.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches):
            shingles, _ = build_shingle_sets(batch["text"], shingle_length)
            yield pa.record_batch({"shingle": shingles.view(np.int64)})

    downsample_factor = math.ceil(shingles_per_task * HOT_SHARE / HOT_MIN_SAMPLE_COUNT)
    sampled = (
        texts.select("text")
        .sample(1 / downsample_factor, seed=0)
        .mapInArrow(explode_shingles, "shingle long")
    )
    hot_counts = (
        sampled.groupBy("shingle").count().filter(col("count") >= HOT_MIN_SAMPLE_COUNT)
    )
    top_shingles = hot_counts.orderBy(desc("count")).limit(MAX_HOT_SHINGLES).toArrow()
    return np.sort(top_shingles["shingle"].to_numpy().view(np.uint64))


def _postings(
    texts: DataFrame, shingle_length: int, num_buckets: int, hot_shingles: np.ndarray
) -> DataFrame:
    """Build (shingle, owner) postings packed by bucket, salting hot shingles by row key."""
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_shingles)

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_lookup = np.append(hot_broadcast.value, np.uint64(2**64 - 1))
        for batch in slice_by_bytes(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_length)
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            owners = compute_digests(shingles, offsets)[:, 0].view(
                np.uint64
            ) >> np.uint64(OWNER_SHIFT)
            is_hot = hot_lookup[np.searchsorted(hot_lookup, shingles)] == shingles
            salts = mix64(batch["key"].to_numpy())[row_indices] * is_hot
            bucket_keys = ((shingles ^ salts) >> np.uint64(32)).view(
                np.int64
            ) % num_buckets * 2 + is_hot
            order = np.argsort(
                bucket_keys.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
            )
            bounds = _run_bounds(bucket_keys[order])
            distinct_keys = bucket_keys[order[bounds[:-1]]]
            columns = {
                "bucket": distinct_keys // 2,
                "hot": distinct_keys % 2 == 1,
                "shingles": to_binary_array(shingles[order].astype(np.uint32), bounds),
                "owners": to_binary_array(owners[row_indices[order]], bounds),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        pack_postings, "bucket long, hot boolean, shingles binary, owners binary"
    )


def _count_shared_postings(bucket: pa.Table) -> pa.Table:
    """Count each set's postings in every shingle group that it shares with another set."""

    def unpack_postings(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = flatten_bytes(packed["shingles"].combine_chunks())
        owners, _ = flatten_bytes(packed["owners"].combine_chunks())
        return shingles.view(np.uint32), owners.view(np.int64)

    shingles, owners = unpack_postings(bucket.filter(pc.invert(bucket["hot"])))
    order = np.argsort(shingles)
    owners, bounds = owners[order], _run_bounds(shingles[order])
    starts, frequencies = bounds[:-1], np.diff(bounds)
    is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    group_ids = np.add.reduceat(mix64(owners), starts)[is_shared].view(np.int64)
    owners, frequencies = (
        owners[np.repeat(is_shared, frequencies)],
        frequencies[is_shared],
    )

    hot_shingles, hot_owners = unpack_postings(bucket.filter(bucket["hot"]))
    columns = {
        "owner": np.append(owners, hot_owners),
        "frequency": np.append(
            frequencies.repeat(frequencies), np.full(len(hot_shingles), HOT_FREQUENCY)
        ),
        "group": np.append(group_ids.repeat(frequencies), hot_shingles),
    }
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "shingles"}
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
