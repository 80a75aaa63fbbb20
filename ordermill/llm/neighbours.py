"""Approximate nearest neighbours by inner product, in a sharded graph index.

Distinct rows are dealt by key into shards of bounded size, so copies and clusters spread evenly.
A task builds one shard's graph (`proximity_graph`). Queries go in blocks to every shard, where a
beam search proposes candidates that are then scored exactly; the best of all shards are kept.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ordermill.functions.columns import to_column
from ordermill.llm import proximity_graph
from ordermill.llm.batches import expand_ranges, lengths_to_offsets
from ordermill.llm.frames import group_by_partition_id
from ordermill.llm.proximity_graph import BATCH_SIZE, GraphSettings
from ordermill.scratch import materialize

SHARD_ROWS = 9_000
QUERY_BLOCK_ROWS = 8_000
DEFAULT_SETTINGS = GraphSettings()
RESULT_COLUMNS = ("query_id", "rank", "key", "score")


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = DEFAULT_SETTINGS,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Index every usable vector, and return the stored nodes of all graphs.

    A node has its `shard`, its number `node`, its `vector`, the integer `keys` of all rows of the
    shard that hold this vector, its `edges`, and whether it `is_entry`. A row takes no part if its
    key is null or its vector is null, empty, zero, or holds a null or non-finite number. Vectors
    of each length, or `dimensions`, have graphs of their own. Other columns are ignored.
    """

    def index(group: tuple, rows: pa.Table) -> pa.Table:
        distinct, nodes = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        members = np.unique(np.column_stack([nodes, rows["key"].to_numpy()]), axis=0)
        graph, entries = proximity_graph.build(distinct, settings)
        numbers = np.arange(len(distinct), dtype=np.int32)
        columns = {
            "shard": pa.repeat(group[0], len(numbers)),
            "dimensions": pa.repeat(group[1], len(numbers)),
            "node": numbers,
            "vector": _to_list_array(
                distinct.ravel(), np.full(len(numbers), distinct.shape[1])
            ),
            "keys": _to_list_array(members[:, 1].copy(), np.bincount(members[:, 0])),
            "edges": _to_list_array(
                graph[:-1].ravel(), np.full(len(numbers), graph.shape[1])
            ),
            "is_entry": np.isin(numbers, entries),
        }
        return pa.table(columns)

    rows = _filter_valid_vectors(vectors, key, vector)
    shards = max(math.ceil(rows.count() / shard_rows), 1)
    dealt = rows.distinct().withColumn(
        "shard", pmod(xxhash64("key", "vector"), lit(shards))
    )
    schema = (
        "shard int, dimensions int, node int, vector array<double>, keys array<long>, "
        "edges array<int>, is_entry boolean"
    )
    grouped = group_by_partition_id(dealt, "shard", shards, "dimensions")
    return materialize(grouped.applyInArrow(index, schema))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: GraphSettings = DEFAULT_SETTINGS,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own_key: bool = True,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """The `count` nearest found for each query: `query_id`, `rank` from 1, `key` and `score`.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller key. Queries that `build_index` would leave out get no rows, and a query meets only
    vectors of its own length. A key that repeats on either side counts once, with its best score.
    """
    asked = _filter_valid_vectors(queries, key, vector)
    width = max(settings.search_beam, count + 1)
    found = _search(index, asked, count, width, skip_own_key, block_rows)
    return found.withColumnRenamed("key", key)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: GraphSettings = DEFAULT_SETTINGS,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float | None:
    """The share of the true neighbours that `search_index` finds; None if there are none.

    The true ones come from scoring every node, so pass few queries for a large index.
    """
    found = search_index(index, queries, count, settings, key, vector).toDF(
        *RESULT_COLUMNS
    )
    true = _search(
        index,
        _filter_valid_vectors(queries, key, vector),
        count,
        None,
        True,
        QUERY_BLOCK_ROWS,
    )
    compared = true.select("query_id", "key").join(found, ["query_id", "key"], "left")
    return compared.agg(avg(isnotnull("rank").cast("int"))).first()[0]


def _search(
    index: DataFrame,
    asked: DataFrame,
    count: int,
    width: int | None,
    skip_own_key: bool,
    block_rows: int,
) -> DataFrame:
    """Send every block of queries to every shard. Without a beam `width`, all nodes are scored."""

    def search(nodes: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "key": pa.int64(), "score": pa.float64()}
        )
        nodes = nodes.sort_by("node")
        found = (
            _search_shard(nodes, block, count, width, skip_own_key)
            if nodes and block
            else []
        )
        return pa.Table.from_batches(
            [pa.record_batch(part, schema) for part in found], schema
        )

    blocks = max(math.ceil(asked.count() / block_rows), 1)
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    asked = asked.distinct().withColumn(
        "block", pmod(F.hash("key", "vector"), lit(blocks))
    )
    sides = [
        index.withColumn("block", explode(sequence(lit(0), lit(blocks - 1)))),
        asked.withColumn("shard", explode(sequence(lit(0), lit(shards - 1)))),
    ]
    task = col("shard") * blocks + col("block")
    left, right = (
        group_by_partition_id(
            side.withColumn("task", task), "task", shards * blocks, "dimensions"
        )
        for side in sides
    )
    found = left.cogroup(right).applyInArrow(
        search, "query_id long, key long, score double"
    )

    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "key")
    return (
        found.repartition("query_id")
        .groupBy("query_id", "key")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", row_number().over(nearest_first))
        .filter(col("rank") <= count)
        .select(*RESULT_COLUMNS)
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, count: int, width: int | None, skip_own_key: bool
) -> Iterator[list]:
    """Search one graph for a block of queries; yields columns of queries, keys and scores.

    The vectors of a few keys can fill a beam. A query that meets fewer different keys than the beam
    is wide, because some repeat, scores every node instead.
    """
    vectors = _to_matrix(nodes["vector"])
    queries = _to_matrix(block["vector"])
    points = proximity_graph.as_points(vectors)
    filler = len(vectors)
    graph = np.pad(_to_matrix(nodes["edges"]), ((0, 1), (0, 0)), constant_values=filler)
    entries = np.flatnonzero(nodes["is_entry"].to_numpy())
    members = nodes["keys"].combine_chunks()
    keys = members.flatten().to_numpy()
    sizes = members.value_lengths().to_numpy()
    directions = proximity_graph.normalize_vectors(queries)
    query_keys = block["key"].to_numpy()

    def ranked(
        asking: np.ndarray, found: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        """Each query's different keys with their best scores, nearest first."""
        copies = np.minimum(sizes[found], count + skip_own_key)
        met = keys[expand_ranges(lengths_to_offsets(sizes)[found], copies)]
        asking = asking.repeat(copies)
        scores = scores.repeat(copies)
        order = np.lexsort((-scores, met, asking))
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(asking[order]) != 0) | (np.diff(met[order]) != 0)
        best = order[is_first]
        best = best[np.lexsort((met[best], -scores[best], asking[best]))]
        return [asking[best], met[best], scores[best]]

    def first(
        asking: np.ndarray, met: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        kept = np.flatnonzero((met != query_keys[asking]) | (not skip_own_key))
        kept = kept[
            np.arange(len(kept)) - np.searchsorted(asking[kept], asking[kept]) < count
        ]
        return [query_keys[asking[kept]], met[kept], scores[kept]]

    for start in range(0, len(queries), BATCH_SIZE):
        unserved = np.arange(start, min(start + BATCH_SIZE, len(queries)))
        if width is not None:
            visited = proximity_graph.search(
                points, graph, entries, directions[unserved], width
            )
            rows, steps = np.nonzero(visited != filler)
            found = visited[rows, steps]
            met = ranked(
                start + rows,
                found,
                (vectors[found] * queries[start + rows]).sum(axis=1),
            )
            different = np.bincount(met[0] - start, minlength=len(unserved))
            unserved = unserved[
                different < np.minimum((visited != filler).sum(axis=1), width)
            ]
            is_served = ~np.isin(met[0], unserved)
            yield first(*(values[is_served] for values in met))
        for row in unserved:
            scores = (vectors * queries[row]).sum(axis=1)
            yield first(*ranked(np.full(filler, row), np.arange(filler), scores))


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    typed = rows.select(
        to_column(key).cast("long").alias("key"),
        to_column(vector).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    usable = typed.filter(
        f"key IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return usable.withColumn("dimensions", size("vector"))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
