"""An exact self-join of texts on the Jaccard similarity of their word shingles.

Texts with identical shingle sets form an equivalence class, and only one representative is joined.
Candidate sets are partitioned into blocks (`jaccard_blocks`), blocks into bands by set size, and
bands into tiles of bounded size. Matches fall in the same or adjacent bands, and each task compares
two such tiles: popcounts of hashed signatures give an upper bound on the overlap, and the remaining
pairs are intersected as sorted arrays (`shingles`). No caps are applied; shingles are identified by
64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.columns import to_column
from ordermill.llm.batches import to_binary_array, slice_by_bytes, flatten_bytes
from ordermill.llm.components import LINKS_PER_TASK, find_connected_components
from ordermill.llm.frames import broadcast_if_small, select_key_and_text
from ordermill.llm.jaccard_blocks import build_blocking_links
from ordermill.llm.shingles import (
    compute_digests,
    find_similar_pairs,
    build_shingle_sets,
)
from ordermill.operators.joins import enrich
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize, release

SET_OVERHEAD = 64
STACK_KEYS = ["block", "band", "settled"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of `shingle_words`-word shingles are at least `percent` similar.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with too few words
    becomes a single shingle. Null texts, texts with no words and rows with null keys are never
    linked. Keys are integers; rows that share a key are one document, linked through any of their
    texts. Other columns are ignored. The last three fields limit per-task memory and do not affect
    results.
    """

    shingle_words: int = 5
    percent: int = 80
    key: str = "doc_id"
    text: str = "text"
    shingles_per_tile: int = 1 << 17
    shingles_per_task: int = 1 << 21
    links_per_task: int = LINKS_PER_TASK

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the percentage is 1 to 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key`, `n_shingles` and `component_id` (its component's smallest key).

        Sets already known to be connected are not compared, so the cost of a large cluster of
        near-duplicates is roughly linear in its size rather than quadratic.
        """
        members, sets = self._members_and_sets(docs)
        duplicate_links = members.filter("key != representative").selectExpr(
            "key a", "representative b"
        )
        links = self._spanning_links(sets)
        all_links = materialize(links.union(duplicate_links.distinct()))
        labels = find_connected_components(all_links, self.links_per_task)
        release(sets, links, all_links)
        return members.join(labels, members.key == labels.node, "left").select(
            col("key").alias(self.key),
            col("size").alias("n_shingles"),
            coalesce("component", "key").alias("component_id"),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links `a` < `b` between classes with their `similarity`, and each row's class.

        A class of identical shingle sets is identified by its smallest key, the `representative`.
        """
        members, sets = self._members_and_sets(docs)
        links, _ = self._compare_tiles(
            sets.withColumn("component", col("row")), spanning=False
        )
        release(sets)
        return (
            links.filter("a != b")
            .groupBy("a", "b")
            .agg(F.max("similarity").alias("similarity")),
            members.select(col("key").alias(self.key), "representative"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest key in each connected component, with all its columns.

        If several rows share that key, keep the one whose text sorts first. All rows with null
        keys are kept.
        """
        labelled = (
            self.components(docs).toDF("key", "size", "component").dropna(subset="key")
        )
        key_counts = labelled.groupBy("key", "component").count()
        keys_to_dedupe = materialize(
            key_counts.filter("key != component OR count > 1").drop("count")
        )
        rows = docs.select(
            struct("*").alias("row"), to_column(self.key).cast("long").alias("key")
        )
        deduped = rows.join(broadcast_if_small(keys_to_dedupe), "key", "anti").select(
            "row"
        )
        tied_keys = keys_to_dedupe.filter("key = component")
        if not tied_keys.isEmpty():
            first_row = min_by("row", struct(col("row")[self.text])).alias("row")
            tied_rows = rows.join(broadcast_if_small(tied_keys), "key", "semi")
            deduped = deduped.union(
                tied_rows.groupBy("key").agg(first_row).select("row")
            )
        return deduped.select("row.*")

    def _members_and_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's `size` and `representative`, and the candidate shingle sets."""
        texts = select_key_and_text(docs, self.key, self.text).withColumn(
            "key", col("key").cast("long")
        )
        digests = materialize(self._shingled(texts, with_sets=False))
        classes = digests.filter("size > 0 AND key IS NOT NULL").groupBy(
            "digest", "check", "size"
        )
        classes = materialize(
            classes.agg(
                F.min("key").alias("representative"), count("*").alias("copies")
            )
        )
        members = enrich(
            salt_hot_keys(digests, "digest"), classes, ["digest", "check", "size"]
        )
        representative = when(isnotnull("key"), coalesce("representative", "key"))
        members = materialize(
            members.select("key", "size", representative.alias("representative"))
        )

        keyed = texts.dropna(subset="key")
        blocking_links = build_blocking_links(
            keyed, classes, self.shingle_words, self.percent, self.shingles_per_task
        )
        blocking_links = materialize(blocking_links)
        labels = find_connected_components(blocking_links, self.links_per_task)
        blocks = labels.join(
            blocking_links, labels.node == blocking_links.a, "semi"
        ).toDF("key", "block")
        block_sizes = blocks.groupBy("block").agg(
            F.min("key").alias("key"), count("*").alias("sets")
        )
        blocks = materialize(blocks.join(block_sizes.filter("sets = 1"), "key", "anti"))
        sets = self._shingled(
            keyed.join(broadcast_if_small(blocks), "key"), with_sets=True
        )
        # Bands slightly exceed the maximum size ratio, so rounding can't put a match two bands apart.
        band = floor(log("size") / math.log(100.5 / self.percent)).alias("band")
        row_id = monotonically_increasing_id().alias("row")
        sets = materialize(
            sets.select(row_id, "key", "block", band, "size", "shingles")
        )
        release(digests, classes, blocking_links, labels, blocks)
        return members, sets

    def _shingled(self, texts: DataFrame, with_sets: bool) -> DataFrame:
        """Replace `text` with its shingle set's `size` and either the set or its two-part digest."""
        shingle_words = self.shingle_words

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_bytes(batches):
                shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
                columns = {
                    name: batch[name] for name in batch.column_names if name != "text"
                }
                columns["size"] = np.diff(offsets)
                if with_sets:
                    columns["shingles"] = to_binary_array(shingles, offsets)
                else:
                    columns["digest"], columns["check"] = compute_digests(
                        shingles, offsets
                    ).T.copy()
                yield pa.record_batch(columns)

        extra_ddl = "shingles binary" if with_sets else "digest long, check long"
        return texts.mapInArrow(
            shingle_batches,
            f"{texts.drop('text').schema.toDDL()}, size long, {extra_ddl}",
        )

    def _spanning_links(self, sets: DataFrame) -> DataFrame:
        """Return a materialized subset of links that preserves the connected components.

        The first pass compares each tile only with its immediate neighbours. Blocks with more tiles
        than that covers are then re-tiled with large components isolated, and a second pass
        compares all tile pairs that may still span different components.
        """
        singletons = sets.withColumn("component", col("key"))
        links, pending_blocks = self._compare_tiles(singletons, neighbours_only=True)
        if pending_blocks.isEmpty():
            return links
        labels = find_connected_components(links, self.links_per_task)
        pending_sets = sets.join(broadcast_if_small(pending_blocks), "block", "semi")
        pending_sets = pending_sets.join(
            broadcast_if_small(labels.toDF("key", "known")), "key", "left"
        )
        new_links, _ = self._compare_tiles(
            pending_sets.withColumn("component", coalesce("known", "key"))
        )
        all_links = materialize(links.union(new_links))
        release(links, labels, new_links)
        return all_links

    def _compare_tiles(
        self, sets: DataFrame, spanning: bool = True, neighbours_only: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the materialized links from tile pairs, and each `block` with a multi-tile stack.

        A stack groups a band's tiles, either for one `settled` component or for all remaining sets.
        """
        num_tiles = ceil(F.sum(col("size") + SET_OVERHEAD) / self.shingles_per_tile)
        num_tiles = least(num_tiles, count("*")).alias("tiles")
        if spanning and not neighbours_only:
            large_components = (
                sets.groupBy("component").agg(num_tiles).filter("tiles > 1")
            )
            large_components = materialize(
                large_components.selectExpr("component", "component AS settled")
            )
            sets = sets.join(broadcast_if_small(large_components), "component", "left")
        else:
            sets = sets.withColumn("settled", lit(None).cast("long"))
        stacks = materialize(sets.groupBy(*STACK_KEYS).agg(num_tiles))
        tile_pairs = materialize(_assign_tile_pairs(stacks, neighbours_only))

        tiled = enrich(sets, broadcast_if_small(stacks), STACK_KEYS, "inner")
        tiled = tiled.withColumn("tile", pmod(xxhash64("row"), col("tiles")))
        assigned_sets = enrich(
            tiled, broadcast_if_small(tile_pairs), [*STACK_KEYS, "tile"], "inner"
        )
        links = materialize(
            _find_links_in_tile_pairs(assigned_sets, self.percent, spanning)
        )
        release(tile_pairs)
        return links, stacks.filter("tiles > 1").select("block")


def _assign_tile_pairs(stacks: DataFrame, neighbours_only: bool) -> DataFrame:
    """Return one row per tile in each tile pair, with the pair ID (`meeting`) and its side."""
    left = stacks.selectExpr(
        "struct(*) AS l", "block", "explode(array(band, band + 1)) AS band"
    )
    pairs = left.join(
        stacks.selectExpr("struct(*) AS r", "block", "band"), ["block", "band"]
    )
    pairs = pairs.filter("(l.settled = r.settled) IS NOT TRUE AND l <= r")
    pairs = pairs.selectExpr("l", "r", "explode(sequence(0, l.tiles - 1)) AS i")
    first, last = "if(l = r, i, 0)", "r.tiles - 1"
    if neighbours_only:
        first = "least(i, r.tiles - 1)"
        last = "least(i + 1, r.tiles - 1)"
    pairs = pairs.selectExpr("*", f"explode(sequence({first}, {last})) AS j")
    pairs = pairs.withColumn("meeting", monotonically_increasing_id())
    sides = "array(struct(l AS stack, i AS tile), struct(r AS stack, j AS tile))"
    return pairs.selectExpr(
        "meeting", f"posexplode(array_distinct({sides}))"
    ).selectExpr(
        "meeting",
        "pos = 1 AS is_right",
        *[f"col.stack.{name}" for name in STACK_KEYS],
        "col.tile",
    )


def _find_links_in_tile_pairs(
    assigned_sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    def compare_tile_pair(sets: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(sets["shingles"].combine_chunks())
        components = sets["component"].to_numpy() if spanning else None
        keys = sets["key"].to_numpy()
        is_right = sets["is_right"].to_numpy()
        matches = find_similar_pairs(
            data.view(np.uint64), offsets // 8, is_right, percent, components
        )
        left_idx, right_idx, similarities = (
            np.array(list(matches), float).reshape(-1, 3).T.copy()
        )
        a, b = np.sort(
            [keys[left_idx.astype(int)], keys[right_idx.astype(int)]], axis=0
        )
        return pa.table({"a": a, "b": b, "similarity": similarities})

    grouped = assigned_sets.select(
        "meeting", "is_right", "key", "component", "shingles"
    ).groupBy("meeting")
    links = grouped.applyInArrow(compare_tile_pair, "a long, b long, similarity double")
    return links.select("a", "b") if spanning else links
