"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Each source gets a share of the budget proportional to its weight, capped at `max_epochs` epochs.
Any excess is redistributed among the uncapped sources. A source contributes all its documents once
per whole epoch. For the remaining fractional epoch, documents are sampled in a seeded order until
the target is met, so each source deviates from its target by at most half a document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.columns import to_column
from ordermill.operators.joins import enrich
from ordermill.operators.ordered import with_rank
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Bucket the 63-bit sampling hash into 256 ranges, then subdivide the range that contains each
# source's cutoff. Only the hashes in the final subrange need to be sorted.
RANGE_SHIFTS = (63, 55, 47, 0)
MAX_BROADCAST_BYTES = 16 << 20
BYTES_PER_SOURCE = 96

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source's weight by name."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin by source name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, "rank", [asc_nulls_last("source")])
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(w) for w in weights])[index]
        ).drop("rank")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets the number of copies of each document. Created by `plan_mix`.

    `sources` has one row per `source` with its `source_size`, `weight`, `target`, `whole_epochs`
    and `last_draw`, the inclusive hash threshold for an extra copy. `few_sources` indicates whether
    it is small enough to broadcast.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    few_sources: bool
    source: str
    draw: Column

    def decisions(self) -> DataFrame:
        """Return each row's `key`, `source`, `size`, `source_size`, `target` and `copies`."""
        copies_df = self._with_copies(self.sizes)
        return copies_df.select(
            "key", "source", "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated as planned and all columns preserved."""
        df = self.docs.select(
            struct("*").alias("row"),
            to_column(self.source).alias("source"),
            self.draw.alias("draw"),
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(df).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        if self.few_sources:
            joined = enrich(df, broadcast(self.sources), "source", "inner")
        else:
            salted = salt_hot_keys(df, "source", counted_in=self.sizes)
            joined = enrich(salted, self.sources, "source", "inner")
        return joined.withColumn(
            "copies", expr("whole_epochs + if(draw <= last_draw, 1, 0)")
        )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    size: Column | None = None,
) -> Mix:
    """Plan a mix of `budget_share` times the corpus size. `size` defaults to the `text` word count.

    A null size or text counts as 0, and null sources form their own group. If the caps sum to less
    than the budget, every source with a positive weight is capped. Sources of size 0 are excluded.
    Rows are sampled by a hash of key and text, so keys may be null or duplicated. Rows of a source
    that match on both are sampled together, as one document. The mix is deterministic for a given
    input and seed, and other columns pass through regardless of their names.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("Neither the budget nor the number of epochs can be negative")
    size = regexp_count(to_column(text), lit(WORD)) if size is None else size
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), to_column(key), to_column(text)), 1
    )
    sizes = docs.select(
        to_column(key).alias("key"),
        to_column(source).alias("source"),
        coalesce(size, lit(0)).cast("long").alias("size"),
        sample_hash.alias("draw"),
    )
    sizes = materialize(sizes)
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _water_fill(
        materialize(weight_fn(source_sizes)), budget_share, max_epochs
    )
    name_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    can_broadcast = (
        targets.agg(F.sum(name_bytes + BYTES_PER_SOURCE)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
    return Mix(
        docs,
        sizes,
        materialize(_with_sampling_thresholds(targets, sizes, can_broadcast)),
        can_broadcast,
        source,
        sample_hash,
    )


def _water_fill(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column, raising the level (size per unit weight) as sources hit their caps."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        corpus_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped & (weight > 0), weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            share = greatest(weight * level, lit(0.0))
            return sources.withColumn("target", least(cap, share))
        level = max(
            level,
            (budget_share * corpus_size - max_epochs * capped_size) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _with_sampling_thresholds(
    targets: DataFrame, sizes: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Split each target into whole epochs and a hash threshold for sampling the remainder."""
    targets = targets.withColumn(
        "whole_epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    cutoffs = targets.selectExpr(
        "source", "0L AS range", "target - whole_epochs * source_size rest"
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    for coarse_shift, fine_shift in pairwise(RANGE_SHIFTS):
        bucketed = sizes.withColumn("range", shiftright("draw", coarse_shift))
        cutoffs = broadcast(cutoffs) if can_broadcast else cutoffs
        ranges = (
            enrich(bucketed, cutoffs, ["source", "range"], "inner")
            .groupBy("source", "rest", shiftright("draw", fine_shift).alias("range"))
            .agg(F.sum("size").alias("size"))
            .withColumn("rest", col("rest") - (cumulative_size - col("size")))
            .filter("0 < rest AND rest <= size")
        )
        cutoffs = ranges.drop("size")
    # The final range is a single hash value. Include it if more than half its size is needed.
    thresholds = ranges.selectExpr(
        "source", "if(rest > size / 2, range, range - 1) AS last_draw"
    )
    return enrich(targets, thresholds, "source")
