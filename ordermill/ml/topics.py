"""Topic modelling for review messages.

Reviews are short and cover a single topic, so they are modelled as a mixture of word distributions.
Each message has a probability for every topic. Each iteration aggregates these probabilities by
term, then updates every message from the term totals of all *other* messages. This is zero-order
collapsed variational inference (CVB0; Asuncion et al., UAI 2009). Stop words follow the overall
topic distribution and so carry no weight, in any language and without a stop-word list.

The model is a table with one row per term, so the vocabulary can be any size. The rows for the
most frequent terms are broadcast, so only rare terms need a shuffle join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    octet_length,
    row_number,
)

from ordermill.functions.text import terms
from ordermill.operators.cleaning import get_position_column
from ordermill.operators.joins import enrich
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize, release

NUM_LABEL_TERMS = 6

# Smoothing prior that down-weights rare terms: a pseudo-count per term, split by topic share.
PRIOR_MESSAGES = 2

# Broadcast size limit, and the size of a row excluding its term and topic totals.
BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64


def review_topics(
    reviews: DataFrame, count: int = 8, iterations: int = 12
) -> DataFrame:
    """Assign the most likely of `count` topics to each review that has a message.

    `topic` is numbered from 1 by descending size, `topic_probability` is the assignment's
    confidence, and `topic_terms` labels the topic. All three are null for a message with no terms.
    """
    review_columns = ["source_index", "review_id", "review_score"]
    messages = materialize(
        reviews.filter("review_message IS NOT NULL").select(
            col(get_position_column(reviews)).alias("source_index"),
            *review_columns[1:],
            array_distinct(terms("review_message")).alias("terms"),
        )
    )
    mixture = _TopicMixture(messages, count)
    for _ in range(iterations):
        mixture.refine()
    return messages.select(*review_columns).join(mixture.tags(), "source_index", "left")


def _find_rare_term_threshold(vocabulary: DataFrame, count: int) -> int:
    """Return the highest document frequency excluded from the broadcast, or 0 if all terms fit."""
    bucket_bytes = F.sum(2 * octet_length("term") + 8 * count + ROW_OVERHEAD_BYTES)
    # Safe to collect: there are at most 512 buckets, regardless of vocabulary size.
    buckets = vocabulary.groupBy(floor(8 * log2("messages"))).agg(
        F.max("messages"), bucket_bytes
    )
    remaining_bytes = BROADCAST_BYTES
    for _, max_doc_freq, bucket_bytes in sorted(buckets.collect(), reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return max_doc_freq
    return 0


class _TopicMixture:
    """Mixture model state: per-message term IDs (`terms`), probabilities (`p<n>`), topic totals."""

    def __init__(self, messages: DataFrame, count: int):
        self.chances = [f"p{topic}" for topic in range(count)]
        postings = messages.select("source_index", explode("terms").alias("term"))
        doc_freqs = postings.groupBy("term").agg(F.count("*").alias("messages"))
        self.vocabulary = materialize(
            doc_freqs.withColumn("number", monotonically_increasing_id())
        )
        self.rare_up_to = _find_rare_term_threshold(self.vocabulary, count)
        by_message = self._looked_up(postings, self.vocabulary).groupBy("source_index")
        self.worded = materialize(by_message.agg(collect_list("number").alias("terms")))
        noise = [
            f"pmod(xxhash64('{p}', source_index), 1000) / 200D AS {p}"
            for p in self.chances
        ]
        self._adopt(self.worded.selectExpr("*", *noise))

    def refine(self) -> None:
        """Update each message's topic probabilities from those of all other messages."""
        term_totals = materialize(self._term_totals())
        enriched = self._looked_up(self._postings(), term_totals)
        log_odds_exprs = [
            F.expr(
                f"sum(ln(greatest(all_{p} - {p}, 0) / {share!r}D + {PRIOR_MESSAGES}))"
            )
            + log(lit(size + 1.0))
            for p, size, share in zip(self.chances, self.sizes, self.shares)
        ]
        agg_exprs = [expr.alias(p) for p, expr in zip(self.chances, log_odds_exprs)]
        log_odds = enriched.groupBy("source_index").agg(*agg_exprs)
        previous_state = self.state
        self._adopt(self.worded.join(log_odds, "source_index"))
        release(previous_state, term_totals)

    def tags(self) -> DataFrame:
        """Return each message's `topic`, `topic_probability` and `topic_terms`."""
        by_size = sorted(range(len(self.chances)), key=lambda topic: -self.sizes[topic])
        probs = array(*[self.chances[topic] for topic in by_size])
        labels = self._labels()
        topic = array_position(probs, array_max(probs)).cast("int")
        return self.state.select(
            "source_index",
            topic.alias("topic"),
            array_max(probs).alias("topic_probability"),
            element_at(lit([labels[index] for index in by_size]), topic).alias(
                "topic_terms"
            ),
        )

    def _adopt(self, logs: DataFrame) -> None:
        """Materialize the softmax of the log odds in `logs`; update topic sizes and term shares."""
        base_cols = self.worded.columns
        prob_cols = self.chances
        max_log_odds = f"array_max(array({', '.join(prob_cols)}))"
        odds = logs.selectExpr(
            *base_cols, *[f"exp({p} - {max_log_odds}) AS {p}" for p in prob_cols]
        )
        normalised = [f"{p} / ({' + '.join(prob_cols)}) AS {p}" for p in prob_cols]
        self.state = materialize(odds.selectExpr(*base_cols, *normalised))
        agg_exprs = [f"struct(sum({p}), sum({p} * size(terms)))" for p in prob_cols]
        topic_totals = self.state.selectExpr(*agg_exprs).first()
        self.sizes = [message_count or 0.0 for message_count, _ in topic_totals]
        term_counts = [(term_count or 0.0) + 1 for _, term_count in topic_totals]
        self.shares = [term_count / sum(term_counts) for term_count in term_counts]

    def _looked_up(self, postings: DataFrame, term_stats: DataFrame) -> DataFrame:
        """Join postings on `term` to `term_stats`, which must hold document frequency as `messages`."""
        is_common = col("messages") > self.rare_up_to
        common_terms = broadcast(term_stats.filter(is_common))
        matched = postings.join(common_terms, "term")
        if not self.rare_up_to:
            return matched
        rare_postings = salt_hot_keys(
            postings.join(common_terms, "term", "anti"), "term"
        )
        return matched.unionByName(
            enrich(rare_postings, term_stats.filter(~is_common), "term")
        )

    def _postings(self) -> DataFrame:
        return self.state.select(
            "source_index", explode("terms").alias("term"), *self.chances
        )

    def _term_totals(self) -> DataFrame:
        agg_exprs = [F.sum(p).alias(f"all_{p}") for p in self.chances]
        return (
            self._postings()
            .groupBy("term")
            .agg(F.count("*").alias("messages"), *agg_exprs)
        )

    def _labels(self) -> list[str]:
        """Label each topic with its top terms, ranked by frequency and specificity to the topic."""
        score_exprs = [
            f"all_{p} * ln((all_{p} / {share!r}D + 1) / (messages + 1))"
            for p, share in zip(self.chances, self.shares)
        ]
        term_totals = self._term_totals().withColumnRenamed("term", "number")
        term_totals = term_totals.join(
            self.vocabulary.select("number", "term"), "number"
        )
        scored = term_totals.selectExpr(
            "term", f"posexplode(array({', '.join(score_exprs)}))"
        )
        rank = row_number().over(Window.partitionBy("pos").orderBy(desc("col"), "term"))
        top_terms = scored.select("pos", rank.alias("place"), "term").filter(
            f"place <= {NUM_LABEL_TERMS}"
        )
        top_rows = sorted(top_terms.collect())
        return [
            " ".join(term for topic_index, _, term in top_rows if topic_index == topic)
            for topic in range(len(self.chances))
        ]
