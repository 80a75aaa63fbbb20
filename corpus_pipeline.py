"""Prepare raw documents for training: filter, deduplicate, mix and encode as token ids.

Every stage takes a session, the previous stage's output, and the input table directory.
Null and empty texts fail the quality rules, repeated rows count as duplicates, extra columns pass
through until the last stage, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.jaccard import JaccardJoin
from ordermill.llm.pieces import encode_pieces
from ordermill.llm.quality import fit_quality_model, filter_by_quality
from ordermill.llm.queries import PIECE_MODEL, read_table, tokenizer_file, training_mix
from ordermill.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a classifier trained on `labels`."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source's weight."""
    return training_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and check that they decode to its text."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
