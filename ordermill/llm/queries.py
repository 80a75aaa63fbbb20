"""Queries that run the corpus operators on Parquet tables with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from ordermill.llm import chat
from ordermill.llm.html_extraction import extract_articles
from ordermill.llm.jaccard import JaccardJoin
from ordermill.llm.language_model import score_texts
from ordermill.llm.license_templates import FAMILY_NAMES, NOTICES
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.mixing import Mix, cyclic_weights, plan_mix
from ordermill.llm.neighbours import build_index, search_index
from ordermill.llm.pieces import encode_pieces
from ordermill.llm.quality import fit_quality_model, evaluate_quality
from ordermill.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `directory`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return plan_mix(docs, cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)


def audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and checksum the parsed turns and loss text."""
    formatted = chat.format_conversations(turns)
    parsed = formatted.select(
        "*",
        chat.parse_turns(col("text")).alias("turns"),
        array_join(chat.loss_texts(col("text"), col("loss_spans")), "").alias("loss"),
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss spans."""
    return chat.format_conversations(read_table(spark, sf_dir, "conversations"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, sf_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), count=20
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, sf_dir, "documents"), held_out)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    decisions = training_mix(read_table(spark, sf_dir, "documents")).decisions()
    return decisions.selectExpr(
        "key AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and classifier."""
    docs = read_table(spark, sf_dir, "documents")
    return evaluate_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate licence family names in each document, and label it from both names and notices."""
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents"), FAMILY_NAMES + NOTICES
    )
    family_matches = F.filter(
        "matches", lambda match: match.template < len(FAMILY_NAMES)
    )
    return scanned.withColumn("names", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.coverage), 0) AS score",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin().components(read_table(spark, sf_dir, "documents"))


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a SentencePiece encoding of each document, with a round-trip check."""
    return encode_pieces(
        read_table(spark, sf_dir, "documents"), tokenizer_file(PIECE_MODEL)
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text from each web page and add its character count."""
    articles = extract_articles(read_table(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))
