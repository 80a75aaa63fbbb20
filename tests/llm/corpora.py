"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, which may collide with a caller's columns.
CLASHING_COLUMNS = (
    "key row size count draw copies score tokens words word run runs body block component label "
    "kept n_words n_tokens seed host cohort vector shard rank id found matches"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    " Two  words\n",
    "no\u00a0break\u2003spaces\x1chere",
    "ÉCOLE école İ \u212a 語語語 😀 e\u0301",
    "\x00 \ufeff ▁ <s> </s> <|endoftext|> \\",
    "a a a a a a a a",
]


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = "an be co da el fi go hu in jo ka lu me no".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to test name collisions."""
    df = spark.createDataFrame(records, "doc_id long, text string")
    return with_clashing_columns(df.coalesce(2))
