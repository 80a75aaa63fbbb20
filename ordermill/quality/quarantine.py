"""Validate incoming rows and split them into accepted and quarantined outputs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from ordermill.functions.columns import quoted
from ordermill.functions.times import parse_timestamp
from ordermill.operators.cleaning import (
    FILE_POSITION,
    get_data_columns,
    nan_to_null,
    get_position_column,
)
from ordermill.operators.joins import join_lookup
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import cached, materialize
from ordermill.sinks.tables import write_parquet
from ordermill.sources.csv import ERROR_COLUMN, parse_records
from ordermill.sources.schemas import Sources

# Foreign key rules for items: rule name -> (key column, parent table).
ITEM_FOREIGN_KEYS = {
    "no_order": ("order_id", "order_headers"),
    "no_product": ("product_id", "products"),
    "no_seller": ("seller_id", "sellers"),
}

REVIEW_FIELDS = (
    "review_id",
    "order_id",
    "review_score",
    "review_title",
    "review_message",
    "review_creation_date",
    "review_answer_timestamp",
)
INTEGER_PATTERN = r"^(-?\d{1,18})(?:\.0)?\z"


class ValidationResult(NamedTuple):
    """The stored outputs of a validation step. Every input row is in exactly one of them."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_items(sources: Sources) -> DataFrame:
    """Add `reasons` to each item: its failed rules, comma-separated, or an empty string if valid."""
    items = nan_to_null(sources["order_items"])
    position_column = get_position_column(items)
    if position_column == FILE_POSITION:
        # Materialize for stable row positions: two scans may partition a file differently.
        items = materialize(items)
    first_occurrences = (
        items.groupBy(*map(quoted, get_data_columns(items)))
        .agg(F.min(position_column).alias(position_column))
        .select(position_column, lit(True).alias("_original"))
    )
    key_columns = [key for key, _ in ITEM_FOREIGN_KEYS.values()]
    flagged_items = salt_hot_keys(items, *key_columns).join(
        first_occurrences, position_column, "left"
    )
    violations = {}
    for rule, (key, parent_table) in ITEM_FOREIGN_KEYS.items():
        parent_keys = (
            sources[parent_table]
            .select(key)
            .distinct()
            .withColumn(f"_known_{key}", lit(True))
        )
        flagged_items = join_lookup(flagged_items, parent_keys, key)
        violations[rule] = isnull(f"_known_{key}")
    violations |= {
        "bad_price": expr("price IS NULL OR price < 0"),
        "bad_freight": expr("freight_value IS NULL OR freight_value < 0"),
        "bad_date": parse_timestamp("shipping_limit_date").isNull(),
        "repeated": isnull("_original"),
    }
    reasons = concat_ws(
        ",", *[when(condition, rule) for rule, condition in violations.items()]
    )
    return flagged_items.select(*map(quoted, items.columns), reasons.alias("reasons"))


def split_items(sources: Sources, output_dir: str) -> ValidationResult:
    """Write valid items to `accepted/` and invalid items, with their reasons, to `quarantine/`."""
    with cached(validate_items(sources)) as validated:
        accepted = validated.filter("reasons = ''").drop("reasons")
        return _write_validation_result(
            accepted, validated.filter("reasons != ''"), output_dir
        )


def split_review_records(records: DataFrame, output_dir: str) -> ValidationResult:
    """Parse raw CSV reviews into `accepted/`, writing those with too many fields to `quarantine/`.

    Each row of `records` has a `record_no` and one complete record in `csv_text`. Non-integer
    scores become null, and dates remain strings.
    """
    score = nullif(regexp_extract("review_score", INTEGER_PATTERN, 1), lit("")).cast(
        "bigint"
    )
    records = records.select("record_no", "csv_text")
    with cached(parse_records(records, "csv_text", REVIEW_FIELDS)) as parsed:
        reviews = parsed.filter(isnull(ERROR_COLUMN)).select(
            "record_no", *REVIEW_FIELDS
        )
        rejected = parsed.filter(isnotnull(ERROR_COLUMN)).select(
            "record_no", "csv_text"
        )
        return _write_validation_result(
            reviews.withColumn("review_score", score), rejected, output_dir
        )


def _write_validation_result(
    accepted: DataFrame, quarantined: DataFrame, output_dir: str
) -> ValidationResult:
    return ValidationResult(
        write_parquet(accepted, f"{output_dir}/accepted"),
        write_parquet(quarantined, f"{output_dir}/quarantine"),
    )
