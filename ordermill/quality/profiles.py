"""Profile missing values, unparsable timestamps and duplicates in each source table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    struct,
)

from ordermill.functions.columns import to_column, quoted
from ordermill.functions.numbers import safe_divide
from ordermill.functions.times import parse_timestamp
from ordermill.operators.cleaning import (
    get_data_columns,
    nan_to_null,
    get_position_column,
    get_time_columns,
)
from ordermill.operators.dedup import count_duplicates
from ordermill.operators.joins import join_lookup, drop_null_keys
from ordermill.operators.profile import (
    Measure,
    labelled,
    null_count,
    profile_columns,
    union_all,
)
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans.report import prepare_for_profiling
from ordermill.sources.schemas import Sources

DIMENSION_KEYS = {
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
}

# Expected unique key for each source table that has one.
EXPECTED_UNIQUE_KEYS = {
    **DIMENSION_KEYS,
    "order_headers": "order_id",
    "order_reviews": "review_id",
    "category_translation": "product_category_name",
}


def missing_values_by_column(sources: Sources) -> DataFrame:
    """Count missing values per column, using the same rules as the quality report."""
    return (
        profile_columns(prepare_for_profiling(sources), missing_values=null_count)
        .drop("column_position")
        .withColumn("missing_share", safe_divide("missing_values", "row_count"))
    )


def profile_timestamp_parsing(sources: Sources) -> DataFrame:
    """Return null, parsed and failed counts and the parsed range for each timestamp column."""

    def build_parse_result(name: str) -> Column:
        return struct(
            to_column(name).alias("text"), parse_timestamp(name).alias("time")
        ).alias(name)

    def select_parse_results(df: DataFrame) -> DataFrame:
        return df.select(*map(build_parse_result, get_time_columns(df)))

    def build_measure(template: str) -> Measure:
        return lambda field: expr(template.format(quoted(field.name)))

    return profile_columns(
        {
            name: select_parse_results(df)
            for name, df in sources.items()
            if get_time_columns(df)
        },
        null_count=build_measure("count(*) - count({0}.text)"),
        parsed_count=build_measure("count({0}.time)"),
        failed_count=build_measure("count({0}.text) - count({0}.time)"),
        earliest=build_measure("min({0}.time)"),
        latest=build_measure("max({0}.time)"),
    ).drop("column_position", "row_count")


def duplicate_counts(
    sources: Sources, keys: Mapping[str, str] = EXPECTED_UNIQUE_KEYS
) -> DataFrame:
    """Count the rows deduplication would remove from each table, by full row (`*`) and by key."""
    return union_all(
        labelled(count_duplicates(df, keys.get(name)), table_name=name)
        for name, df in sources.items()
    )


def find_key_conflicts(source: DataFrame, key: str) -> DataFrame:
    """Return one row per key and column with conflicting values, where deduplication loses data.

    Only rows with duplicate keys are unpivoted. They are aggregated by value first, then by key.
    """
    source = drop_null_keys(nan_to_null(source), key)
    duplicate_keys = source.groupBy(key).count().filter("count > 1")
    dtypes = dict(source.dtypes)

    def to_unpivot_struct(name: str) -> Column:
        # Adding 0 normalizes -0.0 to 0.0; otherwise they would differ when cast to string.
        value = (
            to_column(name) + 0.0
            if dtypes[name] in ("double", "float")
            else to_column(name)
        )
        return struct(
            lit(name).alias("column_name"), value.cast("string").alias("value")
        )

    unpivoted = join_lookup(
        salt_hot_keys(source, key), duplicate_keys, key, "semi"
    ).select(
        col(key).alias("key_value"),
        col(get_position_column(source)).alias("position"),
        inline(
            array(
                *[
                    to_unpivot_struct(name)
                    for name in get_data_columns(source)
                    if name != key
                ]
            )
        ),
    )
    value_counts = unpivoted.groupBy("key_value", "column_name", "value").agg(
        count("*").alias("copies"), F.min("position").alias("first_seen")
    )
    return (
        value_counts.groupBy("key_value", "column_name")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - min_by("copies", "first_seen")).alias("differing_rows"),
            min_by(isnull("value"), "first_seen").alias("kept_is_null"),
        )
        .filter("distinct_values > 1")
    )


def dimension_conflicts(sources: Sources) -> DataFrame:
    """Run `find_key_conflicts` on the three dimension sources and union the results."""
    return union_all(
        labelled(find_key_conflicts(sources[name], key), table_name=name)
        for name, key in DIMENSION_KEYS.items()
    )
