"""Change data capture (CDC) for orders. Events may arrive late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    percentile_approx,
    when,
)

from ordermill.functions.columns import quoted
from ordermill.operators.dedup import deduplicate_by_max
from ordermill.operators.joins import join_lookup
from ordermill.operators.ordered import OrderedRows
from ordermill.operators.skew import salt_hot_keys

# Sort key that puts an order's changes in event-time order, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate for deletes. All other change types contain the full new header."""
    return col("change_type") == "delete"


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order. Rows with a null `changed_at` count as oldest."""
    return deduplicate_by_max(changes, "order_id", CHANGE_ORDER)


def upserts_to_headers(upserts: DataFrame, headers: DataFrame) -> DataFrame:
    """Align `upserts` to the columns of the `headers` export, filling missing ones with nulls."""
    aligned = headers.limit(0).unionByName(upserts, allowMissingColumns=True)
    return aligned.select(*map(quoted, headers.columns))


def apply_changes(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each order's latest change to `headers`, replacing or deleting all of its rows."""
    latest = deciding_changes(changes)
    salted = salt_hot_keys(headers, "order_id")
    unchanged = join_lookup(salted, latest.select("order_id"), "order_id", "anti")
    return unchanged.union(upserts_to_headers(latest.filter(~is_delete()), headers))


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` batches of similar size by a numeric, non-null `sort_key`."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(percentile_approx(sort_key, quantiles)).first()[0] if quantiles else None
    )
    batch_id = sum(((sort_key > bound).cast("int") for bound in bounds or []), lit(0))
    return [df.filter(batch_id == i) for i in range(num_batches)]


def status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an order's changes with the same status.

    The first change of each run is also emitted under the previous run's version number, which
    supplies that run's `valid_to` without another sort.
    """
    status = (
        when(is_delete(), "deleted")
        .otherwise(col("order_status"))
        .alias("order_status")
    )
    events = changes.select("order_id", *CHANGE_ORDER, status).distinct()
    starts_run = "(earlier IS NULL OR NOT earlier.order_status <=> order_status)"
    numbered = (
        OrderedRows.of(events, CHANGE_ORDER, ["order_id"])
        .previous("earlier", "order_status")
        .running_sums(run=expr(f"int({starts_run})"))
        .rows()
    )
    versions = f"if({starts_run} AND run > 1, array(run, run - 1), array(run))"
    return (
        numbered.withColumn("version_no", explode(expr(versions).cast("array<int>")))
        .groupBy("order_id", "version_no")
        .agg(
            expr("max(order_status) FILTER (WHERE run = version_no) AS order_status"),
            expr("min(changed_at) AS valid_from"),
            expr("min(changed_at) FILTER (WHERE run > version_no) AS valid_to"),
            expr("count_if(run = version_no) AS change_count"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )
