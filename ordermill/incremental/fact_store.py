"""The month-partitioned fact table, refreshed by rewriting only the affected partitions."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordermill.incremental.changes import (
    upserts_to_headers,
    deciding_changes,
    is_delete,
)
from ordermill.operators.cleaning import drop_export_index
from ordermill.operators.joins import join_lookup
from ordermill.operators.profile import union_all
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import metrics, star
from ordermill.scratch import materialize, release
from ordermill.sinks.versioned import VersionedTable
from ordermill.sources.schemas import Sources


class FactStore:
    """The fact table, partitioned by `year_month`, kept consistent with its monthly revenue.

    A refresh writes new partitions for the affected months only, then commits the small monthly
    table, whose `fact_version` points to each month's current version. That commit updates both
    tables atomically, so an interrupted refresh has no effect. Months left empty are dropped.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._fact = VersionedTable(spark, f"{location}/fact_order_items")
        self._layout = VersionedTable(spark, f"{location}/fact_columns")
        self._months = VersionedTable(spark, f"{location}/monthly_revenue")

    def build(self, sources: Sources) -> None:
        """Write the full fact table, replacing any existing data."""
        fact = star.fact_order_items(sources)
        self._layout.commit(self._layout.next_version(), fact.limit(0))
        self._publish(fact, kept_months=None)

    def fact(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the fact table, optionally pruned to the partitions for `months`."""
        months_by_version = defaultdict(list)
        for month, version in (
            self._months.latest().select("year_month", "fact_version").collect()
        ):
            if months is None or month in months:
                months_by_version[version].append(month)
        empty = self._layout.latest()
        dfs = [
            self._fact.read([version], empty.schema).filter(
                col("year_month").isin(version_months)
            )
            for version, version_months in months_by_version.items()
        ]
        return union_all(dfs or [empty])

    def monthly_revenue(self) -> DataFrame:
        """Read the stored revenue by month."""
        return metrics.order_by_month(
            self._months.latest().select("year_month", "revenue")
        )

    def refresh(
        self, sources: Sources, changes: DataFrame, received_after: str | None = None
    ) -> DataFrame:
        """Apply the change log and return each month's row count and revenue before and after.

        Each changed order is rebuilt from its latest change in the full log, so a refresh is
        idempotent. `received_after`, an ISO timestamp, skips orders with no changes received since.
        """
        if received_after is not None:
            new = changes.filter(
                col("received_at") > lit(received_after).cast("timestamp_ntz")
            )
            changes = join_lookup(
                changes, new.select("order_id").distinct(), "order_id", "semi"
            )
        latest = materialize(deciding_changes(changes))
        changed_ids = latest.select("order_id")
        rebuilt = _build_fact_rows(sources, latest.filter(~is_delete()))
        outdated = join_lookup(self.fact(), changed_ids, "order_id", "semi")
        months = outdated.unionByName(rebuilt).select("year_month").distinct()
        affected_months = [row.year_month for row in months.collect()]
        is_affected = col("year_month").isin(affected_months)
        before = self._months.latest()
        unchanged = join_lookup(
            self.fact(affected_months), changed_ids, "order_id", "anti"
        )
        after = self._publish(
            unchanged.unionByName(rebuilt), before.filter(~is_affected)
        )
        release(latest, rebuilt)
        return _compare_monthly_totals(before, after).withColumn("touched", is_affected)

    def _publish(
        self, full_partitions: DataFrame, kept_months: DataFrame | None
    ) -> DataFrame:
        version = self._fact.next_version()
        # Rebalancing coalesces small months into few files and splits large ones across tasks.
        balanced = full_partitions.hint("rebalance", "year_month")
        months = (
            self._fact.commit(version, balanced, partition_by=["year_month"])
            .groupBy("year_month")
            .agg(
                F.sum("item_total").alias("revenue"),
                count("*").alias("fact_rows"),
                lit(version).alias("fact_version"),
            )
        )
        if kept_months is not None:
            months = months.unionByName(kept_months)
        published = self._months.replace(version, months)
        snapshots = self._months.read(self._months.versions())
        in_use = {v for (v,) in snapshots.select("fact_version").distinct().collect()}
        self._fact.expire(sorted(set(self._fact.versions(before=version)) - in_use))
        return published


def _build_fact_rows(sources: Sources, upserts: DataFrame) -> DataFrame:
    """Build and materialize the fact rows for the orders in `upserts`, using their new headers."""
    headers = upserts_to_headers(upserts, drop_export_index(sources["order_headers"]))
    items = salt_hot_keys(sources["order_items"], "order_id")
    items = materialize(
        join_lookup(items, upserts.select("order_id"), "order_id", "semi")
    )
    changed_sources = {**sources, "order_headers": headers, "order_items": items}
    fact_rows = materialize(star.fact_order_items(changed_sources))
    release(items)
    return fact_rows


def _compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        before.alias("old")
        .join(after.alias("new"), "year_month", "full")
        .selectExpr(
            "year_month",
            "coalesce(old.fact_rows, 0) AS rows_before",
            "coalesce(new.fact_rows, 0) AS rows_after",
            "coalesce(old.revenue, 0) AS revenue_before",
            "coalesce(new.revenue, 0) AS revenue_after",
        )
    )
