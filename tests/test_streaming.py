"""Test streaming jobs, recreating the job for each batch to also exercise checkpoint recovery."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ordermill.cli import main
from ordermill.incremental.changes import split_into_batches
from ordermill.plans import metrics, star
from ordermill.sources.folder import read_sources
from ordermill.streaming.changes import (
    HourlyActivity,
    OrderStatusCounts,
    OverdueShipments,
)
from ordermill.streaming.job import read_parquet_stream
from ordermill.streaming.reviews import ReviewMatcher, union_order_review_events
from ordermill.streaming.star import CustomerDimension, FactAppender, MonthlyRevenue
from tests.support import assert_same_rows, failing_commit, rows

START_TIME = datetime(2018, 11, 4)
CHANGES_SCHEMA = """change_id long, change_type string, changed_at timestamp_ntz,
    received_at timestamp_ntz, order_id string, order_status string,
    order_purchase_timestamp string"""


class StreamingJobHarness:
    """Write rows to a job's input directory and run the job until they are committed."""

    def __init__(self, spark, folder, job_class, *job_args):
        self.spark, self.folder = spark, folder
        self.new_job = lambda: job_class(spark, str(folder / "job"), *job_args)

    def stream(self, df, input_dir="inbox"):
        df.write.parquet(str(self.folder / input_dir), mode="append")
        return read_parquet_stream(self.spark, str(self.folder / input_dir), df.schema)

    def run(self, stream_df, stop_before=None):
        if stop_before:
            with failing_commit(stop_before), pytest.raises(StreamingQueryException):
                self.new_job().catch_up(stream_df)
        job = self.new_job()
        job.catch_up(stream_df)
        return job.result()

    def changes(self, *changes, stop_before=None):
        return self.run(
            self.stream(self.spark.createDataFrame(changes, CHANGES_SCHEMA)),
            stop_before,
        )

    def forget_last_commit(self):
        """Simulate a crash between writing a batch and committing it to the checkpoint."""
        commits_dir = self.folder / "job" / "checkpoint" / "commits"
        last_batch_id = max(path.name for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()


def change(change_id, order_id, status, days=0.0, delay_hours=0.0, bought="2018-10-01"):
    changed_at = START_TIME + timedelta(days)
    received_at = changed_at + timedelta(hours=delay_hours)
    if status == "delete":
        return change_id, "delete", changed_at, received_at, order_id, None, None
    return change_id, "upsert", changed_at, received_at, order_id, status, bought


@pytest.fixture(scope="module")
def sources(spark, odd):
    return read_sources(spark, odd)


def split_into_two_batches(df):
    return split_into_batches(df, col("index"), 2)


def test_streaming_fact_matches_batch_fact(spark, sources, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, FactAppender, sources)
    early_df, late_df = split_into_two_batches(sources["order_items"])
    harness.run(harness.stream(late_df))
    harness.forget_last_commit()
    result_df = harness.run(harness.stream(early_df))
    assert_same_rows(
        result_df.drop("source_index"), rows(star.fact_order_items(sources))
    )


def test_streaming_revenue_matches_batch_metrics(spark, sources, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, MonthlyRevenue, sources)
    early_df, late_df = split_into_two_batches(sources["order_items"])
    harness.run(harness.stream(late_df))
    harness.forget_last_commit()
    result_df = harness.run(harness.stream(early_df))
    fact_df = star.fact_order_items(sources)
    assert rows(result_df.select("year_month", "revenue")) == rows(
        metrics.monthly_revenue(fact_df)
    )
    delivery_df = result_df.select("year_month", "avg_delivery_days").dropna()
    assert_same_rows(delivery_df, rows(metrics.delivery_metrics(fact_df)))


def test_customer_dimension_keeps_lowest_index_when_rows_arrive_out_of_order(
    spark, sources, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, CustomerDimension)
    early_df, late_df = split_into_two_batches(sources["customers"])
    harness.run(harness.stream(late_df, "customers.parquet"))
    harness.stream(early_df.union(late_df), "customers.parquet")
    assert main(["stream", "dim_customers", str(tmp_path), str(tmp_path / "job")]) == 0
    result_df = harness.new_job().result().drop("source_index")
    assert_same_rows(result_df, rows(star.dim_customers(sources["customers"])))


def test_status_counts_are_retracted_on_update_and_delete(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, OrderStatusCounts)
    initial_df = harness.changes(
        change(1, "a", "created"), change(2, "b", "created"), change(3, "c", None)
    )
    assert_same_rows(initial_df, [("2018-10", "created", 2), ("2018-10", None, 1)])
    updated_df = harness.changes(
        change(4, "a", "shipped", days=2, bought="junk"),
        change(5, "b", "delete", days=2),
        stop_before="status_counts",
    )
    assert_same_rows(updated_df, [("NaT", "shipped", 1), ("2018-10", None, 1)])
    after_stale_df = harness.changes(
        change(6, "b", "approved", days=1), change(1, "a", "created")
    )
    assert_same_rows(after_stale_df, rows(updated_df))


def test_hourly_activity_deduplicates_changes_and_quarantines_late_events(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, HourlyActivity)
    boundary_change = change(2, "b", "delivered", days=0.02, delay_hours=24)
    late_change = change(3, "c", "created", days=0.02, delay_hours=24.001)
    clock_skewed_change = change(4, "d", "delete", days=90, delay_hours=-89 * 24)
    harness.changes(
        change(1, "a", "created"),
        boundary_change,
        late_change,
        late_change,
        clock_skewed_change,
    )
    last_change = change(5, "e", "created", days=0.03, delay_hours=24)
    counts_df = harness.changes(
        boundary_change, late_change, last_change, stop_before="hourly_counts"
    )
    assert_same_rows(
        counts_df, [(START_TIME, 3, 0, 2, 1), (START_TIME + timedelta(90), 1, 1, 0, 0)]
    )
    assert rows(harness.new_job().late_changes()) == [late_change]


def test_batch_delayed_by_weeks_causes_no_data_loss(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, HourlyActivity)
    late_changes = {
        week: change(-week, "b", None, days=7 * week, delay_hours=30)
        for week in (1, 3, 4, 2)
    }
    for week in late_changes:
        counts_df = harness.changes(
            change(week, "a", "created", days=7 * week),
            late_changes[week],
            late_changes[1],
        )
    assert_same_rows(
        counts_df,
        [(START_TIME + timedelta(7 * week), 1, 0, 1, 0) for week in late_changes],
    )
    assert_same_rows(harness.new_job().late_changes(), late_changes.values())


def compute_largest_file_fraction(df):
    row_counts = [
        count for _, count in rows(df.groupBy(col("_metadata.file_path")).count())
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.usefixtures("spread_out")
def test_fact_appender_distributes_hot_key_across_tasks(spark, sources, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, FactAppender, sources)
    skewed_df = spark.range(4_000).selectExpr(
        "id AS index", "'o1' AS order_id", "'p0' AS product_id", "1.0 AS price"
    )
    assert compute_largest_file_fraction(harness.run(harness.stream(skewed_df))) < 0.35


@pytest.mark.usefixtures("spread_out")
def test_review_matcher_distributes_hot_key_across_tasks(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ReviewMatcher)
    events_df = spark.range(200).selectExpr("id AS index", "'hot' AS order_id")
    date_literal = "'2024-01-01'"
    headers_df = events_df.selectExpr(
        "*", f"{date_literal} AS order_purchase_timestamp"
    )
    reviews_df = events_df.selectExpr(
        "*", f"{date_literal} AS review_answer_timestamp", "5L AS review_score"
    )
    pairs_df = harness.run(
        union_order_review_events(
            harness.stream(headers_df, "h"), harness.stream(reviews_df, "r")
        )
    )
    assert (
        pairs_df.count() == 200 * 200 and compute_largest_file_fraction(pairs_df) < 0.2
    )


def test_overdue_alerts_use_stream_time_and_are_retracted_by_late_changes(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, OverdueShipments)
    shipments = [
        change(change_id, order_id, "shipped")
        for change_id, order_id in enumerate("abc")
    ]
    assert (
        rows(harness.changes(*shipments, change(3, "other", "created", days=14))) == []
    )

    deadline = START_TIME + timedelta(14)
    alerts_df = harness.changes(
        change(4, "c", "delete", days=15), stop_before="watchlist"
    )
    retained_alerts = [
        ("b", START_TIME, deadline, None),
        ("c", START_TIME, deadline, START_TIME + timedelta(15)),
    ]
    assert_same_rows(alerts_df, [("a", START_TIME, deadline, None), *retained_alerts])

    harness.forget_last_commit()
    alerts_df = harness.changes(change(5, "a", "delivered", days=14, delay_hours=900))
    assert_same_rows(alerts_df, retained_alerts)


def test_review_matcher_writes_each_pair_once_regardless_of_arrival_order(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, ReviewMatcher)

    def run_batch(headers, reviews, stop_before=None):
        common_schema = "index long, order_id string"
        headers = spark.createDataFrame(
            headers, f"{common_schema}, order_purchase_timestamp string"
        )
        reviews = spark.createDataFrame(
            reviews,
            f"{common_schema}, review_answer_timestamp string, review_score long",
        )
        streams = harness.stream(headers, "headers"), harness.stream(reviews, "reviews")
        return harness.run(union_order_review_events(*streams), stop_before)

    run_batch(
        [(0, "a", "2018-10-20"), (1, None, "2018-10-20")],
        [
            (0, "a", "2018-10-20", 5),
            (1, "b", "2015-01-31", None),
            (2, None, "2018-10-21", 1),
        ],
    )
    pairs_df = run_batch(
        [(2, "b", "2015-01-01"), (3, "a", "junk")],
        [
            (3, "a", "2018-11-19", 4),
            (4, "a", "2018-11-19 00:00:01", 3),
            (5, "a", "2018-10-19", 2),
        ],
        stop_before="pairs",
    )
    assert_same_rows(
        pairs_df,
        [
            (0, 0, "a", "2018-10", 5, 0.0),
            (2, 1, "b", "2015-01", None, 30.0),
            (0, 3, "a", "2018-10", 4, 30.0),
        ],
    )
