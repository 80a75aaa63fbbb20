"""Order, payment and delivery reports, using the first header of each non-null order id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lower,
    max_by,
    struct,
    trim,
)

from ordermill.functions.numbers import safe_divide, total
from ordermill.functions.times import UNKNOWN_MONTH, elapsed_days, parse_timestamp
from ordermill.operators.cleaning import get_position_column
from ordermill.operators.joins import join_lookup
from ordermill.operators.ordered import OrderedRows
from ordermill.plans import star
from ordermill.scratch import materialize
from ordermill.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)

# Start and end timestamp columns for each step of the order funnel.
FUNNEL_STEPS = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}


def order_summary(
    headers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per order with its item, payment and review totals.

    Each table is aggregated to one row per order first. This avoids join fan-out and hot keys,
    and lets the joins reuse the partitioning of the aggregations.
    """
    item_totals = (
        star.with_item_total(items)
        .groupBy("order_id")
        .agg(
            count("*").alias("item_rows"),
            count_distinct("seller_id").alias("seller_count"),
            F.sum("item_total").alias("billed"),
        )
    )
    payment_totals = payments.groupBy("order_id").agg(
        count("*").alias("payment_rows"), F.sum("payment_value").alias("paid")
    )
    recency_key = struct(
        parse_timestamp("review_answer_timestamp"), get_position_column(reviews)
    )
    review_totals = reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        max_by("review_score", recency_key).alias("latest_score"),
    )
    summary = star.deduplicate_orders(headers, "order_status", PURCHASED_AT).drop(
        PURCHASED_AT
    )
    for totals in (item_totals, payment_totals, review_totals):
        summary = summary.join(totals, "order_id", "left")
    return summary.fillna(
        0,
        ["item_rows", "seller_count", "billed", "payment_rows", "paid", "review_rows"],
    )


def payment_mix_monthly(payments: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate amounts, shares and instalments by purchase month and payment type."""
    order_payments = payments.groupBy(
        "order_id", lower(trim("payment_type")).alias("payment_type")
    ).agg(
        count("*").alias("payment_rows"),
        total("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
        count("payment_installments").alias("plans"),
    )
    return (
        join_lookup(
            order_payments, star.deduplicate_orders(headers, PURCHASED_AT), "order_id"
        )
        .fillna({"year_month": UNKNOWN_MONTH})
        .groupBy("year_month", "payment_type")
        .agg(
            F.sum("payment_rows").alias("payment_rows"),
            count("order_id").alias("order_count"),
            F.sum("paid").alias("paid"),
            safe_divide(F.sum("installments"), F.sum("plans")).alias(
                "avg_installments"
            ),
        )
        .withColumn(
            "paid_share",
            safe_divide("paid", F.sum("paid").over(Window.partitionBy("year_month"))),
        )
    )


def order_funnel_monthly(headers: DataFrame) -> DataFrame:
    """Count the orders reaching each stage by purchase month, with the mean days per step."""
    step_durations = {
        name: elapsed_days(start, end) for name, (start, end) in FUNNEL_STEPS.items()
    }
    return (
        star.deduplicate_orders(
            headers, PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT
        )
        .withColumns(step_durations)
        .groupBy("year_month")
        .agg(
            count("*").alias("order_count"),
            count(APPROVED_AT).alias("approved_count"),
            count(SHIPPED_AT).alias("shipped_count"),
            count(DELIVERED_AT).alias("delivered_count"),
            *[
                expr(f"avg({n}) FILTER (WHERE {n} >= 0) AS avg_{n}_days")
                for n in step_durations
            ],
            count_if(least(*step_durations) < 0).alias("out_of_order_count"),
        )
    )


def open_orders_daily(headers: DataFrame) -> DataFrame:
    """Count undelivered and overdue orders on every day from the first purchase to the last.

    To avoid exploding orders into one row per open day, each order emits deltas on the days it
    enters and leaves each backlog. Running sums over the calendar give the daily counts.
    """
    order_intervals = (
        star.deduplicate_orders(
            headers, "order_status", PURCHASED_AT, DELIVERED_AT, PROMISED_AT
        )
        .filter(f"coalesce({DELIVERED_AT}, {PURCHASED_AT}) >= {PURCHASED_AT}")
        .filter("NOT lower(order_status) <=> 'canceled'")
        .selectExpr(
            f"date({PURCHASED_AT}) AS bought",
            f"date({DELIVERED_AT}) AS delivered",
            f"date({PROMISED_AT}) + 1 AS due",
        )
        .withColumn("late_from", expr("if(due < bought, bought, due)"))
        .withColumn(
            "late", expr("coalesce(delivered > late_from, late_from IS NOT NULL)")
        )
    )
    daily_deltas = materialize(
        order_intervals.selectExpr(
            """stack(3,
                bought, 1, 0, 0,
                if(late, late_from, NULL), 0, 0, 1,
                delivered, 0, 1, -int(late)
            ) AS (calendar_day, purchased_count, delivered_count, overdue_change)"""
        ).transform(_sum_by_day)
    )
    purchase_days = daily_deltas.filter("purchased_count > 0")
    calendar = purchase_days.agg(
        expr("sequence(min(calendar_day), max(calendar_day)) AS days")
    )
    gap_filled_deltas = (
        daily_deltas.filter(
            col("calendar_day") <= purchase_days.agg(F.max("calendar_day")).scalar()
        )
        .unionByName(
            calendar.selectExpr("explode(days) AS calendar_day"),
            allowMissingColumns=True,
        )
        .transform(_sum_by_day)
    )
    backlog = OrderedRows.of(gap_filled_deltas, ["calendar_day"]).running_sums(
        open_count=expr("purchased_count - delivered_count"),
        overdue_count="overdue_change",
    )
    return backlog.rows().select(
        "calendar_day",
        "purchased_count",
        "delivered_count",
        "open_count",
        "overdue_count",
    )


def _sum_by_day(moves: DataFrame) -> DataFrame:
    return moves.groupBy("calendar_day").agg(
        *[total(n).alias(n) for n in moves.columns[1:]]
    )
