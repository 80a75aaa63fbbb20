"""Customer reports: RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    count,
    datediff,
    expr,
    lit,
    month,
    when,
    year,
)

from ordermill.functions.numbers import safe_divide, total
from ordermill.functions.times import year_month
from ordermill.operators.joins import join_lookup, drop_null_keys
from ordermill.operators.ordered import OrderedRows
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.scratch import materialize
from ordermill.sources.schemas import PURCHASED_AT

SCORE_LEVELS = 5

# SQL expression for each score's metric, signed so that higher is better.
RFM_SCORE_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def compute_rfm_metrics(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each customer's `recency_days`, `frequency` and `monetary`.

    Recency is relative to the latest purchase date across all customers.
    """
    order_totals = (
        star.with_item_total(items)
        .groupBy("order_id")
        .agg(F.sum("item_total").alias("billed"))
    )
    orders = star.deduplicate_orders(headers, "customer_id", PURCHASED_AT)
    customers = materialize(
        drop_null_keys(orders, "customer_id", PURCHASED_AT)
        .join(order_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max(PURCHASED_AT).cast("date").alias("last_purchase"),
            count("*").alias("frequency"),
            total("billed").alias("monetary"),
        )
    )
    reference_date = customers.agg(F.max("last_purchase")).scalar()
    recency = datediff(reference_date, "last_purchase").alias("recency_days")
    return customers.select("customer_id", recency, "frequency", "monetary")


def customer_rfm(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Score recency, frequency and spending from 1 to 5 by the share of customers ranked lower.

    Ties get equal scores. Only distinct values are ranked. Scores are monotonic in the metric, so
    each score's minimum value is enough to use as a threshold when scoring customers.
    """
    customers = compute_rfm_metrics(headers, items)
    stack_args = ", ".join(
        f"'{name}', cast({sql} AS decimal(38,6))"
        for name, sql in RFM_SCORE_METRICS.items()
    )
    value_counts = (
        customers.selectExpr(
            f"stack({len(RFM_SCORE_METRICS)}, {stack_args}) AS (score, merit)"
        )
        .groupBy("score", "merit")
        .count()
    )
    thresholds = (
        OrderedRows.of(value_counts, ["merit"], ["score"])
        .running_sums(no_better="count")
        .rows()
        .groupBy(
            "score",
            expr(f"{SCORE_LEVELS} * (no_better - count) DIV no_better_total + 1"),
        )
        .agg(F.min("merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        metric = expr(RFM_SCORE_METRICS[name])
        levels_met = [
            when(metric >= cutoff, level)
            for score, level, cutoff in thresholds
            if score == name
        ]
        return array_max(array(lit(1), *levels_met))

    return customers.withColumns(
        {name: build_score_column(name) for name in RFM_SCORE_METRICS}
    )


def cohort_retention(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Orders are deduplicated to one row per person and month first, which bounds both windows.
    """
    orders = star.deduplicate_orders(headers, "customer_id", PURCHASED_AT)
    purchases = join_lookup(
        salt_hot_keys(orders, "customer_id", counted_in=headers),
        star.build_lookup_table(customers, "customer_id", "customer_unique_id"),
        "customer_id",
        "inner",
    )
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort_month"))
    return (
        drop_null_keys(purchases, "customer_unique_id", PURCHASED_AT)
        .selectExpr(
            "customer_unique_id AS person",
            f"trunc(date({PURCHASED_AT}), 'MM') AS month",
        )
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("person")))
        .groupBy(
            year_month("cohort").alias("cohort_month"),
            (_month_number("month") - _month_number("cohort")).alias("months_since"),
        )
        .agg(count("*").alias("active_persons"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_persons", "cohort_size"))
    )


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)
