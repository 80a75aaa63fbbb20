"""Revenue reconciliation checks for dropped or double-counted amounts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from ordermill.functions.numbers import total
from ordermill.operators.joins import enrich, join_lookup, drop_null_keys
from ordermill.operators.profile import union_all
from ordermill.plans import metrics, star
from ordermill.plans.sales import aggregate_sales
from ordermill.plans.star import count_header_copies
from ordermill.scratch import materialize
from ordermill.sources.schemas import CATEGORY, ENGLISH_CATEGORY, Sources

BRIDGE_STAGES = ("items", "with_order", "joined", "fact", "categorised", "top_ten")
ONE_CENT = Decimal("0.01")


def revenue_bridge(sources: Sources) -> DataFrame:
    """Return the row count and revenue at each stage from raw items to top categories.

    The stages show, in order: orphan items dropped, join fan-out from duplicate headers, fan-out
    from duplicate translations, rows without an English category dropped, and the top-N limit.
    """
    order_totals = (
        star.with_item_total(sources["order_items"])
        .groupBy("order_id")
        .agg(count("*").alias("item_rows"), F.sum("item_total").alias("revenue"))
    )
    category_totals = materialize(
        aggregate_sales(sources, [ENGLISH_CATEGORY])
        .groupBy(col(ENGLISH_CATEGORY).alias("product_category"))
        .agg(
            F.sum("item_rows").alias("item_rows"), F.sum("item_total").alias("revenue")
        )
    )
    ranking = metrics.order_by_revenue(
        drop_null_keys(category_totals, "product_category")
    )
    stages = union_all(
        [
            _aggregate_stage_totals(
                enrich(
                    order_totals,
                    count_header_copies(sources["order_headers"]),
                    "order_id",
                ),
                items="1",
                with_order="int(copies IS NOT NULL)",
                joined="copies",
            ),
            _aggregate_stage_totals(
                category_totals,
                fact="1",
                categorised="int(product_category IS NOT NULL)",
            ),
            _aggregate_stage_totals(
                ranking.limit(metrics.NUM_TOP_CATEGORIES), top_ten="1"
            ),
        ]
    )
    sorted_stages = stages.agg(sort_array(collect_list(struct("*"))).alias("stages"))
    return (
        sorted_stages.select("stages", inline("stages"))
        .withColumn(
            "revenue_change", expr("revenue - get(stages, stage_no - 2).revenue")
        )
        .drop("stages")
    )


def untranslated_categories(sources: Sources) -> DataFrame:
    """Return revenue excluded from the category ranking, by source category, with its `cause`."""
    untranslated = (
        aggregate_sales(sources, ["product_id", CATEGORY, ENGLISH_CATEGORY])
        .filter(isnull(ENGLISH_CATEGORY))
        .groupBy(CATEGORY)
        .agg(
            count_distinct("product_id").alias("product_count"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("item_total").alias("revenue"),
        )
    )
    listed_categories = (
        sources["category_translation"].groupBy(CATEGORY).agg(lit(True).alias("listed"))
    )
    cause = (
        when(isnull(CATEGORY), "no_category")
        .when(isnull("listed"), "not_listed")
        .otherwise("null_translation")
    )
    return join_lookup(untranslated, listed_categories, CATEGORY).select(
        CATEGORY, cause.alias("cause"), "product_count", "item_rows", "revenue"
    )


def payment_reconciliation(
    items: DataFrame, payments: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return orders whose payment total differs from their item total by more than `tolerance`."""
    ledger = (
        star.with_item_total(items)
        .selectExpr("order_id", "item_total", "true AS is_item")
        .unionByName(
            payments.selectExpr("order_id", "payment_value", "false AS is_item"),
            allowMissingColumns=True,
        )
    )
    billed = total("item_total")
    paid = total("payment_value")
    finding = (
        when(bool_and("is_item"), "no_payment")
        .when(~bool_or("is_item"), "no_items")
        .when(paid - billed < -tolerance, "underpaid")
        .when(paid - billed > tolerance, "overpaid")
    )
    return (
        drop_null_keys(ledger, "order_id")
        .groupBy("order_id")
        .agg(
            billed.alias("billed"),
            paid.alias("paid"),
            (paid - billed).alias("difference"),
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )


def _aggregate_stage_totals(group_totals: DataFrame, **stage_weights: str) -> DataFrame:
    """Return one row of totals per stage, weighting each group by the stage's SQL expression."""
    totals = [
        struct(
            lit(BRIDGE_STAGES.index(stage) + 1).alias("stage_no"),
            lit(stage).alias("stage"),
            total(expr(f"item_rows * {weight}")).alias("row_count"),
            total(expr(f"revenue * {weight}")).cast("decimal(36,2)").alias("revenue"),
        )
        for stage, weight in stage_weights.items()
    ]
    return group_totals.agg(array(*totals).alias("totals")).select(inline("totals"))
