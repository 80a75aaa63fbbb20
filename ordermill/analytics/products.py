"""Product revenue rankings and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from ordermill.functions.numbers import safe_divide
from ordermill.operators.joins import drop_null_keys
from ordermill.operators.ordered import OrderedRows
from ordermill.plans import star
from ordermill.plans.sales import aggregate_translated_sales
from ordermill.scratch import materialize
from ordermill.sources.schemas import Sources

CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_products_per_category(sources: Sources, top_n: int = 10) -> DataFrame:
    """Return each category's top products by revenue, with their share of the category total.

    Spark applies the rank limit in every task before the shuffle, so a large category is never
    sorted in a single task. For the same reason its total comes from an aggregation, not a window.
    """
    product_revenue = materialize(
        drop_null_keys(
            aggregate_translated_sales(sources, ["product_id"]), "product_id"
        )
        .groupBy("product_category", "product_id")
        .agg(
            F.sum("item_total").alias("revenue"), F.sum("item_rows").alias("item_rows")
        )
    )
    rank_window = Window.partitionBy("product_category").orderBy(
        desc("revenue"), "product_id"
    )
    category_totals = product_revenue.groupBy("product_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return (
        product_revenue.withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top_n)
        .join(category_totals, "product_category")
        .select(
            "product_category",
            "revenue_rank",
            "product_id",
            "revenue",
            "item_rows",
            safe_divide("revenue", "category_revenue").alias("revenue_share"),
        )
    )


def product_abc_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        drop_null_keys(star.with_item_total(items), "product_id")
        .groupBy("product_id")
        .agg(F.sum("item_total").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = OrderedRows.of(
        product_revenue, [desc("revenue"), "product_id"]
    ).running_sums(revenue_rank=lit(1), earned="revenue")
    abc_class = f"""CASE
        WHEN (earned - revenue) * 100 < earned_total * {CLASS_A_PERCENT} THEN 'A'
        WHEN (earned - revenue) * 100 < earned_total * {CLASS_B_PERCENT} THEN 'B'
        ELSE 'C'
    END"""
    return ranked.rows().select(
        "product_id",
        "revenue",
        "revenue_rank",
        safe_divide("earned", "earned_total").alias("cumulative_share"),
        expr(abc_class).alias("abc_class"),
    )
