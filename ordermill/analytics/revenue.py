"""Revenue over time and across dimensions, counting the same rows as the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    expr,
    grouping_id,
    lit,
    struct,
    try_element_at,
    unix_date,
)

from ordermill.functions.numbers import safe_divide, total
from ordermill.functions.times import UNKNOWN_MONTH, year_month
from ordermill.plans import star
from ordermill.plans.sales import (
    build_product_lookup,
    aggregate_items,
    aggregate_translated_sales,
)
from ordermill.sources.schemas import ENGLISH_CATEGORY, PURCHASED_AT, Sources

CUBE_DIMENSIONS = ("year_month", "customer_state", "product_category")
SUBSETS = range(2 ** len(CUBE_DIMENSIONS))
TRAILING_DAYS = (7, 28)


def revenue_cube(sources: Sources) -> DataFrame:
    """Build a cube of revenue, item rows and orders over month, customer state and category.

    `rolled_up` is the grouping id: a bitmask of the rolled-up dimensions (month 4, state 2,
    category 1) that distinguishes a subtotal from a group with a null value.

    A distinct count under a cube would shuffle every order eight times. Flagging one row per order
    in each group makes the counts additive, so only the small, finest-grain aggregate is cubed.
    """
    order_aggregates = aggregate_items(
        sources["order_items"],
        build_product_lookup(sources, [ENGLISH_CATEGORY]),
        star.count_header_copies(
            star.build_order_side(sources), ["year_month", "customer_state"]
        ),
        [ENGLISH_CATEGORY],
    ).withColumnRenamed(ENGLISH_CATEGORY, "product_category")
    base_aggregates = (
        _with_order_count_flags(order_aggregates)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.sum("item_total").alias("revenue"),
            F.sum("item_rows").alias("item_rows"),
            array(*[expr(f"count_if(counts_in[{n}])") for n in SUBSETS]).alias(
                "order_counts"
            ),
        )
    )
    order_counts = array(*[expr(f"sum(order_counts[{n}])") for n in SUBSETS])
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("revenue").alias("revenue"),
        F.sum("item_rows").alias("item_rows"),
        order_counts[grouping_id()].alias("order_count"),
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "revenue", "item_rows", "order_count"
    )


def monthly_revenue_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Return gap-filled monthly revenue with MoM and YoY growth and a year-to-date total.

    The series has one entry per calendar month regardless of input size, so it fits in one map.
    """
    series = (
        monthly_revenue.filter(col("year_month") != UNKNOWN_MONTH)
        .select(col("year_month").try_cast("date").alias("month"), "revenue")
        .agg(
            expr("sequence(min(month), max(month), INTERVAL 1 MONTH) AS months"),
            expr("map_from_entries(collect_list(struct(month, revenue))) AS revenues"),
        )
    )

    def compute_growth(months_back: int) -> Column:
        prior_revenue = try_element_at("revenues", add_months("month", -months_back))
        return safe_divide("revenue", prior_revenue) - 1

    return (
        series.selectExpr("explode(months) AS month", "revenues")
        .withColumn("revenue", expr("coalesce(try_element_at(revenues, month), 0)"))
        .select(
            year_month("month").alias("year_month"),
            "revenue",
            compute_growth(1).alias("growth_mom"),
            compute_growth(12).alias("growth_yoy"),
            expr(
                "sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS revenue_ytd"
            ),
        )
    )


def category_rolling_revenue(sources: Sources) -> DataFrame:
    """Compute each category's daily revenue with trailing totals over calendar days.

    The window runs over daily sums, so even the largest category's partition has one row per day.
    """
    purchase_date = col(PURCHASED_AT).cast("date").alias("purchase_date")
    daily_revenue = (
        aggregate_translated_sales(sources, order_columns=[purchase_date])
        .filter("purchase_date IS NOT NULL")
        .groupBy("product_category", "purchase_date")
        .agg(total("item_total").alias("revenue"))
    )
    category_window = Window.partitionBy("product_category").orderBy(
        unix_date("purchase_date")
    )
    return daily_revenue.withColumns(
        {
            f"revenue_{days}d": F.sum("revenue").over(
                category_window.rangeBetween(1 - days, 0)
            )
            for days in TRAILING_DAYS
        }
    )


def _with_order_count_flags(order_aggregates: DataFrame) -> DataFrame:
    """Add `counts_in`: one flag per grouping id for whether the row adds to the order count.

    An order's rows are the cross product of its (month, state) pairs and its categories, so even a
    large order has few. Of an order's rows in a subtotal, only the first in sort order is flagged.
    """

    def is_first_in_group(
        rollup_columns: list[str], group_columns: list[str]
    ) -> Column:
        sort_key = struct(*rollup_columns)
        return sort_key == F.min(sort_key).over(
            Window.partitionBy("order_id", *group_columns)
        )

    month, state, category = CUBE_DIMENSIONS
    month_state_flags = {
        "over_none": lit(True),
        "over_states": is_first_in_group([state], [month]),
        "over_months": is_first_in_group([month], [state]),
        "over_both": is_first_in_group([month, state], []),
    }
    flag_exprs = (
        f"order_id IS NOT NULL AND {month_state_flag} AND {category_flag}"
        for month_state_flag in month_state_flags
        for category_flag in ("true", "over_categories")
    )
    return (
        order_aggregates.repartition("order_id")
        .withColumns(
            {**month_state_flags, "over_categories": is_first_in_group([category], [])}
        )
        .withColumn("counts_in", expr(f"array({', '.join(flag_exprs)})"))
    )
