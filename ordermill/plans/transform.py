"""Transform the source tables into the eight result tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ordermill.functions.numbers import total
from ordermill.operators.profile import labelled, profile_table, union_all
from ordermill.plans import metrics, star
from ordermill.scratch import materialize
from ordermill.session import map_concurrently
from ordermill.sources.schemas import Sources, validate_sources

Results = Mapping[str, DataFrame]
Store = Callable[[Results], Results]

TRANSFORM_SOURCES = (*star.FACT_SOURCES, "sellers", "order_reviews")
STAR_TABLES = ("dim_customers", "dim_sellers", "dim_products", "fact_order_items")
METRIC_TABLES = (
    "monthly_revenue",
    "top_categories",
    "delivery_metrics",
    "reviews_monthly",
)
RESULT_TABLES = (*STAR_TABLES, *METRIC_TABLES)

AMOUNT_COLUMNS = {
    "fact_order_items": "item_total",
    "monthly_revenue": "revenue",
    "top_categories": "revenue",
}


def transform(sources: Sources, store: Store | None = None) -> dict[str, DataFrame]:
    """Build the dimensions, the fact table and every metric table the source schemas support.

    Monthly tables require a purchase timestamp, and delivery metrics require a delivery timestamp.
    A missing required column raises a `SourceError` before anything runs.

    The dimensions and then the fact table are materialized for downstream steps, so no join runs
    twice. They are written to the shared scratch directory unless `store` is given. `store` is
    called once per layer, including the metrics, and returns the stored tables.
    """
    validate_sources(sources, TRANSFORM_SOURCES)
    store_layer = store or _materialize_layer
    dimensions = store_layer(star.build_dimensions(sources))
    facts = store_layer(
        {"fact_order_items": star.fact_order_items(sources, dimensions)}
    )
    metric_tables = _build_metric_tables(sources, facts["fact_order_items"])
    return {**dimensions, **facts, **(store(metric_tables) if store else metric_tables)}


class CachingStore:
    """A `store` that caches results across transformations of the same, unchanged files.

    A result with the same schema and logical plan as an earlier one reuses its scratch table.
    """

    def __init__(self):
        self._stored: list[tuple[DataFrame, DataFrame]] = []

    def __call__(self, layer: Results) -> Results:
        spark = next(iter(layer.values())).sparkSession
        return map_concurrently(spark, lambda name: self._keep(layer[name]), layer)

    def _keep(self, result: DataFrame) -> DataFrame:
        for plan, table in self._stored:
            if plan.schema == result.schema and plan.sameSemantics(result):
                return table
        table = materialize(result)
        self._stored.append((result, table))
        return table


def sort_metric_tables(results: Results) -> dict[str, DataFrame]:
    """Sort the metric tables for display, since stored tables do not preserve row order."""

    def sort_table(name: str) -> DataFrame:
        if name == "top_categories":
            return metrics.order_by_revenue(results[name])
        return (
            metrics.order_by_month(results[name])
            if name in METRIC_TABLES
            else results[name]
        )

    return {name: sort_table(name) for name in results}


def summarize_results(results: Results) -> DataFrame:
    """Return one row per `result_name` with its shape, null count and total `amount`, if any."""

    def sum_amount(name: str) -> Column:
        amount = total(AMOUNT_COLUMNS[name]) if name in AMOUNT_COLUMNS else lit(None)
        return amount.cast("double").alias("amount")

    return union_all(
        labelled(profile_table(df, sum_amount(name)), result_name=name)
        for name, df in results.items()
    )


def flatten_results(results: Results) -> DataFrame:
    """Union all results into `result_name`, `label` and `value` rows for dashboards or logs.

    Each metric row contributes one value. Dimension and fact tables contribute their row count,
    labelled `rows`.
    """

    def to_label_value(name: str, df: DataFrame) -> DataFrame:
        pairs = df if name in METRIC_TABLES else df.selectExpr("'rows'", "count(*)")
        return pairs.toDF("label", "value").selectExpr(
            "label", "double(value) AS value"
        )

    return union_all(
        labelled(to_label_value(name, df), result_name=name)
        for name, df in results.items()
    )


def _materialize_layer(layer: Results) -> Results:
    spark = next(iter(layer.values())).sparkSession
    return map_concurrently(spark, lambda name: materialize(layer[name]), layer)


def _build_metric_tables(sources: Sources, fact: DataFrame) -> dict[str, DataFrame]:
    """Build the metric tables; three share a single fact aggregation by month and category."""
    month_columns = ["year_month"] if "year_month" in fact.columns else []
    totals = materialize(
        metrics.totals(fact, [*month_columns, metrics.resolve_category_column(fact)])
    )
    tables = {"top_categories": metrics.top_categories(totals)}
    if month_columns:
        tables["monthly_revenue"] = metrics.monthly_revenue(totals)
        tables["reviews_monthly"] = metrics.reviews_monthly(
            sources["order_reviews"], sources["order_headers"]
        )
    if "delivery_days" in totals.columns:
        tables["delivery_metrics"] = metrics.delivery_metrics_from_totals(totals)
    return {name: tables[name] for name in METRIC_TABLES if name in tables}
