"""Frequent itemset mining on the categories in each order, using MLlib's parallel FP-growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from ordermill.operators.joins import join_lookup, drop_null_keys
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.scratch import materialize
from ordermill.sources.schemas import CATEGORY


def category_itemsets(
    items: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Return the category itemsets that meet both the `min_baskets` and `min_support` thresholds.

    Categories are deduplicated per order, so basket size is bounded by the number of categories.
    """
    categories = drop_null_keys(
        star.build_lookup_table(products, "product_id", CATEGORY), CATEGORY
    )
    items = salt_hot_keys(drop_null_keys(items, "order_id"), "product_id")
    baskets = materialize(
        join_lookup(items, categories, "product_id", "inner")
        .groupBy("order_id")
        .agg(collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets), 1)
    if min_count > num_baskets:
        itemsets = baskets.limit(0).selectExpr("items", "0L AS freq")
    else:
        # MLlib uses ceil(support * count); subtract 0.5 so rounding error cannot shift the result.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / num_baskets)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.selectExpr(
        "array_join(sort_array(items), '|') AS categories",
        "size(items) AS set_size",
        "freq AS basket_count",
        f"try_divide(freq, {num_baskets}) AS support",
    )
