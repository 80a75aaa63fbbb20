"""Item-to-item product recommendations based on co-purchases.

Each product has a ranked candidate list of co-purchased products, and one additional list ranks
all products by popularity. A product's score for a customer is its maximum score across the lists
of the customer's purchases and the popularity list. Lists are scanned in blocks of increasing
size, and a scan stops once the list can no longer improve the customer's top-k unpurchased
products (Fagin's threshold algorithm). This gives exact results without scoring every
customer-product pair.

Product IDs are encoded as integers. Lists are shuffled as arrays and exploded only after being
joined to a customer.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from ordermill.graph.baskets import pair_basket_members
from ordermill.ml.common import DEFAULT_CUTOFF, before
from ordermill.operators.joins import enrich, join_lookup, drop_null_keys
from ordermill.operators.ordered import OrderedRows, with_rank
from ordermill.operators.skew import salt_hot_keys
from ordermill.plans import star
from ordermill.scratch import materialize, release
from ordermill.sources.schemas import PURCHASED_AT

# Maximum gap between co-purchased products, counted in a customer's distinct purchase timestamps.
CONTEXT_STEPS = 3

# The number of entries in a list's first block, and the ratio between successive block end offsets.
INITIAL_BLOCK_SIZE = 16
BLOCK_GROWTH_FACTOR = 4

# Pseudo-count added to each list's total to down-weight evidence from rarely purchased products.
SHRINKAGE = 10

# Candidates for customers with more purchases than this are spread across tasks to avoid skew.
LONG_HISTORY_THRESHOLD = 1_000

# Sentinel score that marks a product as already purchased, overriding any candidate score.
PURCHASED_SCORE_SQL = "double('inf')"


def get_purchases_before(
    items: DataFrame, headers: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the first purchase time, `bought_at`, per customer and product before `cutoff`."""
    orders = star.deduplicate_orders(headers, "customer_id", PURCHASED_AT).filter(
        before(PURCHASED_AT, cutoff)
    )
    order_items = join_lookup(
        salt_hot_keys(items, "order_id"), orders, "order_id", "inner"
    )
    return (
        drop_null_keys(order_items, "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.min(PURCHASED_AT).alias("bought_at"))
    )


def recommend(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each customer's `top_k` products purchased only by other customers, ranked from 1."""
    raw_purchases = materialize(purchases)
    product_index = with_rank(
        raw_purchases.select("product_id").distinct(), "number", ["product_id"]
    )
    product_index = materialize(product_index)
    indexed = enrich(
        salt_hot_keys(raw_purchases, "product_id"), product_index, "product_id", "inner"
    )
    purchases = materialize(
        indexed.selectExpr("customer_id", "number product_id", "bought_at")
    )
    release(raw_purchases)
    candidate_lists = materialize(_build_candidate_lists(purchases))
    history = materialize(_get_purchased_products(purchases))
    requests = history.selectExpr("customer_id", "is_long", "product_id AS list")
    base_candidates = _to_candidates(history, PURCHASED_SCORE_SQL)
    results = []
    block = 0
    while True:
        chunks = candidate_lists.filter(col("block") == block).select("list", "entries")
        new_candidates = enrich(
            salt_hot_keys(requests, "list"), chunks, "list", "inner"
        )
        ranked = materialize(
            _rank_new_products(
                new_candidates.drop("list").unionByName(base_candidates), top_k
            )
        )
        results.append(ranked.filter("NOT is_open"))
        pending = ranked.filter("is_open")
        if pending.isEmpty():
            break
        block += 1
        prev_requests = requests
        requests = materialize(
            _filter_pending_requests(requests, candidate_lists, block, pending, top_k)
        )
        pending_customers = requests.select("customer_id").distinct()
        pending_history = enrich(
            salt_hot_keys(history, "customer_id"),
            pending_customers,
            "customer_id",
            "semi",
        )
        prev_history = history
        history = materialize(pending_history)
        base_candidates = _to_candidates(history, PURCHASED_SCORE_SQL).union(
            _to_candidates(pending, "score")
        )
        release(prev_requests, prev_history)
    release(purchases, candidate_lists, requests, history)

    rankings = reduce(DataFrame.union, results).withColumnRenamed(
        "product_id", "number"
    )
    rankings = salt_hot_keys(
        rankings.select("customer_id", "recommendation_rank", "number"), "number"
    )
    return enrich(rankings, product_index, "number", "inner").drop("number")


def count_co_purchases(purchases: DataFrame) -> DataFrame:
    """Count purchases of each `product_id` within `CONTEXT_STEPS` visits of the product in `list`.

    There is no minimum support. Pairs from large baskets are generated in tiles.
    """
    visit_keys = ["customer_id", "bought_at"]
    visits = OrderedRows.of(
        purchases.select(visit_keys).distinct(), ["bought_at"], ["customer_id"]
    )
    visits = visits.running_sums(place=lit(1)).rows()
    sequenced = enrich(
        salt_hot_keys(purchases, "customer_id"), visits, visit_keys, "inner"
    )

    # Extend each visit's basket with the products purchased in the next `CONTEXT_STEPS` visits.
    steps = expr(f"explode(sequence(0, least({CONTEXT_STEPS}, place - 1)))")
    extended_baskets = materialize(
        sequenced.withColumn("steps", steps).selectExpr(
            "concat_ws('/', place - steps, customer_id) AS order_id",
            "product_id",
            "steps",
        )
    )
    basket_sizes = extended_baskets.groupBy("order_id").agg(
        count("*").alias("basket_size")
    )
    basket_items = materialize(
        enrich(
            salt_hot_keys(extended_baskets, "order_id"),
            basket_sizes,
            "order_id",
            "inner",
        )
    )
    release(extended_baskets)
    return (
        pair_basket_members(basket_items.filter("steps = 0"), basket_items)
        .filter("b.steps > 0 OR a.product_id < b.product_id")
        .selectExpr("a.product_id AS a", "b.product_id AS b")
        .selectExpr("stack(2, a, b, b, a) AS (list, product_id)")
        .groupBy("list", "product_id")
        .count()
    )


def _get_purchased_products(purchases: DataFrame) -> DataFrame:
    """Return each customer's purchased products, plus a null product for the popularity list.

    `is_long` flags customers with more than `LONG_HISTORY_THRESHOLD` purchases.
    """
    is_long = (count("*") > LONG_HISTORY_THRESHOLD).alias("is_long")
    customers = materialize(purchases.groupBy("customer_id").agg(is_long))
    history = salt_hot_keys(purchases, "customer_id").drop("bought_at")
    flagged = enrich(history, customers.filter("is_long"), "customer_id").fillna(
        {"is_long": False}
    )
    return flagged.unionByName(customers, allowMissingColumns=True)


def _to_candidates(df: DataFrame, score_sql: str) -> DataFrame:
    entries_sql = f"array(struct(product_id, {score_sql} AS score)) AS entries"
    return drop_null_keys(df, "product_id").selectExpr(
        "customer_id", "is_long", entries_sql
    )


def _rank_new_products(candidates: DataFrame, top_k: int) -> DataFrame:
    """Rank the candidate `entries` and return each customer's `top_k` unpurchased products.

    A null product holds the score upper bound of all unscanned entries. If it ranks in the top k,
    the customer's result is not yet final and is flagged `is_open`.
    """
    customer_window = Window.partitionBy("customer_id")
    rank_window = customer_window.orderBy(desc("score"), "product_id")

    def rank_candidates(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("customer_id", "is_long", "inline(entries)")
            .groupBy("customer_id", "is_long", "product_id")
            .agg(F.max("score").alias("score"))
            .filter(f"score < {PURCHASED_SCORE_SQL}")
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= top_k + 1)
        )

    short_history_df = candidates.filter("NOT is_long").repartition("customer_id")
    rank_columns = {
        "recommendation_rank": count("product_id").over(rank_window).cast("int"),
        "is_open": F.max(expr(f"product_id IS NULL AND place <= {top_k}")).over(
            customer_window
        ),
    }
    short_ranked, long_ranked = (
        rank_candidates(df).withColumns(rank_columns)
        for df in (short_history_df, candidates.filter("is_long"))
    )
    filter_sql = f"if(product_id IS NULL, is_open, recommendation_rank <= {top_k})"
    return short_ranked.union(long_ranked).filter(filter_sql).drop("place")


def _filter_pending_requests(
    requests: DataFrame,
    candidate_lists: DataFrame,
    block: int,
    pending: DataFrame,
    top_k: int,
) -> DataFrame:
    """Keep the (customer, list) requests for which `block` could still contain a top-k product."""
    upper_bounds = (
        candidate_lists.filter(col("block") == block)
        .groupBy("list")
        .agg(F.max("head").alias("head"))
    )
    kth_score = expr(
        f"max(score) FILTER (WHERE recommendation_rank = {top_k}) AS score"
    )
    thresholds = pending.groupBy("customer_id").agg(kth_score)
    with_thresholds = enrich(
        salt_hot_keys(requests, "list", "customer_id"),
        thresholds,
        "customer_id",
        "inner",
    )
    with_bounds = enrich(with_thresholds, upper_bounds, "list", "inner")
    return with_bounds.filter("score IS NULL OR head >= score").select(
        *requests.columns
    )


def _build_candidate_lists(purchases: DataFrame) -> DataFrame:
    """Build the ranked candidate lists as small chunks of `entries`, each assigned to a `block`.

    The popularity list has a null `list` key, and `head` is a chunk's maximum score. Each block
    also includes the next block's maximum score as an upper bound, under a null product.
    Popularity adds less than 1 to a co-purchase count, so it only breaks ties within a list.
    """
    pair_counts = salt_hot_keys(
        materialize(count_co_purchases(purchases)), "product_id"
    )
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    entries = (
        enrich(pair_counts, buyer_counts, "product_id", "inner")
        .union(
            buyer_counts.selectExpr("NULL", "product_id", "buyers AS count", "buyers")
        )
        .withColumn("evidence", expr("count + buyers / (buyers + 100)"))
    )
    block_template = (
        f"ceil(log({BLOCK_GROWTH_FACTOR}, ceil({{}} / {INITIAL_BLOCK_SIZE})))"
    )
    is_block_start = f"place > 1 AND {block_template.format('place')} > {block_template.format('(place - 1)')}"
    return (
        OrderedRows.of(
            entries.drop("buyers"), [desc("evidence"), "product_id"], ["list"]
        )
        .running_sums(place=lit(1), seen="count")
        .rows()
        .withColumn("score", col("evidence") / (col("seen_total") + SHRINKAGE))
        .withColumn(
            "at", expr(f"explode(sequence(place - int({is_block_start}), place))")
        )
        .withColumn("product_id", expr("if(at = place, product_id, NULL)"))
        .withColumn("block", expr(block_template.format("at")))
        .groupBy("list", "block", ceil(col("at") / INITIAL_BLOCK_SIZE))
        .agg(collect_list(struct("product_id", "score")).alias("entries"))
        .selectExpr("list", "block", "entries", "array_max(entries.score) AS head")
    )
