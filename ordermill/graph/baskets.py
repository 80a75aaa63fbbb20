"""Market basket analysis. A basket is the set of distinct products in one order.

Generating all pairs in a basket is quadratic, and one wholesale order can contain much of the
catalogue. These jobs therefore skip each product's largest basket when generating pairs and add
its contribution with a lookup, which keeps the results exact. This is the prefix filter used in
set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, expr, struct

from ordermill.operators.joins import enrich, drop_null_keys
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize

# Baskets above this size are "wide" and are paired in tiles of about this many products per side.
TILE_SIZE = 128


def basket_members(items: DataFrame) -> DataFrame:
    """Materialize one row per `order_id` and `product_id`, with the `basket_size`."""
    members = drop_null_keys(
        items.select("order_id", "product_id"), "order_id", "product_id"
    ).distinct()
    basket_sizes = members.groupBy("order_id").agg(count("*").alias("basket_size"))
    salted = salt_hot_keys(members, "order_id", counted_in=items)
    return materialize(enrich(salted, basket_sizes, "order_id", "inner"))


def with_largest_basket(members: DataFrame) -> DataFrame:
    """Materialize the members of multi-product baskets with each product's count of `baskets`.

    `largest` is the product's largest basket, as a struct of `basket_size` and `order_id`.
    """
    product_stats = members.groupBy("product_id").agg(
        count("*").alias("baskets"),
        F.max(struct("basket_size", "order_id")).alias("largest"),
    )
    salted = salt_hot_keys(members.filter("basket_size > 1"), "product_id")
    return materialize(enrich(salted, product_stats, "product_id", "inner"))


def pair_basket_members(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each member `a` of `left` with every other member `b` of `right` in the same basket.

    `a` and `b` are structs of the input columns. Wide baskets are split into a grid of tiles whose
    coordinates are added to the join key. This bounds the work per key and distributes each wide
    basket across many tasks.
    """

    def count_tiles(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("order_id").agg(
            ceil(count("*") / TILE_SIZE).alias(f"{axis}_tiles")
        )

    def assign_tiles(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        return enrich(_pack_members(df), grid, "order_id", "inner").selectExpr(
            "member",
            "order_id",
            f"pmod(xxhash64(member.product_id), {hash_axis}_tiles) AS {hash_axis}",
            f"explode(sequence(0, {explode_axis}_tiles - 1)) AS {explode_axis}",
        )

    wide_left, wide_right = (
        df.filter(col("basket_size") > TILE_SIZE) for df in (left, right)
    )
    grid = count_tiles(wide_left, "down").join(
        count_tiles(wide_right, "across"), "order_id"
    )
    tiled_left = assign_tiles(wide_left, "down", "across")
    tiled_right = assign_tiles(wide_right, "across", "down")
    # Spark's size estimates ignore the explode, so force a sort-merge join to prevent a broadcast.
    wide_pairs = _join_pairs(
        tiled_left, tiled_right.hint("merge"), ["order_id", "down", "across"]
    )
    return _pair_narrow_baskets(left, right).union(wide_pairs)


def products_bought_together(items: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_baskets` baskets, with their lift.

    Every such pair co-occurs in a basket that is neither product's largest. Of their two largest
    baskets, only the smaller can contain both products, so one lookup completes the pair's count.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    members = basket_members(items)
    prefix_members = with_largest_basket(members).filter("order_id != largest.order_id")
    candidates = (
        pair_basket_members(prefix_members, prefix_members)
        .filter("a.product_id < b.product_id")
        .selectExpr(
            "a.product_id AS product_a",
            "b.product_id AS product_b",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
            "least(a.largest, b.largest).order_id AS order_id",
            "if(a.largest < b.largest, b.product_id, a.product_id) AS product_id",
        )
    )
    pair_counts = candidates.groupBy(*candidates.columns).agg(count("*").alias("met"))
    total_baskets = members.agg(count_distinct("order_id").cast("double")).scalar()
    return (
        enrich(pair_counts, members, ["order_id", "product_id"])
        .withColumn("baskets_both", expr("met + int(basket_size IS NOT NULL)"))
        .filter(col("baskets_both") >= min_baskets)
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn(
            "lift", total_baskets * expr("baskets_both / baskets_a / baskets_b")
        )
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count each product's distinct co-purchased neighbours, omitting products with none.

    Products in the same set of wide baskets form an equivalence class and share their neighbours
    there, so wide baskets are counted per class: all products in the class's largest basket, plus
    the classes that appear only in its other baskets. Neighbours from narrow baskets are added
    individually, unless their pair of classes has already been counted.
    """
    wide_members = salt_hot_keys(
        members.filter(col("basket_size") > TILE_SIZE), "product_id"
    )
    classes = _classes(wide_members)
    leaders = classes.filter("product_id = leader").drop("leader")
    leader_baskets = with_largest_basket(
        enrich(wide_members, leaders, "product_id", "inner")
    )
    largest_baskets = leader_baskets.filter(
        "order_id = largest.order_id"
    ).withColumnRenamed("product_id", "leader")

    def exclude_largest_basket(pairs: DataFrame) -> DataFrame:
        memberships = leader_baskets.selectExpr("order_id", "product_id AS mate")
        return enrich(pairs, memberships, ["order_id", "mate"], "anti")

    class_pairs = pair_basket_members(
        leader_baskets.filter("order_id != largest.order_id"), leader_baskets
    ).selectExpr(
        "a.product_id AS leader",
        "a.largest.order_id",
        "b.product_id AS mate",
        "b.class_size",
    )
    extra_class_pairs = materialize(exclude_largest_basket(class_pairs.distinct()))
    class_counts = largest_baskets.selectExpr("leader", "basket_size - 1 AS mates")
    class_counts = class_counts.union(extra_class_pairs.select("leader", "class_size"))
    class_counts = class_counts.groupBy("leader").sum("mates")

    class_lookup = enrich(
        classes,
        largest_baskets.selectExpr("leader", "order_id AS home"),
        "leader",
        "inner",
    )
    narrow_members = salt_hot_keys(
        members.filter(col("basket_size") <= TILE_SIZE), "product_id"
    )
    narrow_members = enrich(narrow_members, class_lookup, "product_id")
    pairs = _pair_narrow_baskets(narrow_members, narrow_members).selectExpr(
        "a.product_id",
        "b.product_id AS other",
        "a.leader",
        "a.home AS order_id",
        "coalesce(b.leader, b.product_id) AS mate",
    )
    uncounted_pairs = enrich(
        exclude_largest_basket(pairs.distinct()),
        extra_class_pairs,
        ["leader", "mate"],
        "anti",
    )
    return (
        enrich(classes, class_counts.toDF("leader", "mates"), "leader", "inner")
        .select("product_id", "mates")
        .union(uncounted_pairs.selectExpr("product_id", "1"))
        .groupBy("product_id")
        .agg(F.sum("mates").alias("neighbour_count"))
    )


def _classes(members: DataFrame) -> DataFrame:
    """Group products with identical basket sets and return each one's `leader` and `class_size`."""
    digest = (
        "struct(bit_xor(xxhash64(order_id)), bit_xor(xxhash64(1, order_id))) AS baskets"
    )
    products = members.groupBy("product_id").agg(expr(digest))
    classes = products.groupBy("baskets").agg(
        F.min("product_id").alias("leader"), count("*").alias("class_size")
    )
    return materialize(enrich(products, classes, "baskets", "inner").drop("baskets"))


def _pair_narrow_baskets(left: DataFrame, right: DataFrame) -> DataFrame:
    is_narrow = col("basket_size").between(2, TILE_SIZE)
    return _join_pairs(
        _pack_members(left.filter(is_narrow)),
        _pack_members(right.filter(is_narrow)),
        ["order_id"],
    )


def _pack_members(df: DataFrame) -> DataFrame:
    return df.selectExpr("struct(*) AS member", "order_id")


def _join_pairs(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    left = left.withColumnRenamed("member", "a")
    right = right.withColumnRenamed("member", "b")
    return (
        left.join(right, join_keys)
        .filter("a.product_id != b.product_id")
        .select("a", "b")
    )
