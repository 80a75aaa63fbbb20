"""Evaluate the models on held-out data against simple baselines and check for data leakage."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordermill.ml import (
    categories,
    delivery,
    demand,
    freight,
    hubs,
    queries,
    recommendations,
    segments,
    sentiment,
    topics,
)
from ordermill.ml.common import DEFAULT_CUTOFF, before
from ordermill.scratch import materialize
from ordermill.sources.folder import read_sources, read_tables
from ordermill.sources.schemas import CATEGORY, DELIVERED_AT, PURCHASED_AT
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, connect_duckdb, rows


def area_under_roc(predictions):
    labelled = [(label, score) for _, label, score in predictions if label is not None]
    labels, scores = map(pd.Series, zip(*labelled))
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.fixture(scope="module")
def orders(spark, large):
    features = materialize(delivery.build_order_features(read_sources(spark, large)))
    is_before_cutoff = before(PURCHASED_AT, DEFAULT_CUTOFF)
    return features.where(is_before_cutoff), features.where(~is_before_cutoff)


def test_delivery_days_model_beats_median_baseline(spark, large, orders):
    train_df, test_df = orders
    predictions = rows(queries.delivery_days_model(spark, large))
    assert_same_rows(
        [row[:2] for row in predictions],
        rows(test_df.select("order_id", "actual_days")),
    )
    assert all(0 <= row[2] <= 365 for row in predictions)
    actual, predicted = np.array(
        [row[1:] for row in predictions if row[1] is not None]
    ).T
    median = train_df.agg(F.median("actual_days")).first()[0]
    assert np.abs(actual - predicted).mean() <= 0.75 * np.abs(actual - median).mean()


def test_late_delivery_risk_meets_auc_threshold(spark, large, orders):
    predictions = rows(queries.late_delivery_risk(spark, large))
    assert_same_rows(
        [row[:2] for row in predictions], rows(orders[1].select("order_id", "is_late"))
    )
    assert all(0 <= row[2] <= 1 for row in predictions)
    assert area_under_roc(predictions) >= 0.78


@pytest.mark.usefixtures("spread_out")
def test_delivery_models_avoid_target_leakage_and_score_edge_cases(
    spark, odd, tmp_path
):
    sources = read_sources(spark, odd)
    outcome_columns = [
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        DELIVERED_AT,
    ]
    masked_headers = sources["order_headers"].withColumns(
        dict.fromkeys(outcome_columns, lit("hidden"))
    )
    features = materialize(delivery.build_order_features(sources))
    masked_features = materialize(
        delivery.build_order_features({**sources, "order_headers": masked_headers})
    )
    input_columns = ["order_id", *delivery.FEATURE_EXPRS]
    assert_same_rows(
        masked_features.select(input_columns), rows(features.select(input_columns))
    )

    delivery.fit_delivery_days(features, str(tmp_path / "days"))
    days = rows(delivery.predict_delivery_days(masked_features, str(tmp_path / "days")))
    assert len(days) == features.count() and all(0 <= row[2] <= 365 for row in days)
    delivery.fit_late_risk(masked_features, str(tmp_path / "risk"))
    risks = rows(delivery.predict_late_risk(masked_features, str(tmp_path / "risk")))
    assert {row[2] for row in risks} == {0.5}


def test_review_sentiment_meets_auc_threshold(spark, typical):
    predictions = rows(queries.review_text_sentiment(spark, typical))
    assert all(0 <= row[2] <= 1 for row in predictions)
    assert area_under_roc(predictions) >= 0.8


def make_reviews(spark, messages):
    return spark.createDataFrame(
        [
            (n, f"r{n}", score, None, text, "2024-01-01")
            for n, (score, text) in enumerate(messages)
        ],
        """index long, review_id string, review_score long, review_title string,
        review_message string, review_creation_date string""",
    )


def test_sentiment_normalizes_case_and_unicode_without_truncating(spark, tmp_path):
    train_df = make_reviews(spark, [(1, "péssimo"), (5, "ótimo"), (10, "péssimo")] * 10)
    sentiment.fit_sentiment(sentiment.tokenize_reviews(train_df), str(tmp_path))
    decomposed = unicodedata.normalize("NFD", "PÉSSIMO")
    texts = ["péssimo", decomposed, "a " * 40_000 + "péssimo", "", "novo"]
    test_df = sentiment.tokenize_reviews(
        make_reviews(spark, [(5, text) for text in texts])
    )
    probabilities = [
        row[2]
        for row in sorted(rows(sentiment.predict_sentiment(test_df, str(tmp_path))))
    ]
    assert probabilities[0] == probabilities[1] == probabilities[2] > 0.8
    assert probabilities[3] == probabilities[4] == pytest.approx(0.5, abs=0.05)


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(6)
    vocabularies = [
        [letter * 3 + suffix for suffix in "abcdefghijklmnopqrst"] for letter in "wxyz"
    ]
    messages = [
        (n % 4, " ".join(rng.sample(vocabularies[n % 4], 8))) for n in range(400)
    ]
    reviews = make_reviews(spark, [*messages, (9, "?!"), (9, None)])
    assignments = topics.review_topics(reviews).collect()
    assert [row.topic for row in assignments if row.review_score == 9] == [None]
    correct_assignments = [
        row
        for row in assignments
        if row.topic and row.topic_terms.split()[0] in vocabularies[row.review_score]
    ]
    assert len(assignments) == 401 and len(correct_assignments) >= 360


def test_every_review_gets_a_topic_with_large_vocabulary(spark):
    term_expr = "'term' || translate(string(id % 60000), '0123456789', 'abcdefghij')"
    reviews = spark.range(100_000).selectExpr(
        "id AS index",
        "'r' AS review_id",
        "5L AS review_score",
        f"{term_expr} AS review_message",
    )
    assert topics.review_topics(reviews, iterations=1).dropna().count() == 100_000


def test_category_imputation_beats_majority_class_baseline(spark, typical):
    predictions = rows(queries.product_category_imputation(spark, typical))
    category_counts = Counter(
        category for _, category, _ in predictions if category is not None
    )
    assert {row[2] for row in predictions} <= set(category_counts)
    assert sum(row[1] == row[2] for row in predictions) >= 2 * max(
        category_counts.values()
    )


def test_category_prediction_has_no_target_leakage(spark, odd):
    products, items = read_tables(spark, odd, "products", "order_items")
    original = {
        row[0]: row[2] for row in rows(categories.predict_categories(products, items))
    }
    assert None not in original.values()
    batched = categories.predict_categories(products, items, categories_per_pass=5)
    assert {row[0]: row[2] for row in rows(batched)} == original
    for product_id, label in zip(sorted(original), ["only here", None, "k0", "k3"]):
        relabelled = when(col("product_id") == product_id, label).otherwise(
            col(CATEGORY)
        )
        predictions = categories.predict_categories(
            products.withColumn(CATEGORY, relabelled), items
        )
        assert (product_id, label, original[product_id]) in rows(predictions)


def test_tariffs_match_least_squares_or_are_null_when_singular(spark):
    rng = np.random.default_rng(7)
    kg = rng.uniform(0.1, 9, 40)
    km = rng.uniform(0, 2000, 40)
    noise = rng.normal(size=40)
    freight_costs = 5 + 1.5 * kg + 0.004 * km + noise
    states = {
        "sound": (kg, km),
        "one weight": (np.full(40, 0.1), km),
        "collinear": (kg, 3 * kg + 7),
        "too few": (kg[:29], km),
    }
    observations = spark.createDataFrame(
        [
            (state, *map(float, row))
            for state in states
            for row in zip(*states[state], freight_costs)
        ],
        "customer_state string, kg double, km double, freight double",
    )
    coefficients, rss, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(40), kg, km]), freight_costs
    )
    assert_same_rows(
        freight.fit_tariffs(observations),
        [
            ("sound", 40, *coefficients.tolist(), float(rss[0] / 40) ** 0.5),
            ("one weight", 40, None, None, None, None),
            ("collinear", 40, None, None, None, None),
        ],
    )


def test_demand_forecast_beats_historical_mean_without_leakage(spark, large):
    tables = read_tables(spark, large, "order_items", "order_headers", "products")
    daily = materialize(demand.aggregate_daily_units(*tables))
    cutoff = date.fromisoformat(DEFAULT_CUTOFF)
    units = {(category, day): count for category, day, count in rows(daily)}
    training_days = (cutoff - min(day for _, day in units)).days
    baseline = Counter()
    for (category, day), count in units.items():
        if day < cutoff:
            baseline[category] += count / training_days

    forecast = rows(demand.forecast_demand(daily))
    assert len(forecast) == 28 * len(baseline)
    assert all(
        actual == units.get((category, day), 0) for category, day, actual, _ in forecast
    )
    errors = np.array(
        [
            (predicted - actual, baseline[c] - actual)
            for c, _, actual, predicted in forecast
        ]
    )
    assert np.linalg.norm(errors[:, 0]) <= 0.9 * np.linalg.norm(errors[:, 1])
    train_only_forecast = demand.forecast_demand(daily.where(col("day") < cutoff)).drop(
        "actual_units"
    )
    assert_same_rows(
        train_only_forecast,
        [(category, day, predicted) for category, day, _, predicted in forecast],
    )


def group_products_by_customer(pairs):
    products = defaultdict(list)
    for customer, product in pairs:
        products[customer].append(product)
    return products


def test_recommendations_beat_popularity_baseline(spark, large):
    tables = read_tables(spark, large, "order_items", "order_headers")
    train_purchases, all_purchases = (
        group_products_by_customer(
            row[:2]
            for row in rows(recommendations.get_purchases_before(*tables, cutoff))
        )
        for cutoff in (DEFAULT_CUTOFF, "9999-01-01")
    )
    recommended = group_products_by_customer(
        row[::2] for row in rows(queries.product_recommendations(spark, large))
    )
    assert recommended.keys() == train_purchases.keys()
    assert all(
        len({*recommended[c]} - {*train_purchases[c]}) == len(recommended[c]) == 10
        for c in recommended
    )

    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        held_out = {*all_purchases[customer]} - {*purchased}
        best_sellers = [
            p for p in popular[: len(purchased) + 10] if p not in purchased
        ][:10]
        hits += not held_out.isdisjoint(recommended[customer])
        baseline_hits += not held_out.isdisjoint(best_sellers)
    assert hits >= 1.3 * baseline_hits > 0


@pytest.mark.usefixtures("spread_out")
def test_recommends_all_unpurchased_products_when_few_remain(spark):
    purchased = {
        "reseller": range(2500),
        "fan": range(2497),
        "late": range(2490, 2504),
        "new": [0],
    }
    purchases = spark.createDataFrame(
        [
            (c, f"p{n}", datetime(2024, 1, 1))
            for c, product_ids in purchased.items()
            for n in product_ids
        ],
        "customer_id string, product_id string, bought_at timestamp_ntz",
    )
    recommended = sorted(rows(recommendations.recommend(purchases)))
    for customer, product_ids in purchased.items():
        ranks, products = zip(*[row[1:] for row in recommended if row[0] == customer])
        assert list(ranks) == list(range(1, min(10, 2504 - len(product_ids)) + 1))
        assert len({*products} - {f"p{n}" for n in product_ids}) == len(products)


def test_co_purchases_include_all_pairs_in_window_regardless_of_product_id(spark):
    basket_days = {"abcde": 1, "fghij": 2, "k": 3, "l": 4, "m": 5}
    purchase_days = {
        product: day for basket, day in basket_days.items() for product in basket
    }
    purchases = spark.createDataFrame(
        [
            ("c", product, datetime(2024, 1, day))
            for product, day in purchase_days.items()
        ],
        "customer_id string, product_id string, bought_at timestamp_ntz",
    )
    expected = [
        (a, b, 1)
        for a, b in permutations(purchase_days, 2)
        if abs(purchase_days[a] - purchase_days[b]) <= 3
    ]
    assert_same_rows(recommendations.count_co_purchases(purchases), expected)


def compute_reference_recommendations(histories):
    pair_counts = Counter()
    for history in histories.values():
        baskets = list(group_products_by_customer(history).values())
        for index, basket in enumerate(baskets):
            pair_counts.update(permutations(basket, 2))
            for later_basket in baskets[index + 1 : index + 4]:
                pair_counts.update(
                    pair
                    for a in basket
                    for b in later_basket
                    for pair in [(a, b), (b, a)]
                )
    buyer_counts = Counter(
        product for history in histories.values() for _, product in history
    )
    pair_counts.update(
        {(None, product): count for product, count in buyer_counts.items()}
    )
    candidates_by_product = group_products_by_customer(
        (a, (b, count)) for (a, b), count in pair_counts.items()
    )
    for customer, history in histories.items():
        purchased, scores = {product for _, product in history}, Counter()
        for candidates in (
            candidates_by_product[seed_product] for seed_product in [*purchased, None]
        ):
            total = sum(count for _, count in candidates) + 10
            for product, count in candidates:
                score = (
                    count + buyer_counts[product] / (buyer_counts[product] + 100)
                ) / total
                scores[product] = max(scores[product], score)
        ranked = sorted(
            scores.keys() - purchased, key=lambda product: (-scores[product], product)
        )
        yield from (
            (customer, rank + 1, product) for rank, product in enumerate(ranked[:10])
        )


@pytest.mark.usefixtures("spread_out")
def test_recommendations_match_brute_force_scoring_with_long_history(spark):
    rng = random.Random(9)
    purchased = {"reseller": rng.sample(range(30, 5_030), 5_000)}
    purchased |= {
        f"c{n}": rng.sample(range(120), rng.randint(1, 70)) for n in range(40)
    }
    histories = {
        customer: sorted(
            (rng.randrange(len(product_ids) // 6 + 1), f"p{n}") for n in product_ids
        )
        for customer, product_ids in purchased.items()
    }
    start = datetime(2020, 1, 1)
    purchases = spark.createDataFrame(
        [(c, p, start + timedelta(day)) for c in histories for day, p in histories[c]],
        "customer_id string, product_id string, bought_at timestamp_ntz",
    )
    assert_same_rows(
        recommendations.recommend(purchases),
        compute_reference_recommendations(histories),
    )


def test_segments_have_low_inertia_and_are_deterministic(spark, typical):
    assignments = sorted(rows(queries.customer_segments(spark, typical)))
    points = np.log1p(np.maximum([row[1:4] for row in assignments], 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in assignments])
    assert set(labels) == {1, 2, 3, 4, 5}
    inertia = sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )
    assert inertia <= 0.4 * (points**2).sum()
    assert sorted(rows(queries.customer_segments(spark, typical))) == assignments


def test_no_segment_is_empty_when_only_spending_varies(spark):
    customers = spark.createDataFrame(
        [(f"c{n}", 7, 1, Decimal(2 ** (n % 20) - 5)) for n in range(60)],
        "customer_id string, recency_days int, frequency long, monetary decimal(18,2)",
    )
    assignments = rows(segments.segment_customers(customers))
    assert {row[4] for row in assignments} == {1, 2, 3, 4, 5}
    assert len({row[3:] for row in assignments}) == 20


@pytest.mark.parametrize("tables", ["odd", "typical"])
def test_hub_clusters_match_ten_kmeans_iterations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    addresses = (
        connect_duckdb(folder)
        .sql("SELECT geo_state, geo_lat, geo_lng FROM geoloc")
        .fetchall()
    )
    addresses = [
        a
        for a in addresses
        if None not in a[1:] and abs(a[1]) <= 90 and abs(a[2]) <= 180
    ]
    states = np.array([a[0] for a in addresses])
    points = np.array([a[1:] for a in addresses])
    state_names = sorted(set(states) - {None})
    centroids = np.array([points[states == name].mean(axis=0) for name in state_names])
    for _ in range(10):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    sizes = np.bincount(labels, minlength=len(state_names)).tolist()
    expected = zip(map(str, state_names), *centroids.T.tolist(), sizes)
    assert_same_rows(queries.delivery_hub_clusters(spark, folder), expected)


def test_hub_clusters_match_for_joined_and_inlined_centroids(spark, typical):
    (geoloc,) = read_tables(spark, typical, "geoloc")
    geoloc_by_prefix = geoloc.withColumn("geo_state", col("geo_zip_prefix"))
    joined = hubs.cluster_hubs(geoloc_by_prefix, iterations=2, max_inline=10)
    assert_same_rows(joined, rows(hubs.cluster_hubs(geoloc_by_prefix, iterations=2)))


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng, tables = random.Random(8), defaultdict(list)
    anomalies = {
        "price_gap": (10, 1, 1),
        "basket_size": (1, 60, 1),
        "payment_gap": (1, 1, 20),
    }
    normal_orders = {f"o{n}": (1, rng.randint(1, 3), 1) for n in range(400)}
    for order_id, (markup, units, payment_multiplier) in (
        anomalies | normal_orders
    ).items():
        product = rng.randint(1, 12)
        price = Decimal(10 * product * markup + rng.randint(0, 2))
        fee = Decimal(rng.randint(5, 20))
        tables["order_headers"].append((order_id, *[None] * 7))
        tables["order_items"] += [
            (order_id, 1, f"p{product}", "s", None, price, fee)
        ] * units
        tables["order_pymts"].append(
            (order_id, 1, "card", 1, (price + fee) * units * payment_multiplier)
        )
    ranked = queries.order_anomaly_scores(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert sorted(row.anomaly_rank for row in ranked) == list(range(1, 404))
    top_ranked = [
        (row.order_id, row.main_signal) for row in ranked if row.anomaly_rank <= 3
    ]
    assert_same_rows(top_ranked, zip(anomalies, anomalies))


@pytest.mark.usefixtures("spread_out")
def test_edge_case_orders_get_finite_anomaly_scores(spark, odd):
    scores = [
        row.anomaly_score for row in queries.order_anomaly_scores(spark, odd).collect()
    ]
    assert scores and np.isfinite(scores).all()
