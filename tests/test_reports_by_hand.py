"""Test business reports and audits against hand-calculated results on a small synthetic dataset.

The data covers a duplicate order header, delivery times of exactly 0 and 365 days, no orders in
February, two tied products, cumulative revenue shares of exactly 80 and 95 percent, and a
one-cent payment discrepancy.
"""

import math
import unicodedata
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ordermill.catalog import QUERIES
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

JAN, FEB, MAR = "2024-01", "2024-02", "2024-03"
THREE_DEGREES_KM = 6371 * math.radians(3)


def make_order_header(
    order_id,
    customer_id,
    status,
    purchased_at,
    delivered_at,
    estimated_delivery=None,
    step_timestamps=(None, None),
):
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        *step_timestamps,
        delivered_at,
        estimated_delivery,
    )


def make_order_item(order_id, product_id, seller_id, price, freight):
    return order_id, 1, product_id, seller_id, None, price, freight


def make_review(order_id, score, message, answered_at=None):
    return "r", order_id, score, None, message, None, answered_at


DEFAULT_STEP_TIMESTAMPS = "2024-01-01 12:00:00", "2024-01-02"
INPUT_TABLES = {
    "customers": [
        ("c1", "u1", "A", "São Luís", "MA"),
        ("c1", "u1", "A", "sao  luis ", "MA"),
        ("c2", "u1", "B", "São Luís", "MA"),
        ("c3", "u3", None, "Natal", None),
    ],
    "sellers": [("s1", "A", None, "MA"), ("s1", "A", " ", "MA")],
    "geoloc": [
        *[("A", 0.0, lng, None, None) for lng in (0.0, 0.0, 0.1, -10.0)],
        *[("B", 0.0, lng, None, None) for lng in (2.9, 3.1)],
        ("C", 91.0, math.nan, None, None),
    ],
    "products": [
        (f"p{number}", category, 1, 1, 1, 1.0, 1.0, 1.0, 1.0)
        for number, category in enumerate(["livros", "livros", "jogos", "raro"], 1)
    ],
    "category_translation": [("livros", "books"), ("jogos", None), ("velho", "old")],
    "order_headers": [
        make_order_header(
            "o1",
            "c1",
            "delivered",
            "2024-01-01",
            "2024-01-03",
            "2024-01-02",
            DEFAULT_STEP_TIMESTAMPS,
        ),
        make_order_header(
            "o2",
            "c2",
            None,
            "2024-03-01",
            "2024-03-01",
            "2024-03-31",
            (None, "2024-03-02"),
        ),
        make_order_header(
            "o3", "c3", "delivered", "2024-01-07", "2025-01-06", "2024-02-28"
        ),
        make_order_header("o4", "c3", "CANCELED", "2024-01-08", "2025-01-07 00:00:01"),
        make_order_header("o5", "c9", "created", "junk", "2024-01-01"),
        make_order_header("o1", "c1", "shipped", "2024-01-01", "2023-12-31"),
    ],
    "order_items": [
        make_order_item("o1", "p1", "s1", 9, 1),
        make_order_item("o2", "p2", "s1", 20, None),
        make_order_item("o3", "p1", "s1", 22, 3),
        make_order_item("o4", "p2", "s9", 25, 0),
        make_order_item("o5", "p3", "s1", 15, 0),
        make_order_item("o5", "p4", "s1", 0, 0),
        make_order_item("o5", None, "s1", None, None),
        make_order_item("o9", "p4", None, 5, 0),
    ],
    "order_pymts": [
        ("o1", 1, "Card ", 1, Decimal("10.01")),
        ("o2", 1, "card", 3, Decimal("19.98")),
        ("o3", 1, "card", None, Decimal("30.00")),
        ("o3", 2, "voucher", 1, Decimal("-4.98")),
        ("o8", 1, None, 2, Decimal("7.00")),
    ],
    "order_reviews": [
        make_review("o1", 5, "Ótimo ótimo ok", "2024-01-05"),
        make_review("o1", 1, unicodedata.normalize("NFD", "ÓTIMO"), "2024-01-05"),
        make_review("o2", 4, "ótimo,ok", "junk"),
        make_review("o2", 10, "ótimo", "2024-03-05"),
        make_review("o3", 2, "ótimo1bom"),
        make_review("o7", 3, "ótimo bom"),
    ],
}

# (purchased, delivered, open, overdue) by day offset from 1 January; other days are (0, 0, 1, 0).
EXPECTED_BACKLOG = {
    **dict.fromkeys([0, 6], (1, 0, 1, 0)),
    **dict.fromkeys([3, 4, 5], (0, 0, 0, 0)),
    2: (0, 1, 0, 0),
    59: (0, 0, 1, 1),
    60: (1, 1, 1, 1),
}

EXPECTED_RESULTS = {
    "order_summary": [
        ("o1", "delivered", JAN, 1, 1, 10.0, 1, 10.01, 2, 1),
        ("o2", None, MAR, 1, 1, 20.0, 1, 19.98, 2, 10),
        ("o3", "delivered", JAN, 1, 1, 25.0, 2, 25.02, 1, 2),
        ("o4", "CANCELED", JAN, 1, 1, 25.0, 0, 0.0, 0, None),
        ("o5", "created", "NaT", 3, 1, 15.0, 0, 0.0, 0, None),
    ],
    "payment_mix_monthly": [
        (JAN, "card", 2, 2, 40.01, 1.0, 40.01 / 35.03),
        (JAN, "voucher", 1, 1, -4.98, 1.0, -4.98 / 35.03),
        (MAR, "card", 1, 1, 19.98, 3.0, 1.0),
        ("NaT", None, 1, 1, 7.0, 2.0, 1.0),
    ],
    "order_funnel_monthly": [
        (JAN, 3, 1, 1, 3, 0.5, 0.5, 1.0, 0),
        (MAR, 1, 0, 1, 1, None, None, None, 1),
        ("NaT", 1, 0, 0, 1, None, None, None, 0),
    ],
    "open_orders_daily": [
        (date(2024, 1, 1) + timedelta(day), *EXPECTED_BACKLOG.get(day, (0, 0, 1, 0)))
        for day in range(61)
    ],
    "revenue_cube": [
        (0, JAN, "MA", "books", 20.0, 2, 1),
        (0, JAN, None, "books", 50.0, 2, 2),
        (0, MAR, "MA", "books", 20.0, 1, 1),
        (1, JAN, "MA", None, 20.0, 2, 1),
        (1, JAN, None, None, 50.0, 2, 2),
        (1, MAR, "MA", None, 20.0, 1, 1),
        (2, JAN, None, "books", 70.0, 4, 3),
        (2, MAR, None, "books", 20.0, 1, 1),
        (3, JAN, None, None, 70.0, 4, 3),
        (3, MAR, None, None, 20.0, 1, 1),
        *[(grouping_id, "NaT", None, None, 15.0, 3, 1) for grouping_id in range(4)],
        (4, None, "MA", "books", 40.0, 3, 2),
        (4, None, None, "books", 50.0, 2, 2),
        (4, None, None, None, 15.0, 3, 1),
        (5, None, "MA", None, 40.0, 3, 2),
        (5, None, None, None, 65.0, 5, 3),
        (6, None, None, "books", 90.0, 5, 4),
        (6, None, None, None, 15.0, 3, 1),
        (7, None, None, None, 105.0, 8, 5),
    ],
    "monthly_revenue_growth": [
        (JAN, 70.0, None, None, 70.0),
        (FEB, 0.0, -1.0, None, 70.0),
        (MAR, 20.0, None, None, 90.0),
    ],
    "category_rolling_revenue": [
        ("books", date(2024, 1, 1), 20.0, 20.0, 20.0),
        ("books", date(2024, 1, 7), 25.0, 45.0, 45.0),
        ("books", date(2024, 1, 8), 25.0, 50.0, 70.0),
        ("books", date(2024, 3, 1), 20.0, 20.0, 20.0),
    ],
    "top_products_per_category": [
        ("books", 1, "p1", 45.0, 3, 0.5),
        ("books", 2, "p2", 45.0, 2, 0.5),
    ],
    "product_abc_classes": [
        ("p2", 45.0, 1, 0.45, "A"),
        ("p1", 35.0, 2, 0.8, "A"),
        ("p3", 15.0, 3, 0.95, "B"),
        ("p4", 5.0, 4, 1.0, "C"),
    ],
    "customer_rfm": [
        ("c1", 60, 1, 10.0, 1, 1, 1),
        ("c2", 0, 1, 20.0, 4, 1, 2),
        ("c3", 53, 2, 50.0, 2, 4, 4),
    ],
    "cohort_retention": [(JAN, 0, 2, 2, 1.0), (JAN, 2, 1, 2, 0.5)],
    "seller_scorecard": [
        ("s1", "MA", 70.0, 4, 367 / 3, 2 / 3, 3.0),
        ("s9", None, 25.0, 1, None, None, None),
    ],
    "zip_centroids": [("A", 0.0, 0.0, 3, 1), ("B", 0.0, 3.0, 2, 0)],
    "delivery_by_route": [
        ("MA", "MA", 2, 1.0, 1.0, 1.8, 1),
        ("MA", None, 1, 365.0, 365.0, 365.0, 1),
    ],
    "freight_by_distance": [
        (0, 1, 0.0, 1.0, 2.0),
        (250, 1, THREE_DEGREES_KM, None, 0.0),
        (None, 6, None, 0.6, 365.0),
    ],
    "seller_coverage": [("A", 1, 1, 0.0), ("B", 1, 0, THREE_DEGREES_KM)],
    "review_score_by_delay": [(-15, 1, 4.0, 0.0), (1, 2, 3.0, 0.5), (15, 1, 2.0, 1.0)],
    "category_review_scores": [("books", 4, 3.0, 1, 1, 0, 1, 1)],
    "review_terms": [("ótimo", 5, 6, 3.0, 0.4)],
    "dimension_conflicts": [
        ("customers", "c1", "customer_city", 2, 2, 1, False),
        ("sellers", "s1", "seller_city", 2, 2, 1, True),
    ],
    "referential_integrity": [
        ("order_items", "order_id", 8, 0, 1, 1, 0),
        ("order_pymts", "order_id", 5, 0, 1, 1, 2),
        ("order_reviews", "order_id", 6, 0, 1, 1, 2),
        ("order_items", "product_id", 8, 1, 0, 0, 0),
        ("order_items", "seller_id", 8, 1, 1, 1, 0),
        ("order_headers", "customer_id", 6, 0, 1, 1, 0),
        ("products", "product_category_name", 4, 0, 1, 1, 1),
        ("customers", "customer_zip_prefix", 4, 1, 0, 0, 1),
        ("sellers", "seller_zip_prefix", 2, 0, 0, 0, 2),
    ],
    "revenue_bridge": [
        (1, "items", 8, 100.0, None),
        (2, "with_order", 7, 95.0, -5.0),
        (3, "joined", 8, 105.0, 10.0),
        (4, "fact", 8, 105.0, 0.0),
        (5, "categorised", 5, 90.0, -15.0),
        (6, "top_ten", 5, 90.0, 0.0),
    ],
    "untranslated_categories": [
        ("jogos", "null_translation", 1, 1, 15.0),
        ("raro", "not_listed", 1, 1, 0.0),
        (None, "no_category", 0, 1, 0.0),
    ],
    "payment_reconciliation": [
        ("o2", 20.0, 19.98, -0.02, "underpaid"),
        ("o3", 25.0, 25.02, 0.02, "overpaid"),
        ("o4", 25.0, 0.0, -25.0, "no_payment"),
        ("o5", 15.0, 0.0, -15.0, "no_payment"),
        ("o8", 0.0, 7.0, 7.0, "no_items"),
        ("o9", 5.0, 0.0, -5.0, "no_payment"),
    ],
    "delivery_outliers": [
        (2**33 + 9, "o4", 365 + 1 / 86_400, "over_365"),
        (2**33 + 12, "o5", None, "no_purchase_time"),
        (2**33 + 15, "o1", -1.0, "negative"),
    ],
    "city_spellings": [
        ("MA", "sao luis", "São Luís", 2, 3),
        (None, "natal", "Natal", 1, 1),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, shop, name):
    assert_same_rows(QUERIES[name](spark, shop), EXPECTED_RESULTS[name])


def test_missing_values_include_nulls_nan_and_invalid_timestamps_but_not_blanks(
    spark, shop
):
    columns = "'geo_lat', 'geo_lng', 'seller_city', 'order_purchase_timestamp'"
    assert_same_rows(
        QUERIES["missing_values_by_column"](spark, shop).filter(
            f"column_name IN ({columns})"
        ),
        [
            ("geoloc", "geo_lat", 7, 0, 0.0),
            ("geoloc", "geo_lng", 7, 1, 1 / 7),
            ("sellers", "seller_city", 2, 1, 0.5),
            ("order_headers", "order_purchase_timestamp", 6, 1, 1 / 6),
        ],
    )
