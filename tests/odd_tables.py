"""A small marketplace dataset covering data quality edge cases.

All rows, including the malformed text and timestamps, are synthetic. Key columns are skewed, with
one hot key in about a third of the rows. The data also has nulls in any column, duplicate rows and
orphaned foreign keys.
"""

import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
MONEY = pa.decimal128(18, 2)
TIME = pa.timestamp("us")

ORDER_HEADER_SCHEMA = dict.fromkeys(
    [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    TEXT,
)
SCHEMAS = {
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "order_headers": ORDER_HEADER_SCHEMA,
    "order_items": {
        "order_id": TEXT,
        "item_number": WHOLE,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TEXT,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "order_pymts": {
        "order_id": TEXT,
        "payment_sequential": WHOLE,
        "payment_type": TEXT,
        "payment_installments": WHOLE,
        "payment_value": MONEY,
    },
    "order_reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": WHOLE,
        "review_title": TEXT,
        "review_message": TEXT,
        "review_creation_date": TEXT,
        "review_answer_timestamp": TEXT,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_length": WHOLE,
        "product_description_length": WHOLE,
        "product_photos_qty": WHOLE,
        "product_weight_g": REAL,
        "product_length_cm": REAL,
        "product_height_cm": REAL,
        "product_width_cm": REAL,
    },
    "sellers": {
        "seller_id": TEXT,
        "seller_zip_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    "geoloc": {
        "geo_zip_prefix": TEXT,
        "geo_lat": REAL,
        "geo_lng": REAL,
        "geo_city": TEXT,
        "geo_state": TEXT,
    },
    "category_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
    "order_changes": {
        "change_id": WHOLE,
        "change_type": TEXT,
        "changed_at": TIME,
        "received_at": TIME,
        **ORDER_HEADER_SCHEMA,
    },
    "review_csv": {"record_no": WHOLE, "csv_text": TEXT},
}
UNINDEXED_TABLES = ("order_pymts", "order_changes", "review_csv")

# Daylight saving time skips the hour after this midnight in the test session's time zone.
DST_START = datetime(2018, 11, 4)

NAN = float("nan")
INVALID_TIMESTAMPS = [
    "",
    "pending",
    "31/03/2018",
    "2018-02-30 08:15:00",
    "2018-11-20 25:61:00",
    "12345",
]
CITIES = [
    "são luís",
    "SÃO  LUÍS ",
    unicodedata.normalize("NFD", "São Luís"),
    'a,"b"\\',
    "x\r\ny",
]
WORDS = [
    "ótimo",
    unicodedata.normalize("NFD", "ÓTIMO"),
    "ruim",
    "ok",
    "a1b2",
    "😀",
    '"né",\n',
]
ZIP_CENTRES = {
    "01000": (-20.0, -50.0),
    "01001": (-20.4, -50.5),
    "1001": (-21.0, -50.9),
    "20000": (-5.0, -41.0),
    "90000": (10.0, 179.8),
    "90001": (10.0, -179.8),
    "99999": (89.5, 0.0),
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet, with rows indexed in list order but stored in random order.

    Tables missing from `tables` are written empty.
    """
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        if name not in UNINDEXED_TABLES:
            columns = {"index": WHOLE, **columns}
            records = [
                {"index": 2**33 + 3 * n, **record} for n, record in enumerate(records)
            ]
        random.Random(0).shuffle(records)
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def random_timestamp(days: int) -> datetime:
        minutes = rng.choice([0, 30, rng.randrange(1440)])
        return DST_START + timedelta(
            rng.choice([0, rng.randint(-days, days)]), minutes=minutes
        )

    def to_raw_timestamp(ts: datetime) -> str:
        formats = ["%F %T"] * 5 + [
            "%FT%TZ",
            "%FT%T-03:00",
            " %F %T ",
            "%F %T.250",
            "%F",
        ]
        return (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.06
            else ts.strftime(rng.choice(formats))
        )

    def random_amount() -> Decimal:
        return (
            Decimal(rng.choice([0, 1000, 1001, -250, *rng.sample(range(90_000), 4)]))
            / 100
        )

    def make_address() -> tuple:
        zip_prefix = rng.choice(["01000", "01000", "55555", *ZIP_CENTRES])
        return zip_prefix, rng.choice([*CITIES, "", " ", "N/A"]), skewed_key("S", 3)

    def make_geolocation() -> tuple:
        zip_prefix, city, state = make_address()
        lat, lng = ZIP_CENTRES.get(zip_prefix, (NAN, 200.0))
        lat += rng.choice([0, 0.1, -0.1, 0.3, -0.9, rng.random() / 5, NAN])
        return zip_prefix, lat, lng + rng.choice([0, rng.random() / 9]), city, state

    def make_order_header(order_id: str) -> tuple:
        purchased_at = random_timestamp(400)
        delivery_days = rng.choice(
            [0, 365, 366, -1, 1, *(rng.uniform(1, 40) for _ in range(6))]
        )
        day_offsets = [
            0,
            rng.uniform(-0.2, 1),
            rng.uniform(0, 4),
            delivery_days,
            rng.randint(-2, 25),
        ]
        status = rng.choice(
            ["created", "shipped", "shipped", "delivered", "canceled", "CANCELED"]
        )
        return (
            order_id,
            skewed_key("c", 45),
            status,
            *(to_raw_timestamp(purchased_at + timedelta(d)) for d in day_offsets),
        )

    def make_product() -> tuple:
        measurements = [
            rng.choice([NAN, 0.0, *rng.sample(range(1, 5000), 6)]) for _ in range(4)
        ]
        return (
            skewed_key("p", 40),
            skewed_key("k", 16),
            *rng.choices(range(60), k=3),
            *measurements,
        )

    def make_order_item() -> tuple:
        foreign_keys = skewed_key("p", 44), skewed_key("s", 11)
        return (
            skewed_key("o", 130),
            rng.randint(1, 3),
            *foreign_keys,
            to_raw_timestamp(random_timestamp(400)),
            random_amount(),
            random_amount(),
        )

    def make_review() -> tuple:
        message = rng.choice(["", "n/a", *[" ".join(rng.choices(WORDS, k=6))] * 6])
        timestamps = to_raw_timestamp(random_timestamp(40)), to_raw_timestamp(
            random_timestamp(40)
        )
        return (
            skewed_key("r", 90),
            skewed_key("o", 130),
            rng.randint(0, 6),
            rng.choice(WORDS),
            message,
            *timestamps,
        )

    def make_payment() -> tuple:
        payment_type = rng.choice(["card", "CARD", "card ", "wallet"])
        return skewed_key("o", 130), 1, payment_type, rng.randint(0, 9), random_amount()

    def inject_nulls(row: tuple) -> tuple:
        return tuple(None if rng.random() < 0.05 else value for value in row)

    def make_change_event(change_id: int) -> tuple:
        order_id, *values = make_order_header(skewed_key("o", 140))
        changed_at = random_timestamp(30)
        delay = timedelta(hours=rng.choice([0, 1, 24, 24.001, 200, -72]))
        change_type = rng.choice(["upsert"] * 5 + ["delete", "correct"])
        values = (
            [None] * len(values) if change_type == "delete" else inject_nulls(values)
        )
        return change_id, change_type, changed_at, changed_at + delay, order_id, *values

    def inject_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = list(map(inject_nulls, rows))
        return rows + rng.choices(rows, k=len(rows) // 8)

    changes = [make_change_event(change_id) for change_id in range(200)]
    translations = [(f"k{n}", f"en{n % 12}") for n in range(14)]
    return {
        "customers": inject_nulls_and_duplicates(
            [
                (skewed_key("c", 40), skewed_key("u", 60), *make_address())
                for _ in range(90)
            ]
        ),
        "order_headers": inject_nulls_and_duplicates(
            [make_order_header(f"o{n % 110}") for n in range(120)]
        ),
        "order_items": inject_nulls_and_duplicates(
            [make_order_item() for _ in range(900)]
        ),
        "order_pymts": inject_nulls_and_duplicates(
            [make_payment() for _ in range(150)]
        ),
        "order_reviews": inject_nulls_and_duplicates(
            [make_review() for _ in range(150)]
        ),
        "products": inject_nulls_and_duplicates([make_product() for _ in range(120)]),
        "sellers": inject_nulls_and_duplicates(
            [(skewed_key("s", 10), *make_address()) for _ in range(30)]
        ),
        "geoloc": inject_nulls_and_duplicates([make_geolocation() for _ in range(200)]),
        "category_translation": [
            *translations,
            translations[1],
            ("k2", "other"),
            ("k14", None),
            (None, "none"),
        ],
        "order_changes": changes + rng.choices(changes, k=30),
        "review_csv": [(1, "r1,o1,5"), (2, None), (3, "r2,o2,4.0,,,,,surplus")],
    }
