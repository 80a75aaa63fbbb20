"""Schema definitions for the exports. Columns not listed here pass through unchanged."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ordermill.functions.numbers import MONEY

Sources = Mapping[str, DataFrame]

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"


class SourceError(ValueError):
    """Raised when an export or one of its required columns is missing."""


@dataclass(frozen=True)
class SourceSpec:
    """Expected schema and file names of one export.

    `required` columns must be present. `types` are applied to CSV columns; all others, including
    IDs and zip prefixes, remain strings. `other_names` lists alternative file names.
    """

    required: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    other_names: tuple[str, ...] = ()


EXPORTS = {
    "customers": SourceSpec(
        required=("customer_id", "customer_city", "customer_state")
    ),
    "order_headers": SourceSpec(
        required=("order_id", "customer_id"), other_names=("orders",)
    ),
    "geoloc": SourceSpec(types={"geo_lat": "double", "geo_lng": "double"}),
    "products": SourceSpec(
        required=("product_id", CATEGORY),
        types={
            "product_name_length": "bigint",
            "product_description_length": "bigint",
            "product_photos_qty": "bigint",
            "product_weight_g": "double",
            "product_length_cm": "double",
            "product_height_cm": "double",
            "product_width_cm": "double",
        },
    ),
    "sellers": SourceSpec(required=("seller_id",)),
    "category_translation": SourceSpec(
        required=(CATEGORY,), other_names=("translation",)
    ),
    "order_items": SourceSpec(
        required=("order_id", "product_id", "price"),
        types={"item_number": "bigint", "price": MONEY, "freight_value": MONEY},
    ),
    "order_pymts": SourceSpec(
        types={
            "payment_sequential": "bigint",
            "payment_installments": "bigint",
            "payment_value": MONEY,
        }
    ),
    "order_reviews": SourceSpec(
        required=("order_id", "review_score"), types={"review_score": "bigint"}
    ),
}

# Feeds that accompany the nine exports.
FEEDS = {
    "order_changes": SourceSpec(
        required=("change_id", "change_type", "changed_at", "order_id"),
        types={
            "change_id": "bigint",
            "changed_at": "timestamp_ntz",
            "received_at": "timestamp_ntz",
        },
    ),
    "review_csv": SourceSpec(
        required=("record_no", "csv_text"), types={"record_no": "bigint"}
    ),
}


def get_source_spec(name: str) -> SourceSpec:
    """Return the spec for a source, or an empty spec if the name is unknown."""
    return EXPORTS.get(name) or FEEDS.get(name) or SourceSpec()


def validate_sources(sources: Sources, names: Iterable[str]) -> None:
    """Raise a `SourceError` listing any missing sources and required columns for `names`."""
    errors = []
    for name in names:
        if name not in sources:
            errors.append(f"source '{name}' is missing")
            continue
        for column in get_source_spec(name).required:
            if column not in sources[name].columns:
                errors.append(f"source '{name}' lacks the column '{column}'")
    if errors:
        raise SourceError("; ".join(errors))
