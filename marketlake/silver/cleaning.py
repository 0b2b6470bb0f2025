"""Cleaning rules that transform bronze tables into silver tables.

Cleaning is conservative: it drops only rows with null join keys or duplicate keys. Implausible
values are kept, and ``marketlake.quality`` reports them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.geography import is_inside_country
from marketlake.functions.labels import is_true
from marketlake.functions.orders import delivery_delay_days, delivery_days
from marketlake.functions.parsing import parse_review_score
from marketlake.operators.duplicates import deduplicate_by_key
from marketlake.sources.catalog import (
    INT,
    SOURCE_SCHEMAS,
    build_schema,
    get_column_types,
)

UNKNOWN_CATEGORY = "unknown"

Step = Callable[[DataFrame], DataFrame]


def _drop_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Keep an arbitrary row per key. Assumes that rows sharing a key are exact duplicates."""
    return rows.dropDuplicates([key])


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning steps for one table, applied in field order. If ``key`` is set, the table is deduplicated on it."""

    required: tuple[str, ...] = ()
    key: str | None = None
    one_per_key: Callable[[DataFrame, str], DataFrame] = _drop_duplicates
    defaults: Mapping[str, str | float] = field(default_factory=dict)
    derive: Step | None = None

    def has_keys(self) -> Column:
        """Return whether all of a row's ``required`` columns are non-null."""
        return reduce(
            and_, (F.col(name).isNotNull() for name in self.required), F.lit(True)
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Apply the cleaning steps and return the silver table."""
        cleaned = rows.filter(self.has_keys()) if self.required else rows
        if self.key:
            cleaned = self.one_per_key(cleaned, self.key)
        if self.defaults:
            cleaned = cleaned.fillna(dict(self.defaults))
        return self.derive(cleaned) if self.derive else cleaned


def _deduplicate_points(points: DataFrame, key: str) -> DataFrame:
    has_valid_coordinates = is_true(
        is_inside_country("geolocation_lat", "geolocation_lng")
    )
    return deduplicate_by_key(
        points, key, has_valid_coordinates, F.xxhash64(*points.columns)
    )


def with_delays(orders: DataFrame) -> DataFrame:
    """Add the delay relative to the estimated delivery date, a 0/1 ``is_late`` flag, and the delivery time in days."""
    return orders.withColumns(
        {
            "delivery_delay_days": delivery_delay_days(),
            "is_late": is_true(delivery_delay_days() > 0).cast("int"),
            "actual_delivery_days": delivery_days(),
        }
    )


def with_integer_score(reviews: DataFrame) -> DataFrame:
    """Parse ``review_score`` as an integer. Unparseable values become null."""
    return reviews.withColumn("review_score", parse_review_score("review_score"))


CLEANING_SPECS = {
    "shop_orders": CleaningSpec(
        required=("order_id", "customer_id"),
        key="order_id",
        derive=with_delays,
    ),
    "customers": CleaningSpec(key="customer_id"),
    "order_items": CleaningSpec(
        required=("order_id", "product_id"), defaults={"freight_value": 0.0}
    ),
    "order_payments": CleaningSpec(),
    "order_reviews": CleaningSpec(
        required=("order_id",),
        defaults={"review_comment_title": "", "review_comment_message": ""},
        derive=with_integer_score,
    ),
    "products": CleaningSpec(
        key="product_id", defaults={"product_category_name": UNKNOWN_CATEGORY}
    ),
    "sellers": CleaningSpec(key="seller_id"),
    "geolocation": CleaningSpec(
        key="geolocation_zip_code_prefix", one_per_key=_deduplicate_points
    ),
    "category_translation": CleaningSpec(),
}

_DERIVED_TYPES = {
    "shop_orders": {
        "delivery_delay_days": INT,
        "is_late": INT,
        "actual_delivery_days": INT,
    },
    "order_reviews": {"review_score": INT},
}
SILVER_SCHEMAS = {
    table: build_schema(**get_column_types(schema) | _DERIVED_TYPES.get(table, {}))
    for table, schema in SOURCE_SCHEMAS.items()
}
