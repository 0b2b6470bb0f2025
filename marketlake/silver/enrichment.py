"""Derived columns and data quality flags for products, orders and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import format_timestamp
from marketlake.functions.exact import amount, cents
from marketlake.functions.labels import is_true
from marketlake.functions.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    LONG_DELIVERY_DAYS,
    PURCHASED_AT,
    is_delivered,
)
from marketlake.operators.joins import join_dimension
from marketlake.operators.ordered import exact_percentile
from marketlake.silver.cleaning import CLEANING_SPECS
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.silver.totals import compute_order_costs
from marketlake.sources.tables import Tables

# Cubic centimetres that carriers bill as one kilogram.
VOLUMETRIC_DIVISOR = 6000
EXTREME_PRICE = 9000
PRICE_OUTLIER_PERCENTILE = 99


def null_flags(*columns: str) -> list[Column]:
    """Return an ``is_null_*`` flag per column. Apply before filling defaults to record the source nulls."""
    return [F.col(name).isNull().alias(f"is_null_{name}") for name in columns]


def volume_cm3() -> Column:
    """Return the product volume, or null if any dimension is missing."""
    return (
        F.col("product_length_cm").cast("double")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )


def enrich_products(
    bronze: Tables, volumetric_divisor: int = VOLUMETRIC_DIVISOR
) -> DataFrame:
    """Return one row per product with its original and English category, null flags and volumetric weight."""
    flagged_df = bronze["products"].select(
        "*", *null_flags("product_category_name", "product_weight_g")
    )
    translated_df = join_dimension(
        CLEANING_SPECS["products"].apply(flagged_df),
        bronze["category_translation"],
        "product_category_name",
    )
    return translated_df.select(
        "product_id",
        "product_category_name",
        CATEGORY,
        "is_null_product_category_name",
        "is_null_product_weight_g",
        volume_cm3().isNull().alias("is_missing_dimensions"),
        (volume_cm3() / volumetric_divisor).alias("volumetric_weight_kg"),
    )


def enrich_orders(
    shop: Shop, long_delivery_days: int = LONG_DELIVERY_DAYS
) -> DataFrame:
    """Return one row per order with its total (null if it has no lines), delivery time and non-null flags."""
    return shop.orders.join(compute_order_costs(shop.lines), "order_id", "left").select(
        "order_id",
        is_true(is_delivered()).alias("is_delivered"),
        format_timestamp(PURCHASED_AT).alias("purchased_at"),
        amount("cost_cents").alias("order_total"),
        F.col("actual_delivery_days").alias("delivery_days"),
        is_true(F.col("actual_delivery_days") > long_delivery_days).alias(
            "is_long_delivery"
        ),
        *null_flags(APPROVED_AT, DELIVERED_AT),
    )


def with_price_flags(
    lines_df: DataFrame, extreme_price: float = EXTREME_PRICE
) -> DataFrame:
    """Add the exact ``p99_price`` across all order lines, and flag prices above it or above a fixed threshold."""
    percentile_df = exact_percentile(lines_df, cents("price"), PRICE_OUTLIER_PERCENTILE)
    p99_threshold = percentile_df.select(
        (F.col("percentile") / 100).cast("double")
    ).first()[0]
    p99_price = F.lit(p99_threshold).cast("double")
    return lines_df.withColumns(
        {
            "is_extreme_price": is_true(F.col("price") > extreme_price),
            "is_top_percent": is_true(F.col("price") > p99_price),
            "p99_price": p99_price,
        }
    )


def enrich_lines(bronze: Tables) -> DataFrame:
    """Return cleaned order lines with flags for price outliers and for freight that was null in the source."""
    lines_df = CLEANING_SPECS["order_items"].apply(
        bronze["order_items"].select("*", *null_flags("freight_value"))
    )
    return with_price_flags(lines_df).drop("p99_price")


def find_price_outliers(shop: Shop) -> DataFrame:
    """Return order lines priced above the extreme price threshold or the 99th percentile."""
    return (
        with_price_flags(shop.lines)
        .filter(F.col("is_extreme_price") | F.col("is_top_percent"))
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "price",
            "is_extreme_price",
            "is_top_percent",
            "p99_price",
        )
    )
