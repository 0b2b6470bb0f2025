"""Cleaned and enriched tables, computed from a lake or a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.silver import addresses, enrichment
from marketlake.silver.shop import Shop
from marketlake.sources.tables import load_exports


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated orders that have both keys, with their delay, late delivery flag and delivery time."""
    return Shop.open(spark, folder).orders


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with non-null order and product IDs, defaulting missing freight to 0."""
    return Shop.open(spark, folder).lines


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews that have an order ID, with integer scores and empty strings for missing comments."""
    return Shop.open(spark, folder).reviews


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one observed point per zip code to avoid join fan-out, preferring points inside the country."""
    return Shop.open(spark, folder).table("geolocation")


def products_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with English categories, volumetric weights and flags for missing source values."""
    return enrichment.enrich_products(load_exports(spark, folder))


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's total, delivery time and formatted purchase timestamp, with anomaly and null flags."""
    return enrichment.enrich_orders(Shop.open(spark, folder))


def addresses_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer and seller addresses, normalised for matching and grouping."""
    return addresses.standardise_addresses(Shop.open(spark, folder))


def addresses_geocoded(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers and sellers with the mean coordinates of their zip code."""
    return addresses.geocode_addresses(
        Shop.open(spark, folder), load_exports(spark, folder)["geolocation"]
    )


def price_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines whose price is extreme or above the 99th percentile and could distort an analysis."""
    return enrichment.find_price_outliers(Shop.open(spark, folder))
