"""Basket analyses, computed from a lake or a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.baskets import categories, products
from marketlake.silver.shop import Shop
from marketlake.silver.totals import build_category_baskets


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders containing each category pair, to guide product placement."""
    return categories.compute_affinity(build_category_baskets(Shop.open(spark, folder)))


def affinity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of category affinities, to compare the top pairs with the rest."""
    return categories.affinity_histogram(category_affinity(spark, folder))


def category_cross_sell_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return category association rules for cross-selling, with lift to control for popularity."""
    return categories.cross_sell_rules(build_category_baskets(Shop.open(spark, folder)))


def frequent_category_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two or more categories as candidate bundles."""
    return categories.find_frequent_bundles(
        build_category_baskets(Shop.open(spark, folder))
    )


def cross_sell_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five "also bought" recommendations for each product."""
    return products.recommend_products(Shop.open(spark, folder))


def copurchase_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of products connected by repeated co-purchases, for cross-selling campaigns."""
    return products.find_copurchase_groups(Shop.open(spark, folder))
