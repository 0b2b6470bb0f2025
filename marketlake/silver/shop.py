"""Silver table access for the marts, backed by a stored lake or by exports cleaned on read."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from marketlake.functions.orders import is_delivered
from marketlake.operators.joins import join_dimension, filter_by_batch_keys
from marketlake.silver.cleaning import CLEANING_SPECS
from marketlake.silver.stored import load_silver_tables
from marketlake.sources import storage
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Tables, load_exports

CATEGORY = "product_category_name_english"


class Shop:
    """Lazily loaded silver tables. No data is read until an action runs, and unused columns are pruned."""

    def __init__(self, tables: Tables, *, already_clean: bool = False):
        self._tables = tables
        self._already_clean = already_clean

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Shop:
        """Open the folder's stored silver layer if it exists; otherwise clean its exports on read."""
        lake = Lake(spark, folder)
        return (
            cls.from_silver(lake)
            if storage.exists(spark, lake.silver.folder)
            else cls(load_exports(spark, folder))
        )

    @classmethod
    def from_silver(cls, lake: Lake) -> Shop:
        """Read the stored silver layer of a lake."""
        return cls(load_silver_tables(lake), already_clean=True)

    def table(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Return a silver table. ``predicate`` is pushed down, so it must only use columns unchanged by cleaning."""
        return self._cleaned(
            name,
            (
                self._tables[name]
                if predicate is None
                else self._tables[name].filter(predicate)
            ),
        )

    def _cleaned(self, name: str, df: DataFrame) -> DataFrame:
        return df if self._already_clean else CLEANING_SPECS[name].apply(df)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order, regardless of status."""
        return self.table("shop_orders")

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """One row per delivered order."""
        return self.table("shop_orders", is_delivered())

    def delivered_orders_for(self, batch_df: DataFrame) -> DataFrame:
        """Return delivered orders whose ``order_id`` is in the batch. The filter is applied before cleaning."""
        delivered_df = self._tables["shop_orders"].filter(is_delivered())
        return self._cleaned(
            "shop_orders", filter_by_batch_keys(delivered_df, batch_df, "order_id")
        )

    @cached_property
    def lines(self) -> DataFrame:
        """One row per unit sold, including duplicates."""
        return self.table("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment, including duplicates."""
        return self.table("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        """One row per order review, including duplicates, with an integer score."""
        return self.table("order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer record. Multiple records can share a ``customer_unique_id``."""
        return self.table("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        """One row per seller."""
        return self.table("sellers")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product."""
        return self.table("products")

    @cached_property
    def translations(self) -> DataFrame:
        """Static lookup table of English category names. Its size is independent of sales volume."""
        return self.table("category_translation")

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add the category and its English name by ``product_id``; null if unmatched or untranslated."""
        # Spark cannot estimate a join's output size, so pre-joining products to translations would prevent a broadcast.
        categorised_df = join_dimension(
            df,
            self.products.select("product_id", "product_category_name"),
            "product_id",
        )
        return join_dimension(
            categorised_df, self.translations, "product_category_name"
        )

    def with_customer(self, df: DataFrame) -> DataFrame:
        """Add the unique customer ID and address by ``customer_id``; null if unmatched."""
        return join_dimension(df, self.customers, "customer_id")

    def per_customer(
        self, df: DataFrame, *aggregates: Column, how: str = "left"
    ) -> DataFrame:
        """Aggregate by ``customer_id``, then join customer attributes. Pre-aggregating avoids join skew."""
        return (
            df.groupBy("customer_id")
            .agg(*aggregates)
            .join(self.customers, "customer_id", how)
        )
