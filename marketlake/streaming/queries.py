"""One-off runs of the streaming jobs: each streams all available exports into a temporary lake, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.silver.shop import Shop
from marketlake.silver.stored import PARTITION_COLUMN
from marketlake.sources.lake import Lake
from marketlake.streaming import bronze, orders, silver
from marketlake.streaming.monthly import (
    MONTHLY_REVENUE,
    MONTHLY_SATISFACTION,
    IncrementalReport,
)
from marketlake.streaming.runner import read_export_stream


def stream_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append packed CSV files to bronze exactly once, and count files, records and malformed records."""
    lake = Lake.temporary(spark)
    bronze.start_bronze_load(
        read_export_stream(spark, folder, "csv_files"), lake
    ).awaitTermination()
    return bronze.loaded_so_far(lake)


def stream_raw_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV files through bronze into the nine silver tables, and return row counts for both layers."""
    lake = Lake.temporary(spark)
    bronze.start_bronze_load(
        bronze.read_raw_stream(spark, folder), lake
    ).awaitTermination()
    silver.start_silver_load(lake).awaitTermination()
    return silver.summarize_silver_load(lake)


def stream_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders as they arrive, and return the deduplicated silver orders table."""
    lake = Lake.temporary(spark)
    orders.start_silver_orders(
        read_export_stream(spark, folder, "shop_orders"), lake
    ).awaitTermination()
    return Shop.from_silver(lake).orders


def stream_latest_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order updates, and return each order's current status and revenue segment."""
    lake = Lake.temporary(spark)
    orders.start_order_status(
        read_export_stream(spark, folder, "order_updates"), lake
    ).awaitTermination()
    return orders.get_status_table(lake).read().drop(PARTITION_COLUMN)


def _run_incremental_report(
    spark: SparkSession, folder: str, report: IncrementalReport
) -> DataFrame:
    lake = Lake.temporary(spark)
    stream = read_export_stream(spark, folder, report.source)
    report.start(stream, lambda: Shop.open(spark, folder), lake).awaitTermination()
    return report.read(lake)


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order lines into recognised monthly revenue as they arrive."""
    return _run_incremental_report(spark, folder, MONTHLY_REVENUE)


def stream_monthly_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Update the mean review score by month as reviews arrive, to detect a decline early."""
    return _run_incremental_report(spark, folder, MONTHLY_SATISFACTION)
