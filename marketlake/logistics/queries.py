"""Logistics reports, computed from a lake or a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.logistics import delivery, freight, planning, stages
from marketlake.silver.shop import Shop
from marketlake.sources.tables import load_exports


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days from purchase to delivery for each delivered order."""
    return delivery.delivery_times(Shop.open(spark, folder))


def logistics_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for delivery time, freight and lines per order."""
    return freight.compute_statistics(Shop.open(spark, folder))


def punctuality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time rates and delays relative to the promised delivery date."""
    return delivery.summarize_punctuality(Shop.open(spark, folder))


def late_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count late deliveries by days past the promised date, to distinguish short delays from lost parcels."""
    return delivery.count_by_days_late(Shop.open(spark, folder))


def delivery_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly approval, dispatch and transport durations, to show which stage delays late orders."""
    return stages.stage_times(Shop.open(spark, folder))


def delivery_promise_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each state's current delivery promise with the one needed for a 95% on-time rate."""
    return planning.recommend_delivery_promises(Shop.open(spark, folder))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily order backlog at sellers and carriers, for planning peak staffing."""
    return planning.daily_backlog(Shop.open(spark, folder))


def performance_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery time and on-time performance for each customer state."""
    return delivery.by_customer_state(Shop.open(spark, folder))


def freight_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the freight cost and line count for each order."""
    return freight.aggregate_by_order(Shop.open(spark, folder))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery time, on-time performance and freight for each seller."""
    return delivery.by_seller(Shop.open(spark, folder))


def seller_dispatch_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each seller misses the shipping deadline, to separate seller delays from carrier delays."""
    return stages.compute_seller_dispatch_metrics(Shop.open(spark, folder))


def shipping_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipment volume, distance and delivery time for each state-to-state route."""
    return freight.summarize_routes(
        Shop.open(spark, folder), load_exports(spark, folder)["geolocation"]
    )
