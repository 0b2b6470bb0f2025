"""Entry points that fit the models to a lake or a folder of Parquet exports.

Models with a holdout set write their metrics to the given lake's reports, or to a temporary lake by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import evaluation, risk, segments
from marketlake.silver.shop import Shop
from marketlake.sources.lake import Lake
from marketlake.sources.tables import load_exports


def late_delivery_risk(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Return each holdout order's late-delivery probability and actual outcome, for model validation."""
    geolocation = load_exports(spark, folder)["geolocation"]
    predictions = evaluation.evaluate_late_delivery(
        Shop.open(spark, folder), geolocation, lake or Lake.temporary(spark)
    )
    return predictions.toDF("order_id", "is_late", "late_probability")


def open_orders_late_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each open order's late-delivery probability, so that customers can be warned."""
    predictions = risk.predict_late_delivery_for_open_orders(
        Shop.open(spark, folder), load_exports(spark, folder)["geolocation"]
    )
    return predictions.toDF("order_id", "days_left", "late_probability")


def detractor_risk(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Predict each holdout order's bad-review probability, for proactive customer support."""
    predictions = evaluation.evaluate_bad_review(
        Shop.open(spark, folder), lake or Lake.temporary(spark)
    )
    return predictions.toDF("order_id", "is_detractor", "detractor_probability")


def seller_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sellers into four segments by volume and price, to separate mass-market from premium sellers."""
    return segments.seller_segments(Shop.open(spark, folder))


def category_demand_forecast(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Return forecast and actual orders per category in the holdout quarter, for inventory and campaign planning."""
    forecast_df = evaluation.evaluate_demand_forecast(
        Shop.open(spark, folder), lake or Lake.temporary(spark)
    )
    return forecast_df.drop("naive_orders")
