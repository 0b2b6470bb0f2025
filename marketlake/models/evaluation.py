"""Model evaluation on holdout data. Each job writes its metrics to the lake's reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from marketlake.models import forecast, risk
from marketlake.models.classifier import evaluate_predictions
from marketlake.silver.shop import Shop
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize

LATE_DELIVERY_QUALITY = "late_delivery_quality"
BAD_REVIEW_QUALITY = "bad_review_quality"
FORECAST_ERRORS = "demand_forecast_errors"

log = logging.getLogger(__name__)


def _write_metrics(lake: Lake, report_name: str, metrics_df: DataFrame) -> None:
    report_df = lake.reports.write(report_name, metrics_df)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", report_name, report_df.first().asDict())


def evaluate_late_delivery(shop: Shop, geolocation: DataFrame, lake: Lake) -> DataFrame:
    """Write evaluation metrics for the late-delivery model and return its holdout predictions."""
    predictions = risk.predict_late_delivery(shop, geolocation)
    _write_metrics(lake, LATE_DELIVERY_QUALITY, evaluate_predictions(predictions))
    return predictions


def evaluate_bad_review(shop: Shop, lake: Lake) -> DataFrame:
    """Write evaluation metrics for the bad-review model and return its holdout predictions."""
    predictions = risk.predict_bad_review(shop)
    _write_metrics(lake, BAD_REVIEW_QUALITY, evaluate_predictions(predictions))
    return predictions


def evaluate_demand_forecast(shop: Shop, lake: Lake) -> DataFrame:
    """Write the forecast and naive mean baseline errors, and return the forecast for the holdout quarter."""
    forecast_df = materialize(forecast.forecast_category_demand(shop), "forecast")
    _write_metrics(lake, FORECAST_ERRORS, forecast.compute_forecast_errors(forecast_df))
    return forecast_df
