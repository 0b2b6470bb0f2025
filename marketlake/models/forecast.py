"""Top-down forecast of monthly orders per category.

Total demand is forecast as a linear trend times a seasonal index, then allocated to categories.
Two years of history are too short to estimate twelve monthly indices per category, so each category's
share is modelled with a single annual harmonic, with stronger shrinkage for low-volume categories.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label
from marketlake.functions.orders import PURCHASED_AT
from marketlake.models.risk import TRAINING_CUTOFF
from marketlake.operators.frames import with_placeholder_rows
from marketlake.operators.summaries import total_of
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.silver.totals import build_category_baskets
from marketlake.sources.scratch import materialize

# Shrink each category's seasonal amplitude with this many non-seasonal pseudo-orders.
PRIOR_ORDERS = 20


def _aggregate_monthly_demand(
    shop: Shop, start_month: date, history_months: int, horizon: int
) -> DataFrame:
    """Count distinct delivered ``orders`` by category and ``step``, the month offset from ``start_month``."""
    step = (
        (F.year(PURCHASED_AT) - start_month.year) * 12
        + F.month(PURCHASED_AT)
        - start_month.month
    )
    orders = shop.delivered_orders.select("order_id", step.alias("step"))
    return (
        orders.filter(F.col("step").between(-history_months, horizon - 1))
        .join(build_category_baskets(shop), "order_id")
        .select("step", F.explode("categories").alias(CATEGORY))
        .groupBy(CATEGORY, "step")
        .agg(F.count("*").alias("orders"))
    )


def _linear_trend(level: Column) -> Column:
    """Fit a least-squares trend to non-null levels and evaluate it for every month; flat with one observation."""
    window, step = Window.partitionBy(), F.col("step")
    trend = (
        F.regr_intercept(level, step).over(window)
        + F.regr_slope(level, step).over(window) * step
    )
    return F.greatest(F.coalesce(trend, F.avg(level).over(window)), F.lit(0.0))


def _seasonal_index() -> Column:
    """Return the ratio of observed orders to ``trend`` per calendar month, or 1 for unobserved months."""
    observed_trend = F.when(F.col("orders").isNotNull(), F.col("trend"))
    index = F.try_divide(
        total_of("orders", "calendar_month"), total_of(observed_trend, "calendar_month")
    )
    return F.coalesce(index, F.lit(1.0))


def _forecast_total_demand(history_df: DataFrame, horizon: int) -> DataFrame:
    """Forecast total demand per future ``step``. Months without sales are treated as outages, not seasonality."""
    return (
        with_placeholder_rows(
            history_df.select("step", "orders"), "step", range(horizon)
        )
        .groupBy("step")
        .agg(F.sum("orders").alias("orders"))
        .withColumns(
            {
                "calendar_month": F.pmod("step", F.lit(12)),
                "trend": _linear_trend(F.col("orders")),
            }
        )
        .withColumn("season", _seasonal_index())
        # A peak near either end of the history biases the initial trend, so refit on deseasonalised demand.
        .withColumn("trend", _linear_trend(F.col("orders") / F.col("season")))
        .withColumn("total", F.col("trend") * _seasonal_index())
        .filter(F.col("step") >= 0)
        .select("step", "total")
    )


def _forecast_category_shares(history_df: DataFrame, horizon: int) -> DataFrame:
    """Forecast each category's ``share`` of orders per future ``step``, and include its ``past_orders``."""
    angle = F.col("step") * (2 * math.pi / 12)
    fourier_terms = {"cosine": F.cos(angle), "sine": F.sin(angle)}
    # Weight months equally. Favouring recent or high-volume months would confound seasonality with the level.
    monthly_shares = history_df.withColumn(
        "share", F.col("orders") / total_of("orders", "step")
    )
    category_stats = monthly_shares.groupBy(CATEGORY).agg(
        F.sum("orders").alias("past_orders"),
        F.sum("share").alias("level"),
        *(
            F.sum(F.col("share") * term).alias(name)
            for name, term in fourier_terms.items()
        ),
    )

    level = F.col("level")
    seasonal_factor = F.lit(1.0)
    shrinkage_factor = F.col("past_orders") / (F.col("past_orders") + PRIOR_ORDERS)
    for name, term in fourier_terms.items():
        global_mean = total_of(name, "step") / total_of(level, "step")
        amplitude = 2 * (F.col(name) / level - global_mean)
        seasonal_factor += shrinkage_factor * amplitude * (term - global_mean)
    return (
        category_stats.withColumn("step", F.explode(F.lit(list(range(horizon)))))
        .withColumn("weight", level * F.greatest(seasonal_factor, F.lit(0.0)))
        .select(
            CATEGORY,
            "step",
            "past_orders",
            (F.col("weight") / total_of("weight", "step")).alias("share"),
        )
    )


def forecast_category_demand(
    shop: Shop,
    start_month: date = TRAINING_CUTOFF,
    history_months: int = 24,
    horizon: int = 3,
) -> DataFrame:
    """Forecast ``horizon`` months from ``start_month``, using only the preceding ``history_months`` months.

    Return one row per month for each category with historical demand, containing ``forecast_orders``,
    ``actual_orders`` to date and the ``naive_orders`` baseline (mean monthly demand over the history).
    """
    demand = materialize(
        _aggregate_monthly_demand(shop, start_month, history_months, horizon), "demand"
    )
    history_df = demand.filter(F.col("step") < 0)
    return (
        _forecast_category_shares(history_df, horizon)
        .join(_forecast_total_demand(history_df, horizon), "step")
        .join(demand, [CATEGORY, "step"], "left")
        .select(
            CATEGORY,
            month_label(F.add_months(F.lit(start_month), "step")).alias("mois"),
            F.zeroifnull("orders").alias("actual_orders"),
            (F.col("share") * F.col("total")).alias("forecast_orders"),
            (F.col("past_orders") / history_months).alias("naive_orders"),
        )
    )


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with total actual orders and the total absolute errors of the forecast and naive baseline."""
    actual = F.col("actual_orders")
    return forecast_df.agg(
        F.sum(actual).alias("actual_orders"),
        F.sum(F.abs(F.col("forecast_orders") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("naive_orders") - actual)).alias("naive_error"),
    )
