"""Delivery time and on-time performance metrics for delivered orders.

Two durations are used. *Delivery time* is measured from purchase to delivery; this mart publishes it as
``delivery_delay_days``. *Delay* is measured from the promised date to delivery and uses that column name in silver.
On-time status compares timestamps, so an afternoon delivery on the promised date is late by 0 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import amount, exact_mean, mean_amount, percent, ratio
from marketlake.functions.orders import is_late_by_timestamp
from marketlake.operators.frames import sum_by
from marketlake.operators.joins import join_dimension
from marketlake.operators.summaries import count_frequencies
from marketlake.silver.shop import Shop
from marketlake.silver.totals import aggregate_order_lines


def outcome_columns() -> list[Column]:
    """Return the columns for an order's delivery time and on-time flag."""
    return [
        F.col("actual_delivery_days"),
        (~is_late_by_timestamp()).alias("is_on_time"),
    ]


def _delivery_outcomes(shop: Shop) -> DataFrame:
    return shop.delivered_orders.select("order_id", "customer_id", *outcome_columns())


def outcome_aggregates() -> list[Column]:
    """Return additive aggregates of ``outcome_columns`` that can be rolled up further."""
    return [
        F.count("*").alias("total_orders"),
        F.count_if("is_on_time").alias("on_time"),
        F.sum("actual_delivery_days").alias("days"),
        F.count("actual_delivery_days").alias("dated"),
    ]


def _performance_columns() -> list[Column]:
    """Derive the published metrics from ``outcome_aggregates``. An unknown on-time status counts as late."""
    total = F.col("total_orders")
    return [
        total,
        ratio("days", "dated").alias("avg_delivery_delay_days"),
        percent("on_time", total).alias("on_time_rate_pct"),
        (total - F.col("on_time")).alias("late_orders"),
    ]


def delivery_times(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Return the delivery time in calendar days for ``orders``, which defaults to all delivered orders."""
    orders = shop.delivered_orders if orders is None else orders
    return orders.select(
        "order_id", F.col("actual_delivery_days").alias("delivery_delay_days")
    )


def summarize_punctuality(shop: Shop) -> DataFrame:
    """Return a single-row summary of on-time and late rates (by timestamp) and delays (in days).

    Orders with a missing date count toward neither numerator, so the two rates may not sum to 100.
    Despite its published name, ``avg_delay_days_when_late`` is the rounded mean of all delays; the mean
    over late orders only is ``avg_late_only_days``.
    """
    is_late = is_late_by_timestamp()
    delay = F.col("delivery_delay_days")
    total = F.count("*")
    late_count = F.count_if(is_late)
    return shop.delivered_orders.agg(
        total.alias("total_delivered"),
        late_count.alias("late_count"),
        (total - late_count).alias("on_time_count"),
        percent(late_count, total).alias("late_rate_pct"),
        percent(F.count_if(~is_late), total).alias("on_time_rate_pct"),
        F.count_if(is_late.isNull()).alias("n_missing_dates"),
        F.count_if(delay > 0).alias("late_deliveries"),
        F.count_if(delay <= 0).alias("on_time_deliveries"),
        F.avg(delay).alias("avg_delay_days"),
        exact_mean(delay).alias("avg_delay_days_when_late"),
        F.avg(F.when(is_late, delay)).alias("avg_late_only_days"),
        F.max(delay).alias("max_delay_days"),
    )


def count_by_days_late(shop: Shop) -> DataFrame:
    """Count late orders by delay in days."""
    late = shop.delivered_orders.filter(is_late_by_timestamp())
    return count_frequencies(
        late.select(F.col("delivery_delay_days").alias("delay_days")),
        "delay_days",
        "order_count",
    )


def by_customer_state(shop: Shop) -> DataFrame:
    """Return order count, mean delivery time and on-time performance by state for known customers, fastest first."""
    return _build_state_report(
        shop.per_customer(_delivery_outcomes(shop), *outcome_aggregates(), how="inner")
    )


def orders_by_state(summary: DataFrame) -> DataFrame:
    """Compute ``by_customer_state`` from a finer-grained summary of delivered orders with ``outcome_aggregates``."""
    return _build_state_report(summary.filter("is_known"))


def _build_state_report(aggregates: DataFrame) -> DataFrame:
    return (
        sum_by(
            aggregates.select(
                "customer_state", "total_orders", "on_time", "days", "dated"
            ),
            "customer_state",
        )
        .select("customer_state", *_performance_columns())
        .orderBy(F.asc_nulls_last("avg_delivery_delay_days"), "customer_state")
    )


def by_seller(shop: Shop) -> DataFrame:
    """Return delivery time, on-time performance and freight per known seller. All metrics count lines, not orders."""
    return lines_by_seller(
        join_dimension(shop.lines, _delivery_outcomes(shop), "order_id", how="inner"),
        shop.sellers,
    )


def seller_totals(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute line totals and ``outcome_aggregates`` per known seller. ``lines`` must include ``outcome_columns``."""
    return aggregate_order_lines(lines, "seller_id", further=outcome_aggregates()).join(
        sellers, "seller_id"
    )


def lines_by_seller(
    lines: DataFrame, sellers: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compute ``by_seller`` from delivered lines that already include their order's ``outcome_columns``.

    Pass precomputed ``seller_totals`` as ``totals`` to reuse them.
    """
    if totals is None:
        totals = seller_totals(lines, sellers)
    return totals.select(
        "seller_id",
        "seller_city",
        "seller_state",
        *_performance_columns(),
        amount("freight_cents").alias("total_freight_value"),
        mean_amount("freight_cents", "total_orders").alias("avg_freight_value"),
    )
