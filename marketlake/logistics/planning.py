"""Delivery promise recommendations and the order backlog at sellers and carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.exact import percent, ratio
from marketlake.functions.geography import normalize_state
from marketlake.functions.labels import is_true
from marketlake.functions.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    is_delivered,
    is_in_transit,
)
from marketlake.operators.summaries import total_of
from marketlake.silver.shop import Shop

SERVICE_LEVEL_PCT = 95


def recommend_delivery_promises(
    shop: Shop, service_level_pct: int = SERVICE_LEVEL_PCT
) -> DataFrame:
    """Return the promised, actual and recommended delivery days for each valid customer state.

    ``safe_promise_days`` is the shortest promise that ``service_level_pct`` percent of deliveries would have met.
    It is an exact percentile computed from a histogram of delivery times, which avoids sorting the orders.
    """
    actual_days = F.col("actual_delivery_days")
    promised_days = F.datediff(ESTIMATED_DELIVERY_AT, PURCHASED_AT)
    orders = shop.with_customer(
        shop.delivered_orders.filter((actual_days >= 0) & (promised_days >= 0))
    )
    histogram = orders.groupBy(
        normalize_state("customer_state").alias("state"), actual_days.alias("days")
    ).agg(
        F.count("*").alias("orders"),
        F.sum(promised_days).alias("promised"),
        F.sum("is_late").alias("late"),
    )
    cumulative_orders = F.sum("orders").over(
        Window.partitionBy("state").orderBy("days")
    )
    order_count = F.sum("orders")
    return (
        histogram.filter(F.col("state").isNotNull())
        .withColumn(
            "is_safe",
            cumulative_orders * 100 >= total_of("orders", "state") * service_level_pct,
        )
        .groupBy(F.col("state").alias("customer_state"))
        .agg(
            order_count.alias("order_count"),
            ratio(F.sum("promised"), order_count).alias("avg_promised_days"),
            ratio(F.sum(F.col("days") * F.col("orders")), order_count).alias(
                "avg_delivery_days"
            ),
            percent(order_count - F.sum("late"), order_count).alias("kept_pct"),
            F.min(F.when(F.col("is_safe"), F.col("days"))).alias("safe_promise_days"),
        )
    )


def daily_backlog(shop: Shop) -> DataFrame:
    """Return event counts and the end-of-day backlog for every day from the first purchase to the last milestone.

    Every order counts as ``placed`` once, under a null day if it has no purchase time. It counts as ``untraced``, and
    is excluded from the backlog, if it was lost or its milestones are missing or out of order for its status.
    The backlog is a running sum of daily changes, which avoids a range join between orders and days.
    """
    placed_at, dispatched_at, delivered_at = map(
        F.col, (PURCHASED_AT, SHIPPED_AT, DELIVERED_AT)
    )
    is_complete = is_delivered() & dispatched_at.between(placed_at, delivered_at)
    is_open = (
        is_in_transit()
        & delivered_at.isNull()
        & (F.coalesce(dispatched_at, placed_at) >= placed_at)
    )
    is_traced = is_true(is_complete | is_open)
    events = {
        "placed": (placed_at, F.lit(True)),
        "untraced": (placed_at, ~is_traced),
        "dispatched": (dispatched_at, is_traced & dispatched_at.isNotNull()),
        "delivered": (delivered_at, is_traced & delivered_at.isNotNull()),
    }
    event_structs = (
        F.when(
            condition,
            F.struct(F.lit(name).alias("event"), timestamp.cast("date").alias("day")),
        )
        for name, (timestamp, condition) in events.items()
    )
    daily_counts = (
        shop.orders.select(F.inline(F.array_compact(F.array(*event_structs))))
        .groupBy("day")
        .agg(*(F.count_if(F.col("event") == name).alias(name) for name in events))
    )
    day_window = Window.orderBy("day")
    running_totals = {name: F.sum(name).over(day_window) for name in events}
    fill_dates = F.sequence(
        "day", F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")
    )
    backlog = {
        "awaiting_dispatch": running_totals["placed"]
        - running_totals["untraced"]
        - running_totals["dispatched"],
        "with_carrier": running_totals["dispatched"] - running_totals["delivered"],
    }
    date_ranges = daily_counts.withColumns({"days": fill_dates, **backlog}).drop("day")
    return date_ranges.select(
        "*", F.posexplode_outer("days").alias("days_later", "day")
    ).select(
        "day",
        *(
            F.when(F.col("days_later") > 0, 0).otherwise(F.col(name)).alias(name)
            for name in events
        ),
        *backlog,
    )
