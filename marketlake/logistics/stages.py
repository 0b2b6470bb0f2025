"""Delivery time broken down by stage: payment approval, seller dispatch and carrier transport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label, seconds_between
from marketlake.functions.exact import percent
from marketlake.functions.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from marketlake.operators.joins import join_dimension
from marketlake.silver.shop import Shop

SECONDS_PER_DAY = 86_400

# Start and end timestamp columns for each stage.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "dispatch": (APPROVED_AT, SHIPPED_AT),
    "transport": (SHIPPED_AT, DELIVERED_AT),
}


def stage_times(shop: Shop) -> DataFrame:
    """Compute the average duration of each stage in days, by purchase month and ``is_late``.

    Only delivered orders whose four timestamps are non-null and in chronological order are included,
    so the stage averages add up to the average delivery time.
    """
    valid_orders = shop.delivered_orders
    for start, end in STAGES.values():
        valid_orders = valid_orders.filter(F.col(start) <= F.col(end))
    avg_durations = (
        (F.avg(seconds_between(start, end)) / SECONDS_PER_DAY).alias(
            f"avg_{stage}_days"
        )
        for stage, (start, end) in STAGES.items()
    )
    month = month_label(PURCHASED_AT).alias("month")
    return valid_orders.groupBy(month, "is_late").agg(
        F.count("*").alias("order_count"), *avg_durations
    )


def compute_seller_dispatch_metrics(shop: Shop) -> DataFrame:
    """Count shipments, late dispatches to the carrier and late deliveries per seller.

    A shipment is one seller's part of one delivered order. It is included if the order has a carrier
    handoff timestamp and at least one line has a shipping deadline. If there are several, the latest applies.
    """
    deadlines = (
        shop.lines.dropna(subset=["seller_id", "shipping_limit_date"])
        .groupBy("order_id", "seller_id")
        .agg(F.max("shipping_limit_date").alias("deadline"))
    )
    shipments = join_dimension(
        deadlines,
        shop.delivered_orders.dropna(subset=[SHIPPED_AT]),
        "order_id",
        how="inner",
    )
    is_late_dispatch = F.col(SHIPPED_AT) > F.col("deadline")
    is_late_delivery = F.col("is_late") == 1
    return shipments.groupBy("seller_id").agg(
        F.count("*").alias("shipment_count"),
        F.count_if(is_late_dispatch).alias("late_dispatches"),
        percent(F.count_if(is_late_dispatch), F.count("*")).alias("late_dispatch_pct"),
        F.count_if(is_late_delivery).alias("late_deliveries"),
        F.count_if(is_late_dispatch & is_late_delivery).alias(
            "late_after_late_dispatch"
        ),
    )
