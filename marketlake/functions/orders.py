"""Business rules based on order status and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.labels import map_code_to_label

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Order statuses by revenue segment. Revenue is recognised on delivery.
SEGMENT_STATUSES = {
    "delivered": ("delivered",),
    "in_transit": ("created", "approved", "processing", "invoiced", "shipped"),
    "excluded": ("canceled", "unavailable"),
}
ORDER_STATUSES = tuple(
    status for statuses in SEGMENT_STATUSES.values() for status in statuses
)

LONG_DELIVERY_DAYS = 60


def revenue_segment() -> Column:
    """Return the order's revenue segment, or null if its status is unknown."""
    return map_code_to_label("order_status", SEGMENT_STATUSES)


def is_delivered() -> Column:
    """Return whether the order status is exactly ``delivered``."""
    return F.col("order_status") == "delivered"


def is_in_transit() -> Column:
    """Return whether the order status is in the ``in_transit`` segment."""
    return F.col("order_status").isin(*SEGMENT_STATUSES["in_transit"])


def is_revenue_eligible() -> Column:
    """Return whether the order status is outside the ``excluded`` segment, or null if the status is null."""
    return ~F.col("order_status").isin(*SEGMENT_STATUSES["excluded"])


def delivery_days() -> Column:
    """Return the number of calendar days from purchase to delivery."""
    return F.datediff(DELIVERED_AT, PURCHASED_AT)


def delivery_delay_days() -> Column:
    """Return the number of calendar days from estimated to actual delivery, negative for early deliveries."""
    return F.datediff(DELIVERED_AT, ESTIMATED_DELIVERY_AT)


def is_late_by_timestamp() -> Column:
    """Return whether delivery was after the estimated timestamp, even on the same day, or null if either is null."""
    return F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)
