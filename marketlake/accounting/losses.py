"""Lost (canceled or unavailable) orders: counts, last fulfilment stage reached, and amounts paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label
from marketlake.functions.exact import amount
from marketlake.functions.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    is_revenue_eligible,
)
from marketlake.silver.shop import Shop
from marketlake.silver.totals import payment_totals


def lost_orders_by_month(shop: Shop) -> DataFrame:
    """Return total orders, lost orders by last stage reached, and the amount to refund for each purchase month."""
    is_lost = ~is_revenue_eligible()
    was_approved = F.isnotnull(APPROVED_AT)
    was_dispatched = F.isnotnull(SHIPPED_AT) | F.isnotnull(DELIVERED_AT)
    return (
        shop.orders.join(payment_totals(shop.payments), "order_id", "left")
        .groupBy(month_label(PURCHASED_AT).alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_lost).alias("lost_orders"),
            (F.count_if(is_lost) * 100 / F.count("*")).alias("lost_pct"),
            F.count_if(is_lost & ~was_dispatched & ~was_approved).alias(
                "lost_before_approval"
            ),
            F.count_if(is_lost & ~was_dispatched & was_approved).alias(
                "lost_before_dispatch"
            ),
            F.count_if(is_lost & was_dispatched).alias("lost_after_dispatch"),
            amount(F.zeroifnull(F.sum(F.when(is_lost, F.col("paid_cents"))))).alias(
                "paid_on_lost"
            ),
        )
    )
