"""Revenue bridge showing how order updates restate previously reported revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label
from marketlake.functions.exact import amount
from marketlake.functions.orders import PURCHASED_AT, revenue_segment
from marketlake.operators.duplicates import deduplicate_by_key
from marketlake.silver.cleaning import CLEANING_SPECS
from marketlake.silver.shop import Shop
from marketlake.silver.totals import aggregate_order_lines
from marketlake.sources.catalog import UPDATE_VERSION_COLUMNS


def _booked_orders(orders: DataFrame, output_col: str) -> DataFrame:
    """Return each order's booking month and revenue segment as a struct named ``output_col``."""
    booking = F.struct(
        month_label(PURCHASED_AT).alias("month"), revenue_segment().alias("segment")
    )
    return orders.select("order_id", booking.alias(output_col))


def build_revenue_bridge(shop: Shop, updates: DataFrame) -> DataFrame:
    """Compute opening revenue, movements caused by ``updates``, and closing revenue by purchase month and segment.

    An order counts as moved if its latest update changes its segment or month, or if it appears only in the updates.
    """
    latest_updates = deduplicate_by_key(
        updates.filter(CLEANING_SPECS["shop_orders"].has_keys()),
        "order_id",
        *UPDATE_VERSION_COLUMNS,
    )
    entries = (
        aggregate_order_lines(shop.lines, "order_id")
        .join(_booked_orders(shop.orders, "before"), "order_id", "left")
        .join(_booked_orders(latest_updates, "after"), "order_id", "left")
        .withColumn("after", F.coalesce("after", "before"))
        .withColumn("has_moved", ~F.col("after").eqNullSafe(F.col("before")))
        .unpivot(["price_cents", "has_moved"], ["before", "after"], "side", "booking")
        .filter(F.col("booking.segment").isNotNull())
    )

    def sum_revenue_if(condition: Column) -> Column:
        return amount(F.zeroifnull(F.sum(F.when(condition, F.col("price_cents")))))

    is_before = F.col("side") == "before"
    has_moved = F.col("has_moved")
    return entries.groupBy("booking.month", "booking.segment").agg(
        sum_revenue_if(is_before).alias("opening_revenue"),
        sum_revenue_if(~is_before & has_moved).alias("moved_in"),
        sum_revenue_if(is_before & has_moved).alias("moved_out"),
        sum_revenue_if(~is_before).alias("closing_revenue"),
    )
