"""Write the silver orders table and upsert later exports into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label
from marketlake.functions.orders import PURCHASED_AT
from marketlake.silver.cleaning import CLEANING_SPECS, with_delays
from marketlake.silver.stored import PARTITION_COLUMN, ORDERS, get_orders_table
from marketlake.sources.lake import Lake


def with_partition_month(orders_df: DataFrame) -> DataFrame:
    """Add the purchase month partition column, which determines where a new order is stored."""
    return orders_df.withColumn(
        PARTITION_COLUMN, F.coalesce(month_label(PURCHASED_AT), F.lit("undated"))
    )


def write_orders(orders_df: DataFrame, lake: Lake) -> None:
    """Overwrite the silver orders table with cleaned orders."""
    lake.silver.write(
        ORDERS, with_partition_month(orders_df), partition_by=PARTITION_COLUMN
    )


def filter_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Keep the updates where both keys are non-null, and add their partition month."""
    return with_partition_month(updates_df.filter(CLEANING_SPECS[ORDERS].has_keys()))


def merge_updates(updates_df: DataFrame, lake: Lake) -> None:
    """Upsert full-row updates into the orders table. An older export never overwrites a newer one."""
    get_orders_table(lake).merge(with_delays(filter_valid_updates(updates_df)))


def read_current_orders(lake: Lake) -> DataFrame:
    """Read the current orders with their silver columns and the ``update_id`` of the last update applied to each."""
    return get_orders_table(lake).read().drop("exported_at", PARTITION_COLUMN)
