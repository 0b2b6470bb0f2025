"""Streaming jobs that maintain the silver orders and order status tables, each with one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.orders import revenue_segment
from marketlake.operators.merge import KeyedTable
from marketlake.plans.orders import filter_valid_updates, with_partition_month
from marketlake.silver.cleaning import CLEANING_SPECS
from marketlake.silver.stored import PARTITION_COLUMN, ORDERS, get_orders_table
from marketlake.sources.catalog import (
    BIGINT,
    TEXT,
    TIMESTAMP,
    UPDATE_VERSION_COLUMNS,
    build_schema,
)
from marketlake.sources.lake import Lake
from marketlake.streaming import runner

_STATUS_SCHEMA = build_schema(
    order_id=TEXT,
    update_id=BIGINT,
    exported_at=TIMESTAMP,
    order_status=TEXT,
    segment=TEXT,
    filed_under=TEXT,
)


def start_silver_orders(
    orders: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Clean a stream of exported orders and append them to silver, dropping duplicates however late they arrive."""

    def append_batch(batch: DataFrame, _batch_id: int) -> None:
        get_orders_table(lake).append_new(
            with_partition_month(CLEANING_SPECS[ORDERS].apply(batch))
        )

    get_orders_table(lake).prepare()
    return runner.start(
        orders, append_batch, lake.stream_state("silver_orders"), interval
    )


def get_status_table(lake: Lake) -> KeyedTable:
    """Return the table of each order's latest status and revenue segment, with the source update's version."""
    path = lake.silver.path("order_status")
    return KeyedTable(
        lake.spark,
        path,
        _STATUS_SCHEMA,
        "order_id",
        UPDATE_VERSION_COLUMNS,
        PARTITION_COLUMN,
    )


def start_order_status(
    updates: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of order updates into the status table. Updates may arrive out of order."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        get_status_table(lake).merge(
            filter_valid_updates(batch).withColumn("segment", revenue_segment())
        )

    get_status_table(lake).prepare()
    return runner.start(
        updates, upsert_batch, lake.stream_state("order_status"), interval
    )
