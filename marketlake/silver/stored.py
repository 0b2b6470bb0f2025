"""Shared entry point used by all jobs to read the stored silver tables.

Orders are partitioned by their purchase month as of the initial write. Later exports are
appended to a separate change log, which is merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.operators.merge import KeyedTable
from marketlake.silver.cleaning import SILVER_SCHEMAS
from marketlake.sources.catalog import (
    BIGINT,
    TEXT,
    TIMESTAMP,
    UPDATE_VERSION_COLUMNS,
    build_schema,
    get_column_types,
)
from marketlake.sources.lake import Lake
from marketlake.sources.tables import LazyTables, Tables, select_schema_columns

ORDERS = "shop_orders"
PARTITION_COLUMN = "filed_under"

_ORDERS_SCHEMA = build_schema(
    **get_column_types(SILVER_SCHEMAS[ORDERS]),
    update_id=BIGINT,
    exported_at=TIMESTAMP,
    filed_under=TEXT,
)


def get_orders_table(lake: Lake) -> KeyedTable:
    """Return the silver orders table. ``update_id`` and ``exported_at`` are null for orders with no updates."""
    return KeyedTable(
        lake.spark,
        lake.silver.path(ORDERS),
        _ORDERS_SCHEMA,
        "order_id",
        UPDATE_VERSION_COLUMNS,
        PARTITION_COLUMN,
    )


def load_silver_tables(lake: Lake) -> Tables:
    """Lazily load the silver tables with their declared columns. Each must be fully written by first access."""

    def load_table(name: str) -> DataFrame:
        lake.silver.require([name])
        df = (
            get_orders_table(lake).read()
            if name == ORDERS
            else lake.silver.read(name, SILVER_SCHEMAS[name])
        )
        return select_schema_columns(df, SILVER_SCHEMAS[name])

    return LazyTables(SILVER_SCHEMAS, load_table)
