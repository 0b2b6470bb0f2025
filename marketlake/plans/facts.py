"""Fact tables that persist the marts' large joins, so a refresh recomputes them only for changed orders.

Each fact row depends on exactly one order ID, and a merge only appends to the orders change log.
So as long as silver still consists of the files that a fact table was built from,
its rows are up to date for every order that is not in that log.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.accounting.revenue import segmented_lines
from marketlake.logistics.delivery import outcome_columns
from marketlake.marketing.facts import order_facts
from marketlake.silver.cleaning import SILVER_SCHEMAS
from marketlake.silver.shop import Shop
from marketlake.silver.stored import ORDERS, get_orders_table, load_silver_tables
from marketlake.sources import storage
from marketlake.sources.lake import Lake, Layer
from marketlake.sources.scratch import materialize, create_scratch_dir
from marketlake.sources.tables import Tables
from marketlake.threads import run_concurrently

LINE_FACTS, ORDER_FACTS = "lines", "orders"

# Caps the broadcast hashes of changed orders and their customers. Above this limit, fact tables are fully rebuilt.
MAX_BROADCAST_ORDERS = 2_000_000


class FactTable(NamedTuple):
    """A fact table's silver dependencies and the function that derives it."""

    needs: tuple[str, ...]
    derive: Callable[[Shop], DataFrame]


FACT_TABLES = {
    LINE_FACTS: FactTable(
        (ORDERS, "order_items"), lambda shop: segmented_lines(shop, *outcome_columns())
    ),
    ORDER_FACTS: FactTable(
        (
            ORDERS,
            "order_items",
            "order_payments",
            "order_reviews",
            "customers",
            "products",
            "category_translation",
        ),
        lambda shop: order_facts(shop, shop.orders, *outcome_columns()),
    ),
}


def build_facts(lake: Lake, names: Iterable[str], *, reuse: bool = False) -> Tables:
    """Build the named fact tables from the current silver layer.

    Stored tables are overwritten, unless ``reuse`` is set and they still match silver. In that case the rows of
    changed orders are replaced in a scratch copy, so an interrupted job leaves the stored tables valid.
    """
    names = sorted(set(names))
    reusable = [name for name in names if reuse and _is_up_to_date(lake, name)]
    changed_hashes_df = _read_changed_order_hashes(lake) if reusable else None
    changed_shop = (
        None
        if changed_hashes_df is None
        else _load_shop_for_changed_orders(lake, changed_hashes_df, reusable)
    )

    def build_table(name: str) -> DataFrame:
        if changed_hashes_df is None or name not in reusable:
            return _rebuild_fact_table(lake, name)
        return _update_fact_table(lake, name, changed_hashes_df, changed_shop)

    return dict(
        zip(
            names,
            run_concurrently(
                lake.spark, *(partial(build_table, name) for name in names)
            ),
            strict=True,
        )
    )


def _rebuild_fact_table(lake: Lake, name: str) -> DataFrame:
    # List the files first, so a silver file added during the build is never recorded as included.
    source_files = _list_silver_files(lake, name)
    fact_df = lake.facts.write(name, FACT_TABLES[name].derive(Shop.from_silver(lake)))
    storage.mark_complete(lake.spark, _lineage_marker_path(lake, name, source_files))
    return fact_df


def _load_shop_for_changed_orders(
    lake: Lake, changed_hashes_df: DataFrame, names: Iterable[str]
) -> Shop:
    """Load the fact tables' silver inputs for the changed orders, materializing rows that are used more than once."""
    silver = load_silver_tables(lake)
    usage_counts = Counter(table for name in names for table in FACT_TABLES[name].needs)
    # Unlike a semi-join, a filter is pushed below the merge with the change log, so other orders are never shuffled.
    orders_df = materialize(
        silver[ORDERS].filter(
            F.xxhash64("order_id").isin(F.broadcast(changed_hashes_df))
        ),
        "changed-rows",
    )

    def filter_to_changed_orders(table: str) -> DataFrame:
        if table == ORDERS:
            return orders_df
        df = silver[table]
        if table == "customers":
            return _join_on_key_hash(
                df,
                "customer_id",
                _distinct_key_hashes(orders_df, "customer_id"),
                "left_semi",
            )
        if "order_id" not in df.columns:
            return df
        df = _join_on_key_hash(df, "order_id", changed_hashes_df, "left_semi")
        return materialize(df, "changed-rows") if usage_counts[table] > 1 else df

    return Shop(
        {table: filter_to_changed_orders(table) for table in usage_counts},
        already_clean=True,
    )


def _update_fact_table(
    lake: Lake, name: str, changed_hashes_df: DataFrame, changed_shop: Shop
) -> DataFrame:
    """Recompute the changed orders' rows in a scratch copy. A hash collision only recomputes an extra order."""
    recomputed_df = FACT_TABLES[name].derive(changed_shop)
    unchanged_df = _join_on_key_hash(
        lake.facts.read(name, recomputed_df.schema),
        "order_id",
        changed_hashes_df,
        "left_anti",
    )
    return Layer(lake.spark, create_scratch_dir(lake.spark, "facts")).write(
        name, unchanged_df.unionByName(recomputed_df)
    )


def _distinct_key_hashes(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.xxhash64(key).alias("_hash")).distinct()


def _join_on_key_hash(
    rows: DataFrame, key: str, hashes_df: DataFrame, how: str
) -> DataFrame:
    return rows.join(F.broadcast(hashes_df), F.xxhash64(key) == F.col("_hash"), how)


def _read_changed_order_hashes(lake: Lake) -> DataFrame | None:
    """Return the hashes of the order IDs in the change log, or None if there are too many to broadcast."""
    hashes_df = materialize(
        _distinct_key_hashes(get_orders_table(lake).changed_keys(), "order_id"),
        "changed-orders",
    )
    return hashes_df if hashes_df.count() <= MAX_BROADCAST_ORDERS else None


def _is_up_to_date(lake: Lake, name: str) -> bool:
    if not storage.is_complete(lake.spark, lake.facts.path(name)):
        return False
    return storage.is_complete(
        lake.spark, _lineage_marker_path(lake, name, _list_silver_files(lake, name))
    )


def _lineage_marker_path(lake: Lake, name: str, source_files: list[str]) -> str:
    """Return a marker path derived from a hash of the file names of a fact table and its sources."""
    digest = hashlib.sha256(
        "\n".join([*source_files, *_list_data_files(lake.facts, name)]).encode()
    ).hexdigest()
    return f"{lake.facts.path(name)}/_origin/{digest}"


def _list_silver_files(lake: Lake, name: str) -> list[str]:
    return [
        file
        for table in FACT_TABLES[name].needs
        for file in _list_data_files(lake.silver, table)
    ]


def _list_data_files(layer: Layer, dataset: str) -> list[str]:
    """List a table's data file names, excluding its change log. Spark generates new file names on every write."""
    paths = layer.read(dataset, StructType()).inputFiles()
    return sorted(f"{dataset}/{path.rpartition('/')[2]}" for path in paths)
