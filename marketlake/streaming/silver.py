"""Streaming job that cleans the bronze stream's output into the nine silver tables.

The job reads the bronze manifest of completed partitions, so the two jobs can stop, resume and be scheduled
independently. Each micro-batch writes one ``batch=N`` partition per table and overwrites it on retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.exact import amount, cents
from marketlake.operators.frames import sum_by, union_all, with_placeholder_rows
from marketlake.plans.orders import with_partition_month
from marketlake.silver.cleaning import CLEANING_SPECS
from marketlake.silver.stored import ORDERS, get_orders_table, load_silver_tables
from marketlake.sources import storage
from marketlake.sources.catalog import (
    BIGINT,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    TEXT,
    build_schema,
)
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize, scratch_scope
from marketlake.streaming import bronze, runner
from marketlake.threads import run_concurrently

# Columns summed as control totals to verify that cleaning neither dropped nor duplicated values.
CONTROL_COLUMNS = {
    "shop_orders": "is_late",
    "order_items": "freight_value",
    "order_payments": "payment_value",
    "order_reviews": "review_score",
    "products": "product_weight_g",
}


def start_silver_load(
    lake: Lake,
    interval: str | None = None,
    files_per_batch: int = runner.FILES_PER_BATCH,
) -> StreamingQuery:
    """Start loading streamed bronze partitions into silver. This job must be the silver layer's only writer."""
    manifest_stream = bronze.read_completed_parts_stream(lake, files_per_batch)
    state = runner.claim_layer(lake.silver, lake.stream_state("silver_load"))
    for table in SOURCE_TABLES:
        storage.mark_complete(lake.spark, lake.silver.path(table))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Safe to collect: maxFilesPerTrigger bounds the number of partition names.
        parts_by_table = batch.groupBy("dataset").agg(F.collect_set("part")).collect()
        with scratch_scope(lake.spark):
            run_concurrently(
                lake.spark,
                *(
                    partial(_write_silver_batch, lake, table, parts, batch_id)
                    for table, parts in parts_by_table
                ),
            )

    return runner.start(manifest_stream, process_batch, state, interval)


def _write_silver_batch(
    lake: Lake, table: str, parts: Sequence[str], batch_id: int
) -> None:
    partition_paths = [lake.bronze.path(f"{table}/{part}") for part in parts]
    batch = CLEANING_SPECS[table].apply(
        lake.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(*partition_paths)
    )
    if table == ORDERS:
        get_orders_table(lake).append_new(with_partition_month(batch))
        return
    if (key := CLEANING_SPECS[table].key) and batch_id > 0:
        # Materialize the batch so Spark knows its size and can broadcast a small one instead of shuffling the table.
        batch = materialize(batch, "arrivals")
        existing = lake.silver.read(
            table, build_schema(**{key: TEXT}, batch=BIGINT)
        ).filter(F.col("batch") < batch_id)
        join_condition = F.col(key).eqNullSafe(F.col("_stored"))
        duplicate_keys = existing.select(F.col(key).alias("_stored")).join(
            batch, join_condition, "left_semi"
        )
        batch = batch.join(duplicate_keys, join_condition, "left_anti")
    lake.silver.write(f"{table}/batch={batch_id}", batch)


def summarize_silver_load(lake: Lake) -> DataFrame:
    """Return bronze and silver row counts for each dataset, plus its control total where one is defined."""
    bronze_tables = lake.bronze.tables(SOURCE_SCHEMAS)
    silver_tables = load_silver_tables(lake)
    metric_dfs = []
    for table in SOURCE_TABLES:
        control_value = (
            cents(F.col(CONTROL_COLUMNS[table]).cast("double"))
            if table in CONTROL_COLUMNS
            else F.lit(0)
        )
        metric_dfs.append(
            bronze_tables[table].select(F.lit(table), F.lit(1), F.lit(0), F.lit(0))
        )
        metric_dfs.append(
            silver_tables[table].select(F.lit(table), F.lit(0), F.lit(1), control_value)
        )
    metrics = union_all(
        df.toDF("dataset", "bronze_rows", "silver_rows", "control") for df in metric_dfs
    )
    return sum_by(
        with_placeholder_rows(metrics, "dataset", SOURCE_TABLES).fillna(0), "dataset"
    ).select(
        "dataset",
        "bronze_rows",
        "silver_rows",
        F.when(F.col("dataset").isin(*CONTROL_COLUMNS), amount("control")).alias(
            "control_total"
        ),
    )
