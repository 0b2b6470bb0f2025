"""Silver to gold: write the marts from the stored silver tables. No mart depends on another."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators.frames import union_all, with_placeholder_rows
from marketlake.plans.facts import build_facts
from marketlake.plans.marts import (
    MARTS,
    UNAFFECTED_BY_ORDERS,
    DataSet,
    with_shared_totals,
)
from marketlake.plans.orders import merge_updates
from marketlake.silver.shop import Shop
from marketlake.sources import storage
from marketlake.sources.lake import Lake, Layer
from marketlake.sources.scratch import scratch_scope
from marketlake.sources.tables import Tables
from marketlake.threads import run_concurrently


def get_required_silver_tables(marts: Iterable[str]) -> list[str]:
    """Return the names of the silver tables that the marts read."""
    return sorted({table for mart in marts for table in MARTS[mart].needs})


def build_mart(
    lake: Lake, mart: str, keep: Collection[str] = (), facts: Tables | None = None
) -> DataFrame:
    """Overwrite the datasets of one mart, regardless of its previous state.

    Datasets in ``keep`` are skipped, unless they are incomplete or the mart's last build did not finish.
    The mart builds its own fact tables unless up-to-date ``facts`` are provided.
    Returns the ``row_count`` and exact ``control_total`` of each ``dataset``, read back from storage.
    """
    lake.silver.require(MARTS[mart].needs)
    layer = lake.gold(mart)
    reusable = () if storage.has_progress_marker(lake.spark, layer.folder) else keep

    def write_dataset(dataset: DataSet) -> None:
        is_current = dataset.name in reusable and storage.is_complete(
            lake.spark, layer.path(dataset.name)
        )
        if not is_current:
            layer.write(dataset.name, dataset.rows)

    with scratch_scope(lake.spark):
        facts = build_facts(lake, MARTS[mart].facts) if facts is None else facts
        datasets = MARTS[mart].datasets(Shop.from_silver(lake), facts)
        with layer.rebuilding():
            run_concurrently(
                lake.spark, *(partial(write_dataset, dataset) for dataset in datasets)
            )
    # A shared scan parses the file path of every row, which is only worthwhile for the summary datasets.
    scan_groups = [[dataset] for dataset in datasets if dataset.is_detailed]
    scan_groups.append([dataset for dataset in datasets if not dataset.is_detailed])
    control_dfs = (_read_control_values(layer, group) for group in scan_groups if group)
    return (
        with_placeholder_rows(
            union_all(control_dfs), "dataset", (dataset.name for dataset in datasets)
        )
        .groupBy("dataset")
        .agg(
            F.count("is_row").alias("row_count"),
            F.zeroifnull(F.sum("control")).alias("control_total"),
        )
    )


def _read_control_values(layer: Layer, datasets: Sequence[DataSet]) -> DataFrame:
    """Read the ``dataset`` name and ``control`` value of every stored row of the datasets in a single scan."""
    fields = {
        dataset.control_column: dataset.rows.schema[dataset.control_column]
        for dataset in datasets
    }
    reader = layer.spark.read.schema(StructType(list(fields.values())))
    df = reader.parquet(*(layer.path(dataset.name) for dataset in datasets))
    folder_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    dataset_name = folder_name if len(datasets) > 1 else F.lit(datasets[0].name)
    control_exprs = (
        F.when(
            F.col("dataset") == dataset.name,
            F.col(dataset.control_column).cast("decimal(38,2)"),
        )
        for dataset in datasets
    )
    tagged_df = df.withColumn("dataset", dataset_name)
    return tagged_df.select(
        "dataset",
        F.lit(True).alias("is_row"),
        F.coalesce(*control_exprs).alias("control"),
    )


def build_gold(
    lake: Lake,
    marts: Sequence[str] = tuple(MARTS),
    keep: Collection[str] = (),
    *,
    reuse_facts: bool = False,
) -> DataFrame:
    """Build the marts concurrently, writing none unless silver is complete for all. Returns their control totals.

    The marts share fact tables. With ``reuse_facts``, those of a previous build are reused where still up to date.
    """
    lake.silver.require(get_required_silver_tables(marts))

    def run_mart(mart: str, facts: Tables) -> DataFrame:
        return build_mart(lake, mart, keep, facts).select(
            F.lit(mart).alias("mart"), "*"
        )

    with scratch_scope(lake.spark):
        facts = build_facts(
            lake,
            (name for mart in marts for name in MARTS[mart].facts),
            reuse=reuse_facts,
        )
        facts = with_shared_totals(Shop.from_silver(lake), facts, marts, keep)
        return union_all(
            run_concurrently(
                lake.spark, *(partial(run_mart, mart, facts) for mart in marts)
            )
        )


def refresh_gold(
    updates_df: DataFrame, lake: Lake, marts: Sequence[str] = tuple(MARTS)
) -> DataFrame:
    """Upsert order updates into silver and rebuild the datasets that depend on orders.

    The result matches a full rebuild. Both steps are idempotent, even if interrupted. Returns the control totals.
    """
    lake.silver.require(get_required_silver_tables(marts))
    merge_updates(updates_df, lake)
    return build_gold(lake, marts, keep=UNAFFECTED_BY_ORDERS, reuse_facts=True)
