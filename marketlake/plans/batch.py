"""End-to-end batch pipeline from raw CSV files to bronze, silver and the gold marts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.frames import union_all
from marketlake.operators.profiling import count_table_rows
from marketlake.plans.bronze import (
    load_bronze,
    require_all_datasets,
    read_bronze_tables,
)
from marketlake.plans.gold import build_gold
from marketlake.plans.marts import MARTS
from marketlake.plans.silver import build_silver
from marketlake.sources.delivery import open_csv_source
from marketlake.sources.lake import Lake

LAYERS = ("bronze", "silver", "gold")

log = logging.getLogger(__name__)


class LayerFailedError(RuntimeError):
    """Raised when a layer fails to build. Upstream layers are complete and downstream layers were not started."""

    def __init__(self, layer: str, cause: Exception):
        super().__init__(f"the {layer} layer failed: {cause}")
        self.layer = layer


def run_batch(
    spark: SparkSession,
    raw_folder: str | None,
    output_folder: str,
    start_at: str = "bronze",
    marts: Sequence[str] = tuple(MARTS),
    accept_incomplete: bool = False,
) -> DataFrame:
    """Build the layers from ``start_at`` onward, each from the stored output of the previous layer.

    These layers are overwritten; upstream layers are only read, and ``raw_folder`` is required only for bronze.
    A source with a missing dataset is rejected before anything is written, unless ``accept_incomplete`` is set,
    in which case that table is empty. Returns the ``layer``, ``dataset`` and ``row_count`` of each table written.
    """
    if start_at not in LAYERS:
        raise ValueError(
            f"start_at must be one of {', '.join(LAYERS)}, not {start_at!r}"
        )
    if start_at == "bronze" and raw_folder is None:
        raise ValueError("the bronze layer needs a raw folder")
    if not marts or not set(marts) <= set(MARTS):
        raise ValueError(f"marts must be among {', '.join(MARTS)}, not {list(marts)}")

    lake = Lake(spark, output_folder)
    steps = {
        "bronze": lambda: _run_bronze(lake, raw_folder, accept_incomplete),
        "silver": lambda: _run_silver(lake),
        "gold": lambda: _run_gold(lake, list(dict.fromkeys(marts))),
    }
    row_count_dfs = []
    for layer in LAYERS[LAYERS.index(start_at) :]:
        log.info("building the %s layer in %s", layer, lake.root)
        try:
            row_count_dfs.append(steps[layer]().toDF("layer", "dataset", "row_count"))
        except Exception as error:
            raise LayerFailedError(layer, error) from error
    return union_all(row_count_dfs)


def _run_bronze(lake: Lake, raw_folder: str, accept_incomplete: bool) -> DataFrame:
    source = open_csv_source(lake.spark, raw_folder)
    if not accept_incomplete:
        require_all_datasets(source.file_counts())
    return count_table_rows(load_bronze(source, lake)).select(F.lit("bronze"), "*")


def _run_silver(lake: Lake) -> DataFrame:
    return build_silver(read_bronze_tables(lake), lake).select(
        F.lit("silver"), "table_name", "rows_out"
    )


def _run_gold(lake: Lake, marts: Sequence[str]) -> DataFrame:
    return build_gold(lake, marts).select(
        F.concat(F.lit("gold/"), "mart"), "dataset", "row_count"
    )
