"""Helpers for reading exports as streams and running ``foreachBatch`` jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.sources import storage
from marketlake.sources.catalog import SCHEMAS
from marketlake.sources.lake import Layer
from marketlake.sources.tables import export_path

FILES_PER_BATCH = 10_000


def read_export_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read an exported table as a file stream with its declared schema."""
    # Spark streams from a directory or a glob. Wrapping the name in a glob also supports single-file tables.
    pattern = export_path(folder, f"{{{table}}}")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def claim_layer(layer: Layer, state: Layer) -> Layer:
    """Claim a layer for an appending job and return the job's ``state``. Raise if another job wrote the layer."""
    if not storage.exists(state.spark, state.folder):
        if storage.exists(layer.spark, layer.folder):
            raise FileExistsError(
                f"{layer.folder} was not written by this stream, which cannot append to it"
            )
        storage.mark_complete(state.spark, state.folder)
    return state


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    state: Layer,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval``. If it is None, process available data and stop."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", state.path("progress")
    )
    return writer.trigger(**trigger).start()
