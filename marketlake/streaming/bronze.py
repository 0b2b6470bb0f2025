"""Streaming ingestion of raw CSV files into the bronze tables.

Each micro-batch writes one ``batch=N`` partition per table and overwrites it on retry. Once all are written,
it records them in a manifest. Recorded partitions are immutable, so downstream jobs can stream the manifest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.parsing import is_full_match
from marketlake.operators.frames import create_literal_df, sum_by, union_all
from marketlake.plans.bronze import write_bronze
from marketlake.sources import storage
from marketlake.sources.catalog import BIGINT, SOURCE_TABLES, TEXT, build_schema
from marketlake.sources.csv_fields import PARSE_ERROR_COLUMN, PARSE_ERROR_SCHEMA
from marketlake.sources.delivery import (
    DATASET_NAME_PATTERNS,
    CsvSource,
    FileCsvSource,
    PackedCsvSource,
)
from marketlake.sources.lake import Lake
from marketlake.sources.tables import export_path
from marketlake.streaming import runner

COMPLETED_PARTS_TABLE = "bronze_arrivals"

_COMPLETED_PARTS_SCHEMA = build_schema(dataset=TEXT, file_count=BIGINT, part=TEXT)


def read_raw_stream(
    spark: SparkSession, folder: str, files_per_batch: int = runner.FILES_PER_BATCH
) -> DataFrame:
    """Return a stream of the CSV files arriving in a raw directory.

    If the directory contains ``csv_files.parquet``, stream its rows. Otherwise, list the files that
    ``open_csv_source`` would read, with each file's ``dataset`` and its path as ``file_id``.
    """
    if storage.exists(spark, export_path(folder, "csv_files")):
        return runner.read_export_stream(spark, folder, "csv_files", files_per_batch)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder, recursiveFileLookup=True)
    )
    root_depth = storage.qualify_path(spark, folder).rstrip("/").count("/")
    name = F.split_part("path", F.lit("/"), F.lit(root_depth + 2))
    matches = (
        F.when(is_full_match(name, pattern), dataset)
        for dataset, pattern in DATASET_NAME_PATTERNS.items()
    )
    dataset_col = F.explode(F.array_compact(F.array(*matches)))
    return file_stream.select(
        F.col("path").alias("file_id"), dataset_col.alias("dataset")
    )


def start_bronze_load(
    files: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start loading files from ``read_raw_stream`` into bronze. This job must be the layer's only writer."""
    state = runner.claim_layer(lake.bronze, lake.stream_state("bronze_load"))
    for path in (
        *map(lake.bronze.path, SOURCE_TABLES),
        lake.reports.path(COMPLETED_PARTS_TABLE),
    ):
        storage.mark_complete(lake.spark, path)
    return runner.start(files, partial(_load_batch, lake), state, interval)


def read_completed_parts_stream(
    lake: Lake, files_per_batch: int = runner.FILES_PER_BATCH
) -> DataFrame:
    """Stream one row per completed bronze partition, with its ``dataset`` and directory name (``part``)."""
    lake.reports.require([COMPLETED_PARTS_TABLE])
    reader = lake.spark.readStream.schema(_COMPLETED_PARTS_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(
        lake.reports.path(COMPLETED_PARTS_TABLE), recursiveFileLookup=True
    )


def _build_csv_source(files: DataFrame) -> CsvSource:
    if "csv_text" in files.columns:
        return PackedCsvSource(files)
    # Safe to collect: maxFilesPerTrigger bounds the number of paths.
    return FileCsvSource(
        files.sparkSession,
        dict(files.groupBy("dataset").agg(F.collect_list("file_id")).collect()),
    )


def _load_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    partition = f"batch={batch_id}"
    if storage.glob_paths(
        lake.spark, lake.reports.path(f"{COMPLETED_PARTS_TABLE}/{partition}/*.parquet")
    ):
        return
    files = batch.filter(F.col("dataset").isin(*SOURCE_TABLES))
    if counts := files.groupBy("dataset").count().collect():
        write_bronze(
            _build_csv_source(files),
            lake,
            [dataset for dataset, _ in counts],
            partition,
        )
        # The manifest rows go to a single file, so the batch is recorded atomically.
        manifest = create_literal_df(
            lake.spark,
            _COMPLETED_PARTS_SCHEMA.names,
            [(*row, partition) for row in counts],
        )
        lake.reports.write(
            f"{COMPLETED_PARTS_TABLE}/{partition}", manifest.to(_COMPLETED_PARTS_SCHEMA)
        )


def loaded_so_far(lake: Lake) -> DataFrame:
    """Count the files, stored records and malformed records of each dataset that has received a file."""
    manifest = lake.reports.read(COMPLETED_PARTS_TABLE, _COMPLETED_PARTS_SCHEMA)
    metric_dfs = [manifest.select("dataset", "file_count", F.lit(0), F.lit(0))]
    is_malformed = F.col(f"{PARSE_ERROR_COLUMN}.reason").isNotNull()
    for dataset in SOURCE_TABLES:
        records = lake.bronze.read(
            dataset, build_schema(**{PARSE_ERROR_COLUMN: PARSE_ERROR_SCHEMA})
        )
        metric_dfs.append(
            records.select(F.lit(dataset), F.lit(0), F.lit(1), is_malformed.cast("int"))
        )
    columns = ("dataset", "file_count", "row_count", "malformed_records")
    return sum_by(union_all(df.toDF(*columns) for df in metric_dfs), "dataset")
