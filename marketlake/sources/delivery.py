"""Raw CSV sources, stored either as individual files in a folder or packed into a table."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.frames import union_all
from marketlake.sources import storage
from marketlake.sources.catalog import SOURCE_SCHEMAS, SOURCE_TABLES
from marketlake.sources.csv_records import (
    MAX_WHOLE_FILE_BYTES,
    read_csv_records,
    split_csv_texts,
)
from marketlake.sources.scratch import materialize
from marketlake.sources.tables import LazyTables, Tables, export_path, load_exports

# The keyword that identifies each dataset in a file or folder name.
DATASET_NAME_KEYWORDS = {table: table for table in SOURCE_TABLES} | {
    "shop_orders": "orders",
    "category_translation": "translation",
}

# Patterns matching the names of each dataset's CSV files and folders.
DATASET_NAME_PATTERNS = {
    dataset: rf"(?![._])(?=.*{keyword})(?:[^.]*|.*\.csv(?:\.gz)?)"
    for dataset, keyword in DATASET_NAME_KEYWORDS.items()
}


class CsvSource(Protocol):
    """A source of raw CSV files, grouped by dataset."""

    def file_counts(self) -> dict[str, int]:
        """Return the file count per source table, omitting tables with no files."""

    def records(self, datasets: Sequence[str]) -> DataFrame:
        """Return ``dataset``, ``file_id`` and ``raw_record`` for every record in the given datasets."""

    def records_by_dataset(self, datasets: Sequence[str]) -> Tables:
        """Return one DataFrame of raw records per dataset, each scanning only its own files."""


@dataclass(frozen=True)
class PackedCsvSource:
    """CSV files stored as rows of ``file_id``, ``dataset`` and ``csv_text`` to avoid the small files problem."""

    files: DataFrame

    def file_counts(self) -> dict[str, int]:
        """Return the file count per source table, omitting tables with no files."""
        source_files_df = self.files.select("dataset").filter(
            F.col("dataset").isin(*SOURCE_TABLES)
        )
        return dict(source_files_df.groupBy("dataset").count().collect())

    def records(self, datasets: Sequence[str]) -> DataFrame:
        """Return the raw records of the given datasets."""
        return split_csv_texts(self.files.filter(F.col("dataset").isin(*datasets)))

    def records_by_dataset(self, datasets: Sequence[str]) -> Tables:
        """Return each dataset's records, first partitioning the mixed table to scratch storage in a single pass."""
        records_df = materialize(
            self.records(datasets), "records", partition_by="dataset"
        )
        return {
            dataset: records_df.filter(F.col("dataset") == dataset)
            for dataset in datasets
        }


@dataclass(frozen=True)
class FileCsvSource:
    """A CSV source backed by file and folder paths, grouped by dataset."""

    spark: SparkSession
    paths: Mapping[str, Sequence[str]]
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES

    def file_counts(self) -> dict[str, int]:
        """Return the file count per source table, omitting tables with no files."""
        counts = {
            dataset: len(
                self.spark.read.text(list(paths), recursiveFileLookup=True).inputFiles()
            )
            for dataset, paths in self.paths.items()
        }
        return {dataset: count for dataset, count in counts.items() if count}

    def records(self, datasets: Sequence[str]) -> DataFrame:
        """Return the raw records of the given datasets."""
        return union_all(map(self._records_of, datasets))

    def records_by_dataset(self, datasets: Sequence[str]) -> Tables:
        """Return each dataset's records, read directly from its files."""
        return LazyTables(datasets, self._records_of)

    def _records_of(self, dataset: str) -> DataFrame:
        paths = self.paths.get(dataset, ())
        schema = SOURCE_SCHEMAS[dataset]
        return read_csv_records(
            self.spark, paths, schema, self.whole_file_bytes
        ).withColumn("dataset", F.lit(dataset))


def open_csv_source(spark: SparkSession, folder: str) -> CsvSource:
    """Open the CSV source in a raw data folder.

    Use ``csv_files.parquet`` if it exists. Otherwise, use the CSV files and folders
    named after a dataset, such as ``orders_2024.csv`` or ``order_items/``.
    """
    folder = folder.rstrip("/")
    if storage.exists(spark, export_path(folder, "csv_files")):
        return PackedCsvSource(load_exports(spark, folder)["csv_files"])
    entries = storage.glob_paths(spark, f"{folder}/*")
    paths = {
        dataset: [
            path for path in entries if re.fullmatch(pattern, path.rpartition("/")[2])
        ]
        for dataset, pattern in DATASET_NAME_PATTERNS.items()
    }
    if not any(paths.values()):
        raise FileNotFoundError(f"no CSV files of any data set in {folder}")
    return FileCsvSource(spark, paths)
