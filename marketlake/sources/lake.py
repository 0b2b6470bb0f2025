"""Data lake layout: one directory per layer and one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.sources import storage
from marketlake.sources.scratch import create_scratch_dir
from marketlake.sources.tables import BRONZE, LazyTables, Tables, select_schema_columns

# IDs make up most of the data. Snappy, Spark's default, only compresses repeated sequences and does not shrink them.
COMPRESSION = "zstd"


class IncompleteLayerError(RuntimeError):
    """Raised when tables required by a job are missing or partially written."""


@dataclass(frozen=True)
class Layer:
    """A directory of Parquet datasets."""

    spark: SparkSession
    folder: str

    def path(self, dataset: str) -> str:
        """Return the path of a dataset."""
        return f"{self.folder}/{dataset}"

    def write(
        self, dataset: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a dataset and return a DataFrame backed by the written files."""
        if partition_by is None:
            writer = df.write
        else:
            # Rebalance to keep the file count per partition low while still splitting large partitions.
            writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.path(dataset), compression=COMPRESSION)
        return self.read(dataset, df.schema)

    def read(self, dataset: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored dataset. Passing a schema skips schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(dataset))

    def tables(self, schemas: Mapping[str, StructType]) -> Tables:
        """Lazily load the stored tables, each with exactly its declared columns."""
        return LazyTables(
            schemas,
            lambda name: select_schema_columns(
                self.read(name, schemas[name]), schemas[name]
            ),
        )

    def rebuilding(self) -> AbstractContextManager[None]:
        """Mark a layer rebuild as in progress, so that a mix of old and new tables fails validation."""
        return storage.work_in_progress(self.spark, self.folder)

    def require(self, datasets: Iterable[str]) -> None:
        """Raise ``IncompleteLayerError`` if any dataset is not fully written or the last build did not finish."""
        incomplete = [
            name
            for name in datasets
            if not storage.is_complete(self.spark, self.path(name))
        ]
        if incomplete:
            raise IncompleteLayerError(
                f"missing or half-written in {self.folder}: {', '.join(incomplete)}"
            )
        if storage.has_progress_marker(self.spark, self.folder):
            raise IncompleteLayerError(
                f"the last build of {self.folder} did not finish"
            )


class Lake:
    """The data lake layers under a single root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = Layer(spark, f"{self.root}/{BRONZE}")
        self.silver = Layer(spark, f"{self.root}/silver")
        self.enriched = Layer(spark, f"{self.root}/enriched")
        self.facts = Layer(spark, f"{self.root}/facts")
        self.quarantine = Layer(spark, f"{self.root}/quarantine")
        self.reports = Layer(spark, f"{self.root}/reports")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "lake"))

    def gold(self, mart: str) -> Layer:
        """Return the gold layer for a mart."""
        return Layer(self.spark, f"{self.root}/gold/{mart}")

    def stream_state(self, job: str) -> Layer:
        """Return the layer for a streaming job's progress state, stored alongside the tables it tracks."""
        return Layer(self.spark, f"{self.root}/streams/{job}")
