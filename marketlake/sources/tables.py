"""Lazily loaded collections of named tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.sources import storage
from marketlake.sources.catalog import SCHEMAS

BRONZE = "bronze"

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """Mapping of table names to DataFrames, loaded on first access so unused tables cannot fail a job."""

    def __init__(self, names: Iterable[str], load_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open_table = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, since partition discovery can add columns or move them last."""
    return df if df.columns == schema.names else df.select(*schema.names)


def export_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet export, which may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def load_exports(spark: SparkSession, folder: str) -> Tables:
    """Lazily load raw tables from Parquet exports or a lake's bronze layer, using their declared schemas."""

    def load_table(table: str) -> DataFrame:
        bronze_path = f"{folder.rstrip('/')}/{BRONZE}/{table}"
        path = (
            bronze_path
            if storage.exists(spark, bronze_path)
            else export_path(folder, table)
        )
        return select_schema_columns(
            spark.read.schema(SCHEMAS[table]).parquet(path), SCHEMAS[table]
        )

    return LazyTables(SCHEMAS, load_table)
