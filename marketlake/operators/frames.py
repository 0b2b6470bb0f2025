"""Small DataFrame helpers for building reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import SHUFFLE_PARTITIONS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a step that multiplies the row count.

    The input is still small, so Spark would coalesce the partitions without an explicit partition count.
    """
    return rows.repartition(int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str | int]]
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers that ``createDataFrame`` would start."""
    column_arrays = (F.lit(list(values)) for values in zip(*rows, strict=True))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(*column_arrays)))
        .toDF(*columns)
    )


def with_placeholder_rows(
    rows: DataFrame, column: str, labels: Iterable[str | int]
) -> DataFrame:
    """Add one otherwise null row per label, so that grouping by ``column`` also reports the empty groups."""
    return rows.unionByName(
        create_literal_df(rows.sparkSession, [column], zip(labels)),
        allowMissingColumns=True,
    )


def aggregate_into_rows(
    rows: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute several rows of global aggregates in a single pass, even for an empty table."""
    structs = [
        F.struct(*(value.alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return rows.agg(F.array(*structs).alias("results")).select(F.inline("results"))
