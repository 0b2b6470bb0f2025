"""Table profiles: total and distinct row counts, grouped by which columns are null.

Profiling takes one scan and one shuffle of narrow rows for any number of tables, and yields a row per
null pattern. Null, duplicate and missing-key checks can then run without rescanning the tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.duplicates import (
    COPIES,
    count_copies,
    fingerprint,
    null_bitmask,
)
from marketlake.operators.frames import union_all, with_placeholder_rows


def profile_tables(
    tables: Mapping[str, DataFrame], count_distinct: bool = True
) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` by ``table_name`` and ``null_columns``, plus the table's ``columns``.

    Every table also gets a zero-count row so that empty tables are reported. If ``count_distinct``
    is false, ``distinct_rows`` is omitted and only counts are shuffled.
    """
    fingerprints = union_all(
        df.select(
            F.lit(index).alias("table"),
            null_bitmask(df.columns).alias("nulls"),
            *fingerprint(df.columns),
        )
        for index, df in enumerate(tables.values())
    )
    counts = (
        count_copies(fingerprints)
        if count_distinct
        else fingerprints.select("table", "nulls", F.lit(1).alias(COPIES))
    )
    table_index = F.col("table")
    columns = F.lit([df.columns for df in tables.values()])[table_index]
    profile = (
        with_placeholder_rows(counts, "table", range(len(tables)))
        .groupBy("table", "nulls")
        .agg(
            F.zeroifnull(F.sum(COPIES)).alias("row_count"),
            F.count(COPIES).alias("distinct_rows"),
        )
        .select(
            F.lit(list(tables))[table_index].alias("table_name"),
            columns.alias("columns"),
            F.filter(
                columns, lambda _, position: F.bit_get("nulls", position) == 1
            ).alias("null_columns"),
            "row_count",
            "distinct_rows",
        )
    )
    return profile if count_distinct else profile.drop("distinct_rows")


def count_rows_where(condition: Column) -> Column:
    """Build an aggregate over a profile that counts the table rows whose null pattern matches ``condition``."""
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))


def count_nulls_by_column(profile: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``null_count`` for each ``table_name`` and ``column_name``."""
    is_null = F.array_contains("null_columns", F.col("column_name"))
    return (
        profile.withColumn("column_name", F.explode("columns"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
        )
    )


def count_duplicates_by_table(profile: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``duplicate_rows`` (exact copies beyond the first) for each ``table_name``."""
    duplicate_count = F.col("row_count") - F.col("distinct_rows")
    return profile.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(duplicate_count).alias("duplicate_rows"),
    )
