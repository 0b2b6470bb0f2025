"""Data profiling operators. Each runs in a single pass and also reports on empty tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from marketlake.operators.duplicates import fingerprint
from marketlake.operators.frames import (
    aggregate_into_rows,
    union_all,
    with_placeholder_rows,
)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    tagged = union_all(
        df.select(F.lit(name).alias("table_name"), F.lit(True).alias("is_row"))
        for name, df in tables.items()
    )
    return (
        with_placeholder_rows(tagged, "table_name", tables)
        .groupBy("table_name")
        .agg(F.count("is_row").alias("row_count"))
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str] | None = None, **aggregates: Column
) -> DataFrame:
    """Return ``row_count`` and ``null_count`` per ``column_name``, with any extra ``aggregates`` on each row."""
    names = list(columns or df.columns)
    table_aggs = {"row_count": F.count("*"), **aggregates}
    all_aggs = table_aggs | {name: F.count(name) for name in names}
    return (
        df.agg(*(expr.alias(name) for name, expr in all_aggs.items()))
        .unpivot(list(table_aggs), names, "column_name", "values")
        .select(
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("values")).alias("null_count"),
            *aggregates,
        )
    )


def count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row of uniqueness metrics for ``key``. Rows with a null key are ignored.

    ``duplicated_keys`` counts keys that occur more than once; ``conflicting_keys`` counts those whose rows differ.
    """
    fingerprints = df.filter(F.col(key).isNotNull()).select(
        key, *fingerprint(df.columns)
    )
    has_conflict = reduce(
        or_,
        (F.min(hash_col) != F.max(hash_col) for hash_col in fingerprints.columns[1:]),
    )
    per_key = fingerprints.groupBy(key).agg(
        F.count("*").alias("rows"), has_conflict.alias("differs")
    )
    n_rows = F.zeroifnull(F.sum("rows"))
    return per_key.agg(
        n_rows.alias("n_rows"),
        F.count_if(F.col("rows") > 1).alias("duplicated_keys"),
        (n_rows - F.count("*")).alias("surplus_rows"),
        F.count_if("differs").alias("conflicting_keys"),
    )


def count_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return one row counting all child rows (``n_rows``) and those with a null or unmatched key (``n_bad``).

    Both tables are counted by key in one aggregation, which avoids joining on duplicate or skewed keys.
    """
    keys = children.select(key, F.lit(True).alias("is_child")).unionByName(
        parents.filter(F.col(key).isNotNull()).select(
            key, F.lit(False).alias("is_child")
        )
    )
    per_key = keys.groupBy(key).agg(
        F.count_if("is_child").alias("rows"), F.bool_and("is_child").alias("is_orphan")
    )
    return per_key.agg(
        F.zeroifnull(F.sum("rows")).alias("n_rows"),
        F.zeroifnull(F.sum(F.when(F.col("is_orphan"), F.col("rows")))).alias("n_bad"),
    )


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max for each numeric ``column_name``."""
    numeric_cols = {
        field.name: F.col(field.name).cast("double")
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    return aggregate_into_rows(
        df,
        (
            {
                "column_name": F.lit(name),
                "value_count": F.count(value),
                "mean_value": F.avg(value),
                "stddev_value": F.stddev_samp(value),
                "min_value": F.min(value),
                "max_value": F.max(value),
            }
            for name, value in numeric_cols.items()
        ),
    )


def describe_non_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the data type, count, and min and max (as strings) for each non-numeric ``column_name``.

    String columns also get their maximum length and counts of empty and space-padded values.
    """

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = F.col(field.name)
        text = (
            value
            if isinstance(field.dataType, StringType)
            else F.lit(None).cast("string")
        )
        return {
            "column_name": F.lit(field.name),
            "data_type": F.lit(field.dataType.simpleString()),
            "value_count": F.count(value),
            "min_value": F.min(value).cast("string"),
            "max_value": F.max(value).cast("string"),
            "empty_count": F.count_if(text == ""),
            "padded_count": F.count_if(text != F.trim(text)),
            "max_length": F.max(F.length(text)),
        }

    fields = (
        field for field in df.schema if not isinstance(field.dataType, NumericType)
    )
    return aggregate_into_rows(df, map(build_aggregates, fields))
