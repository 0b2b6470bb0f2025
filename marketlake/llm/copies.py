"""Deduplicate values before a search, then join the results back to the original rows with salting to handle skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.scratch import materialize

NUM_SALTS = 1024


def _salt() -> Column:
    return F.pmod(F.hash("id"), F.lit(NUM_SALTS))


def deduplicate_values(df: DataFrame, value_column: str) -> DataFrame:
    """Materialize one row per distinct value with its minimum ``id``, row count (``copies``) and its ids' ``salts``."""
    aggregates = (
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.collect_set(_salt()).alias("salts"),
    )
    return materialize(
        df.groupBy(value_column).agg(*aggregates), f"distinct-{value_column}s"
    )


def salted_join_results(
    df: DataFrame, results_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join ``df`` to ``results_df`` on ``join_key``, salting to spread hot keys across tasks.

    ``results_df`` must include the ``salts`` column from ``deduplicate_values``.
    """
    salted_df = results_df.withColumn("salt", F.explode("salts")).drop("salts")
    return (
        df.withColumn("salt", _salt())
        .join(salted_df, [join_key, "salt"], "left")
        .drop("salt")
    )
