"""Shares, ranks and distributions over summary tables.

A summary has one row per state, category, payment type or month, so it stays small regardless of
fact table size. Its windows run in a single task and avoid a second scan of the fact table. For tables
that grow with the data, such as one row per seller, see ``operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName
from marketlake.functions.exact import integer_divide


def to_single_partition(summary: DataFrame) -> DataFrame:
    """Coalesce a materialized summary to one partition, so grouping and sorting need no shuffle or sampling pass."""
    return summary.coalesce(1)


def total_of(value: ColumnOrName, *within: str) -> Column:
    """Return the window sum of ``value`` over the whole summary, or per ``within`` group."""
    return F.sum(value).over(Window.partitionBy(*within))


def rank_by(value: ColumnOrName, tiebreaker: ColumnOrName, *within: str) -> Column:
    """Return the 1-based dense rank by ``value`` descending, then ``tiebreaker`` ascending, nulls last in both.

    Rows that tie on both share a rank, so detail rows can be ranked by their group's total.
    """
    window = Window.partitionBy(*within).orderBy(
        F.desc_nulls_last(value), F.asc_nulls_last(tiebreaker)
    )
    return F.dense_rank().over(window).cast("bigint")


def count_frequencies(
    df: DataFrame, value: str, count_col: str, *within: str
) -> DataFrame:
    """Count rows grouped by ``value`` and ``within``, sorted by ``value`` ascending."""
    return df.groupBy(value, *within).agg(F.count("*").alias(count_col)).orderBy(value)


def equal_width_histogram(
    summary: DataFrame, int_col: str, num_bins: int, *aggregates: Column
) -> DataFrame:
    """Compute an equal-width histogram of an integer column between its minimum and maximum.

    Returns ``bin``, ``lower_edge``, ``upper_edge`` and ``count`` for each bin, with any extra summary
    ``aggregates`` on each row. Bins include their lower edge; the last also includes its upper edge.
    If all values are equal, the range is padded by 0.5 on each side. With no values, the result is empty.
    """
    global_window = Window.partitionBy()
    min_value = F.min(int_col).over(global_window)
    max_value = F.max(int_col).over(global_window)
    # Scale by 2 so the range stays integral and values on an edge fall in the correct bin.
    padding = (min_value == max_value).cast("bigint")
    with_range = summary.filter(F.col(int_col).isNotNull()).withColumns(
        {
            "_start": 2 * min_value - padding,
            "_span": 2 * (max_value - min_value + padding),
        }
    )
    start, span = F.col("_start"), F.col("_span")
    bin_index = F.least(
        integer_divide((2 * F.col(int_col) - start) * num_bins, span),
        F.lit(num_bins - 1),
    )
    counts = F.array(*(F.count_if(F.col("_bin") == index) for index in range(num_bins)))

    def bin_edge(index: Column) -> Column:
        return (start * num_bins + span * index) / (2 * num_bins)

    return (
        with_range.withColumn("_bin", bin_index)
        .groupBy("_start", "_span")
        .agg(counts.alias("_counts"), *aggregates)
        .select("*", F.posexplode("_counts").alias("bin", "count"))
        .withColumns(
            {
                "lower_edge": bin_edge(F.col("bin")),
                "upper_edge": bin_edge(F.col("bin") + 1),
            }
        )
        .drop("_start", "_span", "_counts")
    )
