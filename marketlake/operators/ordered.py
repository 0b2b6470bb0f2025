"""Order-dependent operations for groups too large for a single window partition.

Prefix sums, ranks and exact percentiles split the sort order into blocks, process them in parallel,
and offset each by the total of the preceding blocks. Only the block totals pass through a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName
from marketlake.functions.exact import integer_divide, wide
from marketlake.sources.scratch import materialize

VALUES_PER_BLOCK = 2**16

Values = Mapping[str, ColumnOrName]

# ``monotonically_increasing_id`` stores the row number within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def top_n_per_key(df: DataFrame, key: str, n: int, *order: ColumnOrName) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= n)


def _exclusive_prefix_sum(
    value: ColumnOrName, within: Sequence[str], *order: ColumnOrName
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value).over(window))


def _compute_block_offsets(
    df: DataFrame, values: Values, block: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each block's ``_offsets``: the sum of each value over the preceding blocks."""
    totals = df.groupBy(*within, block).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = F.struct(
        *(_exclusive_prefix_sum(name, within, block).alias(name) for name in values)
    )
    return totals.select(*within, block, offsets.alias("_offsets"))


def with_prefix_sums(
    df: DataFrame, values: Values, *, block: str, order: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a column for each entry in ``values`` holding its exclusive prefix sum per ``within`` group.

    Rows are ordered by ``block`` and then by ``order``. The caller must choose blocks of bounded size.
    """
    keys = [*within, block]
    return (
        df.withColumns(
            {
                name: _exclusive_prefix_sum(value, keys, order)
                for name, value in values.items()
            }
        )
        .join(_compute_block_offsets(df, values, block, within), keys)
        .select(
            *df.columns,
            *((F.col(name) + F.col("_offsets")[name]).alias(name) for name in values),
        )
    )


def _partition_by_range(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition by ``order``, adding the partition id ``_range`` and the 0-based ``_position`` within it."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    # Range boundaries are sampled, so materialize the result to keep them stable across both uses.
    return materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_position": position}
        ),
        "ranges",
    )


def with_global_rank(df: DataFrame, rank_col: str, *order: Column) -> DataFrame:
    """Add a 1-based global rank by ``order``, which must have no ties."""
    partitioned = _partition_by_range(df, order)
    range_offsets = _compute_block_offsets(partitioned, {"rows": F.lit(1)}, "_range")
    rank = F.col("_offsets.rows") + F.col("_position") + 1
    return partitioned.join(F.broadcast(range_offsets), "_range").select(
        *df.columns, rank.alias(rank_col)
    )


def with_global_prefix_sums(df: DataFrame, values: Values, *order: Column) -> DataFrame:
    """Apply ``with_prefix_sums`` over all rows by ``order``, which must have no ties."""
    prefix_sums = with_prefix_sums(
        _partition_by_range(df, order), values, block="_range", order="_position"
    )
    return prefix_sums.drop("_range", "_position")


def exact_percentile(
    df: DataFrame, int_col: Column, pct: int, values_per_block: int = VALUES_PER_BLOCK
) -> DataFrame:
    """Return one row with the ``pct``-th ``percentile`` of an integer column, as an exact decimal.

    Uses linear interpolation, ignores nulls, and yields null if there are no values. Spark's built-in
    ``percentile`` buffers every distinct value in one task; here no task sorts more than a block.
    """
    counts = (
        df.select(int_col.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count("*").alias("n"))
        .withColumn("block", F.floor(F.col("value") / values_per_block))
    )
    counts = materialize(counts, "value-counts")
    cumulative = with_prefix_sums(counts, {"first": "n"}, block="block", order="value")

    # Scale the position by 100 to keep its fractional part exact.
    cumulative = cumulative.withColumn(
        "position", (counts.agg(F.sum("n")).scalar() - 1) * pct
    )
    index = integer_divide("position", F.lit(100))
    hundredths = F.max(F.col("position") % 100)

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("first") <= position, F.col("value")))

    low, high = value_at(index), value_at(index + 1)
    return cumulative.agg(
        ((wide(low) * 100 + wide(high - low) * hundredths) / 100).alias("percentile")
    )
