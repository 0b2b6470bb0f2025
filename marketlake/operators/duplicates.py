"""Deduplication by key, and counting or restoring exact duplicates.

Deduplication uses an aggregation rather than a window: partial aggregation runs before the
shuffle, so a key with a billion rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName, as_column
from marketlake.operators.frames import spread

COPIES = "copies"
COPIES_PER_CHUNK = 100_000


def deduplicate_by_key(df: DataFrame, key: str, *order: ColumnOrName) -> DataFrame:
    """Keep the row with the highest ``order`` values for each key. Null keys form one group.

    The remaining columns break ties, so the result never depends on partitioning or retries.
    """
    value_cols = [name for name in df.columns if name != key]
    sort_cols = (
        as_column(value).alias(f"_preference_{index}")
        for index, value in enumerate(order)
    )
    deduplicated = df.groupBy(key).agg(
        F.max(F.struct(*sort_cols, *value_cols)).alias("_best")
    )
    return deduplicated.select(
        *(
            name if name == key else F.col("_best")[name].alias(name)
            for name in df.columns
        )
    )


def null_bitmask(columns: Sequence[str]) -> Column:
    """Return a bitmask of which columns are null, for up to 63 columns. The first column is the lowest bit."""
    return F.expr(
        " | ".join(
            f"if(`{name}` IS NULL, {2**position}L, 0L)"
            for position, name in enumerate(columns)
        )
    )


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit row hashes, so that comparing rows shuffles only 16 bytes per row.

    The probability of any collision among a trillion rows is about one in 10**15.
    """
    # xxhash64 skips nulls, so include their positions in the hash.
    null_mask = null_bitmask(columns)
    return [
        F.xxhash64(F.lit(seed), null_mask, *columns).alias(f"_fingerprint_{seed}")
        for seed in (1, 2)
    ]


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of ``copies``. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def explode_copies(
    counts: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Invert ``count_copies``. Large groups are split into chunks that are exploded in separate tasks."""
    columns = [name for name in counts.columns if name != COPIES]
    chunk_starts = F.sequence(F.lit(0), F.col(COPIES) - 1, F.lit(copies_per_chunk))
    chunk_size = F.least(F.col(COPIES) - F.col("_chunk_start"), F.lit(copies_per_chunk))
    return (
        counts.filter(F.col(COPIES) > 0)
        .withColumn("_chunk_start", F.explode(chunk_starts))
        .transform(spread, *columns, "_chunk_start")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(*columns)
    )
