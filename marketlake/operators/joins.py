"""Joins that handle skewed keys.

Where the measure allows it, jobs pre-aggregate to one row per key, so a plain join cannot
be skewed. These operators are for joins that need row-level data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.duplicates import COPIES, count_copies
from marketlake.operators.frames import spread, union_all
from marketlake.sources.scratch import materialize

COMBINATIONS_PER_TASK = 1_000_000
MAX_SALT_BUCKETS = 100_000


def join_dimension(
    df: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join to a dimension with one row, or a small fixed number of rows, per key. Null keys never match.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A dimension that was just deduplicated by its key
    breaks the first condition, and grouping by the key afterwards breaks the second. A null-safe
    join is partitioned on different expressions, which satisfies both.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = dimension.withColumnsRenamed(aliases)
    for alias in aliases.values():
        lookup_df = lookup_df.filter(F.col(alias).isNotNull())
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df, join_condition, how).drop(*aliases.values())


def join_dimension_size_aware(
    df: DataFrame, dimension: DataFrame, *keys: str
) -> DataFrame:
    """Apply ``join_dimension`` to a computed dimension in which a few keys may match nearly all rows.

    If Spark only switches to a broadcast at run time, it has already shuffled the rows into skewed
    partitions and no longer splits them. Materializing the dimension exposes its size at planning time.
    """
    return join_dimension(df, materialize(dimension, "dimension"), *keys)


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in ``batch``. Use it to prefilter a much larger table before joining the batch.

    Spark broadcasts the batch's keys if they are small enough, so unmatched rows are then never shuffled.
    """
    return df.join(batch.select(key).distinct(), key, "left_semi").select(*df.columns)


def crowded_keys(
    children: Sequence[DataFrame], key: str, rows_per_task: int = COMBINATIONS_PER_TASK
) -> DataFrame:
    """Find keys whose join fan-out exceeds ``rows_per_task``, with their salting parameters for ``join_children``.

    Only the key column is read, and only its hash is shuffled. Colliding keys just get the same salting.
    """
    sides = range(1, len(children) + 1)
    key_hashes = union_all(
        child.dropna(subset=[key]).select(
            F.xxhash64(key).alias("_key_hash"), F.lit(side).alias("side")
        )
        for side, child in zip(sides, children, strict=True)
    )
    sizes = F.array(*(F.count_if(F.col("side") == side) for side in sides))
    fan_out = math.prod(
        F.greatest(F.element_at("sizes", side), F.lit(1)).cast("double")
        for side in sides
    )
    num_buckets = F.least(
        fan_out / rows_per_task, F.array_max("sizes"), F.lit(MAX_SALT_BUCKETS)
    )
    skewed_keys = (
        key_hashes.groupBy("_key_hash")
        .agg(sizes.alias("sizes"))
        .filter(fan_out > rows_per_task)
        .select(
            "_key_hash",
            F.ceil(num_buckets).cast("int").alias("_slices"),
            F.array_position("sizes", F.array_max("sizes"))
            .cast("int")
            .alias("_dealt_side"),
        )
    )
    return materialize(skewed_keys, "crowded-keys")


def join_children(
    parents: DataFrame, children: Sequence[DataFrame], key: str, skewed_keys: DataFrame
) -> DataFrame:
    """Left-join parents, unique by ``key``, to child tables, producing one row per combination of children.

    AQE cannot split the right side of a left join or predict that a few thousand rows will fan out
    into billions, so the skewed keys from ``crowded_keys`` are salted. For each, the largest child table
    is split across salt buckets, and the parent and other children are replicated to every bucket.
    Exact duplicates are distributed as counts and expanded back into rows only after the join.
    """
    if skewed_keys.isEmpty():
        return reduce(
            lambda joined, child: joined.join(child, key, "left"), children, parents
        )

    salted = [
        _with_salt(df, skewed_keys, key, side)
        for side, df in enumerate([parents, *children])
    ]
    joined = spread(salted[0], key, "_slice")
    for child in salted[1:]:
        joined = joined.join(child, [key, "_slice"], "left")

    # Drop empty salt buckets, which would otherwise look like parents without children.
    count_cols = [f"_share_{side}" for side in range(len(salted))]
    copies = F.array_repeat(F.lit(0), F.coalesce(*count_cols).cast("int"))
    return joined.withColumn("_slice", F.explode(copies)).drop("_slice", *count_cols)


def _with_salt(df: DataFrame, skewed_keys: DataFrame, key: str, side: int) -> DataFrame:
    """Add the salt column ``_slice``, plus a per-bucket copy count for split rows and non-skewed parents."""
    annotated = join_dimension(
        df.withColumn("_key_hash", F.xxhash64(key)), skewed_keys, "_key_hash"
    )
    count_col = f"_share_{side}"
    num_buckets = F.col("_slices")
    replicated = annotated.filter(~F.col("_dealt_side").eqNullSafe(side)).select(
        *df.columns,
        F.when(num_buckets.isNull() & F.lit(side == 0), 1).alias(count_col),
        F.explode(F.sequence(F.lit(0), F.coalesce(num_buckets, F.lit(1)) - 1)).alias(
            "_slice"
        ),
    )
    if skewed_keys.filter(F.col("_dealt_side") == side).isEmpty():
        return replicated
    counts = count_copies(
        annotated.filter(F.col("_dealt_side") == side).select(*df.columns, num_buckets)
    )
    salted = counts.withColumn(
        "_turn", F.explode(F.sequence(F.lit(0), F.least(COPIES, num_buckets) - 1))
    ).select(
        *df.columns,
        F.ceil((F.col(COPIES) - F.col("_turn")) / num_buckets).alias(count_col),
        F.pmod(F.hash(*df.columns) + F.col("_turn"), num_buckets)
        .cast("int")
        .alias("_slice"),
    )
    return replicated.unionByName(salted)
