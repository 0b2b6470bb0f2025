"""Tiled pairwise comparison within buckets, avoiding one task per bucket or one row per pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.frames import spread
from marketlake.operators.joins import join_dimension_size_aware

TILE_COLUMNS = ("bucket", "first_block", "second_block")


def assign_tiles(
    members: DataFrame, id_column: str, block_rows: int, clique: str | None = None
) -> DataFrame:
    """Assign the members of each ``bucket`` to tiles of bounded size, so that every pair is compared in one tile.

    An oversized bucket is split into blocks of about ``block_rows`` rows. Each pair of blocks forms a tile, as does
    each block with itself. Members of a ``clique`` are known to be connected, so a bucket's largest clique gets its
    own blocks, which are paired only with the remaining blocks. The result is partitioned by ``TILE_COLUMNS``.
    """
    clique_id = F.col(clique) if clique else F.lit(None).cast("int")
    group_sizes = members.groupBy("bucket", *([clique] if clique else [])).count()
    largest_clique = F.max(
        F.when(clique_id.isNotNull(), F.struct("count", clique_id.alias("clique")))
    )
    largest_clique_size = F.coalesce(largest_clique["count"], F.lit(0))
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.ceil((F.sum("count") - largest_clique_size) / block_rows).alias(
            "open_blocks"
        ),
        F.ceil(largest_clique_size / block_rows).alias("settled_blocks"),
        largest_clique["clique"].alias("settled_clique"),
        (F.sum("count") > block_rows).alias("is_crowded"),
    )

    num_open_blocks = F.coalesce("open_blocks", F.lit(1))
    in_clique = clique_id == F.col("settled_clique")
    salt = F.xxhash64(id_column, "bucket")
    block = F.when(
        in_clique, num_open_blocks + F.pmod(salt, "settled_blocks")
    ).otherwise(F.pmod(salt, num_open_blocks))
    num_tiles = num_open_blocks + F.when(in_clique, 0).otherwise(
        F.coalesce("settled_blocks", F.lit(0))
    )
    tiled = (
        join_dimension_size_aware(members, bucket_stats.filter("is_crowded"), "bucket")
        .filter(num_tiles > 0)
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {
                "first_block": F.least("block", "partner"),
                "second_block": F.greatest("block", "partner"),
            }
        )
    )
    return spread(tiled.drop("partner"), *TILE_COLUMNS)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. ``roots`` maps each node to the smallest node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
