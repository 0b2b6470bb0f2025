"""Near-duplicate text detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

The masks guarantee that any two fingerprints within the Hamming radius collide under at least one mask,
so there are no false negatives. Fingerprints are deduplicated before the search, skewed buckets are split
into tiles, and tasks emit a spanning forest of the edges they find instead of every edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.llm.copies import deduplicate_values, salted_join_results
from marketlake.llm.tiles import TILE_COLUMNS, assign_tiles, union_components
from marketlake.llm.workers import map_text_chunks, prepare_workers
from marketlake.operators.components import connected_components
from marketlake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_ROWS = 512


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the text's shingle hashes, as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text after lowercasing A-Z and splitting on ASCII whitespace.

    Text shorter than a shingle is treated as a single shingle. Null text or text with no words returns zero.
    """
    return map_text_chunks(
        text,
        "long",
        lambda texts: pa.array(
            [simhash(text, shingle_words) for text in texts], pa.int64()
        ),
    )


def covering_masks(max_distance: int) -> list[int]:
    """Build signed 64-bit masks such that any set of up to ``max_distance`` bits is cleared by at least one mask.

    Each bit is assigned a non-zero vector over GF(2) of dimension ``max_distance + 1``. Every non-zero
    vector defines a mask that clears the bits orthogonal to it. The differing bits
    are too few to span the space, so some vector is orthogonal to all of them.
    """
    vectors = np.arange(1, 2 ** (max_distance + 1))
    mask_bits = np.bitwise_count(vectors[:, None] & np.resize(vectors, 64)) % 2
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link (``id``, ``fingerprint``) rows within ``max_distance`` bits and label each with its component's minimum id."""
    prepare_workers(fingerprints_df.sparkSession)
    distinct_df = deduplicate_values(fingerprints_df, "fingerprint").dropna(
        subset=["id"]
    )
    masked_df = distinct_df.withColumn(
        "mask", F.explode(F.lit(covering_masks(max_distance)).cast("array<long>"))
    )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    tiles_df = assign_tiles(
        masked_df.select("id", "fingerprint", bucket.alias("bucket")),
        "fingerprint",
        block_rows,
    )
    edge_schema = distinct_df.select("id", F.col("id").alias("root")).schema
    edges_df = tiles_df.sortWithinPartitions(*TILE_COLUMNS).mapInArrow(
        partial(_spanning_links, max_distance), edge_schema
    )
    components_df = connected_components(
        edges_df.distinct(), "id", "root"
    ).withColumnRenamed("node", "id")
    groups_df = distinct_df.join(components_df, "id", "left")
    groups_df = groups_df.select(
        "fingerprint", "salts", F.coalesce("component", "id").alias("component_id")
    )
    return salted_join_results(fingerprints_df, groups_df, "fingerprint")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, and yield each batch with the tile index of every row."""
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        keys = np.column_stack([rows[name].to_numpy() for name in TILE_COLUMNS])
        tile_ids = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield rows[:last_tile_start], tile_ids[:last_tile_start]
        pending_rows = rows[last_tile_start:]
    if pending_rows is not None:
        yield pending_rows, np.zeros(len(pending_rows), np.int64)


def _spanning_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, tile_ids in _rebatch_by_tile(batches):
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        row_idx = np.arange(len(rows))
        remaining_in_tile = (
            np.searchsorted(tile_ids, tile_ids, side="right") - row_idx - 1
        )
        roots, left_idx = row_idx.copy(), row_idx
        for offset in count(1):
            left_idx = left_idx[remaining_in_tile[left_idx] >= offset]
            if not left_idx.size:
                break
            match_idx = left_idx[
                np.bitwise_count(
                    fingerprints[left_idx] ^ fingerprints[left_idx + offset]
                )
                <= max_distance
            ]
            union_components(roots, match_idx, match_idx + offset)
        non_root_idx = np.flatnonzero(roots != row_idx)
        yield pa.record_batch(
            {
                "id": rows["id"].take(non_root_idx),
                "root": rows["id"].take(roots[non_root_idx]),
            }
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts with no words have fingerprint zero and are matched like any other. Duplicate rows are preserved,
    and groups that share an id may be merged. A row with a null id creates no edges: it is assigned the group of
    an identical fingerprint, or null if there is none. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    groups_df = cluster_fingerprints(
        materialize(fingerprints_df, "fingerprints"), max_distance
    )
    return groups_df.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, preserving all columns.

    Ties between rows with that id are broken deterministically. Rows with a null id are always kept.
    """
    groups_df = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicate_ids_df = groups_df.filter(
        F.col(id_column) != F.col("component_id")
    ).select(F.col(id_column).alias("id"))
    keyed_df = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    row_num = F.row_number().over(
        Window.partitionBy("id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    unique_df = (
        keyed_df.filter(F.col("id").isNotNull())
        .withColumn("place", row_num)
        .filter(F.col("place") == 1)
    )
    deduplicated_df = unique_df.join(
        duplicate_ids_df.distinct(), "id", "left_anti"
    ).select("row")
    return deduplicated_df.union(
        keyed_df.filter(F.col("id").isNull()).select("row")
    ).select("row.*")
