"""Exact top-k inner product search with pivot-based pruning (Micó, Oncina and Vidal, 1994).

The pivot table stores each vector's distance to every pivot. The largest difference between two rows is a
lower bound on the distance between their vectors and, combined with their norms, gives an upper bound on their
inner product. Candidates are scored in descending order of that bound until it falls below the k-th best score.

Queries and candidates are partitioned into blocks and cogrouped by block pair, so neither side is
broadcast or collected. Pivots are selected from a bounded sample and affect only performance, not results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.vectors import (
    as_lists,
    as_matrix,
    get_matrix_shape,
    is_finite,
    deduplicate_by_id,
    sample_matrix,
)
from marketlake.llm.waves import materialize_in_waves
from marketlake.llm.workers import prepare_workers
from marketlake.operators.frames import spread
from marketlake.operators.ordered import top_n_per_key
from marketlake.session import SHUFFLE_PARTITIONS
from marketlake.sources.scratch import materialize

QUANTIZATION_SCALE = 256
NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 1024
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1024, 65_536
# Each query block shuffles all candidates, so limit how many are processed concurrently.
QUERY_BLOCKS_PER_WAVE = 4

_QUERY_BATCH_SIZE = 16
_FIRST_STEP, _LARGEST_STEP = 16, 512
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_NORM = 9.2e18
_BLOCK_COLUMNS = ("query_block", "candidate_block")


@dataclass(frozen=True)
class PivotTable:
    """A materialized index whose ``rows`` hold an ``id``, its quantized ``vector`` and its ``distances`` to the pivots."""

    rows: DataFrame
    size: int
    width: int
    pivots: int


@dataclass(frozen=True)
class Block:
    """An in-memory block of pivot table rows within a task, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray
    squared_norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int, n_pivots: int) -> Block:
        """Build a block of NumPy arrays from an Arrow table."""
        table = table.sort_by("id")
        vectors = as_matrix(table["vector"], dim, np.int64)
        distances = np.asfortranarray(as_matrix(table["distances"], n_pivots))
        return cls(
            table["id"].to_numpy(),
            vectors,
            distances,
            np.square(vectors, dtype=np.float64).sum(axis=1),
        )


def build_pivot_table(
    df: DataFrame,
    scale: int = QUANTIZATION_SCALE,
    n_pivots: int = NUM_PIVOTS,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PivotTable:
    """Build a pivot index over the vectors, quantizing each component x to floor(scale * x).

    Vectors are dropped if they are null, contain null or non-finite components, or have a squared norm
    that overflows 64 bits. Shorter vectors are treated as zero-padded. Rows are deduplicated by id,
    rows with a null id are dropped, and other columns are ignored.
    """
    prepare_workers(df.sparkSession)
    scaled = F.transform("vector", lambda component: component.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    vectors_df = deduplicate_by_id(df, id_column, vector_column).filter(
        is_finite("vector") & (squared_norm < _MAX_SQUARED_NORM)
    )
    quantized = F.transform(scaled, lambda component: F.floor(component))
    vectors_df = materialize(
        vectors_df.select("id", quantized.alias("vector")), "integer-vectors"
    )
    n_vectors, dim = get_matrix_shape(vectors_df)
    pivot_vectors = _select_farthest_pivots(
        sample_matrix(vectors_df, PIVOT_SAMPLE_SIZE, dim, seed), n_pivots
    )

    def add_pivot_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"], dim)
            distances = np.column_stack(
                [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivot_vectors]
            )
            yield batch.append_column("distances", as_lists(distances))

    distances_df = vectors_df.mapInArrow(
        add_pivot_distances, "id long, vector array<long>, distances array<double>"
    )
    return PivotTable(
        materialize(distances_df, "pivot-table"), n_vectors, dim, len(pivot_vectors)
    )


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> list[np.ndarray]:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return pivots


def top_inner_products(
    table: PivotTable, query_ids: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return up to ``k`` other vectors with the highest inner product for each indexed id in the single-column ``query_ids``.

    Output columns are ``query_id``, a 1-based ``rank``, ``id`` and ``score``. Ties are broken by ascending id, and an
    empty table returns no rows. ``block_rows`` defaults to the largest block size that still keeps all tasks busy.
    """
    queries_df = table.rows.join(query_ids.toDF("id").distinct(), "id", "left_semi")
    queries_df = materialize(queries_df, "query-vectors")
    n_queries = queries_df.count()
    dim = table.width
    n_pivots = table.pivots
    pairs_per_task = (
        n_queries
        * table.size
        // int(queries_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    )
    block_rows = block_rows or min(
        max(math.isqrt(pairs_per_task), MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    query_blocks, candidate_blocks = (
        range(max(1, math.ceil(n_rows / block_rows)))
        for n_rows in (n_queries, table.size)
    )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        candidates = Block.of(candidate_rows, dim, n_pivots)
        results = [np.empty((3, 0), np.int64)]
        for start in range(
            0, len(query_rows) if len(candidate_rows) else 0, _QUERY_BATCH_SIZE
        ):
            query_batch = Block.of(
                query_rows.slice(start, _QUERY_BATCH_SIZE), dim, n_pivots
            )
            results.extend(
                _best(
                    query_batch.ids,
                    candidates.ids,
                    score_in_bound_order(query_batch, candidates, k),
                    k,
                )
            )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "id", "score"]
        )

    def search_wave(first_block: int) -> DataFrame:
        wave_blocks = query_blocks[first_block : first_block + QUERY_BLOCKS_PER_WAVE]
        query_side = queries_df.withColumns(
            {
                "query_block": _assign_block(query_blocks),
                "candidate_block": _explode_blocks(candidate_blocks),
            }
        )
        candidate_side = table.rows.withColumns(
            {
                "query_block": _explode_blocks(wave_blocks),
                "candidate_block": _assign_block(candidate_blocks),
            }
        )
        sides = (
            query_side.filter(F.col("query_block").isin(*wave_blocks)),
            candidate_side,
        )
        query_side, candidate_side = (
            spread(side, *_BLOCK_COLUMNS).groupBy(*_BLOCK_COLUMNS) for side in sides
        )
        block_top_k_df = query_side.cogroup(candidate_side).applyInArrow(
            search_block_pair, "query_id long, id long, score long"
        )
        return top_n_per_key(
            block_top_k_df, "query_id", k, F.desc("score"), "id"
        ).select("query_id", "rank", "id", "score")

    return materialize_in_waves(
        map(search_wave, query_blocks[::QUERY_BLOCKS_PER_WAVE]), "neighbours"
    )


def _assign_block(blocks: range) -> Column:
    return F.pmod(F.hash("id"), F.lit(len(blocks)))


def _explode_blocks(blocks: range) -> Column:
    return F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))


def _upper_bounds(queries: Block, candidates: Block) -> np.ndarray:
    lower_bounds = np.zeros((len(queries.ids), len(candidates.ids)))
    diff = np.empty_like(lower_bounds)
    for query_dists, candidate_dists in zip(
        queries.distances.T, candidates.distances.T, strict=True
    ):
        np.maximum(
            lower_bounds,
            np.abs(
                np.subtract(query_dists[:, None], candidate_dists, out=diff), out=diff
            ),
            out=lower_bounds,
        )
    # The origin is a pivot, so this margin far exceeds any rounding error in the distances and norms.
    margin = 1e-9 * max(queries.distances.max(), candidates.distances.max()) ** 2
    return (
        queries.squared_norms[:, None] + candidates.squared_norms - lower_bounds**2
    ) / 2 + margin


def score_in_bound_order(
    queries: Block, candidates: Block, k: int
) -> np.ma.MaskedArray:
    """Compute query-candidate inner products, masking self-matches and pairs pruned by their upper bound."""
    bounds = _upper_bounds(queries, candidates)
    order = np.argsort(-bounds, axis=1)
    scores = np.full(bounds.shape, _NO_SCORE)
    top_scores = np.full((len(bounds), k), _NO_SCORE)
    active_idx, n_scored = np.arange(len(bounds)), 0
    while active_idx.size:
        candidate_idx = order[
            active_idx,
            n_scored : n_scored + min(max(n_scored, _FIRST_STEP), _LARGEST_STEP),
        ]
        products = np.einsum(
            "qd,qcd->qc", queries.vectors[active_idx], candidates.vectors[candidate_idx]
        )
        products[candidates.ids[candidate_idx] == queries.ids[active_idx, None]] = (
            _NO_SCORE
        )
        scores[active_idx[:, None], candidate_idx] = products
        top_scores[active_idx] = np.partition(
            np.hstack([top_scores[active_idx], products]), -k, axis=1
        )[:, -k:]
        n_scored += candidate_idx.shape[1]
        if n_scored == len(candidates.ids):
            break
        active_idx = active_idx[
            bounds[active_idx, order[active_idx, n_scored]] >= top_scores[active_idx, 0]
        ]
    return np.ma.masked_equal(scores, _NO_SCORE)


def _best(
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    masked_scores: np.ma.MaskedArray,
    k: int,
) -> Iterator[np.ndarray]:
    scores = masked_scores.filled(_NO_SCORE)
    row_idx = np.arange(len(masked_scores))
    for _ in range(min(k, len(candidate_ids))):
        best_idx = scores.argmax(axis=1)
        yield np.stack([query_ids, candidate_ids[best_idx], scores[row_idx, best_idx]])[
            :, scores[row_idx, best_idx] != _NO_SCORE
        ]
        scores[row_idx, best_idx] = _NO_SCORE
