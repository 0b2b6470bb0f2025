"""Near-duplicate detection for embeddings by collision counting over 1-D random projections (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. A vector collides with
the vectors in a window centred on it. Pairs with enough collisions are verified by exact cosine similarity;
the collision threshold is the highest that meets the target recall.

A window covers a fixed fraction of any table, so counting over the whole table would be quadratic. Vectors
are therefore hashed into cells with random-hyperplane LSH over several rounds, and collisions are counted
within each cell. The number of rounds is also calibrated to the target recall.

Exact duplicates are removed before the search. Skewed cells are split into tiles, and tasks emit link counts
and a spanning forest instead of pairs. Clusters large enough to cause skew in every round are handled as
cliques: vectors within half the threshold angle of a centroid are all linked without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.llm.copies import deduplicate_values, salted_join_results
from marketlake.llm.tiles import TILE_COLUMNS, assign_tiles, union_components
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
from marketlake.operators.components import connected_components
from marketlake.sources.scratch import materialize, shuffles_freed

# Sample size for detecting large clusters, and the minimum number of sampled members per cluster.
CLIQUE_SAMPLE_SIZE = 1024
CLIQUE_WITNESSES = 8
# Each LSH round shuffles all vectors, so limit how many run concurrently.
ROUNDS_PER_WAVE = 4


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Search parameters. ``recall`` applies to pairs exactly at ``threshold`` and is higher for more similar pairs."""

    threshold: float = 0.95
    recall: float = 0.999
    projections: int = 48
    window_sigmas: float = 2.0
    cell_rows: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def half_window(self) -> float:
        """Window half-width. Projected differences are normal, with sigma equal to the distance between vectors."""
        return self.window_sigmas * math.sqrt(2 - 2 * self.threshold)

    @property
    def required_collisions(self) -> int:
        """Minimum collisions for a candidate pair: the binomial quantile at half the allowed false negative rate."""
        p = math.erf(self.window_sigmas / math.sqrt(2))
        n = self.projections
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2))

    def cell_layout(self, num_rows: int) -> tuple[int, int]:
        """Return the number of LSH rounds and hash bits, using the other half of the allowed false negative rate."""
        num_bits = math.ceil(math.log2(max(num_rows / self.cell_rows, 1)))
        miss_probability = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2, miss_probability))
            if num_bits
            else 1
        ), num_bits


def find_near_duplicate_vectors(
    df: DataFrame,
    config: CollisionSearchConfig = CollisionSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per id with its near-duplicate count ``n_links``, its ``component_id`` and a ``kept`` flag.

    ``component_id`` is the minimum id in the connected component, and ``kept`` is true only for that id.
    Pairs below the threshold are never linked. Vectors that are null, empty or zero, or contain null or
    non-finite values, have no links; shorter vectors are zero-padded. Rows are deduplicated by id, rows
    with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(df.sparkSession)
    vectors = deduplicate_by_id(df, id_column, vector_column)
    is_valid = is_finite("vector") & F.exists("vector", lambda x: x != 0)
    with shuffles_freed(df.sparkSession):
        distinct = deduplicate_values(vectors.filter(is_valid), "vector")
    links = _find_links(distinct.drop("salts"), config)

    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(
        links.select("id", "root").distinct(), "id", "root"
    )
    groups = distinct.join(totals, "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    groups = groups.select(
        "vector",
        "salts",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    component = F.coalesce("component", "id")
    return salted_join_results(vectors, groups, "vector").select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _find_links(distinct: DataFrame, config: CollisionSearchConfig) -> DataFrame:
    """Return rows with a vector ``id``, a partial ``links`` count, and a ``root`` in the same connected component."""
    num_rows, dim = get_matrix_shape(distinct)
    num_rounds, num_bits = config.cell_layout(num_rows)
    rng = np.random.default_rng(config.seed)
    directions = rng.standard_normal((dim, config.projections))
    planes = rng.standard_normal((dim, num_rounds * num_bits))
    centroids = _large_cluster_centroids(
        _l2_normalize(sample_matrix(distinct, CLIQUE_SAMPLE_SIZE, dim, config.seed)),
        num_rows,
        config,
    )
    clique_threshold = math.sqrt((1 + config.threshold) / 2) + 1e-9

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _l2_normalize(as_matrix(batch["vector"], dim))
            cells = (vectors @ planes > 0).reshape(
                len(vectors), num_rounds, num_bits
            ) @ (1 << np.arange(num_bits))
            matches = np.where(
                vectors @ centroids.T >= clique_threshold, np.arange(len(centroids)), -1
            )
            clique = matches.max(axis=1, initial=-1)
            hashed_batch = batch.append_column("cells", as_lists(cells))
            yield hashed_batch.append_column(
                "clique", pa.array(clique, mask=clique < 0)
            )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, directions, num_rounds, config)

    schema = StructType(
        [*distinct.schema, *StructType.fromDDL("cells array<long>, clique long")]
    )
    hashed = materialize(distinct.mapInArrow(assign_cells, schema), "vector-cells")
    members = hashed.select("*", F.posexplode("cells").alias("deal", "cell"))
    members = members.withColumn(
        "bucket", F.col("cell") * num_rounds + F.col("deal")
    ).drop("cell")

    def count_wave_links(first_round: int) -> DataFrame:
        wave_members = members.filter(
            F.col("deal").between(first_round, first_round + ROUNDS_PER_WAVE - 1)
        )
        tiles = assign_tiles(wave_members, "id", 2 * config.cell_rows, clique="clique")
        return tiles.groupBy(*TILE_COLUMNS).applyInArrow(
            find_tile_links, "id long, links long, root long"
        )

    link_counts = materialize_in_waves(
        map(count_wave_links, range(0, num_rounds, ROUNDS_PER_WAVE)), "vector-links"
    )

    # Safe to broadcast: there are at most CLIQUE_SAMPLE_SIZE / CLIQUE_WITNESSES cliques.
    cliques = hashed.groupBy("clique").agg(
        F.sum("copies").alias("members"), F.min("id").alias("root")
    )
    clique_members = hashed.join(F.broadcast(cliques), "clique")
    return link_counts.union(
        clique_members.select("id", F.col("members") - F.col("copies"), "root")
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _large_cluster_centroids(
    sample: np.ndarray, num_rows: int, config: CollisionSearchConfig
) -> np.ndarray:
    """Return the normalised centroids of clusters estimated from the sample to be larger than a cell."""
    min_neighbours = max(
        CLIQUE_WITNESSES, config.cell_rows * len(sample) / max(num_rows, 1)
    )
    is_neighbour = sample @ sample.T >= config.threshold
    centroids = []
    while (neighbour_counts := is_neighbour.sum(axis=1)).max(
        initial=0
    ) >= min_neighbours:
        cluster_mask = is_neighbour[neighbour_counts.argmax()].copy()
        centroids.append(sample[cluster_mask].mean(axis=0))
        is_neighbour[:, cluster_mask] = False
    return _l2_normalize(np.reshape(centroids, (-1, sample.shape[1])))


def count_collisions(
    queries: np.ndarray, candidates: np.ndarray, half_window: float
) -> np.ndarray:
    """For each query-candidate pair, count the projections (columns) where the candidate is in the query's window."""
    collisions = np.zeros(
        (len(queries), len(candidates)), np.min_scalar_type(queries.shape[1])
    )
    rank_type = np.min_scalar_type(len(candidates))
    for centres, values in zip(queries.T, candidates.T, strict=True):
        order = np.argsort(values)
        ranks = np.empty(len(candidates), rank_type)
        ranks[order] = np.arange(len(candidates))
        start = np.searchsorted(
            values[order], centres - half_window, side="left"
        ).astype(rank_type)
        end = np.searchsorted(
            values[order], centres + half_window, side="right"
        ).astype(rank_type)
        collisions += ((ranks >= start[:, None]) & (ranks < end[:, None])).view(
            np.uint8
        )
    return collisions


def _link_tile(
    tile: pa.Table,
    directions: np.ndarray,
    num_rounds: int,
    config: CollisionSearchConfig,
) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copies, blocks = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    first_block, second_block, round_idx = (
        tile[name][0].as_py() for name in ("first_block", "second_block", "deal")
    )
    matrix = _rescale_rows(as_matrix(tile["vector"], len(directions)))
    norms = np.linalg.norm(matrix, axis=1)
    projected = matrix @ directions / norms[:, None]

    queries = np.flatnonzero(blocks == first_block)
    candidates = np.flatnonzero(blocks == second_block)
    collisions = count_collisions(
        projected[queries], projected[candidates], config.half_window
    )
    pair_mask = collisions >= config.required_collisions
    left, right = np.nonzero(
        np.triu(pair_mask, 1) if first_block == second_block else pair_mask
    )
    left, right = queries[left], candidates[right]

    # Avoid double counting: skip pairs that share a clique or shared a cell in an earlier round.
    cliques = tile["clique"].fill_null(-1).to_numpy()
    is_new = (cliques[left] < 0) | (cliques[left] != cliques[right])
    left, right = left[is_new], right[is_new]
    for cells in as_matrix(tile["cells"], num_rounds, np.int64).T[:round_idx]:
        is_new = cells[left] != cells[right]
        left, right = left[is_new], right[is_new]

    (rows, row_idx), (columns, col_idx) = np.unique(
        left, return_inverse=True
    ), np.unique(right, return_inverse=True)
    dot_products = (matrix[rows] @ matrix[columns].T)[row_idx, col_idx]
    is_link = dot_products / (norms[left] * norms[right]) >= config.threshold
    left, right = left[is_link], right[is_link]

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    union_components(roots, left, right)
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )
