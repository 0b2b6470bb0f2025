import math

import numpy as np
import pytest

from marketlake.llm import corpus, queries, statements
from marketlake.llm.pivot_search import (
    Block,
    build_pivot_table,
    score_in_bound_order,
    top_inner_products,
)
from tests.llm.support import run_duckdb_query, with_conflicting_columns
from tests.support import assert_same_table, make_dataframe, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(matrix, query_ids, k):
    quantized = np.floor(256 * matrix).astype(np.int64)
    for query_id in query_ids:
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(quantized @ quantized[query_id])
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize(
    "draw",
    [
        pytest.param(lambda rng: rng.standard_normal((600, 48)), id="wide"),
        pytest.param(
            lambda rng: rng.standard_normal((600, 2)) * rng.lognormal(size=(600, 1)),
            id="narrow",
        ),
        pytest.param(lambda rng: rng.integers(-1, 2, (600, 2)) / 256, id="ties"),
        pytest.param(
            lambda rng: 4e6 + rng.integers(0, 3, (600, 3)) / 256, id="beyond doubles"
        ),
    ],
)
@pytest.mark.parametrize("block_rows", [50, 1000])
def test_top_k_search_matches_brute_force(spark, draw, block_rows):
    matrix = draw(np.random.default_rng(0))
    pivot_table = build_pivot_table(
        make_dataframe(spark, EMBEDDINGS_SCHEMA, enumerate(matrix.tolist()))
    )
    result_df = top_inner_products(pivot_table, spark.range(0, 600, 5), 5, block_rows)
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(matrix, range(0, 600, 5), 5)
    )


def test_bounds_prune_most_candidates_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = np.repeat(
        rng.standard_normal((20, 64)), 100, axis=0
    ) + 0.05 * rng.standard_normal((2000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    pivot_table = build_pivot_table(
        make_dataframe(spark, EMBEDDINGS_SCHEMA, enumerate(matrix.tolist()))
    )
    query_block, candidate_block = (
        Block.of(df.toArrow(), 64, pivot_table.pivots)
        for df in (pivot_table.rows.limit(16), pivot_table.rows)
    )
    assert score_in_bound_order(query_block, candidate_block, 5).mask.mean() > 0.9


def test_excludes_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    vectors = [
        [1.0, -0.001],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
        [0.0, 0.0],
        [0.5],
        [],
    ]
    embeddings_df = with_conflicting_columns(
        make_dataframe(
            spark,
            EMBEDDINGS_SCHEMA,
            [*enumerate(vectors), (7, [0.5]), (None, [9.0, 9.0])],
        )
    )
    result_df = top_inner_products(
        build_pivot_table(embeddings_df),
        make_dataframe(spark, "id long", [(0,), (0,), (2,), (None,)]),
        5,
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 7, 256 * 128),
        (0, 2, 6, 0),
        (0, 3, 8, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        top_inner_products(
            build_pivot_table(make_dataframe(spark, EMBEDDINGS_SCHEMA, rows)),
            spark.range(1),
            5,
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(
        statements.NEAREST_EMBEDDINGS_SQL,
        embeddings=corpus.read(spark, sample_folder, "embeddings"),
    )
    assert_same_table(queries.nearest_embeddings(spark, sample_folder), expected)
