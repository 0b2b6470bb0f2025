import math

import numpy as np

from marketlake.llm import corpus, queries, statements
from marketlake.llm.embedding_dedup import (
    CollisionSearchConfig,
    count_collisions,
    find_near_duplicate_vectors,
)
from tests.llm.brute_force import connected_components
from tests.llm.support import run_duckdb_query, with_conflicting_columns
from tests.support import assert_same_table, make_dataframe, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(matrix):
    adjacency = (
        normalize_vectors(matrix) @ normalize_vectors(matrix).T >= 0.95
    ) & ~np.eye(len(matrix), dtype=bool)
    component_ids = connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(n_links), component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in enumerate(adjacency.sum(axis=1))
    ]


def test_collision_count_equals_projections_within_window():
    rng = np.random.default_rng(0)
    query_projections = rng.integers(0, 9, (40, 12)).astype(float)
    candidate_projections = rng.integers(0, 9, (256, 12)).astype(float)
    assert (
        count_collisions(query_projections, candidate_projections, 2)
        == (np.abs(query_projections[:, None] - candidate_projections) <= 2).sum(axis=2)
    ).all()


def test_required_collisions_give_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(1)
    config = CollisionSearchConfig()
    vectors = normalize_vectors(rng.standard_normal((1500, 64)))
    projection_matrix = rng.standard_normal((64, config.projections))
    collisions = count_collisions(
        vectors @ projection_matrix,
        rotate_vectors(vectors, 0.95, rng) @ projection_matrix,
        config.half_window,
    )
    is_candidate = collisions >= config.required_collisions
    assert is_candidate.diagonal().mean() >= 0.997
    assert is_candidate.sum() - is_candidate.diagonal().sum() <= 3


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((400, 32)))
    dense_cluster = rotate_vectors(
        np.tile(base_vectors[0], (300, 1)), rng.uniform(0.975, 0.9999, 300), rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    duplicates = [
        np.tile(base_vectors[2], (150, 1)),
        dense_cluster[:20],
        3 * base_vectors[3:6],
    ]
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                *chain,
                *duplicates,
                rotate_vectors(base_vectors[10:60], 0.9499, rng),
            ]
        )
    )
    config = CollisionSearchConfig(recall=1 - 1e-7, cell_rows=32)
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, EMBEDDINGS_SCHEMA, enumerate(matrix.tolist())), config
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(matrix)


def test_default_config_has_high_recall_just_above_threshold(spark):
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.standard_normal((3000, 64)))
    matrix = np.vstack(
        [
            vectors,
            rotate_vectors(vectors, np.repeat([0.9501, 0.9499], [2000, 1000]), rng),
        ]
    )
    result_rows = collect_sorted_rows(
        find_near_duplicate_vectors(
            make_dataframe(spark, EMBEDDINGS_SCHEMA, enumerate(matrix.tolist()))
        )
    )
    link_counts = np.array([row[1] for row in result_rows[:3000]])
    assert (
        link_counts[:2000].mean() >= 0.995
        and link_counts.max() == 1
        and not link_counts[2000:].any()
    )


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    valid_vectors = [
        [1.0],
        [19.0, 5.0, 3.0, 2.0, 1.0],
        [0.0, 1e300],
        [0.0, 1e-300],
        [-1.0],
    ]
    rows = [*enumerate(invalid_vectors + valid_vectors), (9, [1.0]), (None, [1.0])]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_dataframe(spark, EMBEDDINGS_SCHEMA, rows))
    )
    expected_valid_rows = [
        (9, 1, 9, True),
        (10, 1, 9, False),
        (11, 1, 11, True),
        (12, 1, 11, False),
        (13, 0, 13, True),
    ]
    assert (
        collect_sorted_rows(result_df)
        == [(vec_id, 0, vec_id, True) for vec_id in range(9)] + expected_valid_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            make_dataframe(spark, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample_folder):
    embeddings_df = corpus.read(spark, sample_folder, "embeddings")
    expected = run_duckdb_query(
        statements.EMBEDDING_DUPLICATES_SQL, embeddings=embeddings_df
    )
    assert_same_table(queries.embedding_duplicates(spark, sample_folder), expected)
