import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.llm import corpus, queries, simhash
from marketlake.llm.tiles import TILE_COLUMNS, assign_tiles, union_components
from tests.llm.brute_force import connected_components, tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    awkward_documents,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import (
    NO_COALESCE_SETTINGS,
    make_dataframe,
    collect_sorted_rows,
    session_settings,
)


def reference_fingerprint(text):
    words = tokenize(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return connected_components(fingerprints, edges)


def reference_report(doc_rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in doc_rows}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(reference_groups(fingerprints).items())
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_masks_cover_all_differences_at_hamming_distance(distance):
    masks = np.array(simhash.covering_masks(distance)).view(np.uint64)
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], distance)), np.uint64
    )
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_report_matches_brute_force_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A B C D",
        "a b c d",
        "a b c d e",
        "a b c d " * 50,
        generate_text(1, 30_000) + " more",
    ]
    folder = write_corpus(tmp_path, documents=documents(spark, texts))
    assert collect_sorted_rows(
        queries.simhash_duplicates(spark, folder)
    ) == reference_report(enumerate(texts))


def test_report_matches_brute_force_on_sample_data(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    doc_rows = collect_sorted_rows(
        corpus.read(spark, folder, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(
        queries.simhash_duplicates(spark, folder)
    ) == reference_report(doc_rows)


@pytest.mark.parametrize("block_rows", [8, simhash.BLOCK_ROWS])
def test_clustering_is_exact_for_chains_and_skewed_buckets(spark, block_rows):
    rng = random.Random(block_rows)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(200):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([4, 4, 4, 4, 5]))
        )
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 8), bit_width=28)
        for _ in range(400)
    ]
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    clustered_df = simhash.cluster_fingerprints(
        make_dataframe(
            spark, "id long, fingerprint long", enumerate(signed_fingerprints)
        ),
        4,
        block_rows,
    )
    assert dict(
        collect_sorted_rows(clustered_df.select("id", "component_id"))
    ) == reference_groups(dict(enumerate(fingerprints)))


def test_hot_fingerprint_is_spread_across_partitions(spark):
    fingerprints_df = spark.range(9000).select(
        "id", F.xxhash64(F.when(F.col("id") % 3 > 0, F.col("id"))).alias("fingerprint")
    )
    settings = NO_COALESCE_SETTINGS | {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        by_partition = simhash.cluster_fingerprints(fingerprints_df).groupBy(
            F.spark_partition_id()
        )
        hot_key_counts = [
            row[1]
            for row in by_partition.agg(
                F.count_if(F.col("component_id") == 0)
            ).collect()
        ]
    assert sum(hot_key_counts) == 3000 and max(hot_key_counts) < 300


def test_tiles_are_bounded_and_cover_all_pairs_not_in_same_clique(spark):
    members_df = spark.range(300).select(
        "id", F.lit(7).alias("bucket"), F.when(F.col("id") < 200, 1).alias("clique")
    )
    tiles = (
        assign_tiles(members_df, "id", 20, "clique")
        .groupBy(*TILE_COLUMNS)
        .agg(F.collect_list("id").alias("ids"))
        .collect()
    )
    candidate_pairs = {
        pair for tile in tiles for pair in combinations(sorted(tile.ids), 2)
    }
    assert candidate_pairs >= {
        (a, b) for a, b in combinations(range(300), 2) if b >= 200
    }
    assert max(len(tile.ids) for tile in tiles) <= 70
    assert len(tiles) == 5 * 6 // 2 + 5 * 10


def test_union_find_root_is_min_node_of_each_component():
    edges = np.random.default_rng(0).integers(0, 500, (400, 2))
    roots = np.arange(500)
    for edge_batch in np.array_split(edges, 3):
        union_components(roots, *edge_batch.T)
    assert dict(enumerate(roots.tolist())) == connected_components(
        range(500), edges.tolist()
    )


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = awkward_documents(spark)
    groups_df = simhash.find_near_duplicate_groups(docs_df).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(groups_df) == [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, 3),
        (None, 3),
        (None, None),
    ]
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [1, 2, 3, None, None]
    assert set(collect_sorted_rows(deduped_df)) <= set(collect_sorted_rows(docs_df))


def test_dedup_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
