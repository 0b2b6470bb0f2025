import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import corpus, mixing, queries
from tests.llm.brute_force import tokenize
from tests.llm.support import EDGE_CASE_TEXTS, awkward_documents, documents
from tests.support import (
    NO_COALESCE_SETTINGS,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
    session_settings,
)


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, remaining_budget = {}, Fraction(sum(sizes.values()))
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize("seed", range(10))
def test_nearest_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = np.array(rng.sample(range(1, 60), 4))
    counts = np.array(rng.choices(range(7), k=4))
    subset_sums = {
        int(sizes @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    for budget in range(max(subset_sums) + 10):
        selected_counts = mixing.nearest_subset_sum(sizes, counts, budget)
        assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
        assert sizes @ selected_counts == min(
            subset_sums, key=lambda total: (abs(total - budget), total)
        )


def test_fit_budget_meets_large_budget_exactly_and_preserves_size_distribution():
    sizes = np.random.default_rng(0).permutation(np.arange(3, 5000))
    counts = 10**9 // sizes
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = mixing.fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=1e-3)


def test_fit_budget_is_optimal_for_few_long_documents():
    assert mixing.fit_budget(
        np.array([9001, 7000, 5003]), np.array([2, 3, 2]), 19_007
    ).tolist() == [1, 0, 2]


def test_word_count_splits_on_ascii_whitespace_only(spark):
    word_counts_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", mixing.word_count("text")
    )
    assert collect_sorted_rows(word_counts_df) == [
        (doc_id, len(tokenize(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_capped_targets_are_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(0)
    docs_per_source = {
        "B": 3,
        "a": 400,
        "b": 40,
        "é": 90,
        "\uffff": 300,
        "😀": 20,
        "": 200,
        None: 150,
    }
    rows = [
        (source, rng.randint(0, 60))
        for source, count in docs_per_source.items()
        for _ in range(count)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, *[("a", 7)] * 3000, ("silent", 0)])
    ]
    docs_df = make_dataframe(spark, "doc_id long, source string, words long", rows)

    def collect_plan(df, **options):
        plan_df = mixing.plan_mix(
            df, F.col("words"), mixing.round_robin_weights([5, 2, 1]), **options
        )
        return collect_sorted_rows(
            plan_df.select(
                "row.doc_id", "row.source", "size", "source_size", "target", "copies"
            )
        )

    plan_rows = collect_plan(docs_df)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, source, size, _, _, copies in plan_rows:
        source_sizes[source] += size
        sampled_sizes[source] += size * copies
    targets = reference_targets(source_sizes)
    assert [row[:3] for row in plan_rows] == rows
    assert (
        sum(target == 3 * source_sizes[source] for source, target in targets.items())
        >= 3
    )
    for _, source, _, source_size, target, copies in plan_rows:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert abs(sampled_sizes[source] - target) <= 0.5 and copies <= 3
        assert not source_size or abs(copies - target / source_size) < 1
    assert collect_plan(docs_df.repartition(5)) == plan_rows
    assert collect_plan(docs_df, seed=1) != plan_rows


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = documents(spark, ["one two"] * 300)
    plan_df = mixing.plan_mix(
        docs_df,
        mixing.word_count("text"),
        mixing.named_weights({"s0": 4, "s1": 1}),
        share=0.5,
    )
    assert collect_sorted_rows(mixing.apply_mix(plan_df).groupBy("source").count()) == [
        ("s0", 120),
        ("s1", 30),
    ]


@pytest.mark.parametrize("hot_id", [7, None], ids=["repeated", "null"])
def test_hot_key_rows_meet_quota_without_partition_skew(spark, hot_id):
    is_hot = F.col("id") % 3 == 0
    docs_df = spark.range(30_000, numPartitions=24).select(
        F.when(is_hot, hot_id).otherwise(F.col("id")).alias("doc_id"),
        is_hot.cast("string").alias("source"),
    )
    with session_settings(
        spark, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        plan_df = mixing.plan_mix(
            docs_df, F.lit(2), mixing.named_weights({"true": 1, "false": 1}), share=0.5
        )
        partition_stats = collect_sorted_rows(
            plan_df.groupBy(F.spark_partition_id(), "row.source").agg(
                F.count("*"), F.sum("copies")
            )
        )
    hot_key_stats = [
        (row_count, copies)
        for _, source, row_count, copies in partition_stats
        if source == "true"
    ]
    assert sum(copies for _, copies in hot_key_stats) == 7500
    assert max(row_count for row_count, _ in hot_key_stats) < 3000


def test_most_documents_are_mixed_without_shuffle(spark, corpus_folder):
    plan_df = corpus.mix_plan(
        corpus.documents(spark, corpus_folder), mixing.word_count("text")
    )
    plan_above_scan = physical_plan(mixing.apply_mix(plan_df)).partition("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_plan_too_large_to_broadcast_selects_same_documents(
    spark, corpus_folder, monkeypatch
):
    def collect_plan():
        plan_df = corpus.mix_plan(
            corpus.documents(spark, corpus_folder), mixing.word_count("text") % 3
        )
        return collect_sorted_rows(plan_df.select("row.doc_id", "target", "copies"))

    broadcast_rows = collect_plan()
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert collect_plan() == broadcast_rows


def test_mix_treats_edge_case_rows_as_separate_documents_and_preserves_columns(spark):
    docs_df = awkward_documents(spark)
    plan_df = corpus.mix_plan(docs_df, mixing.word_count("text"))
    assert collect_sorted_rows(plan_df.select("row.*")) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(plan_df.select("row.source", "target").distinct()) == [
        ("a", 100.0),
        ("b", 40.0),
        (None, 20.0),
    ]
    mixed_df = mixing.apply_mix(plan_df)
    assert mixed_df.columns == docs_df.columns and set(
        collect_sorted_rows(mixed_df)
    ) <= set(collect_sorted_rows(docs_df))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words_produce_empty_mix(spark, texts):
    plan_df = corpus.mix_plan(documents(spark, texts), mixing.word_count("text"))
    assert collect_sorted_rows(plan_df.drop("row")) == [(0, 0, 0.0, 0)] * len(texts)


def test_report_meets_every_source_target(spark, sample_folder):
    docs_df = corpus.read(spark, sample_folder, "documents")
    mix_df = queries.source_mix(spark, sample_folder).join(docs_df, "doc_id")
    source_stats = collect_sorted_rows(
        mix_df.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.count("*")
        )
    )
    targets = reference_targets({source: size for source, size, *_ in source_stats})
    assert sum(row[-1] for row in source_stats) == docs_df.count()
    for source, _, target, sampled_size, _ in source_stats:
        assert (
            target == pytest.approx(float(targets[source]))
            and abs(sampled_size - target) <= 0.001 * target
        )
