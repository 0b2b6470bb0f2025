import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import corpus, queries, toxicity
from marketlake.llm.factorization import FactorizationMachine
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    awkward_documents,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(4, 9))
    )
    rows = [np.array(row, int) for row in ([], [4], [0, 8], [1, 2, 3, 7])]
    interaction_terms = [
        sum(model.factors[:, a] @ model.factors[:, b] for a, b in combinations(row, 2))
        for row in rows
    ]
    log_odds = [
        0.3 + model.weights[row].sum() + term / max(len(row), 1) ** 0.5
        for row, term in zip(rows, interaction_terms)
    ]
    assert model.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-np.array(log_odds)))
    )


def test_learns_non_additive_feature_interactions(spark):
    # Synthetic data: each adjective is a slur for one fictional group and harmless for the other.
    rng = random.Random(0)
    index_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(2000)]
    texts = [
        f"{('slimy', 'dusty')[a]} {generate_text(n, 12)} {('zorgs', 'quibs')[b]}"
        for n, (a, b) in enumerate(index_pairs)
    ]
    labels = [int(a == b) for a, b in index_pairs]
    docs_df = documents(spark, texts)
    model = toxicity.fit_toxicity(
        docs_df, make_dataframe(spark, LABELS_SCHEMA, enumerate(labels[:1500]))
    )
    scores = collect_sorted_rows(
        toxicity.score_toxicity(docs_df, model).select("doc_id", "score")
    )
    assert (
        np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in scores[1500:]])
        >= 0.98
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    report_df = queries.toxicity_scores(spark, folder)
    rows = report_df.collect()
    labels = dict(
        collect_sorted_rows(
            corpus.read(spark, folder, "labels").select("doc_id", "toxic")
        )
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.8
        and true_positives / (true_positives + false_positives) >= 0.95
    )
    assert len(rows) == corpus.read(spark, folder, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(
    spark, sample_data, tmp_path
):
    folder = str(sample_data / "sf0.001")
    flipped_label = F.when(corpus.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    modified_folder = write_corpus(
        tmp_path,
        documents=corpus.read(spark, folder, "documents")
        .select("doc_id", "text")
        .repartition(5),
        labels=corpus.read(spark, folder, "labels").withColumn("toxic", flipped_label),
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, modified_folder)
    ) == collect_sorted_rows(queries.toxicity_scores(spark, folder))


def test_drops_long_text_with_trailing_insult_and_keeps_edge_case_texts(spark):
    texts = [
        generate_text(doc_id, 30 + doc_id) + " Blockhead!" * (doc_id % 5 == 0)
        for doc_id in range(400)
    ]
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    model = toxicity.fit_toxicity(documents(spark, texts), labels_df, max_examples=300)
    filtered_df = toxicity.drop_toxic(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 30_000) + " BLOCKHEAD"]),
        model,
    )
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == list(
        enumerate(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (None, 1), (2, None), (3, 7), (99, 1)]]
)
def test_keeps_all_edge_case_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = awkward_documents(spark)
    model = toxicity.fit_toxicity(
        docs_df, with_conflicting_columns(make_dataframe(spark, LABELS_SCHEMA, labels))
    )
    assert collect_sorted_rows(
        toxicity.drop_toxic(docs_df, model)
    ) == collect_sorted_rows(docs_df)
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_conflicting_labels_and_empty_examples_produce_valid_scores(spark):
    docs_df = awkward_documents(spark)
    for labels in ([(1, 0), (1, 1), (2, 1)], [(3, 1), (4, 0)]):
        scored_df = toxicity.score_toxicity(
            docs_df,
            toxicity.fit_toxicity(
                docs_df, make_dataframe(spark, LABELS_SCHEMA, labels)
            ),
        )
        assert [0 < row.score < 1 for row in scored_df.collect()] == [True] * 8
