import math
from collections import Counter

import pytest

from marketlake.llm import corpus, queries, statements
from marketlake.llm.backoff import count_ngrams, score_blocks
from marketlake.llm.word_blocks import build_word_blocks
from tests.llm.brute_force import tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    awkward_documents,
    documents,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_same_table, collect_sorted_rows, collect_stage_metrics


def ngram_counts(text, order):
    words = tokenize(text)
    ngrams = (
        tuple(words[start : start + n])
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    return Counter(ngrams) + Counter({(): len(words)})


def reference_backoff_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tokenize(text)
    return sum(
        math.log10(score(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )


def test_sentence_score_matches_manual_calculation(spark):
    model = count_ngrams(build_word_blocks(documents(spark, ["a b c", "a b d", "c d"])))
    ((_, n_words, score, counts_by_order),) = score_blocks(
        build_word_blocks(documents(spark, ["A b c d a z"])), model
    ).collect()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 2 / 8, 0.4**3 / 8]
    assert (n_words, counts_by_order) == (6, [1, 2, 2, 1])
    assert score == pytest.approx(math.log10(math.prod(word_scores)))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference_across_blocks_buckets_and_waves(
    spark, order
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 * seed, 20) for seed in range(10, 40)),
        *["the same words again"] * 20,
    ]
    blocks = build_word_blocks(documents(spark, texts), block_bytes=2000)
    model = count_ngrams(blocks, order, min_count=2, waves=2, ngrams_per_bucket=5000)
    scores_df = score_blocks(
        blocks, model, leave_own_out=True, waves=3, ngrams_per_bucket=5000
    )
    counts_per_doc = [ngram_counts(text, order) for text in texts]
    total_counts = Counter()
    for doc_counts in counts_per_doc:
        total_counts.update(doc_counts)
    leave_one_out_counts = [
        Counter(
            {ngram: total_counts[ngram] - count for ngram, count in doc_counts.items()}
        )
        for doc_counts in counts_per_doc
    ]
    expected = [
        reference_backoff_score(text, counts, order)
        for text, counts in zip(texts, leave_one_out_counts)
    ]
    assert [row[2] for row in collect_sorted_rows(scores_df)] == pytest.approx(expected)
    expected_counts = sorted(
        count for ngram, count in total_counts.items() if ngram and count > 1
    )
    assert sorted(row["count"] for row in model.counts.collect()) == expected_counts


def test_small_model_scores_much_larger_corpus(spark):
    training_text = generate_text(0, 300, 20)
    texts = [generate_text(seed, 200, 30) for seed in range(30)]
    model = count_ngrams(build_word_blocks(documents(spark, [training_text])))
    scores_df = score_blocks(
        build_word_blocks(documents(spark, texts), block_bytes=1000),
        model,
        ngrams_per_bucket=2000,
    )
    expected = [
        reference_backoff_score(text, ngram_counts(training_text, 3), 3)
        for text in texts
    ]
    assert [row[2] for row in collect_sorted_rows(scores_df)] == pytest.approx(expected)


def test_rows_with_null_or_duplicate_ids_are_scored_separately(spark):
    blocks = build_word_blocks(awkward_documents(spark), block_bytes=1)
    scores = collect_sorted_rows(
        score_blocks(blocks, count_ngrams(blocks), leave_own_out=True)
    )
    assert [row[:2] for row in scores] == [
        (1, 40),
        (1, 40),
        (2, 30),
        (2, 30),
        (3, 0),
        (4, 0),
        (None, 0),
        (None, 20),
    ]
    assert scores[0][3] == [0, 1, 1, 38] and scores[4][2] == 0


@pytest.mark.parametrize("texts", [[], [None], ["alone"]])
def test_scoring_handles_empty_model(spark, texts):
    blocks = build_word_blocks(documents(spark, texts))
    scores_df = score_blocks(
        blocks, count_ngrams(blocks, min_count=2), leave_own_out=True
    )
    assert [row[2] for row in collect_sorted_rows(scores_df)] == pytest.approx(
        [reference_backoff_score(text, Counter(), 3) for text in texts]
    )


def assert_fused_join_matches_unfused(blocks, **options):
    unfused_model, fused_model = (
        count_ngrams(blocks, **options, join_blocks=join_blocks)
        for join_blocks in (False, True)
    )
    assert_same_table(fused_model.counts, unfused_model.counts)
    expected, actual = (
        collect_sorted_rows(score_blocks(blocks, model, leave_own_out=True))
        for model in (unfused_model, fused_model)
    )
    assert actual == expected
    return fused_model


@pytest.mark.parametrize("min_count", [1, 2])
def test_fused_join_matches_unfused_counts_and_scores_across_waves(spark, min_count):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 * seed, 20) for seed in range(10, 40)),
        *["the same words again"] * 20,
    ]
    blocks = build_word_blocks(documents(spark, texts), block_bytes=2000)
    model = assert_fused_join_matches_unfused(
        blocks, min_count=min_count, waves=2, ngrams_per_bucket=5000
    )
    assert model.joined.waves == 2


def test_fused_join_preserves_null_and_duplicate_rows(spark):
    assert_fused_join_matches_unfused(
        build_word_blocks(awkward_documents(spark), block_bytes=1), min_count=2
    )


@pytest.mark.parametrize("texts", [[], [None], ["alone"]])
def test_fused_join_handles_empty_count_table(spark, texts):
    assert_fused_join_matches_unfused(
        build_word_blocks(documents(spark, texts)), min_count=2
    )


def test_skewed_bucket_falls_back_to_salted_join(spark):
    blocks = build_word_blocks(documents(spark, ["again"] * 12), block_bytes=1)
    assert (
        assert_fused_join_matches_unfused(blocks, waves=1, ngrams_per_bucket=5).joined
        is None
    )


def test_fused_join_model_scores_unseen_blocks(spark):
    training_text = generate_text(0, 300, 20)
    text = generate_text(1, 200, 30)
    model = count_ngrams(
        build_word_blocks(documents(spark, [training_text])), join_blocks=True
    )
    (row,) = score_blocks(build_word_blocks(documents(spark, [text])), model).collect()
    assert row.log10_score == pytest.approx(
        reference_backoff_score(text, ngram_counts(training_text, 3), 3)
    )


def test_report_shuffles_ngrams_once(spark, sample_folder):
    def measure_shuffle_bytes(action):
        return sum(
            stage.bytes_shuffled for stage in collect_stage_metrics(spark, action)
        )

    baseline_bytes = measure_shuffle_bytes(
        lambda: count_ngrams(build_word_blocks(corpus.documents(spark, sample_folder)))
    )
    assert (
        baseline_bytes
        < measure_shuffle_bytes(lambda: queries.backoff_scores(spark, sample_folder))
        < 1.8 * baseline_bytes
    )


def test_report_matches_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(
        statements.BACKOFF_SCORES_SQL,
        documents=corpus.read(spark, sample_folder, "documents"),
    )
    assert_same_table(queries.backoff_scores(spark, sample_folder), expected)
