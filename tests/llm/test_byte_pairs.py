import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import corpus, queries
from marketlake.llm.byte_pairs import TokenCounter, count_tokens, merged_length
from marketlake.llm.workers import BoundedCache
from tests.llm.support import EDGE_CASE_TEXTS, awkward_documents, documents
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def path():
    return corpus.tokenizer_file(corpus.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(path)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert merged_length("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert merged_length("aaab", {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 1
    assert merged_length("", {}) == 0


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(text=st.text())
def test_count_matches_library_for_arbitrary_text(counter, library_count, text):
    assert counter.count(text) == library_count(text)


def test_count_matches_library_for_whitespace_contractions_and_special_tokens(
    counter, library_count
):
    fragments = [
        *"   \n\n\t\r\x1c\x85\u00a0\u180e\u200b\u3000'1.é",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|endof",
    ]
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 10)))
        assert counter.count(text) == library_count(text), repr(text)


def test_counts_edge_case_texts_without_truncation(spark, path, library_count):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), path).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(counts_df) == expected


def test_report_matches_library(spark, sample_folder, library_count):
    texts = collect_sorted_rows(
        corpus.read(spark, sample_folder, "documents").select("doc_id", "text")
    )
    report_df = queries.token_counts(spark, sample_folder)
    expected = [
        (doc_id, len(text.encode()), (count := library_count(text)), count > 512)
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(report_df) == expected


def test_preserves_rows_of_edge_case_and_empty_tables(spark, path):
    docs_df = awkward_documents(spark)
    counts_df = count_tokens(docs_df, path)
    assert collect_sorted_rows(
        counts_df.drop("n_bytes", "n_tokens")
    ) == collect_sorted_rows(docs_df.drop("n_tokens"))
    assert (
        sorted(row.n_tokens > 0 for row in counts_df.collect())
        == [False] * 3 + [True] * 5
    )
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(corpus.tokenizer_file("word_bpe_49k.json"))


def test_bounded_cache_respects_capacity_and_retains_earliest_entries():
    cache = BoundedCache(len, 8)
    assert [cache["x" * length] for length in range(100)] == list(range(100))
    assert len(cache) <= 8 and "x" in cache
