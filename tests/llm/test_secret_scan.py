"""All keys, tokens and passwords here are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm import corpus, queries, secret_scan, spans
from tests.llm.brute_force import summarize_spans
from tests.llm.support import EDGE_CASE_TEXTS, awkward_documents, documents
from tests.support import collect_sorted_rows

RANDOM_KEY = "q8Zr3VxT0mKd7LpWc2Ny5HbJ"


def plain_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matched_spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, **options):
    scanned_df = secret_scan.scan_for_secrets(documents(spark, texts), **options)
    return [
        formatted_spans
        for _, formatted_spans in collect_sorted_rows(
            scanned_df.select("doc_id", spans.format_spans("spans"))
        )
    ]


def test_base_spans_match_reference_regexes_on_random_texts(spark):
    fragments = [
        *"=: \"'😀\nx",
        "token",
        "API_key",
        "PassWd=",
        "ſecret",
        "AKIA",
        "ABCD1234",
        "0123abcd",
        "fedcba9876543210",
    ]
    rng = random.Random(0)
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)),
        *EDGE_CASE_TEXTS,
    ]
    scanned_df = secret_scan.scan_for_secrets(documents(spark, texts)).select(
        "doc_id", "base_spans", "spans"
    )
    rows = sorted(scanned_df.collect())
    assert [list(map(tuple, row.base_spans)) for row in rows] == list(
        map(plain_spans, texts)
    )
    assert all(
        [span for span in row.spans if span.kind in secret_scan.BASE_KINDS]
        == row.base_spans
        for row in rows
    )


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(1)
    values = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 60)))
        for _ in range(300)
    ]
    expected = [
        max(
            (entropy(value[start : start + 10]) for start in range(len(value) - 9)),
            default=None,
        )
        for value in values
    ]
    peaks_df = documents(spark, values).select(
        "doc_id", secret_scan.peak_entropy(F.col("text"), F.lit("abcdefgh"), 10)
    )
    assert [peak for _, peak in collect_sorted_rows(peaks_df)] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "character_class",
    secret_scan.CHARACTER_CLASSES,
    ids=lambda char_class: char_class.name,
)
def test_detects_random_keys_for_each_character_class(spark, character_class):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(character_class.alphabet.rstrip("="), k=32))
        for _ in range(300)
    ]
    assert (
        sum(
            f"entropy_{character_class.name}:0:32" in formatted_spans
            for formatted_spans in collect_secret_spans(spark, keys)
        )
        >= 285
    )


def test_detects_key_inside_low_entropy_padding(spark):
    assert collect_secret_spans(
        spark, ["é " + "Z" * 5000 + RANDOM_KEY + "Z" * 5000]
    ) == ["entropy_base64:2:10026"]


def test_allowlists_suppress_only_non_base_spans(spark):
    allowed_texts = [
        "AbstractQuickJumpingFoxVerifier",
        "usr/lib/python3/site-packages/zmq_backend",
        "3f2b8c1e-9d47-4a06-b5e3-71c0d8f6a294",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
        f"data:image/png;base64,{RANDOM_KEY}",
        "31415926535897932384",
    ]
    assert collect_secret_spans(spark, allowed_texts) == [""] * len(allowed_texts)
    assert all(
        collect_secret_spans(
            spark, allowed_texts[3:6], allowed_values=(), allowed_contexts=()
        )
    )
    assert collect_secret_spans(spark, ["commit 9c1f04be7a35d862e0f49b17"]) == [
        "hex:7:31"
    ]
    assert collect_secret_spans(
        spark, [f"token={RANDOM_KEY}"], allowed_values=["^q8Z"]
    ) == ["assign:0:30"]


def test_handles_long_runs_and_many_spans_without_truncation(spark):
    texts = [
        "a" * 300_000,
        "Ab" * 100_000,
        "token" + " " * 300_000,
        "é token=abcdefg " * 20_000,
    ]
    assignment_spans = ",".join(
        f"assign:{16 * n + 2}:{16 * n + 15}" for n in range(20_000)
    )
    assert collect_secret_spans(spark, texts) == [
        "hex:0:300000",
        "",
        "",
        assignment_spans,
    ]


def test_preserves_rows_for_edge_case_and_empty_inputs(spark):
    docs_df = awkward_documents(spark)
    scanned_df = secret_scan.scan_for_secrets(docs_df)
    assert collect_sorted_rows(
        scanned_df.drop("spans", "base_spans")
    ) == collect_sorted_rows(docs_df.drop("spans", "base_spans"))
    assert [row.spans for row in scanned_df.collect()] == [[]] * 8
    assert collect_secret_spans(spark, []) == []


def test_report_matches_reference_and_does_not_flag_clean_documents(
    spark, sample_folder
):
    doc_rows = collect_sorted_rows(
        corpus.read(spark, sample_folder, "documents").select("doc_id", "text")
    )
    report_df = queries.leaked_secrets(spark, sample_folder)
    report_rows = collect_sorted_rows(report_df)
    expected = [
        (doc_id, *summarize_spans(plain_spans(text), secret_scan.BASE_KINDS))
        for doc_id, text in doc_rows
    ]
    assert [row[:-1] for row in report_rows] == expected
    assert all(
        re.search("[0-9]", text)
        for row, (_, text) in zip(report_rows, doc_rows)
        if row[-1]
    )
