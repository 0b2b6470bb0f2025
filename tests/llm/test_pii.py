"""All names, addresses and numbers in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import corpus, pii, queries, spans, weak_labels
from tests.llm.brute_force import summarize_spans
from tests.llm.support import EDGE_CASE_TEXTS, awkward_documents, documents
from tests.support import make_dataframe, collect_sorted_rows


def is_card(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def plain_spans(text):
    candidates = (
        (kind, re.finditer(pattern, text or ""), is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
    )
    return [
        (kind, *match.span())
        for kind, matches, is_valid in candidates
        for match in matches
        if is_valid(match[0])
    ]


PII_REDACTION_CASES = {
    "Ask Maria Schmidt about it": "[NAME] about it",
    "we met Dr. Okonkwo there": "we met [NAME] there",
    "my name is Tuva Lindqvist, hello": "my name is [NAME], hello",
    "call me at (212) 555-0142 today": "call me at [LOCAL_PHONE] today",
    "tel: 0301 234 9876": "tel: [LOCAL_PHONE]",
    "SSN 536-22-8714.": "SSN [NATIONAL_ID].",
    "born on 1984-03-09 in town": "born on [BIRTH_DATE] in town",
    "lives at 42 Maple Street now": "lives at [ADDRESS] now",
    "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [BANK_ACCOUNT] soon",
    "mistyped card 4111 1111 1111 1112 again": "mistyped card [ACCOUNT_NUMBER] again",
    "write to kim [at] gmail [dot] com!": "write to [MASKED_EMAIL]!",
    "😀 +1 (212) 555-0142 or a@b.cd": "😀 [PHONE] or [EMAIL]",
}
NON_PII_TEXTS = [
    "the General Public License applies",
    "studied at John Harris University",
    "order number 4929173650281744 has left",
    "see invoice 1234567890 for it",
    "its serial no 0000000000 is void",
    "released on 2021-05-17 to all",
    "it holds 1099511627776 bytes",
    "try 9999 9999 9999 9999 first",
    "Chapter 12 Great Expectations",
    "Maria Maria is a song",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return pii.fit_span_classifier(
        documents(spark, [*PII_REDACTION_CASES, *NON_PII_TEXTS] * 10)
    )


def test_base_spans_match_reference_regexes_on_fuzzed_texts(spark):
    fragments = [
        *"a_.@@-+ ()019😀\n",
        "b.c",
        "x@y.z",
        "255.",
        "256.",
        "0007.",
        "1.2.3.4",
        "+49 30",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(0)
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(4000)),
        "a@b.c_d@e.f",
        "0.00.000.0",
    ]
    spans_df = documents(spark, texts).select("doc_id", pii.base_spans(F.col("text")))
    assert [list(map(tuple, row[1])) for row in sorted(spans_df.collect())] == list(
        map(plain_spans, texts)
    )


def test_redaction_handles_long_runs_and_many_spans_without_truncation(
    spark, classifier
):
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "Aa " * 50_000,
        "+1" + " " * 300_000,
    ]
    texts = [*long_runs, "x@y" + ".z" * 100_000, "é a@b.cd " * 30_000, *EDGE_CASE_TEXTS]
    redacted_df = pii.redact_personal_data(documents(spark, texts), classifier).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(redacted_df) == list(
        enumerate([*long_runs, "[EMAIL]", "é [EMAIL] " * 30_000, *EDGE_CASE_TEXTS])
    )


def test_classifier_redacts_pii_missed_by_base_patterns_and_preserves_non_pii(
    spark, classifier
):
    redacted_df = pii.redact_personal_data(
        documents(spark, [*PII_REDACTION_CASES, *NON_PII_TEXTS]), classifier
    )
    assert [row[1] for row in collect_sorted_rows(redacted_df)] == [
        *PII_REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_classifier_trained_without_pii_follows_labeling_functions(spark):
    classifier = pii.fit_span_classifier(documents(spark, ["only Plain Words here"]))
    redacted_df = pii.redact_personal_data(
        documents(spark, [*PII_REDACTION_CASES, *NON_PII_TEXTS]), classifier
    )
    assert [row[1] for row in collect_sorted_rows(redacted_df)] == [
        *PII_REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_classifier_spans_are_listed_after_base_spans(spark, classifier):
    spans_df = pii.find_personal_data(
        documents(spark, ["😀 Mr. Doe, 1.2.3.4, x@y.zz"]), classifier
    )
    assert (
        spans_df.select(spans.format_spans("spans")).first()[0]
        == "email:20:26,ip:11:18,name:2:9"
    )


def test_overlapping_spans_are_fully_redacted(spark):
    overlapping_spans = [
        {"kind": kind, "start": start, "end": end}
        for kind, start, end in [("b", 3, 7), ("a", 1, 5), ("c", 2, 4)]
    ]
    schema = "text string, found array<struct<kind: string, start: int, end: int>>"
    df = make_dataframe(spark, schema, [("\ufeff😀23456\ufeff8", overlapping_spans)])
    assert (
        df.select(spans.redact(F.col("text"), F.col("found"))).first()[0]
        == "\ufeff[A][B]\ufeff8"
    )


def test_expectation_maximization_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.65, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracies = weak_labels.estimate_accuracies(
        patterns, counts, np.full(5, 0.8)
    )
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)
    weights = weak_labels.fit_logistic(
        patterns,
        weak_labels.posterior(patterns, estimated_accuracies),
        counts,
        np.zeros(5),
    )
    majority_vote = votes.sum(axis=1) + rng.choice([-0.5, 0.5], len(votes))
    assert (
        np.mean(votes @ weights * true_labels.T > 0)
        > np.mean(majority_vote * true_labels.T > 0) + 0.03
    )


def test_preserves_rows_of_edge_case_and_empty_tables(spark):
    for docs_df in (awkward_documents(spark), documents(spark, [])):
        classifier = pii.fit_span_classifier(docs_df)
        assert collect_sorted_rows(
            pii.redact_personal_data(docs_df, classifier)
        ) == collect_sorted_rows(docs_df)
        assert [
            row.spans for row in pii.find_personal_data(docs_df, classifier).collect()
        ] == [[]] * docs_df.count()


def test_report_matches_reference_regexes_and_does_not_flag_clean_documents(
    spark, sample_folder
):
    texts = collect_sorted_rows(
        corpus.read(spark, sample_folder, "documents").select("doc_id", "text")
    )
    report_df = queries.personal_data(spark, sample_folder)
    rows = collect_sorted_rows(report_df)
    assert [row[:-1] for row in rows] == [
        (doc_id, *summarize_spans(plain_spans(text), REFERENCE_PII_FORMATS))
        for doc_id, text in texts
    ]
    assert all(
        re.search("[0-9]{3}|@|[0-9][.][0-9]+[.][0-9]", text)
        for row, (_, text) in zip(rows, texts)
        if row[-1]
    )
