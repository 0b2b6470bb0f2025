"""All toxic text and PII in these tests is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import corpus, pieces
from marketlake.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    awkward_documents,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import make_dataframe, collect_sorted_rows

CLEAN_DOCS = {doc_id: generate_text(doc_id, 60) for doc_id in range(300) if doc_id % 6}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)} blockhead {generate_text(-doc_id - 1000, 29)}"
    for doc_id in range(0, 300, 6)
}
DUPLICATE_DOCS = {
    300: generate_text(7777, 4000),
    301: generate_text(7777, 4000).upper(),
    302: generate_text(7777, 4000) + " postscript",
}
PII_DOCS = {303: f"{generate_text(303, 58)} kim@example.org 10.0.0.1"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | PII_DOCS
        ).items()
    ]
    labels_df = make_dataframe(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(200)],
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_dataframe(spark, DOCUMENTS_SCHEMA, rows),
        labels=labels_df,
    )


def test_token_ids_reflect_filtering_deduplication_and_redaction(spark, folder):
    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, folder), corpus.tokenizer_file(corpus.PIECE_MODEL)
    )
    expected = CLEAN_DOCS | {
        300: DUPLICATE_DOCS[300],
        303: f"{generate_text(303, 58)} [EMAIL] [IP]",
    }
    assert collect_sorted_rows(decoded_df.select("doc_id", "text")) == sorted(
        expected.items()
    )


def test_redaction_updates_character_count(spark, folder):
    redacted_df = corpus_pipeline.redact_personal_data(
        spark, corpus.read(spark, folder, "documents"), folder
    )
    assert redacted_df.filter(F.col("n_chars") != F.length("text")).isEmpty()


def test_mix_upsamples_and_downsamples_sources(spark, folder):
    mixed_df = corpus_pipeline.mix_sources(
        spark, documents(spark, ["one two"] * 240), folder
    )
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("s0", 150),
        ("s1", 60),
        ("s2", 30),
    ]


@pytest.mark.parametrize(
    "make",
    [
        awkward_documents,
        lambda spark: documents(spark, EDGE_CASE_TEXTS),
        lambda spark: documents(spark, []),
    ],
    ids=["awkward", "odd", "empty"],
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_and_empty_tables(spark, folder, make, name):
    docs_df = make(spark)
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder), name
    )
    assert result_df.isEmpty() == docs_df.isEmpty()
    if name == "sentencepiece":
        assert [row.round_trip for row in result_df.select("round_trip").collect()] == [
            True
        ] * docs_df.count()
    else:
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs_df))
