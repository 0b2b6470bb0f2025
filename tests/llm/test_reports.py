"""Check the schema and row count of every corpus report on stored edge-case and empty tables."""

import pytest

from marketlake.llm import queries
from tests.llm.support import awkward_documents, with_conflicting_columns, write_corpus
from tests.support import make_dataframe

SPANS_SCHEMA = "base_sha256:string,spans:string"
PIECES_SCHEMA = "piece_ids:array<int>"
EXPECTED_SCHEMAS_AND_ROW_COUNTS = {
    "embedding_duplicates": (
        "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
        4,
    ),
    "source_mix": (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
        8,
    ),
    "token_counts": (
        "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
        8,
    ),
    "piece_segmentations": (
        f"doc_id:bigint,n_pieces:bigint,{PIECES_SCHEMA},score:double,"
        f"alternatives:array<struct<score:double,{PIECES_SCHEMA},round_trip:boolean>>,round_trip:boolean",
        8,
    ),
    "personal_data": (
        f"doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,{SPANS_SCHEMA}",
        8,
    ),
    "toxicity_scores": ("doc_id:bigint,held_out:boolean,score:double,predicted:int", 8),
    "backoff_scores": (
        "doc_id:bigint,n_words:bigint,log10_score:double,perplexity:double,"
        "n_unknown:bigint,n_unigram:bigint,n_bigram:bigint,n_trigram:bigint",
        8,
    ),
    "nearest_embeddings": ("query_id:bigint,rank:int,vec_id:bigint,score:bigint", 2),
    "simhash_duplicates": ("doc_id:bigint,fingerprint:string,component_id:bigint", 8),
    "leaked_secrets": (
        f"doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,{SPANS_SCHEMA}",
        8,
    ),
}


@pytest.fixture(scope="module", params=[False, True], ids=["awkward", "empty"])
def stored(spark, tmp_path_factory, request):
    vectors = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (50, [1.0, 0.0]),
        (2, None),
        (3, [None, 1.0]),
        (None, None),
    ]
    tables = {
        "documents": awkward_documents(spark),
        "embeddings": with_conflicting_columns(
            make_dataframe(spark, "vec_id long, embedding array<float>", vectors)
        ),
        "labels": with_conflicting_columns(
            make_dataframe(
                spark, "doc_id long, toxic int", [(1, 1), (2, 0), (3, None), (None, 1)]
            )
        ),
    }
    tables = {
        name: df.limit(0 if request.param else 100).coalesce(1)
        for name, df in tables.items()
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables), request.param


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS_AND_ROW_COUNTS)
def test_report_has_expected_schema_and_row_count(spark, stored, name):
    (folder, is_empty), (expected_schema, expected_row_count) = (
        stored,
        EXPECTED_SCHEMAS_AND_ROW_COUNTS[name],
    )
    report_df = getattr(queries, name)(spark, folder)
    assert report_df.schema.simpleString() == f"struct<{expected_schema}>"
    assert len(report_df.collect()) == (0 if is_empty else expected_row_count)
