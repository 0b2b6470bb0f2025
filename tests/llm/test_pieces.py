import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlake.llm import corpus, pieces, queries
from marketlake.llm.lattice import NON_CANONICAL_PENALTY, Lattice
from marketlake.llm.merge_order import MergeOrder
from tests.llm.support import EDGE_CASE_TEXTS, awkward_documents, documents
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def path():
    return corpus.tokenizer_file(corpus.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return pieces.PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def unigram_path(path, tmp_path_factory):
    patched_path = tmp_path_factory.mktemp("tokenizer") / "unigram.model"
    # Append a second, two-byte trainer spec that overrides the model type to unigram.
    patched_path.write_bytes(Path(path).read_bytes() + b"\x12\x02\x18\x01")
    return str(patched_path)


@pytest.fixture(scope="module")
def unigram_model(unigram_path):
    return pieces.PieceModel(unigram_path)


@pytest.fixture(scope="module")
def stored_scores(library):
    return {
        library.id_to_piece(piece_id).replace("▁", " "): library.get_score(piece_id)
        for piece_id in range(259, len(library))
    }


def merge_greedily(text, priorities):
    symbols = list(text)
    while merge_positions := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in priorities
    ]:
        best_pos = max(
            merge_positions, key=lambda i: priorities[symbols[i] + symbols[i + 1]]
        )
        symbols[best_pos : best_pos + 2] = [symbols[best_pos] + symbols[best_pos + 1]]
    return symbols


def all_segmentations(text, scores, unknown_score):
    if not text:
        yield 0.0, ()
    for length in range(1, len(text) + 1):
        score = scores.get(text[:length], unknown_score if length == 1 else None)
        if score is not None:
            for suffix_score, suffix_pieces in all_segmentations(
                text[length:], scores, unknown_score
            ):
                yield score + suffix_score, (text[:length], *suffix_pieces)


@pytest.mark.parametrize("seed", range(20))
def test_lattice_enumerates_each_path_once_in_score_order(seed):
    rng = random.Random(seed)
    scores = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.randint(1, 4)
        for _ in range(25)
    }
    text = "".join(rng.choices("aabbcz", k=10))
    lattice = Lattice(scores, -20.0)
    expected = sorted(all_segmentations(text, scores, -20.0), reverse=True)
    best_pieces, best_score, margin = lattice.best_path(text)
    actual = [
        (best_score - loss, tuple(path))
        for loss, (path,) in lattice.paths([text], 1000)
    ]
    assert [score for score, _ in actual] == [score for score, _ in expected]
    assert sorted(actual, reverse=True) == expected
    assert list(lattice.paths([text], 4)) == list(lattice.paths([text], 1000))[:4]
    assert actual[0][1] == tuple(best_pieces)
    assert margin == (
        expected[0][0] - expected[1][0] if len(expected) > 1 else float("inf")
    )


def test_n_best_search_does_not_enumerate_all_tied_paths():
    lattice = Lattice({"a": -0.1, "aa": -0.2, "aaa": -0.3}, -20.0)
    assert len({tuple(path) for _, (path,) in lattice.paths(["a" * 5000], 5)}) == 5


@pytest.mark.parametrize(
    "text", ["the cat sat", "a a a a", "in  it\nso", "to be, to be", "é😀 on"]
)
def test_unigram_n_best_matches_brute_force_for_multiword_text(
    unigram_model, stored_scores, text
):
    expected = sorted(
        (score for score, _ in all_segmentations(" " + text, stored_scores, -1e9 - 10)),
        reverse=True,
    )
    for n_best in (1, 2, 3, 12):
        segmentations = unigram_model.encode(text, n_best)
        assert [score for score, _ in segmentations] == expected[:n_best]
        assert len({ids.tobytes() for _, ids in segmentations}) == len(segmentations)


def test_unigram_n_best_matches_library(unigram_model, unigram_path):
    processor = SentencePieceProcessor(model_file=unigram_path)
    for text in (
        "international trade",
        "segmentation of whole sentences",
        "die schönsten Wörter",
    ):
        assert [
            ids.tolist() for _, ids in unigram_model.encode(text, 5)
        ] == processor.nbest_encode(text, nbest_size=5)


@pytest.mark.parametrize(
    "text",
    ["the cat sat", "a a a a", "in   it\nso", "to be, to be", "é😀 on", "unbearable"],
)
def test_bpe_n_best_matches_brute_force(model, stored_scores, text):
    prefixed_text = " " + text
    scores = MergeOrder(stored_scores).log_probabilities()
    canonical_piece_by_end = {
        end: merge_greedily(prefixed_text[:end], stored_scores)[-1]
        for end in range(1, len(prefixed_text) + 1)
    }

    def count_non_canonical_pieces(path):
        return sum(
            piece != canonical_piece_by_end[end]
            for piece, end in zip(path, accumulate(map(len, path)))
        )

    paths = all_segmentations(
        prefixed_text, scores, min(scores.values()) - pieces.UNKNOWN_PENALTY
    )
    expected = sorted(
        (
            score - NON_CANONICAL_PENALTY * count_non_canonical_pieces(path)
            for score, path in paths
        ),
        reverse=True,
    )
    for n_best in (1, 2, 3, 12):
        assert [score for score, _ in model.encode(text, n_best)] == expected[:n_best]


@pytest.mark.parametrize("seed", range(20))
def test_best_path_matches_greedy_bpe_with_tied_and_out_of_order_merges(seed):
    rng = random.Random(seed)
    priorities = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.randint(1, 6)
        for _ in range(50)
    }
    merges = MergeOrder(priorities)
    lattice = Lattice(merges.log_probabilities(), -20.0, merges)
    text = "".join(rng.choices("aaabbbccz", k=200))
    assert lattice.best_path(text)[0] == merge_greedily(text, priorities)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    text=st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    | st.text("  aethin.=-_'1\n<s>", max_size=80)
)
def test_best_segmentation_matches_library_encoding(model, library, text):
    assert model.encode(text, 3)[0][1].tolist() == library.encode(text)


def test_edge_case_texts_and_long_runs_match_library_encoding(model, library):
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "=" * 5001,
        "ab" * 3000 + "a",
        "." * 777,
    ]:
        assert model.encode(text, 3)[0][1].tolist() == library.encode(text)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.text() | st.text("▁ a\n<s>"))
def test_every_segmentation_round_trips_through_model_and_library(model, library, text):
    for _, ids in model.encode(text, 3):
        assert model.decode(pa.array([ids])) == [text]
        assert library.decode(ids.tolist()) == text


def test_edge_case_texts_round_trip_through_spark(spark, path):
    encoded_df = pieces.encode(documents(spark, EDGE_CASE_TEXTS), path).select(
        "doc_id", F.inline("segmentations")
    )
    decoded_df = pieces.decode(encoded_df, path).select("doc_id", "text", "round_trip")
    assert set(collect_sorted_rows(decoded_df)) == {
        (doc_id, text or "", True) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_decode_returns_null_for_invalid_ids_and_skips_control_pieces(spark, path):
    id_lists = [
        None,
        [],
        [1, 272, 2],
        [272, None],
        [272, 32000],
        [-1],
        [3 + 0xFF],
        [272],
    ]
    decoded_df = pieces.decode(
        make_dataframe(
            spark, "n int, piece_ids array<int>", enumerate(id_lists)
        ).coalesce(1),
        path,
    )
    assert [row.text for row in decoded_df.orderBy("n").collect()] == [
        None,
        "",
        "the",
        None,
        None,
        None,
        "\ufffd",
        "the",
    ]


def test_preserves_rows_of_edge_case_and_empty_tables(spark, path):
    docs_df = awkward_documents(spark)
    encoded_df = pieces.encode(docs_df, path)
    assert collect_sorted_rows(encoded_df.drop("segmentations")) == collect_sorted_rows(
        docs_df.drop("segmentations")
    )
    assert (
        sorted(len(row.segmentations) for row in encoded_df.collect())
        == [1] * 3 + [3] * 5
    )
    assert pieces.encode(documents(spark, []), path).collect() == []


def test_report_round_trips_every_document(spark, sample_data, library):
    folder = str(sample_data / "sf0.001")
    report_df = queries.piece_segmentations(spark, folder)
    rows = report_df.collect()
    texts = collect_sorted_rows(
        corpus.read(spark, folder, "documents").select("doc_id", "text")
    )
    assert sorted((row.doc_id, library.decode(row.piece_ids)) for row in rows) == texts
    assert sorted((row.doc_id, row.piece_ids) for row in rows) == [
        (doc_id, library.encode(text)) for doc_id, text in texts
    ]
    assert all(
        row.round_trip
        and all(alternative.score <= row.score for alternative in row.alternatives)
        for row in rows
    )
