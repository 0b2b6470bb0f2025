"""N-best SentencePiece encoding and lossless decoding.

A segmentation's score is the sum of its pieces' log probabilities. Unigram models store these directly. BPE
models store only the merge order, so log probabilities are estimated from it and non-canonical pieces
are penalised. In both cases the best segmentation is the model's standard encoding, which a network trained
with it expects, and the next best are its most likely alternatives.

Encoding and decoding are both projections: there is no shuffle, and a lost task is simply retried.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Collection, Iterator
from functools import cached_property
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlake.llm.lattice import Lattice
from marketlake.llm.merge_order import MergeOrder
from marketlake.llm.workers import BoundedCache, map_text_chunks, prepare_workers

N_BEST = 3
REMEMBERED_WORDS = 600_000

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_ID = np.dtype("<i4")
# Each word cache entry is a byte string: a header with the best score and its margin, followed by the piece ids.
_HEADER = struct.Struct("<2d")
_SEGMENTATIONS = (
    "array<struct<score: double, piece_ids: array<int>, round_trip: boolean>>"
)


def _build_word_pattern(pieces: Collection[str]) -> re.Pattern[str]:
    """Build a pre-tokenization regex that splits only at boundaries no piece can span.

    It splits before spaces, and around runs of letters and the characters that combine with them.
    """
    letters, char_sets = set(ascii_letters), [set(piece) - {" "} for piece in pieces]
    while (
        new_chars := set().union(
            *(char_set for char_set in char_sets if char_set & letters)
        )
        - letters
    ):
        letters |= new_chars
    alphabet = re.escape("".join(sorted(letters)))
    return re.compile(f" *(?:[{alphabet}]+|[^ {alphabet}]+)| +")


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by probing for n-best support, since the library does not expose the model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


class PieceModel:
    """A lossless SentencePiece model: no text normalisation, and byte fallback for unknown characters."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        byte_ids = [piece_id for piece_id in all_ids if model.is_byte(piece_id)]
        probe = "ﬁ  A"
        if len(byte_ids) != 256 or model.normalize(probe) != f" {probe}".replace(
            " ", SPACE_MARK
        ):
            raise ValueError(
                f"{path} cannot restore texts: it normalises them or has no byte fallback"
            )

        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in reserved_checks)
        )
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError(f"{path} has pieces that span several words")

        scores = {piece: model.get_score(piece_id) for piece, piece_id in vocab.items()}
        merges = None if _is_unigram(model) else MergeOrder(scores)
        scores = merges.log_probabilities() if merges else scores
        self._lattice = Lattice(scores, min(scores.values()) - UNKNOWN_PENALTY, merges)
        self._word = _build_word_pattern(vocab)
        self._byte_ids = np.array(byte_ids, _ID)
        self._packed_ids = {
            piece: np.array(piece_id, _ID).tobytes()
            for piece, piece_id in vocab.items()
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in all_ids], pa.binary()
        )

    def encode(self, text: str, n_best: int) -> list[tuple[float, np.ndarray]]:
        """Return the scores and piece ids of the n-best segmentations of the whole text, best first.

        Every path passes through the word boundaries, so the n-best paths can differ from the best one only
        in the n - 1 words with the smallest score margins. The search skips all other words.
        """
        if not text:
            return [(0.0, np.empty(0, _ID))]
        words = self._word.findall(" " + text)
        entries = list(map(self._best_by_word.__getitem__, words))
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // _ID.itemsize
        flat = np.frombuffer(b"".join(entries), _ID)
        starts = np.cumsum(sizes) - sizes
        headers = starts[:, None] + np.arange(_HEADER.size // _ID.itemsize)
        scores, margins = flat[headers].view("<f8").T
        is_id = np.ones(len(flat), bool)
        is_id[headers] = False

        candidate_indices = np.sort(np.argsort(margins, kind="stable")[: n_best - 1])
        fixed_spans = map(
            slice,
            [0, *(starts + sizes)[candidate_indices]],
            [*starts[candidate_indices], None],
        )
        prefix, *fixed_chunks = (
            flat[span][is_id[span]].tobytes() for span in fixed_spans
        )
        best_score = float(scores.sum())
        segmentations = []
        for cost, pieces_by_word in self._lattice.paths(
            [words[i] for i in candidate_indices], n_best
        ):
            ids = b"".join(
                chain(
                    [prefix],
                    *zip(map(self._pack, pieces_by_word), fixed_chunks, strict=True),
                )
            )
            segmentations.append((best_score - cost, np.frombuffer(ids, _ID)))
        return segmentations

    def decode(self, piece_ids: pa.ListArray) -> list[str | None]:
        """Decode each list of piece ids to text."""
        ids = piece_ids.values
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        surfaces = self._surfaces.take(pc.if_else(is_known, ids, None))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(piece_ids.offsets, surfaces), b""
        )
        texts = pc.if_else(piece_ids.is_valid(), joined, None).to_pylist()
        return [
            None if text is None else text.removeprefix(b" ").decode(errors="replace")
            for text in texts
        ]

    def _pack(self, pieces: list[str]) -> bytes:
        get_packed_id = self._packed_ids.get
        return b"".join(
            [
                get_packed_id(piece) or self._byte_ids[list(piece.encode())].tobytes()
                for piece in pieces
            ]
        )

    @cached_property
    def _best_by_word(self) -> BoundedCache:
        def encode_word(word: str) -> bytes:
            pieces, score, margin = self._lattice.best_path(word)
            return _HEADER.pack(score, margin) + self._pack(pieces)

        return BoundedCache(encode_word, REMEMBERED_WORDS)


def encode(
    docs: DataFrame, model_path: str, n_best: int = N_BEST, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``segmentations`` column with up to ``n_best`` segmentations of each row's whole text.

    Segmentations are ordered best first, with ties broken deterministically. Each has a ``score``, its
    ``piece_ids``, and a ``round_trip`` flag that is true if decoding reproduces the text.
    Null or empty text has a single segmentation with no pieces. Duplicate rows are preserved, and empty
    input produces empty output. A literal ``SPACE_MARK`` is encoded with byte fallback so that it does not
    decode to a space. The model file is only needed on the driver.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model_bc = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def encode_chunk(raw_texts: list[bytes]) -> pa.Array:
        texts = [text.decode(errors="replace") for text in raw_texts]
        encoded = [model_bc.value.encode(text, n_best) for text in texts]
        originals, scores, ids = zip(
            *((text, *path) for text, paths in zip(texts, encoded) for path in paths)
        )
        piece_ids = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
        )
        round_trips = [
            decoded == text
            for decoded, text in zip(model_bc.value.decode(piece_ids), originals)
        ]
        paths = pa.StructArray.from_arrays(
            [scores, piece_ids, round_trips], ["score", "piece_ids", "round_trip"]
        )
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, encoded)]), paths)

    return docs.withColumn(
        "segmentations", map_text_chunks(text_column, _SEGMENTATIONS, encode_chunk)
    )


def decode(df: DataFrame, model_path: str, ids_column: str = "piece_ids") -> DataFrame:
    """Add or replace a ``text`` column decoded from each row's piece ids.

    Control pieces decode to the empty string, and invalid UTF-8 bytes become U+FFFD. The text is null if the
    list is null, or contains a null or an out-of-vocabulary id.
    """
    prepare_workers(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for piece_ids in batches:
            yield pa.array(model_bc.value.decode(piece_ids), pa.string())

    return df.withColumn(
        "text",
        F.arrow_udf(decode_batches, "string")(F.col(ids_column).cast("array<int>")),
    )
