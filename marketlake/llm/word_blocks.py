"""Encode documents as compact blocks of hashed words, for jobs that make several passes over a corpus's n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marketlake.llm.workers import iter_chunks, prepare_workers, utf8
from marketlake.sources.scratch import materialize

BLOCK_BYTES = 2**22

_SCHEMA = "ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBlock:
    """A block of complete documents: their ``ids``, ``lengths`` in words, and a flat array of hashed ``words``."""

    number: int
    ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[WordBlock]:
        """Decode the rows produced by ``build_word_blocks``, one at a time."""
        for batch in batches:
            for row in batch.to_struct_array():
                byte_planes = np.frombuffer(
                    zstandard.decompress(row["words"].as_buffer()), np.uint8
                ).reshape(4, -1)
                indices = np.stack(byte_planes, axis=1).view("<i4").ravel()
                words = np.frombuffer(row["vocabulary"].as_py(), "<u8")[indices]
                yield cls(
                    row["block"].as_py(),
                    row["ids"].values,
                    row["lengths"].values.to_numpy(),
                    words,
                )

    @cached_property
    def document_of_word(self) -> np.ndarray:
        """The index of each word's document within the block."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    @cached_property
    def place_in_document(self) -> np.ndarray:
        """The zero-based position of each word within its document."""
        return np.arange(len(self.words)) - np.repeat(
            np.cumsum(self.lengths) - self.lengths, self.lengths
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1 to ``order``, yield the n-gram hash ending at each word and a mask of those within one document."""
        hashes = self.words
        is_valid = np.ones(len(hashes), bool)
        starts = np.cumsum(self.lengths) - self.lengths
        for length in range(1, order + 1):
            if length > 1:
                hashes = np.roll(hashes, 1)
                is_valid = is_valid.copy()
                hashes ^= hashes >> 29
                hashes *= _ODD_MULTIPLIER
                hashes += self.words
                is_valid[starts[self.lengths >= length - 1] + length - 2] = False
            yield (hashes >> 1).view(np.int64), is_valid


def _pack(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    lowercased = pa.array(
        [text.lower() for text in texts.to_pylist()], pa.large_binary()
    )
    tokens = pc.ascii_split_whitespace(lowercased.view(pa.large_string()))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    encoded = (
        tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    vocabulary = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)), "<u8"
    )
    # Split the indices into byte planes so that the mostly zero high-order bytes compress well.
    byte_planes = (
        encoded.indices.to_numpy()
        .astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "lengths": pa.ListArray.from_arrays([0, len(ids)], lengths),
            "n_words": [len(encoded)],
            "vocabulary": [vocabulary.tobytes()],
            "words": [zstandard.compress(byte_planes, 1)],
        }
    )


def build_word_blocks(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize full documents once and materialize them in numbered blocks of about ``block_bytes`` of text.

    Text is split on ASCII whitespace and A-Z is lowercased. Null text has no words. Duplicate rows and rows with
    a null id are treated as separate documents, other columns are ignored, and empty input produces no blocks.
    """
    prepare_workers(docs.sparkSession)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], block_bytes):
                yield _pack(batch["id"][chunk], batch["text"][chunk])

    df = docs.select(
        F.col(id_column).cast("long").alias("id"), utf8(text_column).alias("text")
    )
    return materialize(
        df.mapInArrow(pack_batches, _SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        "words",
    )
