"""Byte-level BPE token counting, using a heap and a linked list to apply merges.

The token count is the number of initial symbols minus the number of merges, so no token ids are generated.
Counting is a projection: it needs no shuffle, and a failed task can simply be retried.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.llm.workers import BoundedCache, map_text_chunks, utf8

WORD_CACHE_SIZE = 500_000

# A word's leading space always starts a new token, so the segments between such spaces can be counted independently.
_LEADING_SPACE = re.compile(r" (?=\S)")


def merged_length(piece: str, merge_ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols left after applying all BPE merges, lowest rank first and leftmost on ties."""
    n_symbols = len(piece)
    get_rank = merge_ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(piece)))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is the sentinel for both ends of the list and the tombstone for symbols removed by a merge.
    symbols = [*piece, ""]
    next_index = [*range(1, n_symbols + 1), n_symbols]
    prev_index = list(range(-1, n_symbols))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_symbols - n_merges


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library for plain byte-level BPE. Other types are rejected."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_token = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``. Each occurrence of an added token counts as one token."""
        segments = self._added_token.split(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            first, *words = _LEADING_SPACE.split(segment)
            n_tokens += self._count_part(first) + sum(
                map(self._by_word.__getitem__, words)
            )
        return n_tokens

    def _count_part(self, part: str) -> int:
        return sum(
            [
                self._by_piece[piece]
                for piece, _ in self._splitter.pre_tokenize_str(part)
            ]
        )

    @cached_property
    def _by_word(self) -> BoundedCache:
        return BoundedCache(lambda word: self._count_part(" " + word), WORD_CACHE_SIZE)

    @cached_property
    def _by_piece(self) -> BoundedCache:
        return BoundedCache(
            lambda piece: merged_length(piece, self._ranks), WORD_CACHE_SIZE
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Return the token count of the full text. The tokenizer file only needs to exist on the driver."""
    counter_bc = SparkSession.active().sparkContext.broadcast(
        TokenCounter(tokenizer_path)
    )

    def count_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [counter_bc.value.count(text.decode(errors="replace")) for text in texts],
            pa.int64(),
        )

    return map_text_chunks(text, "long", count_batch)


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, replacing any existing columns with those names.

    Null and empty texts get counts of zero. Texts are never truncated, duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    n_bytes = F.length(utf8(text_column)).cast("long")
    return docs_df.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(text_column, tokenizer_path)}
    )
