"""Derive lattice scores and canonical segmentation checks from the merge order of a BPE vocabulary."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from marketlake.llm.workers import BoundedCache

PAIR_CACHE_SIZE = 300_000


class MergeOrder:
    """BPE merge rules: adjacent symbols merge if they form a piece, highest priority first and leftmost on ties.

    A segmentation is the canonical BPE encoding if and only if every adjacent pair in it is canonical,
    because the first merge to cross a boundary would also cross it with only those two pieces present.
    """

    def __init__(self, priorities: Mapping[str, float]):
        self._priorities = dict(priorities)

    def log_probabilities(self) -> dict[str, float]:
        """Estimate log probabilities from piece ranks by Zipf's law, in float32 so that sums are exact in any order."""
        ranked = sorted(self._priorities, key=self._priorities.get, reverse=True)
        frequencies = 1 / np.arange(1, len(ranked) + 1)
        return dict(
            zip(
                ranked,
                np.log(frequencies / frequencies.sum()).astype(np.float32).tolist(),
                strict=True,
            )
        )

    @cached_property
    def stable_pairs(self) -> Mapping[tuple[str, str], bool]:
        """Cache of whether BPE re-encodes two pieces as the same pair. The first is empty at the start of a word."""
        return BoundedCache(self._is_stable, PAIR_CACHE_SIZE)

    def _is_stable(self, pair: tuple[str, str]) -> bool:
        symbols = list("".join(pair))
        get_priority = self._priorities.get
        while True:
            priorities = [
                get_priority(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-math.inf)
            if max_priority == -math.inf:
                return symbols == [piece for piece in pair if piece]
            merge_idx = priorities.index(max_priority)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
