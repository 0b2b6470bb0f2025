"""Subword segmentation lattice with a forward Viterbi pass and a backward A* search for the n-best paths."""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator, Mapping
from heapq import merge
from itertools import count
from operator import itemgetter

from ahocorasick import Automaton

from marketlake.llm.merge_order import MergeOrder

# Much larger than any score gain from choosing other pieces, so paths rank first by their non-canonical piece count.
NON_CANONICAL_PENALTY = 1000.0


class Lattice:
    """Segments strings. An out-of-vocabulary character becomes its own piece with score ``unknown_score``.

    If ``merges`` is given, a piece incurs ``NON_CANONICAL_PENALTY`` unless it is the last piece in the BPE encoding
    of the prefix ending there. The only unpenalised path is the text's canonical BPE encoding.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        unknown_score: float,
        merges: MergeOrder | None = None,
    ):
        self._scores = dict(scores)
        self._unknown_score = unknown_score
        self._merges = merges
        self._penalty = NON_CANONICAL_PENALTY if merges else 0.0
        self._longest = max(map(len, scores))
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._pieces = Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (piece, len(piece), score))
        self._pieces.make_automaton()

    def _score(self, piece: str) -> float | None:
        return self._scores.get(piece, self._unknown_score if len(piece) == 1 else None)

    def _edges(self, text: str) -> Iterator[tuple[int, tuple[str, int, float]]]:
        """Return matches as ``(last_char_index, (piece, length, score))``, ordered by index and then longest first."""
        matches = self._pieces.iter(text)
        if self._alphabet.issuperset(text):
            return matches
        oov_positions = (
            pos for pos, character in enumerate(text) if character not in self._alphabet
        )
        return merge(
            matches,
            ((pos, (text[pos], 1, self._unknown_score)) for pos in oov_positions),
            key=itemgetter(0),
        )

    def forward(self, text: str) -> tuple[list[float], list[str], list[str], float]:
        """Return each prefix's best score, last piece and last BPE piece, plus the margin between the top two paths."""
        second_best = [-math.inf] * (len(text) + 1)
        last_piece = [""] * (len(text) + 1)
        best = second_best.copy()
        last_merged = last_piece.copy()
        penalty = self._penalty
        best[0] = 0.0
        is_stable = self._merges.stable_pairs.__getitem__ if self._merges else None
        for pos, (piece, length, score) in self._edges(text):
            end = pos + 1
            start = end - length
            # Every prefix has a last BPE piece, so if no longer piece qualifies it must be the single character.
            if last_merged[end] or (
                length > 1 and is_stable and not is_stable((last_merged[start], piece))
            ):
                score -= penalty
            else:
                last_merged[end] = piece
            total = best[start] + score
            if total > best[end]:
                previous_best = best[end]
                runner_up = second_best[start] + score
                best[end], last_piece[end] = total, piece
                second_best[end] = (
                    previous_best if previous_best > runner_up else runner_up
                )
            elif total > second_best[end]:
                second_best[end] = total
        return best, last_piece, last_merged, best[-1] - second_best[-1]

    def best_path(self, text: str) -> tuple[list[str], float, float]:
        """Return the best path's pieces, score and margin over the second best. Ties prefer the longer last piece."""
        best, last_piece, _, margin = self.forward(text)
        pieces, end = [], len(text)
        while end:
            pieces.append(last_piece[end])
            end -= len(last_piece[end])
        return pieces[::-1], best[-1], margin

    def paths(
        self, words: list[str], n_best: int
    ) -> Iterator[tuple[float, list[list[str]]]]:
        """Yield the n-best paths through consecutive words, best first, as (score gap to the best, pieces per word).

        The search extends paths backwards from the end. The forward scores are an exact A* heuristic and ties
        are expanded depth first, so every expansion is part of a returned path. The agenda can therefore
        be pruned to the number of paths still needed.
        """
        text = "".join(words)
        # For each position: the index, start offset and forward pass of the word that ends or continues there.
        positions: list[tuple[int, int, list[float], list[str]] | None] = [None]
        for word_idx, word in enumerate(words):
            best, _, last_merged, _ = self.forward(word)
            positions += [(word_idx, len(positions) - 1, best, last_merged)] * len(word)

        tiebreaker = count()
        agenda = [(0.0, len(text), next(tiebreaker), None)]
        while agenda:
            cost, end, _, tail = agenda.pop(0)
            if end == 0:
                yield cost, _by_word(tail, len(words))
                n_best -= 1
                continue
            word_idx, word_start, best, last_merged = positions[end]
            for start in range(max(word_start, end - self._longest), end):
                piece = text[start:end]
                if (score := self._score(piece)) is not None:
                    score -= self._penalty * (piece != last_merged[end - word_start])
                    extra_cost = best[end - word_start] - (
                        best[start - word_start] + score
                    )
                    insort(
                        agenda,
                        (
                            cost + extra_cost,
                            start,
                            next(tiebreaker),
                            (word_idx, piece, tail),
                        ),
                    )
            del agenda[n_best:]


def _by_word(path: tuple | None, num_words: int) -> list[list[str]]:
    pieces: list[list[str]] = [[] for _ in range(num_words)]
    while path:
        word_idx, piece, path = path
        pieces[word_idx].append(piece)
    return pieces
