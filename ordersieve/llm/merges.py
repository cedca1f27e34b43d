"""Apply BPE merges to words, lowest rank first, breaking ties by leftmost position."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from ordersieve.llm.batches import lengths_to_offsets
from ordersieve.llm.words import Sequences

SHORT_WORD = 64
"""Words longer than this use a heap, because rescanning for the lowest rank is quadratic in word length."""

_NONE_ID = -1


class Merges:
    """Ranked BPE merge rules, keyed by pairs of token ids."""

    def __init__(self, merges: Sequence[Sequence[str]], vocabulary: Mapping[str, int]):
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._never = len(merges)
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._never], np.int32)

    def apply(self, words: Sequences) -> Sequences:
        """Return the merged token ids for words given as sequences of single-symbol ids."""
        tokens = np.full(len(words.values), _NONE_ID, np.int32)
        self._merge_short_words(words, tokens)
        for word in np.flatnonzero(words.lengths > SHORT_WORD):
            tokens[words.offsets[word] : words.offsets[word + 1]] = (
                self._merge_long_word(words.of(word).tolist())
            )
        is_token = tokens != _NONE_ID
        return Sequences(tokens[is_token], lengths_to_offsets(is_token)[words.offsets])

    def _merge_short_words(self, words: Sequences, tokens: np.ndarray) -> None:
        """Merge short words in vectorized batches, writing the results into ``tokens``.

        Each word has a row of parts and a row of merge ranks for its adjacent pairs. Each iteration applies one merge
        to all words with the same number of parts. Unfinished words are then one part shorter and are batched with the
        words of that initial length. Every row ends in a sentinel column that never merges.
        """
        lengths = words.lengths
        max_width = min(lengths.max(initial=0), SHORT_WORD)
        starts = np.empty(0, np.int64)
        parts = ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            positions = np.arange(width)
            new_starts = words.offsets[:-1][lengths == width]
            new_parts = np.full((len(new_starts), width + 1), _NONE_ID, np.int32)
            new_parts[:, :width] = words.values[new_starts[:, None] + positions]
            starts = np.concatenate((starts, new_starts))
            parts = np.concatenate((parts, new_parts))
            ranks = np.concatenate(
                (ranks, self._rank(new_parts, np.roll(new_parts, -1, axis=1)))
            )

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(ranks)), merge_pos] == self._never
            tokens[starts[done, None] + positions] = parts[done, :width]
            starts = starts[~done]
            parts, ranks = self._delete_boundary(
                parts[~done], ranks[~done], merge_pos[~done]
            )

    def _delete_boundary(
        self, parts: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(parts))
        num_columns = parts.shape[1]
        parts[rows, pos] = self._merged[ranks[rows, pos]]
        keep_mask = np.arange(num_columns) != pos[:, None] + 1
        parts = parts[keep_mask].reshape(-1, num_columns - 1)
        ranks = ranks[keep_mask].reshape(-1, num_columns - 1)
        for left in (pos - 1, pos):
            ranks[rows, left] = self._rank(parts[rows, left], parts[rows, left + 1])
        return parts, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        parts = [*symbols, _NONE_ID]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = [*range(1, len(parts)), 0]

        def get_rank(pos: int) -> int:
            return self._rank_of.get(
                parts[pos] << 32 | parts[next_pos[pos]], self._never
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(symbols)))
        while heap[0][0] != self._never:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right = next_pos[pos]
                parts[pos], parts[right] = int(self._merged[rank]), _NONE_ID
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(left), left))
        return parts[:-1]
