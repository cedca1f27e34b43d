"""Exact and approximate matching of a word sequence within a longer one."""

from collections.abc import Sequence


class BitParallelPattern:
    """A word pattern for bit-parallel matching, which takes one machine step per input word per 64 pattern words."""

    def __init__(self, words: Sequence[int]):
        self.length = len(words)
        self._places: dict[int, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def held_by(self, words: Sequence[int]) -> int:
        """Count pattern words present in ``words``, in any order: an upper bound on the common subsequence length."""
        return sum(map(self._places.get, self._places.keys() & words)).bit_count()

    def common_length(self, words: Sequence[int]) -> int:
        """Return the length of the longest common subsequence (LCS) of the pattern and ``words``."""
        unmatched = full_mask = (1 << self.length) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matches = unmatched & position_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return self.length - unmatched.bit_count()

    def best_stretch(
        self, words: Sequence[int], window_size: int, min_length: int
    ) -> tuple[int, int] | None:
        """Return the maximum LCS length over windows of ``window_size`` words, and the start of the first such window.

        Returns None if it is below ``min_length``. Sliding by one word adds at most one match, so windows that can't
        reach the threshold are skipped.
        """
        best_match, start = None, 0
        upper_bound = self.common_length(words)
        while min_length <= upper_bound and start < len(words):
            lcs_length = self.common_length(words[start : start + window_size])
            if lcs_length >= min_length:
                best_match = (lcs_length, start)
                min_length = lcs_length + 1
            start += min_length - lcs_length
        return best_match

    def shares_run(self, words: Sequence[int], ngram_size: int) -> bool:
        """Check whether ``words`` shares an n-gram with the pattern. Scanning backwards lets a mismatch skip ahead."""
        start = 0
        while (end := start + ngram_size) <= len(words):
            position_mask = -1
            while end > start and (
                position_mask := position_mask >> 1
                & self._places.get(words[end - 1], 0)
            ):
                end -= 1
            if end == start:
                return True
            start = end
        return False


def contains(words: Sequence[int], phrase: Sequence[int]) -> bool:
    """Check whether ``phrase`` is non-empty and occurs verbatim in ``words``."""
    return bool(phrase) and any(
        words[start : start + len(phrase)] == phrase for start in range(len(words))
    )
