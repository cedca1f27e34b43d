"""Task-local structures for the frequent contexts of a probabilistic suffix tree and their next-word counts.

A context, or *state*, is a sequence of words immediately preceding a token. State 0 is the empty context, and a state's
parent is the suffix obtained by dropping its leftmost word. Words are 64-bit hashes, or small integer ids if frequent.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd

from ordersieve.llm.batches import apply_in_chunks, pick
from ordersieve.llm.words import (
    GOLDEN_RATIO_64,
    KeyIndex,
    factorize_hashes,
    mix64,
    hash_to_bits,
)

END_TOKEN = np.uint64(0)
"""End-of-text token. As the leftmost word of a context, it marks the start of a text."""

NO_WORD = np.uint64(1)
"""Padding for a sequence that has no earlier words."""

_MERGE_BATCH_PAIRS = 3 << 19


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of complete texts. The final end token wraps around to start the first text."""

    vocabulary: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> "Tokens":
        codes, vocabulary = pd.factorize(words)
        return cls(vocabulary, codes.astype(np.int32))


class Pairs(NamedTuple):
    """Occurrence counts of (state, word) pairs."""

    states: np.ndarray
    words: np.ndarray
    counts: np.ndarray | None
    """None if each row is a single occurrence."""

    @classmethod
    def distinct(
        cls, states: np.ndarray, words: np.ndarray
    ) -> tuple["Pairs", np.ndarray]:
        """Return the distinct pairs with their counts, and the pair index of each input row."""
        occurrences = cls(states, words, None)
        codes, first_rows = factorize_hashes(occurrences.hashes())
        return (
            cls(
                states[first_rows],
                pick(occurrences.words, first_rows),
                np.bincount(codes).astype(np.int32),
            ),
            codes,
        )

    @classmethod
    def summed(cls, chunks: Iterable[Iterable[np.ndarray]]) -> "Pairs":
        """Sum counts per pair across chunks. Memory scales with the number of distinct pairs, not of chunks."""
        return cls.pooled(chunks).merged()

    @classmethod
    def pooled(cls, chunks: Iterable[Iterable[np.ndarray]]) -> "Pairs":
        """Like ``summed``, but aggregate only as needed to limit memory, so duplicate pairs may remain."""
        buffer = [
            (np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        ]
        remaining_capacity = _MERGE_BATCH_PAIRS
        for chunk in chunks:
            buffer.append(chunk := cls(*chunk))
            if (remaining_capacity := remaining_capacity - len(chunk.states)) < 0:
                buffer = [cls.joined(buffer).merged()]
                remaining_capacity = max(len(buffer[0].states), _MERGE_BATCH_PAIRS)
        return cls.joined(buffer)

    @classmethod
    def joined(cls, chunks: list) -> "Pairs":
        return cls(
            *map(
                np.concatenate,
                zip(*([chunk for chunk in chunks if len(chunk[0])] or chunks)),
            )
        )

    def merged(self) -> "Pairs":
        codes, first_rows = factorize_hashes(self.hashes())
        return self.where(first_rows)._replace(
            counts=np.bincount(codes, self.counts).astype(np.int64)
        )

    def hashes(self) -> np.ndarray:
        """Hash each pair. Sorting by hash groups pairs by word in ascending state order, which compresses well."""
        return apply_in_chunks(
            lambda states, words: mix64(words) + (states.astype(np.uint64) << 23),
            self.states,
            self.words,
        )

    def where(self, indexer: np.ndarray) -> "Pairs":
        rows = np.flatnonzero(indexer) if indexer.dtype == bool else indexer
        return self._make(pick(column, rows) for column in self)


@dataclass(frozen=True)
class Contexts:
    """A context tree stored as arrays indexed by state. Parents precede their children."""

    parents: np.ndarray
    oldest_words: np.ndarray
    counts: np.ndarray
    """Number of training tokens that follow each context."""
    depths: np.ndarray
    lexicon: np.ndarray
    """Hashes of the frequent words. Each is encoded as its index here, which takes far fewer bytes in a cell."""

    @classmethod
    def root(cls, num_tokens: int = 0) -> "Contexts":
        lexicon = np.array([END_TOKEN, NO_WORD])
        return cls(
            np.zeros(1, np.int32),
            np.zeros(1, np.uint64),
            np.array([num_tokens]),
            np.zeros(1, np.int8),
            lexicon,
        )

    def with_words(self, unigrams: Pairs) -> "Contexts":
        """Return the root with the frequent words added as children and appended to the lexicon."""
        words_by_count = unigrams.words[np.lexsort((unigrams.words, -unigrams.counts))]
        root = replace(
            self, lexicon=pd.unique(np.concatenate((self.lexicon, words_by_count)))
        )
        return root.extended(unigrams._replace(words=root.shortened(unigrams.words)))

    def shortened(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each word hash with its lexicon index, leaving out-of-lexicon hashes unchanged."""

        def encode_chunk(hashes: np.ndarray) -> np.ndarray:
            one_based_ids = self._lexicon_index.numbers(hashes).view(np.uint64)
            return (hashes + 1) * (one_based_ids == 0) + one_based_ids - 1

        return apply_in_chunks(encode_chunk, hashes)

    def words_of(self, tokens: Tokens) -> np.ndarray:
        return pick(self.shortened(tokens.vocabulary), tokens.codes)

    def extended(self, children: Pairs) -> "Contexts":
        """Return a tree with additional contexts, each given as (parent state, preceding word, count)."""
        children = children.where(
            np.lexsort((children.words, children.states, -children.counts))
        )
        existing = self.parents, self.oldest_words, self.counts, self.depths
        return Contexts(
            *map(
                np.concatenate,
                zip(existing, (*children, self.depths[children.states] + 1)),
            ),
            self.lexicon,
        )

    def children(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the context formed by prepending each word to its state, or 0 if it is not in the tree."""
        return self._index.numbers(pair_keys(states, words))

    def of_words(self, words: np.ndarray) -> np.ndarray:
        """Return each word's unigram state, or 0 if the word is too rare to have one."""
        return pick(
            self._word_states, np.minimum(words, len(self.lexicon)).view(np.int64)
        )

    def longest_before(
        self, words: np.ndarray, positions: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the longest matching context for each token in complete texts, or only for those at ``positions``."""
        states = apply_in_chunks(
            self.of_words,
            np.roll(words, 1) if positions is None else pick(words, positions - 1),
        )
        rows = np.flatnonzero(apply_in_chunks(partial(pick, self._is_inner), states))

        def find_child_states(depth: int, rows: np.ndarray) -> np.ndarray:
            preceding_words = pick(
                words, (rows if positions is None else pick(positions, rows)) - depth
            )
            return self.children(pick(states, rows), preceding_words)

        for depth in range(2, self.depths[-1] + 1):
            child_states = apply_in_chunks(partial(find_child_states, depth), rows)
            matches = np.flatnonzero(child_states > 0)
            rows, child_states = pick(rows, matches), pick(child_states, matches)
            states[rows] = child_states
            rows = rows.compress(pick(self._is_inner, child_states))
        return states

    def newest_words(self, states: np.ndarray) -> np.ndarray:
        return pick(self.oldest_words, pick(self._branches, states))

    def shards(
        self, states: np.ndarray, words: np.ndarray, num_shards: int
    ) -> np.ndarray:
        """Assign pairs to shards, co-locating each with the same word's pairs for every suffix of its state.

        All pairs of a rare word go to one shard. A frequent word's unigram count is already in the tree, so its pairs
        are salted with the preceding word.
        """
        salt = pick(self._branches, states) * (self.of_words(words) > 0)
        return hash_to_bits(pair_keys(salt, words), 32) * num_shards >> 32

    def with_suffixes(self, pairs: Pairs) -> Pairs:
        """Roll up longest-context counts to all suffix contexts. Root counts are kept only for rare words."""
        chunks = [pairs.where(pairs.states > 0)]
        while len(
            (
                child_pairs := chunks[-1].where(
                    pick(self.depths > 1, chunks[-1].states)
                )
            ).states
        ):
            chunks.append(
                child_pairs._replace(states=pick(self.parents, child_pairs.states))
            )
        rare_pairs = pairs.where(apply_in_chunks(self.of_words, pairs.words) == 0)
        return Pairs.joined(
            [*chunks, rare_pairs._replace(states=np.zeros_like(rare_pairs.states))]
        ).merged()

    @cached_property
    def can_grow(self) -> np.ndarray:
        """Whether a word can be prepended to each state. False for contexts that reach the start of a text."""
        return (self.depths == 0) | (self.oldest_words != END_TOKEN)

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(
            pair_keys(self.parents[1:], self.oldest_words[1:]), slots_per_key=8
        )

    @cached_property
    def _lexicon_index(self) -> KeyIndex:
        return KeyIndex(self.lexicon, slots_per_key=8)

    @cached_property
    def _word_states(self) -> np.ndarray:
        """Unigram states by lexicon index, with a trailing 0 for out-of-lexicon words."""
        states = np.zeros(len(self.lexicon) + 1, np.int32)
        unigram_states = np.flatnonzero(self.depths == 1)
        states[self.oldest_words[unigram_states]] = unigram_states
        return states

    @cached_property
    def _is_inner(self) -> np.ndarray:
        """Whether each state has both a parent and a child."""
        return (
            np.bincount(self.parents[self.parents > 0], minlength=len(self.parents)) > 0
        )

    @cached_property
    def _branches(self) -> np.ndarray:
        """The single-word suffix (depth-1 ancestor) of each state."""
        states = np.arange(len(self.parents))
        while (is_multiword := self.depths[states] > 1).any():
            states[is_multiword] = self.parents[states[is_multiword]]
        return states


class Shard:
    """Count lookup for the (state, word) pairs assigned to one shard."""

    def __init__(self, contexts: Contexts, pairs: Pairs):
        self._contexts = contexts
        self._index = KeyIndex(apply_in_chunks(pair_keys, pairs.states, pairs.words))
        self._counts = np.concatenate(([0], pairs.counts)).astype(
            np.min_scalar_type(pairs.counts.max(initial=0))
        )

    def suffix_counts(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return how often each word follows each suffix of its state, with one row per suffix length from 0."""
        contexts = self._contexts
        unigram_states = apply_in_chunks(self._contexts.of_words, words)
        counts = np.zeros((contexts.depths[-1] + 1, len(words)), np.int64)
        rare_rows = np.flatnonzero(unigram_states == 0)
        counts[0] = pick(contexts.counts, unigram_states)
        counts[0][rare_rows] = apply_in_chunks(
            self._count, np.zeros(len(rare_rows), np.int32), pick(words, rare_rows)
        )
        rows = np.arange(len(states))
        while len(non_root := np.flatnonzero(states > 0)):
            rows = pick(rows, non_root)
            states = pick(states, non_root).astype(np.int64)
            counts[pick(contexts.depths, states), rows] = apply_in_chunks(
                self._count, states, pick(words, rows)
            )
            states = pick(contexts.parents, states)
        return counts

    def _count(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return pick(self._counts, self._index.numbers(pair_keys(states, words)))


def pair_keys(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Build (state, word) keys that collide as rarely as full hashes, without the cost of bit mixing."""
    return states.astype(np.uint64) * GOLDEN_RATIO_64 + words


def smoothed_probabilities(
    contexts: Contexts,
    distinct_counts: np.ndarray,
    states: np.ndarray,
    suffix_counts: np.ndarray,
    left_out: int = 0,
) -> np.ndarray:
    """Compute Witten-Bell smoothed next-word probabilities. Pass ``left_out=1`` for leave-one-out estimates.

    A context followed by n tokens of t distinct words (``distinct_counts``) backs off to its parent with weight
    t / (n + t). The root adds a pseudocount of 0.5 to every word and to one extra entry for all unknown words.
    """
    root_total = contexts.counts[0] - left_out + 0.5 * (distinct_counts[0] + 1)

    def smooth_chunk(states: np.ndarray, counts: np.ndarray) -> np.ndarray:
        rows = np.arange(len(states))
        probs = np.zeros(len(states))
        backoff_weights = np.ones(len(states))
        while len(non_root := np.flatnonzero(states > 0)):
            rows = pick(rows, non_root)
            active_states = pick(states, non_root).astype(np.int64)
            scale = backoff_weights[rows] / (
                contexts.counts[active_states]
                - left_out
                + distinct_counts[active_states]
            )
            probs[rows] += scale * (
                counts[rows, contexts.depths[active_states]] - left_out
            )
            backoff_weights[rows], states = (
                scale * distinct_counts[active_states],
                contexts.parents[active_states],
            )
        return probs + backoff_weights * (counts[:, 0] - left_out + 0.5) / root_total

    return apply_in_chunks(smooth_chunk, states, suffix_counts.T)
