"""Shard the rare contexts of a suffix tree, which are too numerous to broadcast.

Each rare context belongs to a subtree (``twig`` in the API): a frequent context extended by one preceding word, plus
all further extensions. A subtree covers few tokens, or it would be frequent itself, so it is stored in one shard with
its next-word counts. A rare context has a 64-bit key, the hash of its earliest word and its parent's key or state.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ordersieve.llm.batches import apply_in_chunks, pick
from ordersieve.llm.contexts import END_TOKEN, NO_WORD, Contexts, Pairs, pair_keys
from ordersieve.llm.words import KeyIndex, combine, factorize_hashes

KEY_FILTER_BYTES = 8 << 20
"""Size of the Bloom filter of retained keys. False positives cause extra lookups but don't affect scores."""

NUM_LANES = 3
"""Number of subtree partitions (lanes), keyed by most recent word. Each has its own shards and can be trained alone."""


class Runs(Pairs):
    """Pairs whose ``words`` rows hold the token, then the words preceding its frequent context, most recent first."""

    __slots__ = ()

    def __new__(cls, states: np.ndarray, words: np.ndarray, counts: np.ndarray):
        return super().__new__(
            cls,
            states,
            words if words.ndim == 2 else words.reshape(len(states), -1),
            counts,
        )

    def hashes(self) -> np.ndarray:
        keys = self.states
        for column in self.words.T:
            keys = apply_in_chunks(combine, column, keys)
        return keys

    def twigs(self) -> np.ndarray:
        return pair_keys(self.states, self.words[:, 1])

    def lanes(self, contexts: Contexts) -> np.ndarray:
        return assign_lanes(
            np.where(
                self.states > 0, contexts.newest_words(self.states), self.words[:, 1]
            )
        )


class Level(NamedTuple):
    """The context ``keys`` and (context, word) pairs at one subtree depth."""

    keys: np.ndarray
    states: np.ndarray
    """Index of each pair's context in ``keys``."""
    parents: np.ndarray
    """Index of the parent pair for the same word in the previous level."""
    counts: np.ndarray


def assign_lanes(newest_words: np.ndarray) -> np.ndarray:
    # NumPy's floor division is several times faster than its modulo.
    return (newest_words - newest_words // NUM_LANES * NUM_LANES).view(np.int64)


def add_to_filter(key_filter: np.ndarray, keys: np.ndarray) -> None:
    np.bitwise_or.at(key_filter, *_filter_bits(key_filter, keys))


def extract_preceding_runs(
    contexts: Contexts,
    words: np.ndarray,
    positions: np.ndarray,
    states: np.ndarray,
    max_depth: int,
    key_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the positions that may extend their frequent context, and their ``Runs`` word rows."""
    can_extend = contexts.can_grow & (contexts.depths < max_depth)

    def may_have_longer_context(
        positions: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        if key_filter is None:
            return pick(can_extend, states)
        preceding = pick(words, positions - (pick(contexts.depths, states) + 1))
        return pick(can_extend, states) & _filter_might_contain(
            key_filter, combine(preceding, states)
        )

    def build_rows(positions: np.ndarray, states: np.ndarray) -> np.ndarray:
        rows = np.empty((len(positions), max(max_depth, 1) + 1), np.uint64)
        depths = pick(contexts.depths, states)
        starts = positions - depths
        keys = states
        is_active = np.ones(len(positions), bool)
        rows[:, 0] = pick(words, positions)
        rows[:, 1] = preceding = pick(words, starts - 1)
        for step in range(2, max_depth + 1):
            current = preceding
            preceding = pick(words, starts - step)
            is_active &= (current != END_TOKEN) & (depths <= max_depth - step)
            if key_filter is not None:
                keys = combine(
                    preceding, keys if step > 2 else combine(current, states)
                )
                is_active &= _filter_might_contain(key_filter, keys)
            rows[:, step] = np.where(is_active, preceding, NO_WORD)
        return rows

    selected = np.flatnonzero(
        apply_in_chunks(may_have_longer_context, positions, states)
    )
    return selected, apply_in_chunks(
        build_rows, pick(positions, selected), pick(states, selected)
    )


def grow_subtrees(runs: Runs, min_count: int) -> tuple[Pairs, list[Level]]:
    """Build subtrees from the contexts that occur at least ``min_count`` times.

    Return the base pairs (those of the frequent contexts that the subtrees extend) and the subtree levels.
    """
    words = runs.words.ravel()
    width = runs.words.shape[1]
    pair_codes = None
    levels = []
    starts, keys, weights = (
        np.arange(0, len(words), width),
        runs.states,
        runs.counts.astype(float),
    )
    for step in range(1, width):
        preceding = pick(words[step:], starts)
        keys = apply_in_chunks(combine, preceding, keys)
        codes, first_indices = factorize_hashes(keys)
        retained = np.flatnonzero(np.bincount(codes, weights) >= min_count)
        retained = retained.compress(
            pick(preceding, pick(first_indices, retained)) != NO_WORD
        )
        state_ids = np.full(len(first_indices), -1, np.int32)
        state_ids[retained] = np.arange(len(retained))
        retained_keys, states = pick(keys, pick(first_indices, retained)), pick(
            state_ids, codes
        )
        selected = np.flatnonzero(states >= 0)
        starts, keys, weights, states = (
            pick(column, selected) for column in (starts, keys, weights, states)
        )
        tokens = pick(words, starts)
        parent_codes, (pair_codes, first_indices) = pair_codes, factorize_hashes(
            apply_in_chunks(combine, tokens, states)
        )
        if levels:
            parents = pick(parent_codes, pick(selected, first_indices))
        else:
            base_pairs, parents = Pairs.distinct(
                pick(runs.states, pick(selected, first_indices)),
                pick(tokens, first_indices),
            )
        levels.append(
            Level(
                retained_keys,
                pick(states, first_indices),
                parents,
                np.bincount(pair_codes, weights).astype(np.int64),
            )
        )
    return base_pairs, levels


def prune_subtrees(
    words: np.ndarray,
    parent_probs: np.ndarray,
    levels: list[Level],
    min_divergence: float,
) -> tuple[np.ndarray, np.ndarray, Pairs]:
    """Keep the contexts that diverge from their parents by at least ``min_divergence``, along with their suffixes.

    ``words`` and ``parent_probs`` are the words and leave-one-out probabilities of the base pairs.
    Return the indices of the required base pairs, the retained context keys, and the retained pairs.
    """
    divergence_masks, level_words = [], [words]
    for _, states, parents, counts in levels:
        totals = np.bincount(states, counts)
        distinct_counts = np.bincount(states)
        parent_probs = parent_probs[parents]
        probs = (counts - 1 + distinct_counts[states] * parent_probs) / (
            totals - 1 + distinct_counts
        )[states]
        divergence_masks.append(
            np.bincount(states, counts * np.log(probs / parent_probs))
            >= min_divergence * totals
        )
        level_words.append(level_words[-1][parents])
        parent_probs = probs

    required_parents = np.zeros(0, np.int64)
    keys = []
    pairs = []
    for level, keep_mask, words in reversed(
        list(zip(levels, divergence_masks, level_words[1:]))
    ):
        keep_mask[level.states[required_parents]] = True
        state_ids = np.cumsum(keep_mask) - 1 + sum(map(len, keys))
        pair_mask = keep_mask[level.states]
        keys.append(level.keys[keep_mask])
        pairs.append(
            Pairs(state_ids[level.states], words, level.counts).where(pair_mask)
        )
        required_parents = level.parents[pair_mask]
    return (
        required_parents,
        np.concatenate(keys),
        Pairs(*map(np.concatenate, zip(*pairs))),
    )


class SubtreeShard:
    """Lookup table for the retained contexts of the subtrees assigned to one shard."""

    def __init__(self, keys: np.ndarray, pairs: Pairs):
        self._contexts = KeyIndex(keys)
        self._pairs = KeyIndex(apply_in_chunks(pair_keys, pairs.states, pairs.words))
        totals = np.bincount(pairs.states, pairs.counts).astype(np.int64)
        distinct_counts = np.bincount(pairs.states)
        self._counts = np.concatenate(([0], pairs.counts))
        self._totals = totals
        self._followers = distinct_counts

    def suffix_counts(self, states: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
        """Return three rows per preceding word: token count, context count and distinct next words (0 if absent)."""
        (tokens, *preceding_words), keys, rows = (
            words.reshape(len(states), -1).T,
            states,
            [],
        )
        active_runs = np.arange(len(states))
        for preceding in preceding_words:
            keys = apply_in_chunks(combine, preceding[active_runs], keys)
            context_ids = apply_in_chunks(self._contexts.numbers, keys)
            # The suffixes of a retained context are retained too, so a run ends at its first miss.
            hits = np.flatnonzero(context_ids > 0)
            active_runs = active_runs[hits]
            keys = keys[hits]
            context_ids = context_ids[hits] - 1
            pair_ids = apply_in_chunks(
                self._pairs.numbers, pair_keys(context_ids, tokens[active_runs])
            )
            for values in (
                self._counts[pair_ids],
                self._totals[context_ids],
                self._followers[context_ids],
            ):
                rows.append(np.zeros(len(states), np.int64))
                rows[-1][active_runs] = values
        return rows


def twig_shares(suffix_counts: Sequence[np.ndarray]) -> np.ndarray:
    """Return two rows: each token's probability from rare contexts, and the backoff weight of its frequent context."""
    probs, total_backoff = 0.0, 1.0
    for counts, totals, distinct_counts in zip(
        suffix_counts[::3], suffix_counts[1::3], suffix_counts[2::3]
    ):
        denominator = np.maximum(totals + distinct_counts, 1)
        backoff = np.maximum(distinct_counts, 1) / denominator
        probs = counts / denominator + backoff * probs
        total_backoff = backoff * total_backoff
    return np.array([probs, total_backoff])


def _filter_might_contain(key_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    byte_indices, bit_masks = _filter_bits(key_filter, keys)
    return pick(key_filter, byte_indices) & bit_masks > 0


def _filter_bits(
    key_filter: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ((keys >> 32) * len(key_filter) >> 32).view(np.int64), 1 << (
        keys.astype(np.uint8) & 7
    )
