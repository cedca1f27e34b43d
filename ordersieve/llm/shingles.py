"""Task-local word shingling, MinHash signatures, and exact Jaccard clustering of bounded groups of shingle sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from ordersieve.llm.batches import expand_counts, lengths_to_offsets
from ordersieve.llm.components import union_components
from ordersieve.llm.words import (
    GOLDEN_RATIO_64,
    Sequences,
    factorize_keys,
    mix64,
    spaced_words,
)

NUM_MINHASHES = 128
"""Number of 16-bit MinHash values in a signature."""

_PERMUTATIONS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
        np.uint32
    )
    | 1
)
_MATRIX_CELLS = 1 << 20
"""Approximate size of the dense matrices used to compare sets."""


def shingle_sets(texts: pa.Array, width: int) -> Sequences:
    """Return each text's sorted, distinct 64-bit hashes of ``width``-word shingles.

    A non-blank text with fewer than ``width`` words is a single shingle.
    """
    words = spaced_words(texts)
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    row_indices, positions = expand_counts(counts)
    starts = words.offsets[row_indices] + positions
    word_counts = words.lengths[row_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = mix64(
            hashes
            + words.values.take(starts + step, mode="clip") * (word_counts > step)
        )
    sets = [
        _distinct(text_hashes)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ]
    return Sequences(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def minhash_signatures(sets: Sequences) -> np.ndarray:
    """Return one MinHash signature row per set. The fraction of matching columns estimates Jaccard similarity."""
    hashes = sets.values.astype(np.uint32)
    is_nonempty = sets.lengths > 0
    starts = sets.offsets[:-1][is_nonempty]
    min_hashes = np.zeros((len(is_nonempty), NUM_MINHASHES), np.uint64)
    for column, multiplier in enumerate(_PERMUTATIONS):
        min_hashes[is_nonempty, column] = np.minimum.reduceat(
            hashes * multiplier, starts
        )
    return mix64(min_hashes).astype(np.uint16)


def cluster_by_jaccard(sets: Sequences, threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets share an edge if their Jaccard similarity is at least ``threshold``. Sets must be non-empty.
    """
    sizes = sets.lengths
    intersections = _intersection_sizes(sets)
    labels = np.arange(len(sizes))
    chunk_size = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, len(sizes), chunk_size):
        intersection = intersections[
            start : start + chunk_size, : start + chunk_size
        ].astype(np.int64)
        union = (
            sizes[start : start + chunk_size, None]
            + sizes[: start + chunk_size]
            - intersection
        )
        left, right = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        labels = union_components(left + start, right, labels)
    return labels


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes, is_first = np.sort(hashes), np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]


def _intersection_sizes(sets: Sequences) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful.

    A shingle needs an incidence matrix column only if it occurs in more than one set but not in all of them.
    """
    num_sets = len(sets.lengths)
    codes, _ = factorize_keys(sets.values)
    doc_freqs = np.bincount(codes)
    needs_column = (doc_freqs > 1) & (doc_freqs < num_sets)
    columns = lengths_to_offsets(needs_column)[codes][needs_column[codes]]
    rows = np.repeat(np.arange(num_sets), sets.lengths)[needs_column[codes]]

    exact_dtype = np.float32 if sets.lengths.max() < 1 << 24 else np.float64
    intersections = np.full(
        (num_sets, num_sets), (doc_freqs == num_sets).sum(), exact_dtype
    )
    chunk_size = max(min(4 * _MATRIX_CELLS // num_sets, needs_column.sum()), 1)
    for start in range(0, needs_column.sum(), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((num_sets, chunk_size), exact_dtype)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
