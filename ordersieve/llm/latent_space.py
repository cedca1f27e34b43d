"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomized SVD.

Each text is split into fixed-length *strides*, and every two adjacent strides form a passage. The passage-term matrix A
is stored as strides, at two bytes per word. In each power iteration, tasks multiply their passages by a tall-skinny
block, and the partial products are summed and orthonormalized into the next block (Halko, Martinsson and Tropp, 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ordersieve.llm.batches import (
    map_batches,
    expand_counts,
    lengths_to_offsets,
    slices_by_weight,
    split_text_batches,
)
from ordersieve.llm.cells import (
    Arrays,
    build_cell_row,
    pack,
    tree_aggregate,
    unpack_cells,
)
from ordersieve.llm.words import Sequences, bare_words
from ordersieve.sources.workspace import staged

STRIDE = 12
PASSAGE_WORDS = 2 * STRIDE

NUM_TERMS = 1 << 14
"""Number of hash buckets for words. Term 0 pads the last passage of a text and has zero weight."""

_IDF_POWER = 1.5
"""In passages this short, plain IDF would let a few repeated stop words make unrelated passages look similar."""

_OVERSAMPLING = 16
_POWER_ITERATIONS = 3

_BUFFER_ELEMENTS = 50_000
"""Number of elements in the vector summation buffer, sized to fit the CPU cache."""

_PANEL_WIDTH = 48
"""Maximum columns per *panel*. Blocks are multiplied one panel at a time so that more rows stay in cache."""

_SUMMANDS = 32

_CACHE_LINE_BYTES = 64

_PAIR_BATCH_SIZE = 1 << 17

_PHRASE_BITS = 18
"""Hash width of the prefilter that skips the index lookup for most phrases in the corpus."""


class Passages(NamedTuple):
    terms: np.ndarray
    """One row of ``PASSAGE_WORDS`` terms per passage."""
    texts: np.ndarray
    """Index of each passage's source text."""
    starts: np.ndarray
    """Word offset of each passage within its source text."""


@dataclass(frozen=True)
class TermWeights:
    idf: np.ndarray
    passages: int
    """Number of passages in the corpus."""

    def products(self, terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
        """Return the row-wise dot products of the TF-IDF vectors of two lists of passages."""
        match_counts = _copies(_word_match_matrix(terms, other_terms)).T.astype(
            np.float64, order="C"
        )
        return (match_counts * self.idf.take(terms) ** 2).sum(axis=1)

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return each passage's TF-IDF L2 norm. The n-th occurrence of a term adds 2n - 1 to its squared frequency."""
        columns = np.ascontiguousarray(np.sort(terms, axis=1).T)
        squares = (self.idf**2).take(columns)
        increments = np.ones(len(terms), np.uint8)
        for position, is_repeat in enumerate(columns[1:] == columns[:-1], 1):
            increments = (increments + 1) * is_repeat + 1
            squares[position] *= increments
        return np.sqrt(squares.sum(axis=0))


class PhraseIndex:
    """Inverted index from each *phrase* (term trigram) to the passages that contain it."""

    def __init__(self, terms: np.ndarray):
        rows, positions = np.nonzero(terms[:, 2:])
        starts = rows * PASSAGE_WORDS + positions
        self._phrases, phrase_ids = np.unique(
            _phrases(terms, starts), return_inverse=True
        )
        phrase_ids, rows = _distinct_pairs(phrase_ids, rows)
        self._holders = Sequences(rows, lengths_to_offsets(np.bincount(phrase_ids)))
        self._filter = np.zeros(1 << _PHRASE_BITS, bool)
        self._filter[_hash_phrases(terms)[starts]] = True

    def sharing(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query passage, indexed passage) pairs that share a phrase."""
        (starts,) = self._filter.take(_hash_phrases(terms)).nonzero()
        starts = starts[starts % PASSAGE_WORDS < PASSAGE_WORDS - 2]
        phrase_ids = self._phrases.searchsorted(phrases := _phrases(terms, starts))
        is_indexed = self._phrases.take(phrase_ids, mode="clip") == phrases
        rows, phrase_ids = _distinct_pairs(
            starts[is_indexed] // PASSAGE_WORDS, phrase_ids[is_indexed]
        )
        postings, offsets = self._holders
        posting_starts = offsets[phrase_ids]
        counts = offsets[phrase_ids + 1] - offsets[phrase_ids]
        for chunk in slices_by_weight(counts, _PAIR_BATCH_SIZE):
            hits, positions = expand_counts(counts[chunk])
            yield _distinct_pairs(
                rows[chunk][hits], postings[posting_starts[chunk][hits] + positions]
            )


def split_passages(words: Sequences) -> Passages:
    """Split texts into overlapping passages. A text without words yields none; any other yields at least one."""
    counts = np.where(
        words.lengths > 0, np.maximum(-(-words.lengths // STRIDE) - 1, 1), 0
    )
    stride_offsets = lengths_to_offsets(counts + 1)
    strides = np.zeros((stride_offsets[-1], STRIDE), np.int32)
    spans = np.column_stack((words.lengths, (counts + 1) * STRIDE - words.lengths))
    is_word = np.tile([True, False], len(counts)).repeat(spans.ravel())
    # NumPy floor division is several times faster than modulo.
    strides.ravel()[is_word] = (
        words.values - words.values // (NUM_TERMS - 1) * (NUM_TERMS - 1)
    ).astype(np.int32) + 1
    text_indices, positions = expand_counts(counts)
    first_strides = stride_offsets[text_indices] + positions
    terms = strides.take(
        np.column_stack((first_strides, first_strides + 1)), axis=0
    ).reshape(-1, PASSAGE_WORDS)
    return Passages(terms, text_indices, positions * STRIDE)


def held_shares(terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
    """Return the row-wise fraction of words in ``other_terms`` found in ``terms``, matching each occurrence once."""
    self_matches = _word_match_matrix(other_terms, other_terms)
    self_matches[~np.tri(PASSAGE_WORDS, k=-1, dtype=bool)] = False
    is_matched = _copies(_word_match_matrix(other_terms, terms)) > _copies(self_matches)
    return (is_matched.T & (other_terms > 0)).sum(axis=1) / np.count_nonzero(
        other_terms, axis=1
    )


def compute_term_weights(texts: DataFrame) -> TermWeights:
    """Compute IDF weights from the number of passages in the ``text`` column that contain each term."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in split_text_batches(batches):
            terms = np.sort(split_passages(bare_words(batch["text"])).terms, axis=1)
            is_first = np.roll(terms, 1) != terms
            is_first[:, 0] = True
            doc_freqs = np.bincount((terms * is_first).ravel(), minlength=NUM_TERMS)
            doc_freqs[0] = len(terms)
            yield [doc_freqs]

    (doc_freqs,) = tree_aggregate(texts, count_doc_freqs, _add_partial_sums) or [
        np.zeros(NUM_TERMS, np.int64)
    ]
    num_passages = int(doc_freqs[0])
    idf = (np.log((num_passages + 1) / (doc_freqs + 0.5)) ** _IDF_POWER).astype(
        np.float32
    )
    idf[0] = 0
    return TermWeights(idf, num_passages)


def leading_directions(
    texts: DataFrame, weights: TermWeights, rank: int, tasks: int
) -> bytes:
    """Compute the top right singular vectors of the unit-norm passages of ``text``, scaled by ``emphasis``.

    Each iteration processes all passages in at most ``tasks`` tasks. Returns a packed cell with one row of ``rank``
    float16 values per term. The driver only holds blocks of about that shape, regardless of corpus size.
    """
    shape = NUM_TERMS, rank + _OVERSAMPLING
    block = np.random.default_rng(0).standard_normal(shape, np.float32)
    idf = weights.idf[:, None]
    with staged(
        map_batches(texts, partial(_weighted_strides, weights), "cell binary")
    ) as strides:
        for _ in range(_POWER_ITERATIONS):
            broadcast_block = texts.sparkSession.sparkContext.broadcast(block * idf)
            product = tree_aggregate(
                strides.coalesce(tasks),
                partial(_multiply_by_gram, broadcast_block),
                _add_partial_sums,
            )
            broadcast_block.destroy()
            block = (
                _orthonormalize(product[0].reshape(shape) * idf)
                if product
                else np.zeros(shape, np.float32)
            )
    return pack(block[:, :rank].astype(np.float16))


def embed(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Embed each passage as the sum of its term vectors."""
    strides, first_strides = _split_strides(terms)
    vectors = _allocate_aligned(term_vectors.dtype, len(strides), term_vectors.shape[1])
    _VectorSummer(strides, _allocate_cache_buffer(vectors)).sums(term_vectors, vectors)
    return np.add(vectors[:-1], vectors[1:], out=vectors[:-1]).take(
        first_strides, axis=0
    )


def aligned(vectors: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy for faster row access."""
    copy = _allocate_aligned(vectors.dtype, *vectors.shape)
    copy[:] = vectors
    return copy


def _allocate_aligned(dtype: np.dtype, *shape: int) -> np.ndarray:
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _allocate_cache_buffer(vectors: np.ndarray) -> np.ndarray:
    width = vectors.shape[-1]
    return _allocate_aligned(
        vectors.dtype, max(_BUFFER_ELEMENTS // max(width, 1), _SUMMANDS), width
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _word_match_matrix(terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
    """Return the word equality matrix of each passage pair. Pairs are on the last axis, where NumPy is fastest."""
    columns, other_columns = (
        array.T.astype(np.uint16, order="C") for array in (terms, other_terms)
    )
    return columns[:, None] == other_columns


def _copies(matches: np.ndarray) -> np.ndarray:
    return matches.view(np.uint8).sum(axis=1, dtype=np.uint8)


def _phrases(terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
    flat = terms.ravel()
    return (
        flat[starts].astype(np.int64) * NUM_TERMS + flat[starts + 1]
    ) * NUM_TERMS + flat[starts + 2]


def _hash_phrases(terms: np.ndarray) -> np.ndarray:
    """Return a short hash of every term trigram in the concatenated passages."""
    flat = terms.ravel().astype(np.uint32)
    multiplier = np.uint32(0x9E3779B1)
    return (
        (flat[:-2] * multiplier + flat[1:-1]) * multiplier + flat[2:]
    ) * multiplier >> (32 - _PHRASE_BITS)


def _split_strides(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strides, deduplicated between adjacent passages, and the index of each passage's first stride."""
    left, right = terms[:, :STRIDE], terms[:, STRIDE:]
    first_strides = lengths_to_offsets(1 + (left[1:] != right[:-1]).any(axis=1))[
        : len(terms)
    ]
    strides = np.zeros((first_strides.max(initial=0) + 2, STRIDE), np.uint16)
    strides[first_strides], strides[first_strides + 1] = left, right
    return strides, first_strides


def _weighted_strides(
    weights: TermWeights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield cells of strides and their squared scale factors.

    Each stride except the last gets the factor of the passage that starts there, or 0 if none does.
    """
    for batch in split_text_batches(batches):
        if len((passages := split_passages(bare_words(batch["text"]))).terms):
            strides, first_strides = _split_strides(passages.terms)
            squared_scales = np.zeros(len(strides) - 1, np.float32)
            squared_scales[first_strides] = (
                batch["emphasis"].to_numpy()[passages.texts]
                / weights.norms(passages.terms)
            ) ** 2
            yield build_cell_row(strides, squared_scales)


def _multiply_by_gram(
    term_vectors: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    """Multiply one task's Gram matrix A'A by a tall-skinny block. The caller applies IDF to the block and product."""
    width = math.gcd(term_vectors.value.shape[1], _PANEL_WIDTH)
    panels = aligned(term_vectors.value.reshape(NUM_TERMS, -1, width).swapaxes(0, 1))
    product = _allocate_aligned(panels.dtype, *panels.shape)
    buffer = _allocate_cache_buffer(panels)
    product.fill(0)
    for terms, squared_scales in unpack_cells(batches):
        stride_vectors = _allocate_aligned(
            panels.dtype, len(panels), len(squared_scales) + 1, width
        )
        summer = _VectorSummer(terms.reshape(-1, STRIDE), buffer)
        for panel, vectors in zip(panels, stride_vectors):
            _sum_passages(summer.sums(panel, vectors), squared_scales, buffer)
        _add_to_terms(product, terms, stride_vectors)
    yield [np.hstack(product)]


def _sum_passages(
    stride_vectors: np.ndarray, squared_scales: np.ndarray, buffer: np.ndarray
) -> None:
    """Replace each stride vector in place with the weighted sum of the two passages that contain the stride."""
    buffer[0], chunk_size = 0, len(buffer) - 1
    for start in range(0, len(squared_scales), chunk_size):
        chunk = stride_vectors[start : start + chunk_size + 1]
        passages = np.add(chunk[:-1], chunk[1:], out=buffer[1 : len(chunk)])
        passages *= squared_scales[start : start + chunk_size, None]
        np.add(buffer[: len(passages)], passages, out=chunk[:-1])
        buffer[0] = passages[-1]
    stride_vectors[-1] = buffer[0]


class _VectorSummer:
    """Gathers and sums the vectors indexed by each row, in buffer-sized chunks. Reusable across panels."""

    def __init__(self, rows: np.ndarray, buffer: np.ndarray):
        count = rows.shape[1]
        chunk_size = len(buffer) // count
        tail_start = len(rows) // chunk_size * chunk_size
        chunks = (
            rows[:tail_start]
            .reshape(-1, chunk_size, count)
            .swapaxes(1, 2)
            .astype(np.intp, order="C")
        )
        parts = (slice(tail_start), chunks.reshape(-1, chunk_size * count)), (
            slice(tail_start, None),
            rows[tail_start:].T.reshape(1, -1),
        )
        self._parts = [
            (row_slice, chunks, buffer[: chunks.shape[1]])
            for row_slice, chunks in parts
            if chunks.size
        ]
        self._ones = np.ones(count, buffer.dtype)

    def sums(self, vectors: np.ndarray, out: np.ndarray) -> np.ndarray:
        for row_slice, chunks, buffer in self._parts:
            summands = buffer.reshape(len(self._ones), -1)
            for indices, sums in zip(chunks, out[row_slice].reshape(len(chunks), -1)):
                vectors.take(indices, 0, buffer, "wrap")
                self._ones.dot(summands, sums)
        return out


def _add_to_terms(product: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each stride vector into the rows of its terms. Both arrays may have a leading panel axis.

    The product is too large for the CPU cache, so vectors are pre-aggregated per term and its rows are visited only
    once, in order.
    """
    unique_terms, roots, groups = _build_reduction_tree(terms)
    ends = np.cumsum([vectors.shape[-2], *map(len, groups)])
    buffer = _allocate_cache_buffer(vectors)
    nodes = _allocate_aligned(vectors.dtype, ends[-1], vectors.shape[-1])
    summers = [_VectorSummer(rows, buffer) for rows in groups]
    (leaves, *sums), chunk_size = np.split(nodes, ends[:-1]), len(buffer) // 2
    for panel in np.ndindex(vectors.shape[:-2]):
        leaves[:] = vectors[panel]
        for summer, out in zip(summers, sums):
            summer.sums(nodes, out)
        for start in range(0, len(unique_terms), chunk_size):
            rows = unique_terms[start : start + chunk_size]
            updated = nodes.take(
                roots[start : start + chunk_size], 0, buffer[: len(rows)], "wrap"
            )
            updated += product[panel].take(rows, 0, buffer[-len(rows) :], "wrap")
            product[panel][rows] = updated


def _build_reduction_tree(
    terms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct terms, the root node summing each term's strides, and the children of the internal nodes.

    The strides are the leaves and are numbered first. Internal nodes follow, grouped into arrays by child count.
    """
    counts = np.bincount(terms)
    children = _strides_by_term(terms)
    num_nodes = len(terms) // STRIDE
    unique_terms = pending_terms = np.flatnonzero(counts)
    roots = np.empty(len(counts), np.intp)
    groups = []
    counts = counts[unique_terms]
    while len(pending_terms):
        num_chunks = -(-counts // _SUMMANDS)
        term_indices, chunk_indices = expand_counts(num_chunks)
        starts = lengths_to_offsets(counts)[term_indices] + chunk_indices * _SUMMANDS
        sizes = np.diff(starts, append=len(children)).astype(np.uint8)
        nodes = children[starts]
        for size in (np.flatnonzero(np.bincount(sizes)[2:]) + 2).tolist():
            (chunk_ids,) = (sizes == size).nonzero()
            # Sort by first child so that consecutive chunks read nearby vectors, improving cache locality.
            chunk_ids = chunk_ids[nodes[chunk_ids].argsort()]
            groups.append(children.take(starts[chunk_ids] + np.arange(size)[:, None]).T)
            nodes[chunk_ids] = num_nodes + np.arange(len(chunk_ids))
            num_nodes += len(chunk_ids)
        is_root = (num_chunks == 1)[term_indices]
        roots[pending_terms[num_chunks == 1]] = nodes[is_root]
        pending_terms = pending_terms[num_chunks > 1]
        counts = num_chunks[num_chunks > 1]
        children = nodes[~is_root]
    return unique_terms, roots[unique_terms], groups


def _strides_by_term(terms: np.ndarray) -> np.ndarray:
    """Return the stride index of each word, ordered by term. Sorting packed keys is faster than ``argsort``."""
    num_strides = len(terms) // STRIDE
    stride_bits = num_strides.bit_length()
    dtype = np.uint32 if NUM_TERMS << stride_bits <= 1 << 32 else np.int64
    keys = terms.astype(dtype) << stride_bits | np.arange(
        num_strides, dtype=dtype
    ).repeat(STRIDE)
    keys.sort()
    return keys & (1 << stride_bits) - 1


def _orthonormalize(block: np.ndarray) -> np.ndarray:
    """Return the block's left singular vectors by descending singular value. Columns beyond its rank are zero."""
    chunks = (chunk.astype(np.float64) for chunk in np.array_split(block, 16))
    eigvals, eigvecs = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    is_nonzero = eigvals > eigvals[-1] * 1e-9
    return block @ (eigvecs * is_nonzero / np.sqrt(np.where(is_nonzero, eigvals, 1)))[
        :, ::-1
    ].astype(np.float32)


def _add_partial_sums(left: Arrays, right: Arrays) -> Arrays:
    return [left[0] + right[0]]
