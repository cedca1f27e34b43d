"""Compute exact token counts without materializing tokens or shuffling pre-tokens.

Each task uses a two-tier lookup. The first tier is a broadcast hash table with the token counts of the corpus's most
frequent pre-tokens. Misses fall back to the worker-local cache, which is backed by the tokenizer.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordersieve.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    map_text_slices,
    split_text_batches,
    sanitize_text,
)
from ordersieve.llm.cells import Arrays, tree_aggregate
from ordersieve.llm.pretokens import (
    SLICE_BYTES,
    TokenizerFile,
    pretokenize_texts,
    library_encoder,
)
from ordersieve.llm.words import read_uint64_prefixes, factorize_keys, mix64

FREQUENT_PIECES = 1 << 17
"""Default capacity of the broadcast table, which gives 2 ** 18 slots of 17 bytes each."""

_MAX_KEY_LENGTH = 15
"""A key packs up to 15 bytes of a pre-token and its length into two 64-bit integers, so keys are collision-free."""


class LengthTable:
    """A linear-probing hash table that maps short pre-tokens to their token counts."""

    def __init__(self, low: np.ndarray, high: np.ndarray, token_counts: np.ndarray):
        self._mask = (1 << (2 * len(low) - 1).bit_length()) - 1
        initial_slots = self._home(low, high)
        order = np.argsort(initial_slots, kind="stable")
        ranks = np.arange(len(low))
        slots = np.maximum.accumulate(initial_slots[order] - ranks) + ranks
        size = max(self._mask, slots.max(initial=0)) + 2
        self._low, self._high = np.zeros((2, size), np.uint64)
        self._token_counts = np.full(size, -1, np.int8)
        self._low[slots], self._high[slots], self._token_counts[slots] = (
            low[order],
            high[order],
            token_counts[order],
        )

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 if the key is not in the table."""
        slots = self._home(low, high)
        colliding = np.flatnonzero(self._holds_another(slots, low, high))
        while len(colliding):
            slots[colliding] += 1
            colliding = colliding[
                self._holds_another(slots[colliding], low[colliding], high[colliding])
            ]
        return self._token_counts[slots]

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (_hash_keys(low, high) & self._mask).astype(np.intp)

    def _holds_another(
        self, slots: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        stored_high = self._high[slots]
        return (stored_high != 0) & ((stored_high != high) | (self._low[slots] != low))


def build_length_table(
    documents: DataFrame, tokenizer: TokenizerFile, capacity: int = FREQUENT_PIECES
) -> LengthTable:
    """Build a lookup table of approximately the ``capacity`` most frequent pre-tokens in ``text``.

    Each task reduces its texts to a top-k list of that size, and the lists are merged. The choice of pre-tokens only
    affects performance, so a table can be reused for other corpora with the same tokenizer.
    """

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            data, offsets, _ = pretokenize_texts(batch["text"])
            low, high = (
                key_half[np.diff(offsets) <= _MAX_KEY_LENGTH]
                for key_half in _keys(data, offsets)
            )
            yield _most_frequent(capacity, (low, high, np.ones(len(low), np.int64)))

    top_counts = tree_aggregate(
        documents.select(sanitize_text().alias("text")),
        count_pretokens,
        partial(_most_frequent, capacity),
    )
    low, high, _ = top_counts or np.empty((3, 0), np.uint64)
    pretokens = [
        key[: key[-1]].tobytes()
        for key in np.column_stack((low, high)).astype("<u8").view(np.uint8)
    ]
    return LengthTable(
        low,
        high,
        library_encoder(tokenizer)
        .encode_pieces(pa.array(pretokens, pa.binary()))
        .lengths,
    )


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, table: LengthTable | None = None
) -> DataFrame:
    """Add or replace ``n_tokens``, the number of token ids the tokenizer produces for the whole ``text``.

    Null and empty texts have zero tokens. Special tokens are not added, but count as one token each where they appear
    in the text. All rows are preserved. If ``table`` is omitted, an extra scan of the documents builds it.
    """
    spark = documents.sparkSession
    lookup_bc = spark.sparkContext.broadcast(
        (tokenizer, table or build_length_table(documents, tokenizer))
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        tokenizer_file, length_table = lookup_bc.value
        data, offsets, doc_offsets = pretokenize_texts(texts)
        counts = length_table.find(*_keys(data, offsets)).astype(np.int64)
        missing = np.flatnonzero(counts < 0)
        counts[missing] = (
            library_encoder(tokenizer_file)
            .encode_pieces(to_binary_array(data, offsets).take(missing))
            .lengths
        )
        return pa.array(np.diff(lengths_to_offsets(counts)[doc_offsets]))

    return documents.withColumn(
        "n_tokens", map_text_slices(spark, count_batch_tokens, "long", SLICE_BYTES)
    )


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _MAX_KEY_LENGTH + 1)
    high_bytes = read_uint64_prefixes(
        data, starts + 8, np.minimum(lengths, _MAX_KEY_LENGTH) - 8
    )
    return (
        read_uint64_prefixes(data, starts, lengths),
        high_bytes | lengths.astype(np.uint64) << 56,
    )


def _hash_keys(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return mix64(mix64(low) + high)


def _most_frequent(capacity: int, *tallies: Arrays) -> Arrays:
    low, high, counts = map(np.concatenate, zip(*tallies))
    codes, first_indices = factorize_keys(_hash_keys(low, high))
    totals = np.bincount(codes, counts).astype(np.int64)
    top_k = np.argsort(-totals, kind="stable")[:capacity]
    return low[first_indices[top_k]], high[first_indices[top_k]], totals[top_k]
