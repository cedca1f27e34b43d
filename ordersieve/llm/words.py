"""Tokenize batches of texts into 64-bit word hashes without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ordersieve.llm.batches import to_byte_buffer, apply_in_chunks, expand_counts, pick

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Sequences(NamedTuple):
    """Ragged array with one sequence per text. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


class KeyIndex:
    """Hash table that maps distinct 64-bit keys to 1-based ids. Collisions go to a smaller overflow index."""

    def __init__(self, keys: np.ndarray, slots_per_key: int = 2):
        self._keys = np.concatenate((np.zeros(1, np.uint64), keys))
        self._bits = (slots_per_key * len(self._keys)).bit_length()
        slots = apply_in_chunks(self._slots, keys)
        ids = np.arange(1, len(keys) + 1, dtype=np.int32)
        self._owners = np.zeros(1 << self._bits, np.int32)
        self._owners[slots[::-1]] = ids[::-1]
        overflow = np.flatnonzero(pick(self._owners, slots) != ids)
        # A negative id marks a slot that had a collision.
        self._owners[slots[overflow]] *= -1
        self._displaced = np.concatenate(([0], overflow + 1))
        self._others = (
            KeyIndex(mix64(keys[overflow]), slots_per_key=8) if len(overflow) else None
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or 0 if it is not in the index."""
        slot_entries = pick(self._owners, self._slots(keys))
        ids = np.abs(slot_entries).astype(np.int64)
        is_match = pick(self._keys, ids) == keys
        ids *= is_match
        if len(unresolved := ((slot_entries < 0) & ~is_match).nonzero()[0]):
            ids[unresolved] = self._displaced[
                self._others.numbers(mix64(keys[unresolved]))
            ]
        return ids

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return hash_to_bits(keys, self._bits)


def hash_to_bits(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Compute a cheap multiply-shift hash of ``num_bits`` bits that depends on every bit of the key."""
    return (keys * _MULTIPLIERS[0] >> 64 - num_bits).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer into a new hash."""
    return mix64(hashes + (numbers.astype(np.uint64) + 1) * GOLDEN_RATIO_64)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize keys without sorting. Return each key's code and the index of each code's first occurrence."""
    codes, _ = pd.factorize(keys)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize_keys``, but with codes in arbitrary order. Faster for many mostly unique 64-bit hashes."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = np.arange(len(hashes), dtype=np.uint64)
    order |= hashes & ~index_mask
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_hashes = pick(hashes, order)
    # Hashes that differ only in their low bits may still be out of order.
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(sorted_hashes.argsort(kind="stable"))
        sorted_hashes = hashes.take(order)
    is_group_start = np.ones(len(hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_group_start[1:])
    return assign_group_ids(order, is_group_start).astype(np.int64), order.compress(
        is_group_start
    )


def assign_group_ids(order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return each row's group id. ``is_group_start`` marks the first row of each group after sorting by ``order``."""
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return group_ids


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read each span's first eight bytes as a zero-padded uint64. Spans may start just past the end of ``data``."""
    return _leading_bytes(_sliding_uint64_view(data), starts, lengths)


def spaced_words(texts: pa.Array) -> Sequences:
    """Split on ASCII whitespace and hash each token. Only A to Z are lowercased."""
    data, offsets = _bytes_with_spaces(pc.ascii_lower(texts))
    return _words(data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r"))


def bare_words(texts: pa.Array) -> Sequences:
    """Hash each lowercased run of letters and digits. Each Chinese or Japanese character is a separate token."""
    if _in_char_range(to_byte_buffer(texts)[0], "\xe3", "\xe9").any():
        texts = pc.replace_substring_regex(texts, r"[\x{3000}-\x{9fff}]", r" \0 ")
    data, offsets, is_letter = letter_bytes(texts)
    return _words(data, offsets, is_letter | _in_char_range(data, "0", "9"))


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes with a space appended to each text, the text offsets, and a mask of letter bytes.

    All non-ASCII characters count as letters, except Latin-1 symbols and general and CJK punctuation.
    """
    data, offsets = _bytes_with_spaces(pc.utf8_lower(texts))
    is_letter = _in_char_range(data, "a", "z") | (data >= 0x80)
    symbol_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(_in_char_range(data, "\xe2", "\xe3"))
    is_letter[symbol_starts[:, None] + np.arange(2)] = False
    is_letter[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    return data, offsets, is_letter


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _bytes_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_byte_buffer(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(
        len(data) + 9,
        "<u8",
        np.concatenate((data, np.zeros(16, np.uint8))),
        strides=(1,),
    )


def _leading_bytes(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def _words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Sequences:
    def hash_blocks(
        starts: np.ndarray, lengths: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        return combine(_leading_bytes(uint64_view, starts, lengths), salts)

    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    uint64_view = _sliding_uint64_view(data)
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = apply_in_chunks(hash_blocks, starts, lengths, lengths)

    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_idx, block_idx = expand_counts(extra_block_counts)
    byte_offsets = 8 * (block_idx + 1)
    block_hashes = apply_in_chunks(
        hash_blocks,
        starts[long_words][word_idx] + byte_offsets,
        lengths[long_words][word_idx] - byte_offsets,
        -byte_offsets,
    )
    np.add.at(hashes, long_words.take(word_idx), block_hashes)
    return Sequences(hashes, np.searchsorted(starts, offsets))
