"""Split texts into pre-tokens and cache their token ids.

The supported tokenizers never merge across the start of whitespace, or from a letter into punctuation. These split
points can be found from the raw bytes, and a text's ids are the concatenated ids of its pieces. Nearly every piece is a
single pre-token such as " the". Where a split might be unsafe, several share a piece, which only affects performance.
"""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordersieve.llm.batches import to_binary_array, to_byte_buffer
from ordersieve.llm.words import Sequences
from ordersieve.llm.worker_memory import kept_by_worker

SLICE_BYTES = 2 << 20
PIECE_CACHE_SIZE = 640_000
MAX_CACHED_PIECE_LENGTH = 32

_EVICTIONS_PER_RESET = 64
_PUNCTUATION = "!#$%&*,.:;?"
_WHITE_SPACE = " \t\n\r"

# Allowlist of tokenizer settings for which the split points are known to be safe.
_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SAFE_PRE_TOKENIZERS = [
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` JSON file. It is broadcast, so executors don't need the file."""

    digest: str
    content: str = field(compare=False, repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Load a tokenizer from ``directory`` (default ``$TOKENIZER_DIR``). Raises ValueError if it is unsupported."""
        content = Path(
            directory or os.environ.get("TOKENIZER_DIR", ""), name
        ).read_bytes()
        if not _supports_pretokenization(json.loads(content)):
            raise ValueError(
                f"{name} normalizes or splits texts in a way that isn't supported"
            )
        return cls(hashlib.sha256(content).hexdigest(), content.decode())

    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class CachedEncoder:
    """Encoder that memoizes the token ids of each distinct piece in a bounded cache.

    Frequent pieces tend to appear early, so a full cache evicts its newest quarter. The cache is also cleared
    periodically, in case the language of the corpus has changed.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Sequences],
        capacity: int = PIECE_CACHE_SIZE,
    ):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}
        self._evictions = 0

    def encode(self, texts: pa.Array) -> Sequences:
        """Return the token ids of each text."""
        data, piece_offsets, text_offsets = pretokenize_texts(texts)
        ids, offsets = self.encode_pieces(to_binary_array(data, piece_offsets))
        return Sequences(ids, offsets[text_offsets])

    def encode_pieces(self, pieces: pa.Array) -> Sequences:
        """Return the token ids of each piece."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        cache_misses = np.flatnonzero(np.equal(packed, None))
        if len(cache_misses):
            packed[cache_misses] = self._learn(distinct[cache_misses])
        data, offsets = to_byte_buffer(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        )
        return Sequences(data.view("<i4"), offsets // 4)

    def _learn(self, pieces: np.ndarray) -> np.ndarray:
        ids, offsets = self._encode_pieces([piece.decode() for piece in pieces])
        packed = to_binary_array(ids.astype("<i4"), offsets).to_numpy(
            zero_copy_only=False
        )
        if len(self._known) + len(pieces) > self._capacity:
            self._evict()
        entries = zip(pieces[: self._capacity - len(self._known)], packed)
        self._known.update(
            entry for entry in entries if len(entry[0]) <= MAX_CACHED_PIECE_LENGTH
        )
        return packed

    def _evict(self) -> None:
        self._evictions += 1
        target_size = (
            self._capacity * 3 // 4 if self._evictions % _EVICTIONS_PER_RESET else 0
        )
        for _ in range(len(self._known) - target_size):
            self._known.popitem()


@kept_by_worker
def library_encoder(tokenizer: TokenizerFile) -> CachedEncoder:
    """Return an encoder that calls the ``tokenizers`` library on cache misses. Workers reuse it across tasks."""
    hf_tokenizer = tokenizer.library()

    def encode_pieces(pieces: list[str]) -> Sequences:
        ids, offsets = [], [0]
        for start in range(0, len(pieces), 1024):
            for encoding in hf_tokenizer.encode_batch_fast(
                pieces[start : start + 1024], add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return Sequences(np.array(ids, np.int32), np.array(offsets))

    # Spark gives a task one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedEncoder(encode_pieces)


def pretokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into pieces. Return the byte buffer, the piece offsets into it, and the text offsets into those."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero(data[3:] <= ord(max(_PUNCTUATION))) + 3
    current = data[positions]
    previous = data[positions - 1]
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_multibyte_space = (data[positions - 2] == 0xC2) | (
        data[positions - 3] - np.uint8(0xE1) < 3
    )
    after_printable = (previous > ord(" ")) & ~after_multibyte_space
    is_boundary[positions] = (
        _isin_characters(current, _WHITE_SPACE) & after_printable
    ) | (_isin_characters(current, _PUNCTUATION) & after_letter)
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return data, piece_offsets, np.searchsorted(piece_offsets, offsets)


def _isin_characters(data: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode())).take(data)


def _supports_pretokenization(config: dict) -> bool:
    def get_steps(section: str, key: str) -> list[dict]:
        return (
            config[section].get(key, [config[section]]) if config.get(section) else []
        )

    def is_safe_token(token: dict) -> bool:
        options = (
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return not any(options) and set(token["content"]).isdisjoint(
            _PUNCTUATION + _WHITE_SPACE
        )

    return (
        all(
            step in _SAFE_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _SAFE_PRE_TOKENIZERS
        and all(map(is_safe_token, config["added_tokens"]))
    )
