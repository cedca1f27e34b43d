"""Encode text to BPE token ids and decode it back, matching the output of the ``tokenizers`` library.

No shuffle is required. Each task splits its texts into pre-tokens and applies BPE merges only to those missing from the
worker's cache, using contiguous rank arrays (see ``merges``). The library is used only to normalize and split these
uncached pieces, which keeps Unicode handling identical to its own.

All functions preserve every row, including duplicates, and overwrite existing output columns. Null text is treated as
empty. Special tokens are never added, but are recognised when they appear in the text. No truncation is applied.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersieve.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    map_text_slices,
    prepare_workers,
    slices_by_weight,
)
from ordersieve.llm.merges import Merges
from ordersieve.llm.pretokens import CachedEncoder, TokenizerFile
from ordersieve.llm.words import Sequences
from ordersieve.llm.worker_memory import kept_by_worker, releasing_memory

_PIECE_CACHE_SIZE = 300_000

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256)
)


def encode(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(
        _validate_tokenizer(tokenizer)
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        return to_list_array(*_get_worker_codec(tokenizer_bc.value).encode(texts))

    return df.withColumn(
        "token_ids", map_text_slices(df.sparkSession, encode_texts, "array<int>")
    )


def decode(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Special tokens are kept; null and unknown ids are skipped."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(
        _validate_tokenizer(tokenizer)
    )

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in releasing_memory(batches):
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in slices_by_weight(4 * lengths, SLICE_BYTES):
                ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
                yield _get_worker_codec(tokenizer_bc.value).decode(
                    Sequences(ids, lengths_to_offsets(lengths[row_slice]))
                )

    prepare_workers(df.sparkSession)
    return df.withColumn("decoded", F.arrow_udf(decode_ids, "string")("token_ids"))


def round_trip(
    df: DataFrame, tokenizer: TokenizerFile, *, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single Python worker, adding ``token_ids``, ``n_tokens`` and ``decoded``.

    If ``packed`` is true, the ids are returned as a binary value of little-endian 32-bit integers instead of an array.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(
        _validate_tokenizer(tokenizer)
    )
    output_cols = ["token_ids", "n_tokens", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_worker_codec(tokenizer_bc.value)
        ids = codec.encode(texts)
        ids_array = (
            to_binary_array(*ids).cast(pa.binary()) if packed else to_list_array(*ids)
        )
        return pa.StructArray.from_arrays(
            [ids_array, pa.array(ids.lengths), codec.decode(ids)], output_cols
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded string"
    result_df = df.withColumn(
        "decoded", map_text_slices(df.sparkSession, encode_and_decode, schema)
    )
    return result_df.withColumns({name: F.col("decoded")[name] for name in output_cols})


class Codec:
    """BPE encoder and decoder for batches of text within a task."""

    def __init__(self, tokenizer: TokenizerFile):
        config = json.loads(tokenizer.content)
        model = config["model"]
        hf_tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if config.get("normalizer") else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = Merges(
            [m.split(" ") if isinstance(m, str) else m for m in model["merges"]],
            vocabulary,
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        specials_by_length = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )

        self._inner_symbols, self._last_symbols = np.zeros(
            (2, max(_CHAR_TO_BYTE) + 1), np.int32
        )
        for code_point in _CHAR_TO_BYTE:
            self._inner_symbols[code_point] = vocabulary[chr(code_point)]
            self._last_symbols[code_point] = vocabulary[chr(code_point) + word_suffix]

        self._decodes_bytes = config.get("decoder") is not None
        id_to_bytes = {
            token_id: self._spelling(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._is_token = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        self._encoder = CachedEncoder(self._encode_pieces, _PIECE_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> Sequences:
        return self._encoder.encode(texts)

    def decode(self, ids: Sequences) -> pa.Array:
        """Decode token ids to text. If the tokenizer defines no decoder, join the raw tokens with spaces."""
        is_known = (ids.values >= 0) & self._is_token.take(ids.values, mode="clip")
        tokens = to_list_array(
            self._spellings.take(ids.values[is_known]),
            lengths_to_offsets(is_known)[ids.offsets],
        )
        joined = pc.binary_join(tokens, pa.scalar(b"" if self._decodes_bytes else b" "))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _spelling(self, token: str) -> bytes:
        is_byte_level = self._decodes_bytes and token not in self._specials
        return (
            token.translate(_CHAR_TO_BYTE).encode("latin-1")
            if is_byte_level
            else token.encode()
        )

    def _encode_pieces(self, pieces: list[str]) -> Sequences:
        words = []
        piece_offsets = [0]
        special_ids_by_index = {}
        for piece in pieces:
            for segment in self._special_pattern.split(piece):
                if segment in self._specials:
                    # Represent a special token as a single-symbol word so that merges leave it unchanged.
                    special_ids_by_index[len(words)] = self._specials[segment]
                    words.append("\0")
                else:
                    words += [word for word, _ in self._split(self._normalize(segment))]
            piece_offsets.append(len(words))

        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_symbols[code_points]
        symbols[offsets[1:] - 1] = self._last_symbols[code_points[offsets[1:] - 1]]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens = self._merges.apply(Sequences(symbols, offsets))
        return Sequences(tokens.values, tokens.offsets[piece_offsets])


@kept_by_worker
def _get_worker_codec(tokenizer: TokenizerFile) -> Codec:
    return Codec(tokenizer)


def _validate_tokenizer(tokenizer: TokenizerFile) -> TokenizerFile:
    config = json.loads(tokenizer.content)
    model = config["model"]
    decoder = config.get("decoder")
    unsupported_options = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        model["type"] != "BPE"
        or any(unsupported_options)
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError("only plain BPE vocabularies over bytes are supported")
    return tokenizer
