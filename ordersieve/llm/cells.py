"""Serialize NumPy arrays for Spark as *cells*: compressed binary values that each hold many small records.

Shuffling a row of a few bytes costs about as much as shuffling one of a few kilobytes, so word-sized records are
batched into one cell per destination.
"""

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.batches import map_batches, find_equal_runs
from ordersieve.sources.workspace import scratch_space

Arrays = Sequence[np.ndarray]

MERGED_AT_ONCE = 256
"""Approximate maximum number of partial aggregates merged by one task."""

_ARRAY_HEADER = struct.Struct("<3sQQQQ")
"""Per-array header: type code, element count, and the raw, compressed and uncompressed tail sizes in bytes."""

_ZSTD = pa.Codec("zstd")

_MIXED_WORDS, _SMALL_WORD = b"mix", (1 << 16) - 1
"""Type code for arrays mixing 64-bit hashes with small integers, and the limit below which a value takes two bytes."""

_DTYPE_BY_BYTE_COUNT = [np.min_scalar_type((1 << 8 * count) - 1) for count in range(9)]
"""Smallest unsigned dtype that fits each byte count."""


def pack(*arrays: np.ndarray) -> bytes:
    """Flatten numeric arrays and serialize them into a cell."""
    parts = []
    for array in map(np.ravel, arrays):
        type_code, planes, tail = array.dtype.str.encode(), [array.view(np.uint8)], b""
        if array.dtype.kind == "i":
            planes = _to_byte_planes(array)
        elif array.dtype == np.uint64 and array.min(initial=_SMALL_WORD) < _SMALL_WORD:
            type_code, planes = _MIXED_WORDS, _split_small_and_large(array)
            # Hashes only compress well when they repeat, so store them uncompressed otherwise.
            if 8 * np.count_nonzero(planes[-1][1:] == planes[-1][:-1]) <= len(planes[-1]):
                tail = planes.pop().tobytes()
        compressed = [_ZSTD.compress(plane, asbytes=True) for plane in planes]
        sizes = sum(plane.nbytes for plane in planes), sum(map(len, compressed)), len(tail)
        parts += _ARRAY_HEADER.pack(type_code, array.size, *sizes), *compressed, tail
    return b"".join(parts)


def unpack(cell: bytes | pa.Scalar) -> list[np.ndarray]:
    """Deserialize a cell into its arrays."""
    buffer, arrays = memoryview(cell.as_buffer() if isinstance(cell, pa.Scalar) else cell), []
    while buffer:
        type_code, length, raw_size, compressed_size, tail_size = _ARRAY_HEADER.unpack_from(buffer)
        buffer = buffer[_ARRAY_HEADER.size :]
        raw = np.frombuffer(_ZSTD.decompress(buffer[:compressed_size], raw_size) if raw_size else b"", np.uint8)
        if type_code == _MIXED_WORDS:
            large_bytes = buffer[compressed_size : compressed_size + tail_size] if tail_size else raw[2 * length :]
            arrays.append(_merge_small_and_large(raw[: 2 * length], np.frombuffer(large_bytes.tobytes(), np.uint64)))
        else:
            dtype = np.dtype(type_code.decode())
            arrays.append(_from_byte_planes(raw, dtype, length) if dtype.kind == "i" else raw.view(dtype))
        buffer = buffer[compressed_size + tail_size :]
    return arrays


def build_cell_row(*arrays: np.ndarray, **keys: int) -> pa.RecordBatch:
    """Build a single-row batch with the keys as long columns, followed by the packed ``cell`` column."""
    key_columns = {name: pa.array([key], pa.int64()) for name, key in keys.items()}
    return pa.record_batch(key_columns | {"cell": [pack(*arrays)]})


def iter_sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer ``key`` column with its batches. The partition must be sorted by ``key``."""
    slices = (batch[run] for batch in batches for run in find_equal_runs(batch[key].to_numpy()))
    for value, group in groupby(((batch_slice[key][0].as_py(), batch_slice) for batch_slice in slices), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def unpack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Lazily deserialize the ``cell`` column of each row."""
    return (unpack(cell) for batch in batches for cell in batch["cell"])


def tree_aggregate(
    rows: DataFrame,
    compute_partials: Callable[[Iterator[pa.RecordBatch]], Iterator[Arrays]],
    merge: Callable[[Arrays, Arrays], Arrays],
) -> list[np.ndarray] | None:
    """Merge fixed-size partial aggregates per partition, then tree-reduce them. Return None if there are none."""

    def reduce_partials(partials: Iterator[Arrays]) -> Iterator[pa.RecordBatch]:
        if (first := next(partials, None)) is not None:
            yield build_cell_row(*reduce(merge, partials, first))

    def reduce_cells(cells_df: DataFrame) -> DataFrame:
        return map_batches(cells_df, lambda batches: reduce_partials(unpack_cells(batches)), "cell binary")

    with scratch_space(rows.sparkSession) as scratch:
        cells_df = scratch.store(map_batches(rows, lambda batches: reduce_partials(compute_partials(batches)), "cell binary"))
        num_cells = cells_df.count()
        while (num_cells := math.ceil(num_cells / MERGED_AT_ONCE)) > 1:
            cells_df = scratch.store(reduce_cells(cells_df.repartition(num_cells, F.col("_metadata.file_name")).select("cell")))
        result_rows = reduce_cells(cells_df.coalesce(1)).collect()
    return unpack(result_rows[0].cell) if result_rows else None


def _split_small_and_large(words: np.ndarray) -> list[np.ndarray]:
    """Return the low and high byte planes, with ``_SMALL_WORD`` marking each large value, and the large values."""
    clipped = np.minimum(words, _SMALL_WORD).astype(np.uint16)
    return [clipped.astype(np.uint8), (clipped >> 8).astype(np.uint8), words.compress(clipped == _SMALL_WORD)]


def _merge_small_and_large(planes: np.ndarray, large_values: np.ndarray) -> np.ndarray:
    clipped = _from_byte_planes(planes, np.dtype(np.uint16), len(planes) // 2)
    words = clipped.astype(np.uint64)
    words[(clipped == _SMALL_WORD).nonzero()] = large_values
    return words


def _to_byte_planes(numbers: np.ndarray) -> list[np.ndarray]:
    """Split integers into as many byte planes as needed, least significant first, so small values compress well."""
    combined_bits = int(np.bitwise_or.reduce(numbers))
    num_bytes = numbers.itemsize if combined_bits < 0 else (combined_bits.bit_length() + 7) // 8
    downcast = numbers.astype(_DTYPE_BY_BYTE_COUNT[num_bytes])
    return [downcast] if num_bytes == 1 else [(downcast >> 8 * i).astype(np.uint8) for i in range(num_bytes)]


def _from_byte_planes(planes: np.ndarray, kind: np.dtype, length: int) -> np.ndarray:
    if not len(planes):
        return np.zeros(length, kind)
    numbers = planes[-length:].astype(_DTYPE_BY_BYTE_COUNT[len(planes) // length], copy=False)
    for end in range(len(planes) - length, 0, -length):
        numbers <<= 8
        numbers |= planes[end - length : end]
    return numbers.astype(kind, copy=False)
