"""Process Arrow batches of text with NumPy, in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.worker_memory import releasing_memory, reusing_memory
from ordersieve.sources.shipping import ship_package

BATCH_BYTES = 3 << 19
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SLICE_BYTES = 1 << 20
"""Approximate slice size in bytes. Texts are never split, so a slice may run over by at most one long text."""

_ROW_BYTES = 64
"""Per-row overhead added to the text size, so that slices of empty texts are also bounded."""

_CACHE_CHUNK_ROWS = 15_000
"""Rows per chunk, chosen so that a few 64-bit columns fit in the CPU cache."""


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the session already sets a limit.

    Each batch is held twice off-heap and once in Python, and all copies count against the limited memory overhead.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def sanitize_text(name: str = "text") -> Column:
    """Sanitize a text column: null becomes an empty string, and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def map_text_slices(
    spark: SparkSession,
    work: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``work`` to slices of the ``text`` column as an Arrow UDF. It must return one value per text."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in releasing_memory(batches):
            for row_slice in text_slices(texts, slice_bytes):
                yield work(texts[row_slice])

    prepare_workers(spark)
    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it once for a filter and again for the output.
    return F.arrow_udf(process_slices, return_type).asNondeterministic()(
        sanitize_text()
    )


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    keep_memory: bool = False,
) -> DataFrame:
    """Run a function from this package with ``mapInArrow``.

    With ``keep_memory``, workers retain freed memory, for job steps that immediately need the same amount again.
    """
    prepare_workers(rows.sparkSession)
    manage_memory = reusing_memory if keep_memory else releasing_memory
    return rows.mapInArrow(lambda batches: work(manage_memory(batches)), schema)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes``, measured on the ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or concatenate batches to about ``target_bytes`` each, measured on the ``text`` column."""
    pending_batches, pending_bytes = [], 0
    for batch in split_text_batches(batches):
        pending_batches.append(batch)
        pending_bytes += pc.sum(
            pc.binary_length(batch["text"])
        ).as_py() + _ROW_BYTES * len(batch)
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending_batches)
            pending_batches, pending_bytes = [], 0
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def text_slices(texts: pa.Array, slice_bytes: int) -> list[slice]:
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes
    )


def slices_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Partition items into balanced contiguous slices, as close to ``target_weight`` as possible without splitting any."""
    offsets = lengths_to_offsets(weights)
    return find_equal_runs(
        offsets[:-1] * max(round(offsets[-1] / target_weight), 1) // (offsets[-1] + 1)
    )


def apply_in_chunks(
    work: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function in chunks, so that its intermediate arrays stay in the CPU cache."""
    first_result = work(*(column[:_CACHE_CHUNK_ROWS] for column in columns))
    if len(columns[0]) <= _CACHE_CHUNK_ROWS:
        return first_result
    result = np.empty((len(columns[0]), *first_result.shape[1:]), first_result.dtype)
    result[:_CACHE_CHUNK_ROWS] = first_result
    for start in range(_CACHE_CHUNK_ROWS, len(result), _CACHE_CHUNK_ROWS):
        result[start : start + _CACHE_CHUNK_ROWS] = work(
            *(column[start : start + _CACHE_CHUNK_ROWS] for column in columns)
        )
    return result


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather rows by index. Out-of-range indices wrap around, which is faster in NumPy than bounds checking."""
    return values.take(places, axis=0, mode="wrap")


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
        if start < stop
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that contains no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, the inverse of ``to_byte_buffer``. Offsets count elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
