"""Write and read a corpus as binary files of token ids that a trainer can memory-map.

Each file holds a contiguous range of documents in ascending ``doc_id`` order. All values are little-endian:

    header       ``_HEADER``, 40 bytes
    token ids    concatenated for all documents: 16 bits each, or 32 if the vocabulary requires it
    boundaries   Elias-Fano encoded: the start offset of each document in the token ids, plus the final end offset
    doc ids      Elias-Fano encoded: each doc id relative to the file's first doc id

A boundary takes about 12 bits instead of 64 for a document of a thousand tokens. The Parquet table ``manifest`` in the
same directory records the order of the files and their start offsets in the corpus. Only files listed in the manifest
are valid: each task attempt writes unique file names, and Spark commits the manifest rows of only one attempt.
"""

import re
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm import elias_fano
from ordersieve.llm.batches import (
    to_binary_array,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slices_by_weight,
    split_text_batches,
    sanitize_text,
)
from ordersieve.llm.pretokens import SLICE_BYTES, TokenizerFile, library_encoder
from ordersieve.llm.words import Sequences
from ordersieve.operators.ranking import with_running_total
from ordersieve.session import shuffle_partitions
from ordersieve.sources import filesystem
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import join_path
from ordersieve.sources.workspace import staged

FILE_TOKENS = 1 << 24
"""Default number of buffered tokens at which a task rolls over to a new file."""

_MAGIC = b"EFTOKS1"
_HEADER = struct.Struct("<7sBqQQQ")
"""Magic bytes, bytes per token id, first doc id, token count, and the sizes of the two Elias-Fano sections."""

_READ_BATCH_DOCUMENTS = 4096
_READ_BATCH_TOKENS = 1 << 20


class TokenFile:
    """Random-access reader for the documents in an open token file."""

    def __init__(self, source: pa.NativeFile):
        magic, width, self._first_id, num_tokens, boundary_bytes, doc_id_bytes = (
            _HEADER.unpack(source.read_at(_HEADER.size, 0))
        )
        tokens_end = _HEADER.size + width * num_tokens
        if (
            magic != _MAGIC
            or source.size() != tokens_end + boundary_bytes + doc_id_bytes
        ):
            raise ValueError("not a whole token file")
        self._source, self._width = source, width
        self.boundaries = elias_fano.EliasFano(
            source.read_at(boundary_bytes, tokens_end)
        )
        self._distances = elias_fano.EliasFano(
            source.read_at(doc_id_bytes, tokens_end + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self._distances)

    def doc_ids(self, indices: np.ndarray) -> np.ndarray:
        return self._distances.select(indices).view(np.int64) + self._first_id

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        content = self._source.read_at(
            self._width * (stop - start), _HEADER.size + self._width * start
        )
        return np.frombuffer(content, f"<u{self._width}")

    def document(self, doc_id: int) -> np.ndarray:
        """Read only the token ids of the first document matching ``doc_id``. Raise KeyError if there is no match."""
        index = bisect_left(self._distances, doc_id - self._first_id)
        if index == len(self) or self._distances[index] != doc_id - self._first_id:
            raise KeyError(doc_id)
        return self.ids_between(self.boundaries[index], self.boundaries[index + 1])


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer: TokenizerFile,
    eos_token_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Encode each ``text``, append ``eos_token_id``, write the token ids in ``doc_id`` order and return the manifest.

    A null or empty text yields only the EOS token, and a document is never split across files. Rows with duplicate ids
    are all written, ordered by text. Rows with a null id are dropped; other columns are ignored. Writing to the same
    directory again overwrites the manifest and leaves the previous files orphaned.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    uri = filesystem.resolve_uri(spark, output_dir)
    token_dtype = (
        "<u2"
        if max(eos_token_id, *tokenizer.library().get_vocab().values()) < 1 << 16
        else "<u4"
    )

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            token_ids = library_encoder(tokenizer_bc.value).encode(batch["text"])
            ids_with_eos = np.insert(
                token_ids.values.astype(token_dtype),
                token_ids.offsets[1:],
                eos_token_id,
            )
            yield batch["doc_id"].to_numpy().copy(), token_ids.lengths + 1, ids_with_eos

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, (doc_ids, lengths, token_ids) in enumerate(
            _coalesce_parts(encode_batches(batches), file_tokens)
        ):
            file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.tokens"
            _write_file(
                uri,
                file_name,
                doc_ids,
                Sequences(token_ids, lengths_to_offsets(lengths)),
            )
            row = {
                "file": file_name,
                "place": partition_id << 32 | file_index,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
            }
            yield pa.RecordBatch.from_pylist([row | {"n_tokens": len(token_ids)}])

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).where("doc_id IS NOT NULL")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = (
        "file string, place long, first_doc_id long, last_doc_id long, n_tokens long"
    )
    with staged(map_batches(sorted_texts, write_partition, schema)) as files:
        manifest = with_running_total(files, ["place"], "n_tokens").withColumnRenamed(
            "weight_before", "start"
        )
        return overwrite(
            manifest.drop("place", "weight_overall"), join_path(output_dir, "manifest")
        )


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids`` per stored document.

    If ``packed`` is true, ``token_ids`` is a binary value of little-endian 32-bit integers instead of an array.
    """
    uri = filesystem.resolve_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(join_path(path, manifest_row["file"])) as source:
                for doc_ids, starts, token_ids in _iter_document_batches(
                    TokenFile(source)
                ):
                    token_column = (
                        to_binary_array(*token_ids).cast(pa.binary())
                        if packed
                        else to_list_array(*token_ids)
                    )
                    arrays = [
                        doc_ids,
                        starts + manifest_row["start"],
                        token_ids.lengths,
                        token_column,
                    ]
                    yield pa.record_batch(
                        arrays, ["doc_id", "start", "n_tokens", "token_ids"]
                    )

    files = spark.read.parquet(join_path(input_dir, "manifest")).repartition(
        shuffle_partitions(spark), "file"
    )
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_batches(files.select("file", "start"), read_partition, schema)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path that tasks use for a URI, mapping Hadoop's s3a scheme to Arrow's s3."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _coalesce_parts(
    parts: Iterator[tuple[np.ndarray, ...]], file_tokens: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate parts until they reach ``file_tokens`` tokens. The last array of each part holds its token ids."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(token_ids) for *_, token_ids in buffer) >= file_tokens:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _write_file(
    uri: str, file_name: str, doc_ids: np.ndarray, token_ids: Sequences
) -> None:
    index_sections = elias_fano.encode(token_ids.offsets), elias_fano.encode(
        doc_ids - doc_ids[0]
    )
    header = _HEADER.pack(
        _MAGIC,
        token_ids.values.itemsize,
        doc_ids[0],
        len(token_ids.values),
        *map(len, index_sections),
    )
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path)
    with fs.open_output_stream(join_path(path, file_name)) as stream:
        for section in (header, token_ids.values, *index_sections):
            stream.write(section)


def _iter_document_batches(
    token_file: TokenFile,
) -> Iterator[tuple[np.ndarray, np.ndarray, Sequences]]:
    """Yield the doc ids, start offsets and token ids of the file's documents in batches."""
    for batch_start in range(0, len(token_file), _READ_BATCH_DOCUMENTS):
        indices = np.arange(
            batch_start, min(batch_start + _READ_BATCH_DOCUMENTS, len(token_file)) + 1
        )
        boundaries = token_file.boundaries.select(indices).astype(np.int64)
        for doc_slice in slices_by_weight(np.diff(boundaries), _READ_BATCH_TOKENS):
            offsets = boundaries[doc_slice.start : doc_slice.stop + 1]
            token_ids = token_file.ids_between(offsets[0], offsets[-1]).astype("<i4")
            yield token_file.doc_ids(indices[doc_slice]), offsets[:-1], Sequences(
                token_ids, offsets - offsets[0]
            )
