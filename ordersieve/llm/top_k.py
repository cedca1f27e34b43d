"""Exact top-k search by integer inner product.

The corpus is hash-partitioned into segments of bounded size (see ``block_index``), and the queries into batches. A task
searches a *stripe* of a few segments for one batch, using the k-th best scores so far to prune the next segment, and
returns k candidates per query. These are merged into the global top k. Neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.llm.batches import map_batches, expand_counts
from ordersieve.llm.block_index import BlockIndex, TopKAccumulator, kd_tree_order
from ordersieve.llm.cells import (
    Arrays,
    build_cell_row,
    iter_sorted_groups,
    unpack_cells,
)
from ordersieve.session import shuffle_partitions

SEGMENT_COMPONENTS = 1 << 21
"""Default approximate size limit, in vector components, for a segment or for a query batch including its results."""

SEGMENTS_PER_STRIPE = 16

_RESULT_WEIGHT = 8
"""Approximate shuffle cost of one result row, in vector components."""

_QUERY_BATCH_SIZE = 1024


class Grid(NamedTuple):
    """Partitioning layout of a search. Each (batch, stripe) pair is a *tile*."""

    batches: int
    stripes: int
    segments: int

    @classmethod
    def fitting(
        cls, query_size: int, corpus_size: int, max_cell_size: int, num_tasks: int
    ) -> "Grid":
        """Choose a grid with bounded tile size and at least one tile per task.

        The corpus is replicated per batch and the queries per stripe, so shuffle volume is lowest when a tile holds
        the same amount of data from both sides.
        """
        balanced = min(
            round(math.sqrt(num_tasks * query_size / max(corpus_size, 1))), num_tasks
        )
        batches = max(math.ceil(query_size / max_cell_size), balanced, 1)
        stripes = max(
            math.ceil(corpus_size / max_cell_size / SEGMENTS_PER_STRIPE),
            math.ceil(num_tasks / batches),
        )
        return cls(
            batches,
            stripes,
            stripes * max(math.ceil(corpus_size / max_cell_size / stripes), 1),
        )


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Drops rows whose embedding is null or has a component that is null, not finite or too large for a long.
    """

    def is_valid(component: Column) -> Column:
        return F.coalesce(
            F.abs(component.cast("double") * scale) < 2.0**63, F.lit(False)
        )

    vector = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return embeddings.where(F.forall("embedding", is_valid)).select(
        "vec_id", vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    segment_components: int = SEGMENT_COMPONENTS,
) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and a ``vector`` of longs; other columns are ignored. A query never matches its own
    id, and ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id, vector or component are
    dropped, and ids are deduplicated by keeping the greatest vector. Scores are clamped to the range of a long.
    """
    queries, corpus, num_tasks = (
        _drop_incomplete_vectors(queries),
        _drop_incomplete_vectors(corpus),
        shuffle_partitions(corpus.sparkSession),
    )
    (query_count, query_dim), (corpus_count, corpus_dim) = _matrix_shape(
        queries
    ), _matrix_shape(corpus)
    dim = min(query_dim, corpus_dim)
    grid = Grid.fitting(
        query_count * (dim + _RESULT_WEIGHT * k),
        corpus_count * dim,
        segment_components,
        num_tasks,
    )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("long")))

    def search_tiles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, cells in iter_sorted_groups(record_batches, "tile"):
            head = next(cells)
            # An empty query batch has no cell, so its tiles are skipped.
            if not head["segment"][0].is_valid:
                yield from _search(unpack_cells(chain([head], cells)), k)

    batches = _pack_into_cells(queries, dim, grid.batches, indexed=False).toDF(
        "batch", "cell"
    )
    segments = _pack_into_cells(corpus, dim, grid.segments, indexed=True).toDF(
        "segment", "cell"
    )
    replicated = batches.withColumn("stripe", explode_range(grid.stripes)).unionByName(
        segments.withColumns(
            {
                "stripe": F.col("segment") % grid.stripes,
                "batch": explode_range(grid.batches),
            }
        ),
        allowMissingColumns=True,
    )
    tiles = replicated.select(
        (F.col("batch") * grid.stripes + F.col("stripe")).alias("tile"),
        "segment",
        "cell",
    )
    # Tiles are compute-heavy for their size, so assign them round-robin instead of relying on AQE.
    partitioned = tiles.repartitionById(
        num_tasks, (F.col("tile") % num_tasks).cast("int")
    )
    sorted_tiles = partitioned.sortWithinPartitions(
        "tile", F.asc_nulls_first("segment")
    )
    candidates = map_batches(
        sorted_tiles, search_tiles, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _drop_incomplete_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.where(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _matrix_shape(df: DataFrame) -> tuple[int, int]:
    return df.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()


def _pack_into_cells(
    df: DataFrame, dim: int, num_cells: int, *, indexed: bool
) -> DataFrame:
    """Pack ids and vectors, padded or truncated to ``dim``, into at most ``num_cells`` numbered cells."""

    def build_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, group in iter_sorted_groups(batches, "part"):
            part = pa.concat_batches(list(group))
            vectors = np.zeros((len(part), dim), np.int64)
            vectors[expand_counts(part["vector"].value_lengths().to_numpy())] = (
                part["vector"].flatten().to_numpy()
            )
            order = kd_tree_order(vectors) if indexed else slice(None)
            yield build_cell_row(
                part["vec_id"].to_numpy()[order], vectors[order], part=part_id
            )

    # Truncation is safe: components beyond dim would only be multiplied by the other side's zero padding.
    deduplicated = df.groupBy("vec_id").agg(
        F.slice(F.max("vector"), 1, dim).alias("vector")
    )
    partitioned = deduplicated.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(num_cells))
    ).repartition("part")
    return map_batches(
        partitioned.sortWithinPartitions("part", "vec_id"),
        build_cells,
        "part long, cell binary",
    )


def _search(cells: Iterator[Arrays], k: int) -> Iterator[pa.RecordBatch]:
    """Search a tile, loading one segment at a time. The first cell must be the query batch."""
    query_ids, queries = next(cells)
    queries = queries.reshape(len(query_ids), -1)
    max_l1_norm = np.abs(queries, dtype=float).sum(axis=1).max()
    chunks = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    accumulators = [
        TopKAccumulator(query_ids[chunk], queries[chunk], k) for chunk in chunks
    ]
    for ids, vectors in cells:
        index = BlockIndex(ids, vectors.reshape(len(ids), -1), max_l1_norm)
        for accumulator in accumulators:
            index.search(accumulator)
    return (pa.record_batch(accumulator.found()) for accumulator in accumulators)
