"""Connected components, each labelled with its minimum node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.batches import map_batches
from ordersieve.operators.chains import resolve_chain_ends
from ordersieve.operators.joins import join_lookup
from ordersieve.sources.workspace import Scratch

EDGES_PER_TASK = 1 << 20
"""Maximum number of edges resolved in a single task. Larger graphs are contracted until they fit."""


def connected_components(
    edges_df: DataFrame, scratch: Scratch, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every document in the graph except each component's minimum.

    ``edges_df`` is a materialized table of edges from ``doc_id`` to a smaller ``partner_id``. Each step transitively
    merges every document into its smallest neighbour. Two steps at least halve the number of documents with edges.
    """
    if edges_df.count() <= links_per_task:
        return scratch.store(
            map_batches(
                edges_df.coalesce(1),
                _resolve_local_components,
                "doc_id long, component_id long",
            )
        )
    parents_df = edges_df.groupBy("doc_id").agg(
        F.min("partner_id").alias("component_id")
    )
    roots_df = resolve_chain_ends(parents_df, "doc_id", "component_id", scratch.store)
    contracted_df = relabel_with_components(
        relabel_with_components(edges_df, roots_df, "doc_id"), roots_df, "partner_id"
    ).where("doc_id != partner_id")
    edge_cols = F.greatest("doc_id", "partner_id").alias("doc_id"), F.least(
        "doc_id", "partner_id"
    ).alias("partner_id")
    root_labels_df = connected_components(
        scratch.store(contracted_df.select(*edge_cols).distinct()),
        scratch,
        links_per_task,
    )
    return scratch.store(
        relabel_with_components(roots_df, root_labels_df, "component_id").unionByName(
            root_labels_df
        )
    )


def relabel_with_components(
    df: DataFrame, labels_df: DataFrame, id_col: str
) -> DataFrame:
    """Replace the document ids in ``id_col`` with their component ids."""
    lookup_df = labels_df.select(
        F.col("doc_id").alias(id_col), F.col("component_id").alias("_label")
    )
    joined_df = join_lookup(df, lookup_df, [id_col], spread_by=df.columns)
    return joined_df.withColumn(id_col, F.coalesce("_label", id_col)).drop("_label")


def union_components(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Apply edges to a copy of ``labels`` by in-memory union-find. A label is the component's minimum node index."""
    labels = labels.copy()
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        ids, node_indices = np.unique(
            np.concatenate((edges["doc_id"], edges["partner_id"])), return_inverse=True
        )
        labels = ids[
            union_components(*node_indices.reshape(2, -1), np.arange(len(ids)))
        ]
        yield pa.record_batch(
            {"doc_id": ids[labels != ids], "component_id": labels[labels != ids]}
        )
