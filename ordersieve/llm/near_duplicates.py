"""Group near-duplicate documents with a Chosen Path similarity join over word shingles.

1. Compute a MinHash sketch per document. Documents with identical shingle sets are reduced to one representative.
2. Partition the documents with independent Chosen Path trees (see ``chosen_paths``), several levels per shuffle.
   This shuffles ids rather than texts.
3. If a node fits in one task, compare all its pairs on the full shingle sets. Emit one edge per connected document
   rather than every matching pair.
4. Otherwise, compare the node's documents with its pivot (the smallest id) across many tasks. This connects a dense
   cluster of duplicates at linear cost. Nodes that are still not fully connected branch again.
5. A leaf may still hold many unconnected documents, such as pages built from one template. Split it with new
   independent trees, repeating while that halves the cost, so the depth adapts to the corpus.
6. Compare each remaining unconnected document with all other documents in its node, one tile (block pair) at a time.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import total
from ordersieve.llm import chosen_paths
from ordersieve.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    map_batches,
    split_text_batches,
    sanitize_text,
)
from ordersieve.llm.cells import iter_sorted_groups
from ordersieve.llm.components import connected_components, relabel_with_components
from ordersieve.llm.lookups import join_findings
from ordersieve.llm.shingles import (
    NUM_MINHASHES,
    cluster_by_jaccard,
    minhash_signatures,
    shingle_sets,
)
from ordersieve.operators.joins import broadcast_if_small, join_lookup
from ordersieve.sources.tables import ROW_TAG, union_by_name, with_row_tag
from ordersieve.sources.workspace import Scratch, materialize, scratch_space

_LEVELS_PER_STEP = 4
_SKETCH_SLICE_BYTES = 1 << 18
_DOCUMENT_WEIGHT = 256
"""Fixed per-document weight added to the shingle count, which bounds the size of a node's similarity matrix."""

_FOLLOWERS_PER_BLOCK = 128
"""Tile cost is quadratic in the document count, so documents that need few comparisons go in small blocks."""

_MIN_BLOCKS_TO_SPLIT = 16
"""Up to this many blocks of unconnected documents, an all-pairs comparison is cheaper than branching again."""


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search settings for near-duplicate detection."""

    threshold: float = 0.8
    """Minimum Jaccard similarity for two documents to match."""
    shingle_words: int = 5
    recall: float = 0.999
    """Probability that a pair at the threshold shares a leaf in a set of trees. Most nodes stop much earlier."""
    steps: int = 3
    """Number of branching steps per tree, each four levels deep."""
    task_shingles: int = 1 << 19
    """Weight budget of a small node or a block. A task holds at most about two of them at once."""


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width is one shingle.
    A null or blank text has no shingles and matches nothing. Every match is verified on the full shingle sets.

    Rows with the same id are one document and share a component; if their texts differ, ``max(text)`` is compared.
    Rows with a null id are dropped, and other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).where("doc_id IS NOT NULL")
    with scratch_space(documents.sparkSession) as scratch:
        row_sketches = scratch.store(_compute_sketches(texts, similarity.shingle_words))
        sketches = _deduplicate_sketches(
            row_sketches, texts, similarity.shingle_words, scratch
        )
        exact_edges = scratch.store(_link_exact_duplicates(sketches, scratch))
        distinct = join_lookup(
            sketches.where("n_shingles > 0"),
            exact_edges,
            ["doc_id"],
            "anti",
            spread_by=["fingerprint"],
        )
        labels = _join(distinct, texts, exact_edges, similarity, scratch)
        singletons = with_row_tag(row_sketches).select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), ROW_TAG
        )
        grouped = relabel_with_components(singletons, labels, "component_id").drop(
            ROW_TAG
        )
        return materialize(grouped.selectExpr("*", "doc_id = component_id AS kept"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of the smallest id in each near-duplicate group, with all columns. Rows with a null id are kept.

    Rows with the same id and text are deduplicated to the one whose JSON representation sorts first.
    """
    id_counts = (
        near_duplicate_groups(documents, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(id_counts.where("NOT kept OR count > 1").drop("count"))
    unique_rows = join_findings(documents, F.col("doc_id"), duplicate_ids, "anti")
    if (repeated_ids := duplicate_ids.where("kept")).isEmpty():
        return unique_rows
    repeated_rows = join_findings(
        documents, F.col("doc_id"), repeated_ids, "semi"
    ).select(F.struct("*").alias("row"))
    deduplicated = repeated_rows.groupBy("row.doc_id", "row.text").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SKETCH_SLICE_BYTES):
            sets = shingle_sets(batch["text"], shingle_words)
            fingerprints = [
                hashlib.blake2b(sets.of(row), digest_size=16).digest()
                for row in range(len(batch))
            ]
            signatures = to_binary_array(
                minhash_signatures(sets), np.arange(len(batch) + 1) * NUM_MINHASHES
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "fingerprint": fingerprints,
                    "tokens": signatures,
                }
            )

    return map_batches(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, tokens binary",
    )


def _deduplicate_sketches(
    sketches: DataFrame, texts: DataFrame, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Keep one sketch per id, computed from ``max(text)``, so that joins on ``doc_id`` don't multiply rows."""
    repeated_ids = scratch.store(
        sketches.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if repeated_ids.isEmpty():
        return sketches
    unique = join_lookup(
        with_row_tag(sketches), repeated_ids, ["doc_id"], "anti", spread_by=[ROW_TAG]
    ).drop(ROW_TAG)
    return scratch.store(
        unique.unionByName(
            _compute_sketches(
                _join_member_texts(repeated_ids, texts, scratch), shingle_words
            )
        )
    )


def _link_exact_duplicates(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    fingerprints = sketches.where("n_shingles > 0").select("doc_id", "fingerprint")
    id_ranges = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("partner_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = scratch.store(id_ranges.where("partner_id < last_id").drop("last_id"))
    paired = join_lookup(
        fingerprints, duplicates, ["fingerprint"], "inner", spread_by=["doc_id"]
    )
    return paired.where("doc_id != partner_id").select("doc_id", "partner_id")


def _join(
    sketches: DataFrame,
    texts: DataFrame,
    edges: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Run the similarity self-join, add its matches to the known ``edges``, and return the connected components."""
    corpus = sketches.withColumn("node", F.lit(0).cast("long"))
    members = _descend(corpus, similarity, new_trees=True).withColumn(
        "label", F.col("doc_id")
    )
    for steps_left in reversed(range(similarity.steps)):
        members = _in_open_nodes(members, similarity, scratch)
        texts = _join_member_texts(members, texts, scratch)
        groups = scratch.store(
            _build_candidate_groups(members, exhaustive=not steps_left)
        )
        tiles = _assign_tiles(
            (
                groups
                if steps_left
                else _split_large_groups(groups, sketches, similarity, scratch)
            ),
            similarity,
        )
        labels = connected_components(
            edges.unionByName(scratch.store(_compare(tiles, texts, similarity))),
            scratch,
        )
        large_nodes = members.where("NOT is_small").select("doc_id", "node")
        if not steps_left or large_nodes.isEmpty():
            break
        edges = labels.withColumnRenamed("component_id", "partner_id")
        child_nodes = _descend(
            large_nodes.join(sketches, "doc_id"), similarity
        ).withColumn("label", F.col("doc_id"))
        members = scratch.store(relabel_with_components(child_nodes, labels, "label"))
    return labels


def _descend(
    sketches: DataFrame,
    similarity: SimilarityConfig,
    steps: int = 1,
    *,
    new_trees: bool = False,
) -> DataFrame:
    """Assign each document to nodes ``steps`` steps below its ``node``, or below new tree roots derived from it."""
    num_trees = chosen_paths.num_trees_for_recall(
        similarity.recall, similarity.threshold, similarity.steps * _LEVELS_PER_STEP
    )
    roots = chosen_paths.root_nodes(num_trees) if new_trees else np.zeros(1, np.uint64)

    def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = (
                to_byte_buffer(batch["tokens"])[0]
                .view(np.uint16)
                .reshape(-1, NUM_MINHASHES)
            )
            row_indices = np.repeat(np.arange(len(batch)), len(roots))
            nodes = (batch["node"].to_numpy().view(np.uint64)[:, None] ^ roots).ravel()
            row_indices, nodes = chosen_paths.descend(
                signatures,
                row_indices,
                nodes,
                similarity.threshold,
                steps * _LEVELS_PER_STEP,
            )
            weights = np.minimum(
                batch["n_shingles"].to_numpy() + _DOCUMENT_WEIGHT,
                similarity.task_shingles // 2,
            )
            ids = batch["doc_id"].take(row_indices)
            yield pa.record_batch(
                {
                    "node": nodes.view(np.int64),
                    "doc_id": ids,
                    "weight": weights[row_indices],
                }
            )

    return map_batches(
        sketches.drop("fingerprint"),
        assign_nodes,
        "node long, doc_id long, weight long",
    )


def _in_open_nodes(
    members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the members of nodes that aren't fully connected yet, with each node's ``pivot`` and ``is_small``."""
    nodes = members.groupBy("node").agg(
        F.min("doc_id").alias("pivot"),
        F.min("label").alias("lowest_label"),
        F.max("label").alias("highest_label"),
        (F.sum("weight") <= similarity.task_shingles).alias("is_small"),
    )
    open_nodes = scratch.store(
        nodes.where("lowest_label < highest_label").select("node", "pivot", "is_small")
    )
    return scratch.store(
        join_lookup(members, open_nodes, ["node"], "inner", spread_by=["doc_id"])
    )


def _join_member_texts(
    members: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``max(text)`` for each ``doc_id`` in ``members``.

    Spark pushes a broadcast join below the aggregate. A shuffle join stays above it, where a hot key is a single row.
    """
    member_ids = broadcast_if_small(scratch.store(members.select("doc_id").distinct()))
    return scratch.store(
        texts.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .join(member_ids, "doc_id", "semi")
    )


def _build_candidate_groups(members: DataFrame, *, exhaustive: bool) -> DataFrame:
    """Build candidate groups, where each document flagged ``meets_all`` is compared with the rest of its ``group``.

    Different trees mostly produce the same candidates, so nodes with the same pivot share one group.
    """
    small = members.where("is_small")
    large = members.where("NOT is_small")
    if exhaustive:
        label_counts = large.groupBy("pivot", "label").count()
        top_labels = label_counts.groupBy("pivot").agg(
            F.max(F.struct("count", "label"))["label"].alias("common_label")
        )
        labelled = join_lookup(large, top_labels, ["pivot"], spread_by=["doc_id"])
        large = labelled.selectExpr(
            "pivot", "doc_id", "weight", "label != common_label AS meets_all"
        )
    else:
        non_pivots = (
            large.groupBy("doc_id", "weight")
            .agg(F.min("pivot").alias("pivot"))
            .where("doc_id != pivot")
        )
        pivots = non_pivots.selectExpr(
            "pivot", "pivot AS doc_id", "1L AS weight", "true AS meets_all"
        )
        large = pivots.unionByName(non_pivots.withColumn("meets_all", F.lit(False)))
    small = small.selectExpr(
        "xxhash64(pivot, 'small') AS `group`", "doc_id", "weight", "true AS meets_all"
    )
    return small.union(
        large.selectExpr("xxhash64(pivot, 'crowded')", "doc_id", "weight", "meets_all")
    ).distinct()


def _compute_group_sizes(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the block counts and estimated cost of each group that has pairs to compare.

    ``leading`` counts blocks of ``meets_all`` documents, ``others`` the rest, and ``work`` is the total tile weight.
    """
    leading_weight, other_weight = (
        total(F.when(F.col("meets_all") == flag, F.col("weight")))
        for flag in (True, False)
    )
    blocks_by_count = F.count_if(~F.col("meets_all")) / F.greatest(
        F.count_if("meets_all"), F.lit(_FOLLOWERS_PER_BLOCK)
    )
    leading_blocks = F.ceil(leading_weight / similarity.task_shingles)
    other_blocks = F.ceil(
        F.greatest(other_weight / similarity.task_shingles, blocks_by_count)
    )
    cost = (
        leading_weight.cast("double") * (leading_blocks + other_blocks)
        + other_weight.cast("double") * leading_blocks
    )
    aggregates = (
        leading_blocks.alias("leading"),
        other_blocks.alias("others"),
        cost.alias("work"),
        F.count("*").alias("members"),
    )
    return (
        groups.groupBy("group")
        .agg(*aggregates)
        .where("leading > 0 AND members > 1")
        .drop("members")
    )


def _split_large_groups(
    groups: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Split oversized groups into the leaves of new trees, repeating while that halves their cost.

    ``groups`` should already be materialized.
    """

    def total_cost(sizes: DataFrame) -> float:
        return sizes.agg(total("work")).first()[0]

    def filter_by_group(members: DataFrame, sizes: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            members, sizes.select("group"), ["group"], how, spread_by=["doc_id"]
        )

    def assign_leaves(members: DataFrame, meets_all: bool) -> DataFrame:
        selected = members.where(F.col("meets_all") == meets_all).select(
            "doc_id", F.col("group").alias("node")
        )
        nodes = _descend(
            selected.join(sketches, "doc_id"),
            similarity,
            similarity.steps,
            new_trees=True,
        )
        return nodes.withColumnRenamed("node", "group").withColumn(
            "meets_all", F.lit(meets_all)
        )

    is_oversized = F.col("leading") > _MIN_BLOCKS_TO_SPLIT
    while cost := total_cost(
        oversized := scratch.store(
            _compute_group_sizes(groups, similarity).where(is_oversized)
        )
    ):
        oversized_members = filter_by_group(groups, oversized, "semi")
        leaves = scratch.store(
            union_by_name(
                assign_leaves(oversized_members, flag) for flag in (True, False)
            )
        )
        leaf_sizes = scratch.store(_compute_group_sizes(leaves, similarity))
        if total_cost(leaf_sizes) > cost / 2:
            break
        groups = scratch.store(
            filter_by_group(groups, oversized, "anti").unionByName(
                filter_by_group(leaves, leaf_sizes, "semi")
            )
        )
    return groups


def _assign_tiles(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each group into blocks and assign a ``tile`` to every block pair that must be compared.

    Most groups are a single tile. ``groups`` should already be materialized.
    """
    meets_all = F.col("meets_all")
    leading_blocks = F.col("leading")
    other_blocks = F.col("others")
    id_hash = F.xxhash64("doc_id")
    block = F.when(meets_all, F.pmod(id_hash, leading_blocks)).otherwise(
        leading_blocks + F.pmod(id_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(meets_all, leading_blocks + other_blocks).otherwise(leading_blocks) - 1,
    )
    with_sizes = join_lookup(
        groups,
        _compute_group_sizes(groups, similarity),
        ["group"],
        "inner",
        spread_by=["doc_id"],
    )
    block_pairs = with_sizes.select(
        "group",
        "doc_id",
        block.alias("own"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile = F.xxhash64("group", F.least("own", "partner"), F.greatest("own", "partner"))
    return block_pairs.select(tile.alias("tile"), "doc_id")


def _compare(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each tile by exact Jaccard similarity and link each document to the smallest id in its cluster."""
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in iter_sorted_groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            sets = shingle_sets(tile["text"], similarity.shingle_words)
            ids = tile["doc_id"].to_numpy()
            component_ids = ids[cluster_by_jaccard(sets, threshold)]
            if (is_duplicate := (component_ids != ids) & (sets.lengths > 0)).any():
                yield pa.record_batch(
                    {
                        "doc_id": ids[is_duplicate],
                        "partner_id": component_ids[is_duplicate],
                    }
                )

    tile_texts = (
        tiles.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return map_batches(tile_texts, compare_tiles, "doc_id long, partner_id long")
