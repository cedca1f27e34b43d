"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordersieve.llm import chosen_paths, near_duplicates, queries, queries_sql
from ordersieve.llm.components import connected_components
from ordersieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ordersieve.llm.shingles import minhash_signatures, shingle_sets
from ordersieve.sources.tables import create_literal_df
from ordersieve.sources.workspace import scratch_space
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_random_words,
    create_documents_df,
    replace_random_words,
    words_of,
)


def find_connected_components(nodes, edges) -> dict:
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_duplicate_groups(texts: list[str], threshold: str) -> list[tuple]:
    sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in map(words_of, texts)
    ]
    pairs = combinations(
        (doc_id for doc_id, shingles in enumerate(sets) if shingles), 2
    )
    edges = (
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    )
    labels = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]


def generate_near_duplicate_texts(num_groups: int, group_size: int) -> list[str]:
    """Generate groups of text variants with similarities above and below the typical thresholds."""
    rng = random.Random(0)
    originals = [
        generate_random_words(rng, rng.randint(60, 140)) for _ in range(num_groups)
    ]
    texts = [
        " ".join(replace_random_words(rng, words, rng.randint(0, 3)))
        for words in originals * group_size
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_groups_match_brute_force(spark, threshold):
    boundary_texts = [
        " ".join(f"t{pos}" for pos in range(length)) for length in (24, 21, 20, 19)
    ]
    texts = [
        *generate_near_duplicate_texts(25, 6),
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "TWICE  the\nsame.",
        "a a a a",
        "a a a a a",
        "É",
        "é",
    ]
    groups = near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityConfig(float(threshold))
    )
    assert_same_rows(groups, brute_force_duplicate_groups(texts, threshold))


@pytest.mark.parametrize("steps", [1, 3])
def test_oversized_nodes_do_not_lose_matches(spark, no_broadcast, steps):
    texts = generate_near_duplicate_texts(2, 90)
    groups = near_duplicate_groups(
        create_documents_df(spark, texts),
        SimilarityConfig(0.85, steps=steps, task_shingles=3000),
    )
    assert_same_rows(groups, brute_force_duplicate_groups(texts, "0.85"))


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of documents in each compared tile."""
    original_compare = near_duplicates._compare
    sizes = []

    def compare_spy(tiles, *args):
        sizes.extend(tile["count"] for tile in tiles.groupBy("tile").count().collect())
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return sizes


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, tile_sizes):
    rng = random.Random(0)
    template = generate_random_words(rng, 30)
    pages = [template + generate_random_words(rng, 24) for _ in range(1500)]
    texts = [" ".join(words) for words in (*pages, *(page[:-3] for page in pages[:40]))]
    groups = near_duplicate_groups(
        create_documents_df(spark, texts),
        SimilarityConfig(0.85, steps=1, task_shingles=1000),
    )
    expected_duplicates = [(len(pages) + i, i) for i in range(40)]
    assert_same_rows(
        groups.where("NOT kept").select("doc_id", "component_id"), expected_duplicates
    )
    assert sum(tile_sizes) < 20 * len(texts)


@pytest.mark.parametrize(
    ("similarity", "fullest"),
    [(SimilarityConfig(task_shingles=45_000), 150), (SimilarityConfig(), 180)],
)
def test_dense_group_is_connected_with_linear_work_and_bounded_tiles(
    spark, tile_sizes, similarity, fullest
):
    common_prefix = " ".join(generate_random_words(random.Random(0), 200))
    documents = create_documents_df(
        spark, [f"{common_prefix} {i}" for i in range(3000)]
    )
    groups = near_duplicate_groups(documents, similarity)
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 3000)])
    assert sum(tile_sizes) < 3300 and max(tile_sizes) < fullest


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    retained_rows = [(1, "same"), (1, "other"), (None, "same"), (3, None), (4, None)]
    duplicate_rows = [(1, "same"), (2, "same"), (2, "same"), (4, None)]
    conflicting_columns = dict.fromkeys(
        ("kept", "component_id", "tokens", "node", "row"), F.lit("mine")
    )
    documents = create_literal_df(
        spark, retained_rows + duplicate_rows, "doc_id long, text string"
    ).withColumns(conflicting_columns)
    assert_same_rows(
        drop_near_duplicates(documents),
        [(*row, *["mine"] * 5) for row in retained_rows],
    )


def test_breaks_ties_by_lowest_value_in_other_columns(spark, no_broadcast):
    rows = [(1, "same", source) for source in "bac"]
    documents = create_literal_df(
        spark, rows, "doc_id long, text string, source string"
    )
    assert_same_rows(drop_near_duplicates(documents.repartition(3)), [(1, "same", "a")])


def test_repeated_rows_are_deduplicated_before_tree_traversal(spark, monkeypatch):
    original_in_open_nodes = near_duplicates._in_open_nodes
    max_entry_counts = []

    def in_open_nodes_spy(members, *args):
        max_entry_counts.append(
            members.groupBy("node", "doc_id").count().agg(F.max("count")).first()[0]
            or 0
        )
        assert max_entry_counts[-1] <= 1
        return original_in_open_nodes(members, *args)

    monkeypatch.setattr(near_duplicates, "_in_open_nodes", in_open_nodes_spy)
    text = " ".join(generate_random_words(random.Random(0), 100))
    documents = create_literal_df(
        spark, [(1, f"{text} more"), *[(2, text)] * 3000], "doc_id long, text string"
    )
    assert_same_rows(
        near_duplicate_groups(documents).groupBy("component_id").count(), [(1, 3001)]
    )
    assert max_entry_counts


def test_copy_of_non_max_text_of_duplicate_id_keeps_its_own_edges(spark, no_broadcast):
    text = " ".join(generate_random_words(random.Random(0), 100))
    rows = [(1, "z is the greater text"), (1, text), (2, text), (3, f"{text} more")]
    groups = near_duplicate_groups(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    assert_same_rows(
        groups.select("doc_id", "component_id"), [(1, 1), (1, 1), (2, 2), (3, 2)]
    )


def test_trees_reach_target_recall_at_similarity_threshold():
    texts = [
        " ".join(f"{pair}w{pos}" for pos in range(length))
        for pair in range(2000)
        for length in (104, 84)
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 5))
    num_trees = chosen_paths.num_trees_for_recall(0.95, 0.8, depth=12)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)

    root_assignments = np.repeat(np.arange(len(texts)), num_trees), np.tile(
        chosen_paths.root_nodes(num_trees), len(texts)
    )
    doc_indices, nodes = chosen_paths.descend(
        signatures, *root_assignments, 0.8, levels=12
    )
    matched_docs = doc_indices[
        (doc_indices % 2 == 0) & np.isin(nodes, nodes[doc_indices % 2 == 1])
    ]
    assert len(set(matched_docs)) / 2000 > 0.935


def test_connected_components_contracts_oversized_graph(spark):
    rng = random.Random(0)
    edges = [sorted(rng.sample(range(-150, 150), 2), reverse=True) for _ in range(220)]
    with scratch_space(spark) as scratch:
        labels = connected_components(
            create_literal_df(spark, edges, "doc_id long, partner_id long"),
            scratch,
            links_per_task=20,
        )
        expected = find_connected_components(range(-150, 150), edges)
        assert_same_rows(
            labels, [(node, label) for node, label in expected.items() if node != label]
        )


def test_query_matches_reference_sql(spark, sample_dir):
    groups = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(
        groups, queries_sql.NEAR_DUPLICATE_DOCUMENTS, sample_dir, "documents"
    )
