"""Tests for benchmark decontamination using latent semantic retrieval."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersieve.llm import cells, decontamination, latent_space, queries
from ordersieve.llm.alignment import BitParallelPattern
from ordersieve.llm.decontamination import (
    RetrievalConfig,
    drop_contaminated,
    find_leaks,
)
from ordersieve.llm.latent_space import (
    NUM_TERMS,
    leading_directions,
    split_passages,
    compute_term_weights,
)
from ordersieve.llm.words import bare_words
from ordersieve.sources.tables import create_literal_df
from tests.compare import assert_same_rows, get_physical_plan, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_search_fits_on_all_documents,
    generate_random_words,
    create_documents_df,
    replace_random_words,
)


def common_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[-1])
            )
    return row[-1]


def collect_leaked_pairs(leaks_df) -> set[tuple]:
    return set(
        map(tuple, leaks_df.select("doc_id", F.explode("leaks.item_id")).collect())
    )


def build_benchmark_index(
    items: list[str], directions: np.ndarray
) -> decontamination.BenchmarkIndex:
    rows = [
        {"item_id": item_id, "text": text, "answer": ""}
        for item_id, text in enumerate(items)
    ]
    return decontamination.BenchmarkIndex(
        rows,
        latent_space.TermWeights(np.ones(NUM_TERMS), 1),
        directions,
        RetrievalConfig(),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    *[st.lists(st.integers(0, 3), min_size=1, max_size=30)] * 2,
    st.integers(1, 12),
    st.integers(1, 6),
)
def test_best_window_matches_brute_force_lcs(pattern, words, width, min_length):
    lengths = [
        common_length(pattern, words[start : start + width])
        for start in range(len(words))
    ]
    expected = (
        (max(lengths), lengths.index(max(lengths)))
        if max(lengths) >= min_length
        else None
    )
    assert (
        BitParallelPattern(pattern).best_stretch(words, width, min_length) == expected
    )


@settings(deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 6))
def test_shared_ngram_detection_matches_brute_force(pattern, words, length):
    pattern_ngrams, text_ngrams = (
        set(zip(*(seq[shift:] for shift in range(length)))) for seq in (pattern, words)
    )
    assert BitParallelPattern(pattern).shares_run(words, length) == bool(
        pattern_ngrams & text_ngrams
    )


def test_randomised_svd_approximates_exact_svd(spark, monkeypatch):
    monkeypatch.setattr(cells, "MERGED_AT_ONCE", 2)
    rng = random.Random(0)
    texts = [
        " ".join(f"topic{i % 6}{word}" for word in generate_random_words(rng, 40, 30))
        for i in range(60)
    ]
    documents = create_documents_df(spark, texts).withColumn("emphasis", F.lit(1.0))
    weights = compute_term_weights(documents)
    terms = split_passages(bare_words(pa.array(texts))).terms
    matrix = (
        np.array([np.bincount(row, minlength=NUM_TERMS) for row in terms]) * weights.idf
    )
    assert weights.passages == len(terms) == 180
    assert weights.norms(terms) == pytest.approx(
        np.linalg.norm(matrix, axis=1), rel=1e-5
    )

    matrix /= weights.norms(terms)[:, None]
    (directions,) = cells.unpack(
        leading_directions(documents, weights, rank=6, tasks=3)
    )
    captured_energy = ((matrix @ directions.reshape(NUM_TERMS, 6)) ** 2).sum()
    assert captured_energy == pytest.approx(
        np.linalg.eigvalsh(matrix @ matrix.T)[-6:].sum(), rel=0.01
    )


def test_power_iteration_updates_most_term_rows_once():
    updated_rows, rng = [], np.random.default_rng(0)

    class SpyArray(np.ndarray):
        def __setitem__(self, rows, values):
            updated_rows.extend(rows)
            super().__setitem__(rows, values)

    terms = (2000 ** rng.random(24_000)).astype(np.uint16)
    vectors = rng.random((2000, 4))
    product = np.zeros((2000, 4))
    expected = np.zeros((2000, 4))
    latent_space._add_to_terms(product.view(SpyArray), terms, vectors)
    np.add.at(expected, terms, vectors.repeat(latent_space.STRIDE, axis=0))
    assert np.allclose(product, expected) and len(updated_rows) < 1.2 * len(set(terms))


@pytest.mark.parametrize("width", [22, 144])
def test_power_iteration_matches_naive_gram_product(width):
    rng = np.random.default_rng(0)
    block = rng.standard_normal((NUM_TERMS, width))
    expected = np.zeros((NUM_TERMS, width))
    batches = []
    for count in (2, 3000, 87):
        strides = (NUM_TERMS ** rng.random((count, 12))).astype(np.uint16)
        squared_weights = rng.random(count - 1)
        batches.append(cells.build_cell_row(strides, squared_weights))
        for terms, squared_weight in zip(
            np.hstack((strides[:-1], strides[1:])), squared_weights
        ):
            np.add.at(
                expected,
                terms,
                squared_weight * block[terms].sum(axis=0, keepdims=True),
            )
    ((product,),) = latent_space._multiply_by_gram(
        SimpleNamespace(value=block), batches
    )
    assert np.allclose(product, expected)


@pytest.mark.parametrize("strides", [1000, 300_000])
def test_frequent_term_rows_are_updated_once_in_order(strides):
    updated_rows, rng = [], np.random.default_rng(0)

    class SpyArray(np.ndarray):
        def __setitem__(self, rows, values):
            updated_rows.extend(rows)
            super().__setitem__(rows, values)

    terms = (NUM_TERMS ** rng.random(12 * strides)).astype(np.uint16)
    vectors = rng.random((strides, 1))
    product = np.zeros((NUM_TERMS, 1))
    latent_space._add_to_terms(product.view(SpyArray), terms, vectors)
    assert np.allclose(product[:, 0], np.bincount(terms, vectors.repeat(12), NUM_TERMS))
    assert np.array_equal(updated_rows, np.unique(terms))


def test_neighbour_search_prunes_most_pairs_with_full_recall():
    pair_counts, rng = [], np.random.default_rng(0)

    class SpyArray(np.ndarray):
        def __rmatmul__(self, passages):
            pair_counts.append(len(passages) * self.shape[1])
            return passages @ np.asarray(self)

    directions = rng.standard_normal((NUM_TERMS, 8)) * rng.lognormal(
        sigma=2, size=(NUM_TERMS, 1)
    )
    words = [f"w{i}" for i in range(5000)]
    terms = split_passages(bare_words(pa.array(words))).terms
    directions[0] = 0
    latent = directions[terms[:, 0]]
    items = rng.permutation(np.linalg.norm(latent, axis=1).argsort()[-700:])
    index = build_benchmark_index([words[item] for item in items], directions)
    index._probe_vectors = index._probe_vectors.view(SpyArray)

    projection_ratios = latent @ latent[items].T / (latent[items] ** 2).sum(axis=1)
    is_neighbour = np.zeros(projection_ratios.shape, bool)
    for rows, probes in index._neighbours(terms):
        is_neighbour[rows, probes] = True
    assert np.array_equal(
        is_neighbour, projection_ratios >= RetrievalConfig().min_cosine_share
    )
    assert 0 < sum(pair_counts) < projection_ratios.size / 4


def test_batch_size_is_bounded_when_all_texts_and_items_share_a_passage():
    passage = " ".join(f"w{i}" for i in range(24))
    index = build_benchmark_index([passage] * 600, np.zeros((NUM_TERMS, 2)))
    terms = split_passages(bare_words(pa.array([passage]))).terms
    is_neighbour = np.zeros((300, 600), bool)
    for rows, probes in decontamination._batch_neighbours(
        index._neighbours(terms.repeat(300, axis=0))
    ):
        assert len(rows) < 2048
        is_neighbour[rows, probes] = True
    assert is_neighbour.all()


def test_skips_alignment_for_candidates_with_low_word_overlap(monkeypatch):
    words = [f"w{i}" for i in range(60)]
    index = build_benchmark_index([" ".join(words)], np.zeros((NUM_TERMS, 2)))
    texts = pa.array([" ".join(words[:23] * 2)])
    monkeypatch.setattr(
        BitParallelPattern,
        "common_length",
        lambda *_: pytest.fail("the candidate was aligned"),
    )
    assert list(index.candidates(bare_words(texts))) and index.leaks(
        texts
    ).to_pylist() == [[]]


def test_sparse_neighbours_are_scored_in_one_batch(monkeypatch):
    item, batch_sizes = "which bird cannot fly", []

    def held_shares_spy(terms, other_terms):
        batch_sizes.append(len(terms))
        return latent_space.held_shares(terms, other_terms)

    monkeypatch.setattr(decontamination, "held_shares", held_shares_spy)
    items = [{"item_id": 1, "text": item, "answer": ""}]
    weights = latent_space.TermWeights(np.ones(NUM_TERMS), 1)
    index = decontamination.BenchmarkIndex(
        items, weights, np.zeros((NUM_TERMS, 2)), RetrievalConfig()
    )
    texts = [f"page {i}" if i % 100 else item for i in range(5000)]
    assert [len(leaks) for leaks in index.leaks(pa.array(texts))] == [
        text == item for text in texts
    ]
    assert batch_sizes == [50]


def test_latent_space_is_fitted_on_all_documents(spark):
    benchmark = create_literal_df(
        spark, [(1, "which bird cannot fly")], "item_id long, text string"
    )
    assert_search_fits_on_all_documents(
        spark, lambda documents: find_leaks(documents, benchmark)
    )


@pytest.mark.parametrize(
    ("items", "retrieval"),
    [(3000, RetrievalConfig()), (150, RetrievalConfig(block_bytes=25_000))],
)
def test_detects_copies_and_paraphrases_without_false_positives(
    spark, items, retrieval
):
    rng = random.Random(0)
    item_words = [generate_random_words(rng, rng.randint(14, 70)) for _ in range(items)]
    injected = (
        item_words[:75]
        + [
            replace_random_words(rng, words, len(words) // 5)
            for words in item_words[75:150]
        ]
        + [[]] * 150
    )
    texts = [
        " ".join(
            generate_random_words(rng, rng.randrange(90))
            + words
            + generate_random_words(rng, 50)
        )
        for words in injected
    ]
    benchmark = create_literal_df(
        spark, enumerate(map(" ".join, item_words)), "item_id long, text string"
    )

    leaked_pairs = collect_leaked_pairs(
        find_leaks(create_documents_df(spark, texts), benchmark, retrieval)
    )
    assert {(i, i) for i in range(75)} <= leaked_pairs <= {(i, i) for i in range(150)}
    assert len(leaked_pairs) >= 146


def test_detects_paraphrases_with_rarest_words_replaced(spark):
    rng = random.Random(0)
    item_words = [generate_random_words(rng, rng.randint(20, 70)) for _ in range(100)]
    texts = []
    for item_id, words in enumerate(item_words):
        # Synthetic paraphrases: replace 30% of the words, or 40% while leaving the trailing words intact.
        replaced_tenths, suffix_length = (3, 0) if item_id % 2 else (4, 5)
        positions_by_rarity = sorted(
            range(len(words) - suffix_length), key=lambda pos: -int(words[pos][1:])
        )
        rarest_positions = positions_by_rarity[: len(words) * replaced_tenths // 10]
        paraphrase = [
            f"x{item_id}y{pos}" if pos in rarest_positions else word
            for pos, word in enumerate(words)
        ]
        texts.append(
            " ".join(
                generate_random_words(rng, rng.randrange(90))
                + paraphrase
                + generate_random_words(rng, 50)
            )
        )
    benchmark = create_literal_df(
        spark, enumerate(map(" ".join, item_words)), "item_id long, text string"
    )
    assert collect_leaked_pairs(
        find_leaks(create_documents_df(spark, texts), benchmark)
    ) == {(i, i) for i in range(100)}


def test_detects_quoted_passage_regardless_of_item_length(spark):
    rng = random.Random(0)
    short_item = generate_random_words(rng, 59)
    long_item = generate_random_words(rng, 300)
    quoted = [
        short_item[:40],
        long_item[50:190],
        *(long_item[start : start + 24] for start in range(277)),
    ]
    too_short = [long_item[start : start + 23] for start in range(278)]
    texts = [
        " ".join(["a"] * rng.randrange(40) + words + ["z"] * 9)
        for words in quoted + too_short
    ]
    benchmark = create_literal_df(
        spark,
        enumerate(map(" ".join, (short_item, long_item))),
        "item_id long, text string",
    )
    leaked_pairs = collect_leaked_pairs(
        find_leaks(create_documents_df(spark, texts), benchmark)
    )
    assert leaked_pairs == {(0, 0), *((doc_id, 1) for doc_id in range(1, len(quoted)))}


def test_handles_answers_short_items_and_edge_cases(spark):
    words = [f"q{i}" for i in range(30)]
    partial_match = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(words)
    )
    items = [
        *[(1, " ".join(words), "Forty two")] * 2,
        (2, "Which bird can't fly?", None),
        (3, "the same", None),
        (None, "漢字かな交じり", None),
        (4, None, "a"),
    ]
    questions = [
        f"{partial_match}? Forty-two!",
        f"{partial_match}? Seven.",
        "So: WHICH bird can’t\nfly",
        "which big bird can't fly",
    ]
    texts = questions + EDGE_CASE_TEXTS
    benchmark = create_literal_df(
        spark, items, "item_id long, text string, answer string"
    )
    result = find_leaks(
        create_documents_df(spark, texts).withColumn("leaks", F.lit("old")), benchmark
    )
    leaks = result.select("doc_id", F.inline("leaks")).select(
        "doc_id", "item_id", "overlap"
    )
    assert_same_rows(leaks, [(0, 1, 0.6), (2, 2, 1.0), (13, None, 1.0)])


@pytest.mark.parametrize("items", [[], [(1, None)]], ids=["no items", "no words"])
def test_empty_benchmark_keeps_all_documents(spark, items):
    documents = create_documents_df(spark, EDGE_CASE_TEXTS[:6]).withColumn(
        "leaks", F.lit("mine")
    )
    assert_same_rows(
        drop_contaminated(
            documents, create_literal_df(spark, items, "item_id long, text string")
        ),
        documents,
    )


def test_query_flags_exactly_the_documents_quoting_an_item(spark, sample_dir):
    def normalise_text(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        normalise_text(row["text"]) for row in read_table_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalise_text(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    result = queries.benchmark_leaks(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(result.select("doc_id", "contaminated"), expected)
