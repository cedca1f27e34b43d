"""Tests for the probabilistic suffix tree against a dictionary-based Python reference implementation."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersieve.llm import queries, routing, suffix_tree
from ordersieve.llm.cells import unpack
from ordersieve.llm.contexts import Contexts, Pairs, smoothed_probabilities
from ordersieve.llm.suffix_tree import GrowthConfig, train_suffix_tree, score_texts
from ordersieve.sources.tables import create_literal_df
from ordersieve.sources.workspace import Scratch
from tests.compare import assert_same_rows, read_table_rows
from tests.faults import losing_shuffle_output
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    create_documents_df,
    words_of,
)

END_TOKEN = None


class ReferenceSuffixTree:
    def __init__(self, texts: list[str], growth: GrowthConfig):
        self.depth = growth.max_depth
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        frequent = (
            context
            for context, count in self.totals.items()
            if context and count >= growth.min_count
        )
        diverging = (
            context
            for context in frequent
            if self.divergence(context) >= growth.min_divergence
        )
        self.retained = {()} | {
            context[start:] for context in diverging for start in range(len(context))
        }

    def steps(self, text: str | None) -> list[tuple]:
        tokens = [END_TOKEN, *words_of(text), END_TOKEN]
        return [
            (tuple(tokens[max(pos - self.depth, 0) : pos]), tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def probability(
        self, context: tuple, token: str | None, left_out: int = 0
    ) -> float:
        count = self.after[context][token] - left_out
        total = self.totals[context] - left_out
        num_distinct = len(self.after[context])
        if not context:
            return (count + 0.5) / (total + 0.5 * (num_distinct + 1))
        return (
            count + num_distinct * self.probability(context[1:], token, left_out)
        ) / (total + num_distinct)

    def divergence(self, context: tuple) -> float:
        gains = (
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )
        return sum(gains) / self.totals[context]

    def scores(self, text: str | None) -> tuple:
        steps = self.steps(text)
        base_score = 0.0
        score = 0.0
        for history, token in steps:
            while history not in self.retained:
                history = history[1:]
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(history, token))
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            base_score,
            score,
        )


def generate_phrase_texts(seed: int, count: int) -> list[str]:
    """Generate texts mixing random words with phrases whose last word depends on the word three positions earlier."""
    rng = random.Random(seed)
    phrases = ["Red and then apple", "green and then pear"]
    return [
        " ".join(
            f"{rng.choice(phrases)} {word}"
            for word in generate_random_words(rng, 6, 300)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("growth", "fan_out"),
    [
        pytest.param(GrowthConfig(), routing.FAN_OUT, id="default"),
        pytest.param(
            GrowthConfig(max_depth=2, min_share=0.01), routing.FAN_OUT, id="shallow"
        ),
        pytest.param(GrowthConfig(), 3, id="through one relay"),
        pytest.param(GrowthConfig(max_depth=2), 2, id="through two relays"),
        pytest.param(
            GrowthConfig(min_share=0.02), 3, id="rare contexts through a relay"
        ),
        pytest.param(
            GrowthConfig(min_share=1), routing.FAN_OUT, id="only the root is broadcast"
        ),
    ],
)
def test_scores_match_reference_tree(spark, monkeypatch, growth, fan_out):
    monkeypatch.setattr(routing, "FAN_OUT", fan_out)
    train_texts = [*generate_phrase_texts(0, 300), *EDGE_CASE_TEXTS]
    eval_texts = [*generate_phrase_texts(1, 20), *EDGE_CASE_TEXTS, "never seen before"]
    tree = train_suffix_tree(create_documents_df(spark, train_texts), growth)
    reference = ReferenceSuffixTree(train_texts, growth)
    num_rare_contexts = sum(len(unpack(row.cell)[1]) for row in tree.twigs.collect())
    assert len(set(tree.retained)) + num_rare_contexts == len(reference.retained)
    scores = score_texts(
        create_documents_df(spark, eval_texts).withColumn("score", F.lit("mine")), tree
    )
    assert_same_rows(
        scores,
        [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(eval_texts)],
    )


def test_non_broadcast_contexts_are_scored_even_with_saturated_key_filter(spark):
    growth = GrowthConfig(min_share=0.1)
    train_texts = generate_phrase_texts(0, 300)
    eval_texts = generate_phrase_texts(1, 20)
    tree = train_suffix_tree(create_documents_df(spark, train_texts), growth)
    reference = ReferenceSuffixTree(train_texts, growth)
    expected = [
        (doc_id, *reference.scores(text)) for doc_id, text in enumerate(eval_texts)
    ]
    assert_same_rows(
        score_texts(create_documents_df(spark, eval_texts), tree), expected
    )
    saturated_tree = replace(tree, key_filter=np.full(1, 255, np.uint8))
    assert_same_rows(
        score_texts(create_documents_df(spark, eval_texts), saturated_tree), expected
    )


def test_multiple_passes_reduce_peak_scratch_usage_without_changing_scores(
    spark, monkeypatch
):
    rng = random.Random(0)
    growth = GrowthConfig(max_depth=3, min_share=0.05)
    texts = [
        *(" ".join(generate_random_words(rng, 300)) for _ in range(300)),
        *generate_phrase_texts(0, 50),
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    documents = create_literal_df(spark, rows, "doc_id long, text string")
    original_store = Scratch.store
    files = []
    scratch_sizes = []

    def store_spy(*args):
        stored = original_store(*args)
        files.extend(Path(urlparse(uri).path) for uri in stored.inputFiles())
        scratch_sizes.append(
            sum(file.stat().st_size for file in files if file.exists())
        )
        return stored

    monkeypatch.setattr(Scratch, "store", store_spy)
    reference = ReferenceSuffixTree([text for _, text in rows], growth)
    peak_sizes = []
    for limit in math.inf, 0:
        monkeypatch.setattr(suffix_tree, "ONE_PASS_BYTES", limit)
        scores = score_texts(documents, train_suffix_tree(documents, growth))
        assert_same_rows(
            scores, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
        )
        peak_sizes.append(max(scratch_sizes))
        scratch_sizes.clear()
    assert peak_sizes[1] < 0.7 * peak_sizes[0]


def test_hashing_and_smoothing_avoid_block_sized_temporary_arrays():
    contexts = Contexts.root(100).with_words(
        Pairs(np.zeros(1, np.int32), np.array([2**40], np.uint64), np.array([8]))
    )
    words = np.arange(500_000, dtype=np.uint64)
    counts = np.ones((2, 500_000), np.int64)
    states = (words % 2).astype(np.int32)
    distinct_successors = np.array([9.0, 2.0])
    for operation in Pairs(states, words, None).hashes, lambda: smoothed_probabilities(
        contexts, distinct_successors, states, counts
    ):
        tracemalloc.start()
        result, (_, peak_bytes) = operation(), tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < 1.5 * result.nbytes
    assert np.allclose(result.reshape(-1, 2), [1.5 / 105, 0.1 + 0.2 * 1.5 / 105])


def test_shard_assignment_aggregates_occurrence_counts():
    words = np.random.default_rng(0).zipf(1.5, 50_000).astype(np.uint64) % 5000
    assignment = suffix_tree._assign_to_shards(
        Contexts.root(),
        Pairs(np.zeros(len(words), np.int32), words, None),
        routing.Hop(9, 1),
        0,
    )
    word_counts = [
        pair
        for _, shard_pairs in assignment.shares
        for pair in zip(shard_pairs.words, shard_pairs.counts)
    ]
    assert sorted(word_counts) == sorted(Counter(words).items()) and [
        shard for shard, _ in assignment.shares
    ] == list(range(9))
    assert (assignment.pairs.words[assignment.places()] == words).all()


@pytest.mark.parametrize(
    ("shards", "hops"),
    [(1, 1), (8192, 1), (8193, 2), (20_000_000, 2), (100_000_000, 3)],
)
def test_routes_records_to_target_shards_within_fan_out_limit(shards, hops):
    target_shards = np.random.default_rng(0).integers(shards, size=200_000)
    sender = 5 << 32
    route = routing.plan_hops(shards)
    for hop in route:
        receivers = hop.receivers(target_shards, sender)
        assert len(set(receivers)) <= routing.FAN_OUT
        sender = int(receivers[0])
        expected_shards = target_shards
        target_shards = sender - sender % hop.span + np.arange(hop.span)
    assert len(route) == hops and (receivers == expected_shards).all()


def test_long_contexts_improve_scores_on_unseen_texts_despite_executor_loss(
    spark, all_partitions
):
    tree = train_suffix_tree(create_documents_df(spark, generate_phrase_texts(0, 300)))
    documents = create_documents_df(
        spark, ["red and then apple w1", "red and then pear w1"]
    )
    with losing_shuffle_output(spark):
        likely, unlikely = sorted(score_texts(documents, tree).collect())
    assert likely.score > likely.base_score + 3 and likely.score > unlikely.score + 2


def test_empty_tree_scores_duplicate_rows_and_null_ids_as_zero(spark):
    documents = create_literal_df(
        spark, [(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"
    )
    scores = score_texts(documents, train_suffix_tree(documents.limit(0)))
    assert_same_rows(
        scores, [(1, 3, 0, 0.0, 0.0), (1, 3, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)]
    )


def test_query_counts_all_training_tokens_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    unigram_model = ReferenceSuffixTree(
        [text for doc_id, text in texts.items() if not held_out[doc_id]],
        GrowthConfig(max_depth=0),
    )
    reference_scores = (
        (doc_id, unigram_model.scores(text)) for doc_id, text in texts.items()
    )
    expected = [
        (
            doc_id,
            held_out[doc_id],
            n_tokens,
            n_known,
            unigram_model.totals[()],
            base_score,
        )
        for doc_id, (n_tokens, n_known, base_score, _) in reference_scores
    ]
    scores = queries.suffix_tree_scores(spark, sample_dir)
    assert_same_rows(scores.drop("score"), expected)
    assert scores.where("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
