"""Tests for block-max top-k search, using brute-force scoring as the reference."""

import random
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersieve.llm import queries, queries_sql
from ordersieve.llm.block_index import (
    BLOCK_ROWS,
    BlockIndex,
    TopKAccumulator,
    kd_tree_order,
)
from ordersieve.llm.top_k import SEGMENTS_PER_STRIPE, Grid, quantize_embeddings, top_k
from ordersieve.sources.tables import create_literal_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.feeds import INF, NAN
from tests.llm.corpora import assert_matches_sql


def brute_force_top_k(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(map(mul, query, vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for vec_id, score in scores.items()
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked, start=1)
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "k"),
    [(1, 20), (10**6, 3), (2**62, 2000)],
    ids=["ties", "large", "beyond a long"],
)
def test_top_k_matches_brute_force_across_segments(spark, largest, k):
    rng = random.Random(0)
    dims = {key: rng.choice([0, 2, 4, 4, 4]) for key in range(-700, 700)}
    vectors = {
        key: [rng.randint(-largest, largest) for _ in range(dim)]
        for key, dim in dims.items()
    }
    vectors |= dict.fromkeys(range(-699, 700, 3), [1])
    rows = [
        *vectors.items(),
        (0, [1]),
        (0, [-5]),
        (None, [9]),
        (800, None),
        (900, [None, 9]),
    ]
    vectors_df = create_literal_df(
        spark, rows, "vec_id long, vector array<long>"
    ).withColumn("score", F.lit("mine"))
    result_df = top_k(
        vectors_df.where("vec_id % 100 = 0"), vectors_df, k, segment_components=3000
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(
            {key: vectors[key] for key in range(-700, 700, 100)}, vectors, k
        ),
    )
    assert "CartesianProduct" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_search_prunes_most_blocks_of_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (40, 16))[np.arange(16_000) % 40] + rng.integers(
        -3, 4, (16_000, 16)
    )
    order = kd_tree_order(vectors)
    index = BlockIndex(order, vectors[order], query_weight=1000)
    index.search(accumulator := TopKAccumulator(np.arange(5), vectors[:5], k=10))
    actual = zip(*(column.tolist() for column in accumulator.found().values()))
    expected = brute_force_top_k(
        dict(enumerate(vectors[:5].tolist())), dict(enumerate(vectors.tolist())), 10
    )
    assert_same_rows(
        actual, [(query_id, vec_id, score) for query_id, _, vec_id, score in expected]
    )
    assert index.blocks_scored < 0.2 * 5 * len(vectors) / BLOCK_ROWS


def test_score_threshold_prunes_later_segments_but_keeps_ties():
    accumulator = TopKAccumulator(np.array([-1]), np.array([[1, 1]]), k=3)
    ones = np.ones((100, 2), np.int64)
    high, low, tied = (
        BlockIndex(np.arange(100) + start, ones * x, 2)
        for start, x in ((200, 9), (100, 8), (0, 9))
    )
    for index in (high, low, tied):
        index.search(accumulator)
    assert low.blocks_scored == 0
    assert accumulator.found()["vec_id"].tolist() == [0, 1, 2]


@pytest.mark.parametrize(
    ("query_count", "row_count"), [(0, 5), (5, 0), (1, 1), (3, 900), (200, 3)]
)
def test_top_k_handles_long_stripes_and_empty_cells(spark, query_count, row_count):
    rng = random.Random(1)

    def generate_vectors(count: int, dim: int) -> dict:
        bounds = {key: rng.choice([3] * 20 + [10**9]) for key in range(count)}
        return {
            key: [rng.randint(-bound, bound) for _ in range(dim)]
            for key, bound in bounds.items()
        }

    query_vectors = generate_vectors(query_count, 3)
    vectors = generate_vectors(row_count, 5)
    dfs = (
        create_literal_df(spark, side.items(), "vec_id long, vector array<long>")
        for side in (query_vectors, vectors)
    )
    assert_same_rows(
        top_k(*dfs, k=30, segment_components=60),
        brute_force_top_k(query_vectors, vectors, 30),
    )


@pytest.mark.parametrize("row_weight", [0, 10**4, 10**8, 10**11])
def test_grid_bounds_tile_size_and_meets_target_parallelism(row_weight):
    query_weight = row_weight // 20
    cell_weight = 10**6
    num_tasks = 200
    grid = Grid.fitting(query_weight, row_weight, cell_weight, num_tasks)
    assert max(query_weight / grid.batches, row_weight / grid.segments) <= cell_weight
    assert grid.segments <= SEGMENTS_PER_STRIPE * grid.stripes
    assert grid.batches * grid.stripes >= num_tasks
    assert grid.batches <= max(query_weight / cell_weight, 4)


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    rows = enumerate(
        [[0.5, -0.001, 0.999], [], None, [None], [NAN], [1.0, -INF], [1e30]]
    )
    embeddings_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<float>"
    )
    assert_same_rows(
        quantize_embeddings(embeddings_df, 64), [(0, [32, -1, 63]), (1, [])]
    )


def test_nearest_embeddings_matches_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(
        result_df, queries_sql.NEAREST_EMBEDDINGS, sample_dir, "embeddings"
    )
