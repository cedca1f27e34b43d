"""Exact top-k inner product search over one segment of integer vectors, using block-max pruning (Mallia et al., 2024).

A segment is ordered so that similar vectors are adjacent, then split into *blocks*. Each block stores its vectors (the
forward index) and the min and max of each dimension, or term. Summing a query's positive weights times the maxima and
its negative weights times the minima gives an upper bound on the block's scores. Blocks are scored in descending order
of upper bound until the next bound falls below the query's k-th best score, a threshold carried across segments.
"""

import numpy as np

from ordersieve.llm.batches import lengths_to_offsets, find_equal_runs

BLOCK_ROWS = 16

_FIRST_STEP, _LONGEST_STEP = 4, 256
"""Initial and maximum number of blocks scored between threshold checks. The step doubles as the threshold stabilizes."""

_INT64_INFO = np.iinfo(np.int64)


def kd_tree_order(vectors: np.ndarray) -> np.ndarray:
    """Order rows by recursive block-aligned bisection on the highest-variance dimension, which tightens the bounds."""
    order = np.arange(len(vectors))
    ranges = [(0, len(vectors))]
    while ranges:
        start, stop = ranges.pop()
        if stop - start > BLOCK_ROWS:
            subset = vectors[order[start:stop]]
            order[start:stop] = order[start:stop][
                np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")
            ]
            middle = start + -(-(stop - start) // (2 * BLOCK_ROWS)) * BLOCK_ROWS
            ranges += (start, middle), (middle, stop)
    return order


class TopKAccumulator:
    """The running top-k results for a batch of queries, ordered by descending score with ties broken by smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.queries = queries
        self._query_ids, self._k = query_ids, k
        self._ids = np.full((len(queries), k), _INT64_INFO.max)
        self._scores = np.full((len(queries), k), _INT64_INFO.min)
        self._admitted = np.zeros(len(queries), np.int64)

    @property
    def floors(self) -> np.ndarray:
        """Each query's pruning threshold: its k-th best score, or the minimum int64 until it has k results."""
        return self._scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top k, excluding self-matches. Each must already meet its query's threshold."""
        outranks_kth = (scores > self.floors[query_indices]) | (
            ids <= self._ids[query_indices, -1]
        )
        is_accepted = outranks_kth & (ids != self._query_ids[query_indices])
        updated_queries, added_counts = np.unique(
            query_indices[is_accepted], return_counts=True
        )
        query_indices = np.concatenate(
            (np.repeat(updated_queries, self._k), query_indices[is_accepted])
        )
        ids = np.concatenate((self._ids[updated_queries].ravel(), ids[is_accepted]))
        scores = np.concatenate(
            (self._scores[updated_queries].ravel(), scores[is_accepted])
        )
        top_indices = np.lexsort((ids, ~scores, query_indices))[
            lengths_to_offsets(added_counts + self._k)[:-1, None] + np.arange(self._k)
        ]
        self._ids[updated_queries], self._scores[updated_queries] = (
            ids[top_indices],
            scores[top_indices],
        )
        self._admitted[updated_queries] += added_counts

    def found(self) -> dict[str, np.ndarray]:
        """Return the ``query_id``, ``vec_id`` and ``score`` of every current top-k result."""
        filled_slots = np.nonzero(np.arange(self._k) < self._admitted[:, None])
        return {
            "query_id": self._query_ids[filled_slots[0]],
            "vec_id": self._ids[filled_slots],
            "score": self._scores[filled_slots],
        }


class BlockIndex:
    """A block-max index over one segment, for queries with an L1 norm of at most ``query_weight``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_weight: float):
        self.blocks_scored = 0
        max_abs_score = (
            max(query_weight, 1) * max(np.abs(vectors, dtype=float).max(), 1) * 1.001
        )
        # Use the fastest dtype that represents every sum exactly.
        self._sum_type = (
            np.float32
            if max_abs_score < 1 << 24
            else np.int64 if max_abs_score < 1 << 62 else object
        )
        self._score_type = np.float32 if self._sum_type is np.float32 else np.int64

        row_indices = np.arange(-(-len(ids) // BLOCK_ROWS) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
        self._is_filler = row_indices >= len(ids)
        row_indices = np.minimum(row_indices, len(ids) - 1)
        self._ids, self._forward = (
            ids[row_indices],
            vectors.astype(self._sum_type)[row_indices],
        )
        self._extremes = np.hstack(
            (self._forward.max(axis=1), self._forward.min(axis=1))
        )

    def search(self, top_k: TopKAccumulator) -> None:
        """Search this segment and merge qualifying rows into ``top_k``. Scores are clamped to the int64 range."""
        queries = top_k.queries.astype(self._sum_type)
        upper_bounds = self._products(
            np.hstack((np.maximum(queries, 0), np.minimum(queries, 0))), self._extremes
        )
        block_order = np.argsort(upper_bounds, axis=1)[:, ::-1]

        active_queries = np.arange(len(queries))
        offset = 0
        step = _FIRST_STEP
        while offset < block_order.shape[1]:
            thresholds = top_k.floors.astype(self._score_type)
            active_queries = active_queries[
                upper_bounds[active_queries, block_order[active_queries, offset]]
                >= thresholds[active_queries]
            ]
            if not len(active_queries):
                break
            block_indices = block_order[active_queries, offset : offset + step]
            top_k.offer(
                *self._reaching(
                    thresholds,
                    queries,
                    np.repeat(active_queries, block_indices.shape[1]),
                    block_indices.ravel(),
                )
            )
            offset = offset + step
            step = min(2 * step, _LONGEST_STEP)

    def _reaching(
        self,
        thresholds: np.ndarray,
        queries: np.ndarray,
        query_indices: np.ndarray,
        block_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score (query, block) pairs and return the query index, id and score of rows meeting the query's threshold.

        Each block's forward index is read once, in a single matrix product with all the queries paired with it.
        """
        self.blocks_scored += len(block_indices)
        order = np.argsort(block_indices)
        query_indices = query_indices[order]
        block_indices = block_indices[order]
        scores = np.empty((len(block_indices), BLOCK_ROWS), self._score_type)
        for run in find_equal_runs(block_indices):
            scores[run] = self._products(
                queries.take(query_indices[run], axis=0),
                self._forward[block_indices[run.start]],
            )
        is_candidate = (
            scores >= thresholds[query_indices, None]
        ) & ~self._is_filler.take(block_indices, axis=0)
        pair_indices, row_indices = divmod(np.flatnonzero(is_candidate), BLOCK_ROWS)
        return (
            query_indices[pair_indices],
            self._ids[block_indices[pair_indices], row_indices],
            scores[pair_indices, row_indices].astype(np.int64),
        )

    def _products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = left @ right.T
        return (
            np.clip(dot_products, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            if self._sum_type is object
            else dot_products
        )
