"""Detect benchmark contamination in a corpus, including paraphrased items, using latent semantic retrieval.

Each corpus passage is embedded in a latent space (see ``latent_space``) and compared with the benchmark passages
(*probes*) by cosine similarity. Rare words dominate an embedding and paraphrasing may replace exactly those, so
passages that share a word trigram also count as neighbours. A similar pair is only a candidate. An item has *leaked* if
most of its words appear in order near the passage (longest common subsequence), or if half of them do and its answer
appears there verbatim. A verbatim quote of passage length is also a leak, however small a fraction of the item it is.

The benchmark is broadcast in size-bounded blocks, one at a time. Each block requires two full scans of the corpus: one
to fit its latent space and one to search it.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import total
from ordersieve.llm.alignment import BitParallelPattern, contains
from ordersieve.llm.batches import map_text_slices, sanitize_text
from ordersieve.llm.cells import unpack
from ordersieve.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    NUM_TERMS,
    PhraseIndex,
    TermWeights,
    aligned,
    embed,
    held_shares,
    leading_directions,
    split_passages,
    compute_term_weights,
)
from ordersieve.llm.lookups import join_findings
from ordersieve.llm.words import Sequences, bare_words
from ordersieve.sources.tables import union_by_name
from ordersieve.sources.workspace import materialize, scratch_space

LEAKS_TYPE = "array<struct<item_id: long, start_word: long, cosine: double, overlap: double, has_answer: boolean>>"

_ARROW_LEAK_FIELDS = {
    "item_id": "int64",
    "start_word": "int64",
    "cosine": "double",
    "overlap": "double",
    "has_answer": "bool",
}

_TRAILING_WORDS = 5
"""Number of trailing words used as an item's answer when the benchmark provides none."""

_STRETCH_FACTOR = 1.5
"""Maximum length of a paraphrased item relative to the original."""

_PASSAGES_PER_TASK = 1_000_000
_PASSAGES_AT_ONCE, _PROBES_AT_ONCE = 256, 512
_EMBEDDING_BATCH_SIZE = 8 * _PASSAGES_AT_ONCE

_ROUNDING_MARGIN = 1.001
"""Floating-point tolerance: a computed dot product exceeds the product of the norms by less than this factor."""

_NEIGHBOUR_BATCH_SIZE = 1024
"""Number of neighbours to buffer before scoring, since a small batch costs almost as much as a full one."""


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval and leak verification."""

    rank: int = 128
    """Dimensionality of the latent space."""
    min_cosine_share: float = 0.35
    """Minimum cosine similarity of a candidate, relative to its value if it contained the benchmark passage verbatim."""
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    """Minimum fraction of an item's words that must appear in order to count as a leak."""
    min_quoted_words: int = PASSAGE_WORDS
    """Number of consecutive matching words that counts as a leak regardless of the overlap fraction."""
    min_common_words: int = 10
    """Minimum number of matching words, since fewer may match by chance. Shorter items must appear verbatim."""
    min_item_words: int = 4
    """Items with fewer words are treated as common phrases and never match."""
    block_bytes: int = 2 << 20
    """Approximate size of the benchmark text that is broadcast and searched for at one time."""


def find_leaks(
    df: DataFrame, benchmark_df: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Add or replace a ``leaks`` column (``LEAKS_TYPE``) listing the benchmark items found in ``text`` by ascending id.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation. For
    each item, the occurrence with the highest overlap is reported, with ties going to the earliest. Null or empty text
    on either side never matches. All rows are preserved, including duplicates. Duplicate items are reported once, and
    a null id is treated like any other id.
    """
    return _with_leaks(df, benchmark_df, config, "leaks")


def drop_contaminated(
    df: DataFrame, benchmark_df: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all input columns."""
    leaks_col = _temp_column_name()
    return (
        _with_leaks(df, benchmark_df, config, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


class BenchmarkIndex:
    """Worker-side search index over one benchmark block in its latent space."""

    def __init__(
        self,
        items: list[dict],
        weights: TermWeights,
        directions: np.ndarray,
        config: RetrievalConfig,
    ):
        self._weights, self._retrieval = weights, config
        self._item_ids = [item["item_id"] for item in items]
        self._words = bare_words(
            pa.array([item["text"] for item in items], pa.string())
        )
        self._answers = bare_words(
            pa.array([item["answer"] for item in items], pa.string())
        )
        self._term_vectors = aligned(directions * weights.idf[:, None])
        self._patterns: dict[int, BitParallelPattern] = {}

        self._probes = split_passages(self._words)
        self._probe_norms, embeddings = weights.norms(self._probes.terms), embed(
            self._probes.terms, self._term_vectors
        )
        # Scale so that a passage containing a copy of the probe scores 1, however little of it the projection retains.
        vectors = embeddings / np.maximum(
            (embeddings**2).sum(axis=1, keepdims=True), 1e-12
        )
        self._probe_order, self._probe_lengths = _order_by_norm_desc(vectors)
        self._probe_vectors = vectors[self._probe_order]
        offsets = range(0, len(embeddings), _PROBES_AT_ONCE)
        self._phrases = {
            offset: PhraseIndex(self._probes.terms[offset : offset + _PROBES_AT_ONCE])
            for offset in offsets
        }

    def candidates(self, words: Sequences) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, expected start word, cosine similarity) for each similar passage pair.

        Neighbours are rescored to filter out false positives. A passage must contain a minimum fraction of the probe's
        TF-IDF weight or, since paraphrasing may replace the highest-weighted words, of its unweighted words.
        Pairs are processed in bounded batches, regardless of how many items and texts share a passage.
        """
        passages = split_passages(words)
        threshold = self._retrieval.min_cosine_share
        for rows, probes in _batch_neighbours(self._neighbours(passages.terms)):
            dot_products = self._weights.products(
                passages.terms[rows], self._probes.terms[probes]
            )
            projections = dot_products / self._probe_norms[probes]
            is_similar = projections >= threshold * self._probe_norms[probes]
            is_similar |= (
                held_shares(passages.terms[rows], self._probes.terms[probes])
                >= threshold
            )
            if is_similar.any():
                rows = rows[is_similar]
                probes = probes[is_similar]
                starts = passages.starts[rows] - self._probes.starts[probes]
                cosines = projections[is_similar] / self._weights.norms(
                    passages.terms[rows]
                )
                columns = (
                    passages.texts[rows],
                    self._probes.texts[probes],
                    starts,
                    cosines,
                )
                sorted_candidates = sorted(
                    zip(*(column.tolist() for column in columns))
                )
                yield from {
                    candidate[:3]: candidate for candidate in sorted_candidates
                }.values()

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = bare_words(texts)
        best_leaks = [{} for _ in range(len(texts))]
        for text_index, item_index, start, cosine in self.candidates(words):
            if leak := self._confirm(words.of(text_index), item_index, start):
                item_id = self._item_ids[item_index]
                leak |= {"item_id": item_id, "cosine": round(cosine, 4)}
                best_leaks[text_index][item_id] = max(
                    leak, best_leaks[text_index].get(item_id, leak), key=_leak_rank_key
                )
        return pa.array(
            [list(by_item.values()) for by_item in best_leaks],
            pa.list_(pa.struct(_ARROW_LEAK_FIELDS)),
        )

    def _neighbours(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(terms), _EMBEDDING_BATCH_SIZE):
            batch = terms[offset : offset + _EMBEDDING_BATCH_SIZE]
            for rows, probes in self._latent_neighbours(
                embed(batch, self._term_vectors)
            ):
                yield rows + offset, probes
            for probe_offset, phrase_index in self._phrases.items():
                for rows, probes in phrase_index.sharing(batch):
                    yield rows + offset, probes + probe_offset

    def _latent_neighbours(
        self, embeddings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and probe indices of pairs whose relative cosine similarity meets the threshold.

        The passage norm cancels in the ratio of the actual cosine to that of a verbatim copy, leaving a dot product.
        That is bounded by the product of the two norms (Cauchy-Schwarz), so most pairs are pruned without being scored.
        """
        threshold, (order, norms) = (
            self._retrieval.min_cosine_share,
            _order_by_norm_desc(embeddings),
        )
        for offset in range(0, len(order), _PASSAGES_AT_ONCE):
            eligible_probes = self._probe_vectors[
                : np.sum(
                    self._probe_lengths * norms[offset] * _ROUNDING_MARGIN >= threshold
                )
            ]
            rows = order[offset : offset + _PASSAGES_AT_ONCE]
            vectors = embeddings.take(rows, axis=0)
            for probe_offset in range(0, len(eligible_probes), _PROBES_AT_ONCE):
                scores = (
                    vectors
                    @ eligible_probes[probe_offset : probe_offset + _PROBES_AT_ONCE].T
                )
                matches, probes = divmod(
                    np.flatnonzero(scores >= threshold), scores.shape[1]
                )
                yield rows[matches], self._probe_order[probes + probe_offset]

    def _confirm(
        self, text: np.ndarray, item_index: int, expected_start: int
    ) -> dict | None:
        config = self._retrieval
        words = self._words.of(item_index).tolist()
        if len(words) < config.min_item_words:
            return None
        width = (
            len(words)
            if len(words) < config.min_common_words
            else math.ceil(_STRETCH_FACTOR * len(words))
        )
        margin = PASSAGE_WORDS + width - len(words)
        window_start = max(expected_start - margin, 0)
        window = text[
            window_start : max(expected_start + len(words) + margin, 0)
        ].tolist()
        min_matches = max(
            math.ceil(config.min_overlap_with_answer * len(words)),
            min(len(words), config.min_common_words),
        )
        if item_index not in self._patterns:
            self._patterns[item_index] = BitParallelPattern(words)
        if self._patterns[item_index].held_by(window) < min(
            min_matches, config.min_quoted_words
        ):
            return None
        if is_quoted := self._patterns[item_index].shares_run(
            window, config.min_quoted_words
        ):
            min_matches = min(min_matches, config.min_quoted_words)
        if not (
            best_match := self._patterns[item_index].best_stretch(
                window, width, min_matches
            )
        ):
            return None

        overlap = best_match[0] / len(words)
        start = window_start + best_match[1]
        answer = self._answers.of(item_index).tolist() or words[-_TRAILING_WORDS:]
        has_answer = contains(
            text[start : start + width + len(answer) + PASSAGE_WORDS].tolist(), answer
        )
        if is_quoted or has_answer or overlap >= config.min_overlap:
            return {"start_word": start, "overlap": overlap, "has_answer": has_answer}
        return None


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Broadcast payload for one benchmark block. Each worker builds the search index from it once."""

    items: list[dict]
    weights: TermWeights
    directions: bytes
    retrieval: RetrievalConfig

    @cached_property
    def index(self) -> BenchmarkIndex:
        return BenchmarkIndex(
            self.items,
            self.weights,
            unpack(self.directions)[0].reshape(NUM_TERMS, -1),
            self.retrieval,
        )


def _order_by_norm_desc(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the vectors by descending norm, and the sorted norms."""
    norms = np.sqrt(np.vecdot(vectors, vectors))
    order = (-norms).argsort()
    return order, norms[order]


def _batch_neighbours(
    neighbours: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    buffer, num_pairs = [], 0
    for rows, probes in neighbours:
        if len(rows):
            buffer.append((rows, probes))
            num_pairs += len(rows)
        if num_pairs >= _NEIGHBOUR_BATCH_SIZE:
            yield from np.array_split(
                np.hstack(buffer), num_pairs // _NEIGHBOUR_BATCH_SIZE, axis=1
            )
            buffer, num_pairs = [], 0
    if buffer:
        yield np.hstack(buffer)


def _leak_rank_key(leak: dict) -> tuple[float, int, float]:
    return leak["overlap"], -leak["start_word"], leak["cosine"]


def _with_leaks(
    df: DataFrame, benchmark_df: DataFrame, config: RetrievalConfig, output_col: str
) -> DataFrame:
    """Add leaks as ``output_col``. The last block is searched lazily; the rest are searched eagerly and joined in."""
    spark = df.sparkSession
    texts_df = df.select(sanitize_text().alias("text"))
    *earlier_blocks, last_block = _split_benchmark(benchmark_df, config.block_bytes)
    weights = compute_term_weights(texts_df)
    digest = F.sha2(sanitize_text(), 256)
    earlier_leaks_col = _temp_column_name()

    def build_leaks_column(items_df: DataFrame) -> tuple[Column, Broadcast]:
        block_bc = spark.sparkContext.broadcast(
            _fit_benchmark_block(items_df, texts_df, weights, config)
        )
        return (
            map_text_slices(
                spark, lambda texts: block_bc.value.index.leaks(texts), LEAKS_TYPE
            ),
            block_bc,
        )

    with scratch_space(spark) as scratch:
        leak_dfs = []
        for leaks, block_bc in map(build_leaks_column, earlier_blocks):
            leak_dfs.append(
                scratch.store(
                    texts_df.select(
                        digest.alias("digest"), F.explode(leaks).alias("leak")
                    )
                )
            )
            block_bc.destroy()
        leaks, _ = build_leaks_column(last_block)
        if leak_dfs:
            leaks_by_digest_df = materialize(
                union_by_name(leak_dfs)
                .groupBy("digest")
                .agg(F.collect_set("leak").alias(earlier_leaks_col))
            )
            df = join_findings(df, digest, leaks_by_digest_df, "left")
            leaks = F.concat(leaks, F.coalesce(earlier_leaks_col, F.array()))
    return df.withColumn(output_col, F.sort_array(leaks)).drop(earlier_leaks_col)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    answer = sanitize_text("answer") if "answer" in benchmark_df.columns else F.lit("")
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    (total_bytes,) = (
        items_df.distinct()
        .agg(total(F.octet_length("text") + F.octet_length("answer") + 64))
        .first()
    )
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    return [
        items_df.where(
            F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id
        ).distinct()
        for block_id in range(num_blocks)
    ]


def _fit_benchmark_block(
    items_df: DataFrame,
    corpus_df: DataFrame,
    weights: TermWeights,
    config: RetrievalConfig,
) -> _BenchmarkBlock:
    """Fit a block's latent space, weighting its items as much as the whole corpus to retain what distinguishes them."""
    items = [row.asDict() for row in items_df.collect()]
    estimated_probes = 1 + sum(len(item["text"].split()) for item in items) / STRIDE
    item_weight = math.sqrt(max(weights.passages / estimated_probes, 1))
    weighted_df = items_df.select("text", F.lit(item_weight).alias("emphasis")).union(
        corpus_df.select("text", F.lit(1.0))
    )
    num_tasks = math.ceil((weights.passages + estimated_probes) / _PASSAGES_PER_TASK)
    return _BenchmarkBlock(
        items,
        weights,
        leading_directions(weighted_df, weights, config.rank, num_tasks),
        config,
    )
