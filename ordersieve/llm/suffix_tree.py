"""Score texts with a probabilistic suffix tree (Ron, Singer and Tishby, 1996), a variable-order language model.

A context that meets a minimum count is retained if its next-word distribution diverges from its parent's. Each token is
then predicted from its longest retained context. The tree therefore grows with the corpus, so only the bounded set of
frequent contexts is broadcast; the others are looked up in shards (see ``rare_contexts``).

Next-word counts are not truncated, so they also grow with the corpus and remain sharded (see ``contexts``). Each block
of texts requests its distinct (state, word) pairs from the shards and aggregates the replies, so a frequent word or
phrase costs one request per block regardless of how often it occurs. With a large number of shards, counts, requests
and replies are routed through relays (see ``routing``).

These messages are several times larger than the input text. A large corpus is therefore processed in a fixed number of
passes, each of which frees its disk space before the next begins: training handles one lane of rare contexts per pass,
and scoring handles one hash bucket of texts. The number of passes does not affect the tree or the scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import total
from ordersieve.llm.batches import (
    apply_in_chunks,
    map_batches,
    lengths_to_offsets,
    pick,
    find_equal_runs,
    rebatch_by_text_size,
    text_slices,
    sanitize_text,
)
from ordersieve.llm.cells import (
    Arrays,
    build_cell_row,
    pack,
    iter_sorted_groups,
    tree_aggregate,
    unpack,
    unpack_cells,
)
from ordersieve.llm.contexts import (
    END_TOKEN,
    Contexts,
    Pairs,
    Shard,
    Tokens,
    smoothed_probabilities,
)
from ordersieve.llm.rare_contexts import (
    KEY_FILTER_BYTES,
    NUM_LANES,
    Level,
    Runs,
    SubtreeShard,
    grow_subtrees,
    assign_lanes,
    add_to_filter,
    prune_subtrees,
    extract_preceding_runs,
    twig_shares,
)
from ordersieve.llm.routing import Hop, plan_hops
from ordersieve.llm.words import Sequences, assign_group_ids, spaced_words, hash_to_bits
from ordersieve.session import overridden, shuffle_partitions
from ordersieve.sources.tables import estimated_bytes, union_by_name
from ordersieve.sources.workspace import (
    Scratch,
    shuffle_cleanup,
    materialize,
    scratch_space,
    staged,
)

_BLOCK_BYTES = 6 << 20
_TOKENS_PER_SHARD = 1 << 20

_SPLIT_BYTES = 1 << 18
"""Bytes of text to tokenize at a time, sized to fit in the CPU cache."""

ONE_PASS_BYTES = 32 << 20
"""Maximum stored corpus size for training or scoring in a single pass."""

_SCORING_PASSES = 3

_MESSAGE_SCHEMA = "block long, shard long, cell binary"
"""Schema of requests and replies. A relay acts as a shard to its requesters, and as a block to the shards it queries."""

_LAYOUT_SHARD = -1
"""Sentinel block or shard id for the cell that must be read first in its group."""

_SUBTREE_OFFSET = 1 << 40
"""Id offset for rare-context shards and their relays."""

_UNCOMPRESSED_CONF = {"spark.sql.parquet.compression.codec": "uncompressed"}
"""Disables Parquet compression, because cells are already compressed."""

_map_step = partial(map_batches, keep_memory=True)
"""Allocation is expensive, so memory is only released by aggregations and the last step of training or a scoring pass."""


@dataclass(frozen=True)
class GrowthConfig:
    """Thresholds that control which contexts are added to the tree."""

    max_depth: int = 4
    min_share: float = 1e-5
    """Minimum fraction of training tokens a context must precede to be broadcast. Does not affect the tree or scores."""
    min_count: int = 8
    min_divergence: float = 0.05
    """Minimum leave-one-out log-likelihood gain of a context over its parent, in nats per token."""


@dataclass(frozen=True)
class SuffixTree:
    contexts: Contexts
    """The frequent contexts."""
    followers: np.ndarray
    """Number of distinct next words for each frequent context."""
    retained: np.ndarray
    """Longest retained suffix of each frequent context."""
    counts: DataFrame
    """Materialized pair counts of the retained frequent contexts, one cell per shard."""
    twigs: DataFrame
    """Retained rare-context subtrees, one cell per shard: the states they extend, their keys and their pairs."""
    key_filter: np.ndarray
    """Approximate membership filter of the subtree keys, used to skip most lookups of absent keys."""
    shards: int
    max_depth: int

    @property
    def train_tokens(self) -> int:
        return int(self.contexts.counts[0])


class _ShardAssignment(NamedTuple):
    pairs: Pairs
    """All outgoing pairs, sorted by destination."""
    shares: list[tuple[int, Pairs]]
    """Each destination with its slice of the pairs."""
    order: np.ndarray
    is_new: np.ndarray

    def places(self) -> np.ndarray:
        """Return the index in ``pairs`` of each input row."""
        return assign_group_ids(self.order, self.is_new)


def train_suffix_tree(
    documents: DataFrame, config: GrowthConfig = GrowthConfig()
) -> SuffixTree:
    """Train a suffix tree on every ``text``, including duplicates. A null or empty text yields only the end token."""
    texts = documents.select(sanitize_text().alias("text"))
    with scratch_space(texts.sparkSession) as scratch, overridden(
        texts.sparkSession, _UNCOMPRESSED_CONF
    ):
        blocks = scratch.store(_map_step(texts, _token_blocks, "cell binary"))
        contexts = _grow_frequent_contexts(blocks, config)
        num_shards = _required_shards(blocks, contexts)
        contexts_bc = texts.sparkSession.sparkContext.broadcast(contexts)
        counts = scratch.store(
            _count_pairs(
                blocks,
                contexts_bc,
                num_shards,
                _next_word_pairs,
                Contexts.with_suffixes,
            )
        )
        follower_counts = _sum_per_state(
            counts, len(contexts.counts), lambda pairs: None
        )
        follower_counts[0] += np.count_nonzero(contexts.depths == 1)
        gains = _sum_per_state(
            counts,
            len(follower_counts),
            lambda pairs: _weighted_kl_terms(contexts_bc.value, follower_counts, pairs),
        )
        passes = np.split(
            np.arange(NUM_LANES),
            NUM_LANES if estimated_bytes(blocks) > ONE_PASS_BYTES else 1,
        )
        subtrees = union_by_name(
            [
                _train_subtrees(
                    blocks,
                    contexts_bc,
                    follower_counts,
                    counts,
                    num_shards,
                    config,
                    lanes,
                )
                for lanes in passes
            ]
        )
        has_subtree, key_filter = _summarize_subtrees(subtrees, len(follower_counts))
        retained = _retained_suffixes(
            contexts, has_subtree | (gains >= config.min_divergence * contexts.counts)
        )

        def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, pairs in zip(
                    batch["shard"].to_pylist(), map(Pairs._make, unpack_cells([batch]))
                ):
                    yield build_cell_row(
                        *pairs.where(retained[pairs.states] == pairs.states),
                        shard=shard,
                    )

        pruned_counts = materialize(
            map_batches(counts, prune, "shard long, cell binary")
        )
    return SuffixTree(
        contexts,
        follower_counts,
        retained,
        pruned_counts,
        subtrees,
        key_filter,
        num_shards,
        config.max_depth,
    )


def score_texts(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended; a null or empty text
    yields only the end token. ``score`` is the log10 probability of the whole text under the tree, and ``base_score``
    is the same under the root (unigram) model. A tree trained on an empty corpus scores 0. Duplicate rows and null ids
    are preserved; other columns are ignored.
    """
    spark = documents.sparkSession
    broadcast = documents.sparkSession.sparkContext.broadcast
    contexts_bc = broadcast(tree.contexts)
    lookup_params_bc = broadcast((tree.retained, tree.max_depth, tree.key_filter))
    follower_counts_bc, (first_hop, *remaining_hops) = broadcast(
        tree.followers
    ), plan_hops(tree.shards)

    def score_bucket(bucket_df: DataFrame) -> DataFrame:
        texts = bucket_df.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        blocks = _map_step(
            texts,
            partial(_emit_requests, contexts_bc, lookup_params_bc, first_hop),
            _MESSAGE_SCHEMA,
        )
        with scratch_space(spark) as scratch, shuffle_cleanup(spark), overridden(
            spark, _UNCOMPRESSED_CONF
        ):
            replies_df = _fetch_counts(
                blocks,
                remaining_hops,
                tree.counts.unionByName(tree.twigs),
                contexts_bc,
                scratch,
            )
            schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
            return materialize(
                map_batches(
                    replies_df,
                    partial(_scores, contexts_bc, follower_counts_bc),
                    schema,
                )
            )

    if estimated_bytes(documents) <= ONE_PASS_BYTES:
        return score_bucket(documents)
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SCORING_PASSES))
    return union_by_name(
        [
            score_bucket(documents.where(bucket == bucket_id))
            for bucket_id in range(_SCORING_PASSES)
        ]
    )


def _tokenize(texts: pa.Array) -> Sequences:
    chunks = [
        spaced_words(texts[text_slice])
        for text_slice in text_slices(texts, _SPLIT_BYTES)
    ]
    tokens = np.concatenate(
        [np.insert(words.values, words.offsets[1:], END_TOKEN) for words in chunks]
    )
    return Sequences(
        tokens,
        lengths_to_offsets(np.concatenate([words.lengths for words in chunks]) + 1),
    )


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``Tokens`` cell per block of texts, so that repeated training scans don't have to tokenize again."""
    for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
        yield build_cell_row(*Tokens.of(_tokenize(batch["text"]).values))


def _required_shards(blocks: DataFrame, contexts: Contexts) -> int:
    min_shards = max(
        shuffle_partitions(blocks.sparkSession), contexts.counts[0] / _TOKENS_PER_SHARD
    )
    return NUM_LANES * math.ceil(min_shards / NUM_LANES)


def _repartition_round_robin(cells: DataFrame, key: str, *order: str) -> DataFrame:
    """Partition round-robin by key and sort. With about as many keys as partitions, hashing would cause skew."""
    num_partitions = shuffle_partitions(cells.sparkSession)
    partition_id = F.pmod(
        F.hash(F.shiftright(key, 32)) + F.col(key), F.lit(num_partitions)
    ).cast("int")
    return cells.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        key, *order
    )


def _assign_to_shards(
    contexts: Contexts, pairs: Pairs, hop: Hop, sender: int
) -> _ShardAssignment:
    """Group pairs by destination. For pairs without counts, the same sort is used to aggregate adjacent duplicates."""

    def get_destinations(states: np.ndarray, words: np.ndarray) -> np.ndarray:
        if words.ndim == 1:
            return hop.receivers(contexts.shards(states, words, hop.shards), sender)
        runs = Runs(states, words, None)
        shards_per_lane = hop.shards // NUM_LANES
        return hop.receivers(
            runs.lanes(contexts) * shards_per_lane
            + (hash_to_bits(runs.twigs(), 32) * shards_per_lane >> 32),
            sender,
        )

    order, destinations = _order_by_destination(
        get_destinations, hop.shards + hop.span, pairs
    )
    states = pick(pairs.states, order)
    words = pick(pairs.words, order)
    is_new = np.ones(len(order), bool)
    if pairs.counts is None:
        is_new[1:] = (states[1:] != states[:-1]) | (words[1:] != words[:-1])
        group_starts = np.flatnonzero(is_new)
        outgoing = Pairs(
            pick(states, group_starts),
            pick(words, group_starts),
            np.diff(group_starts, append=len(order)).astype(np.int32),
        )
        destinations = pick(destinations, group_starts)
    else:
        outgoing = pairs._make((states, words, pick(pairs.counts, order)))
    shard_offset = _SUBTREE_OFFSET if isinstance(pairs, Runs) else 0
    shard_slices = [
        (
            shard_offset + int(destinations[run.start]),
            outgoing._make(column[run] for column in outgoing),
        )
        for run in find_equal_runs(destinations)
    ]
    return _ShardAssignment(outgoing, shard_slices, order, is_new)


def _order_by_destination(
    partitioner: Callable, num_destinations: int, pairs: Pairs
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices sorted by destination, and the destinations in that order.

    Ties are broken by as many word and state bits as fit in one packed integer key, which is by far the fastest to
    sort. Equal words end up adjacent within a destination, where they compress very well.
    """
    row_bits = len(pairs.states).bit_length()
    spare_bits = 63 - row_bits - num_destinations.bit_length()
    state_bits = min(int(pairs.states.max(initial=0)).bit_length(), spare_bits // 2)

    def build_sort_keys(
        states: np.ndarray, words: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        pair_keys = (words if words.ndim == 1 else words[:, 1]).view(
            np.int64
        ) << state_bits ^ states
        return (
            partitioner(states, words) << spare_bits | pair_keys & (1 << spare_bits) - 1
        ) << row_bits | row_indices

    keys = apply_in_chunks(
        build_sort_keys,
        pairs.states,
        pairs.words,
        np.arange(len(pairs.states), dtype=np.int32),
    )
    keys.sort()
    sorted_destinations = apply_in_chunks(
        lambda keys: (keys >> spare_bits + row_bits).astype(np.int32), keys
    )
    keys &= (1 << row_bits) - 1
    return keys, sorted_destinations


def _sort_by_word(pairs: Pairs) -> Pairs:
    return pairs.where(_order_by_destination(lambda states, words: 0, 0, pairs)[0])


def _count_pairs(
    blocks: DataFrame,
    contexts: Broadcast,
    num_shards: int,
    occurrences: Callable[[Contexts, Tokens], Pairs],
    aggregate: Callable[[Contexts, Pairs], Pairs],
) -> DataFrame:
    """Count the pairs in the blocks. Return one ``cell`` per ``shard``, holding the result of ``aggregate``."""

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, cells in iter_sorted_groups(batches, "shard"):
            pairs = Pairs.pooled(unpack_cells(cells))
            yield build_cell_row(
                *aggregate(contexts.value, pairs),
                shard=shard,
                occurrences=pairs.counts.sum(),
            )

    cells = _shuffle_to_shards(blocks, contexts, num_shards, occurrences, Pairs)
    return _map_step(
        cells, aggregate_shards, "shard long, occurrences long, cell binary"
    )


def _shuffle_to_shards(
    blocks: DataFrame,
    contexts: Broadcast,
    num_shards: int,
    occurrences: Callable[[Contexts, Tokens], Pairs],
    kind: type[Pairs],
) -> DataFrame:
    """Compute partial counts for each block of texts and shuffle them by ``shard``."""

    def emit_cells(pairs: Pairs, hop: Hop, sender: int) -> Iterator[pa.RecordBatch]:
        if shard_slices := _assign_to_shards(contexts.value, pairs, hop, sender).shares:
            yield pa.RecordBatch.from_pylist(
                [
                    {"shard": shard, "cell": pack(*shard_pairs)}
                    for shard, shard_pairs in shard_slices
                ]
            )

    def count_block_pairs(
        hop: Hop, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tokens in map(Tokens._make, unpack_cells(batches)):
            # Use the partition id as the sender, so a retried task sends the same counts to each relay.
            yield from emit_cells(
                occurrences(contexts.value, tokens),
                hop,
                TaskContext.get().partitionId(),
            )

    def relay_counts(
        hop: Hop, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for relay, cells in iter_sorted_groups(batches, "shard"):
            yield from emit_cells(kind.summed(unpack_cells(cells)), hop, relay)

    first_hop, *remaining_hops = plan_hops(num_shards)
    cells = _map_step(
        blocks, partial(count_block_pairs, first_hop), "shard long, cell binary"
    )
    for hop in remaining_hops:
        cells = _map_step(
            _repartition_round_robin(cells, "shard"),
            partial(relay_counts, hop),
            "shard long, cell binary",
        )
    return _repartition_round_robin(cells, "shard")


def _next_word_pairs(contexts: Contexts, tokens: Tokens) -> Pairs:
    words = contexts.words_of(tokens)
    return Pairs(contexts.longest_before(words), words, None)


def _preceding_word_pairs(contexts: Contexts, tokens: Tokens) -> Pairs:
    """Pair the deepest contexts with their preceding words. An extended context can only be frequent if its prefix is."""
    if not (depth := contexts.depths[-1]):
        return Pairs(
            np.zeros(len(tokens.vocabulary), np.int32),
            tokens.vocabulary,
            np.bincount(tokens.codes),
        )
    words = contexts.words_of(tokens)
    states = contexts.longest_before(words)
    is_deepest = states >= int(np.searchsorted(contexts.depths, depth))
    positions = np.flatnonzero(is_deepest & np.roll(is_deepest, 1))
    positions = positions.compress(pick(contexts.can_grow, pick(states, positions)))
    return Pairs(pick(states, positions), pick(words, positions - (depth + 1)), None)


def _extract_lane_runs(
    max_depth: int, lanes: np.ndarray, contexts: Contexts, tokens: Tokens
) -> Runs:
    """Extract the runs in the given lanes, one per token. Duplicates are too rare to justify aggregating per block."""
    words = contexts.words_of(tokens)
    lane_mask = np.isin(np.arange(NUM_LANES), lanes)
    positions = np.flatnonzero(
        np.roll(
            apply_in_chunks(
                lambda last_words: pick(lane_mask, assign_lanes(last_words)), words
            ),
            1,
        )
    )
    states = contexts.longest_before(words, positions)
    selected, rows = extract_preceding_runs(
        contexts, words, positions, states, max_depth
    )
    return Runs(states[selected], rows, np.ones(len(selected), np.int8))


def _filter_frequent(least: float, _: Contexts, pairs: Pairs) -> Pairs:
    pairs = pairs.merged()
    return pairs.where(pairs.counts >= least)


def _grow_frequent_contexts(blocks: DataFrame, config: GrowthConfig) -> Contexts:
    """Find the frequent contexts in one scan per level. The first scan also counts tokens to set the threshold."""
    contexts = Contexts.root()
    min_count = config.min_count
    for depth in range(config.max_depth):
        contexts_bc = blocks.sparkSession.sparkContext.broadcast(contexts)
        num_shards = _required_shards(blocks, contexts)
        with staged(
            _count_pairs(
                blocks,
                contexts_bc,
                num_shards,
                _preceding_word_pairs,
                partial(_filter_frequent, min_count),
            )
        ) as pair_counts:
            if depth == 0:
                contexts = Contexts.root(
                    pair_counts.agg(total("occurrences")).first()[0]
                )
                min_count = max(min_count, config.min_share * contexts.counts[0])
            children = _collect_frequent(pair_counts, min_count)
        if not len(children.counts):
            break
        contexts = (
            contexts.extended(children) if depth else contexts.with_words(children)
        )
    return contexts


def _collect_frequent(pair_counts: DataFrame, least: float) -> Pairs:
    def filter_by_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in map(Pairs._make, unpack_cells(batches)):
            if (is_frequent := pairs.counts >= least).any():
                yield build_cell_row(*pairs.where(is_frequent))

    return Pairs.summed(
        unpack(row.cell)
        for row in _map_step(pair_counts, filter_by_count, "cell binary").collect()
    )


def _train_subtrees(
    blocks: DataFrame,
    shared: Broadcast,
    follower_counts: np.ndarray,
    counts: DataFrame,
    num_shards: int,
    config: GrowthConfig,
    lanes: np.ndarray,
) -> DataFrame:
    """Grow the given lanes' rare-context subtrees in one scan, then fetch frequent-context counts to prune them."""
    first_hop, *remaining_hops = plan_hops(num_shards)

    def request_parent_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, cells in iter_sorted_groups(batches, "shard"):
            parent_pairs, (top_level, *deeper_levels) = grow_subtrees(
                Runs.pooled(unpack_cells(cells)), config.min_count
            )
            if (
                assignment := _assign_to_shards(
                    shared.value, parent_pairs, first_hop, shard
                )
            ).shares:
                levels = chain(
                    top_level._replace(parents=assignment.places()[top_level.parents]),
                    *deeper_levels,
                )
                yield _build_request_batch(
                    shard,
                    (assignment.pairs.states, assignment.pairs.words, *levels),
                    assignment.shares,
                )

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, cells in iter_sorted_groups(batches, "block"):
            (states, words, *columns), *replies = unpack_cells(cells)
            num_fields = len(Level._fields)
            levels = [
                Level(*columns[start : start + num_fields])
                for start in range(0, len(columns), num_fields)
            ]
            parent_probs = smoothed_probabilities(
                shared.value, follower_counts, states, np.hstack(replies), left_out=1
            )
            parent_indices, keys, pairs = prune_subtrees(
                words, parent_probs, levels, config.min_divergence
            )
            yield build_cell_row(
                np.unique(states[parent_indices]),
                keys,
                *_sort_by_word(pairs),
                shard=shard,
            )

    runs = _shuffle_to_shards(
        blocks,
        shared,
        num_shards,
        partial(_extract_lane_runs, config.max_depth, lanes),
        Runs,
    )
    with scratch_space(blocks.sparkSession) as scratch, shuffle_cleanup(
        blocks.sparkSession
    ):
        requests_df = _map_step(runs, request_parent_counts, _MESSAGE_SCHEMA)
        replies_df = _fetch_counts(
            requests_df, remaining_hops, counts.select("shard", "cell"), shared, scratch
        )
        return materialize(_map_step(replies_df, prune, "shard long, cell binary"))


def _summarize_subtrees(subtrees: DataFrame, states: int) -> Arrays:
    """Return a mask of the frequent contexts that have a retained subtree, and the filter of subtree keys."""

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        has_subtree = np.zeros(states, bool)
        key_filter = np.zeros(KEY_FILTER_BYTES, np.uint8)
        for parent_states, keys, *_ in unpack_cells(batches):
            has_subtree[parent_states] = True
            add_to_filter(key_filter, keys)
        yield has_subtree, key_filter

    return tree_aggregate(
        subtrees,
        summarize_partition,
        lambda left, right: list(map(np.bitwise_or, left, right)),
    ) or next(summarize_partition([]))


def _sum_per_state(
    counts: DataFrame, states: int, weight_fn: Callable[[Pairs], np.ndarray | None]
) -> np.ndarray:
    """Sum the weights of each state's pairs, or count the pairs if ``weight_fn`` returns None."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for pairs in map(Pairs._make, unpack_cells(batches)):
            yield [np.bincount(pairs.states, weight_fn(pairs), states).astype(float)]

    (totals,) = tree_aggregate(
        counts, compute_partial_sums, lambda left, right: [left[0] + right[0]]
    ) or [np.zeros(states)]
    return totals.copy()


def _weighted_kl_terms(
    contexts: Contexts, follower_counts: np.ndarray, pairs: Pairs
) -> np.ndarray:
    """Compute the Kullback-Leibler divergence terms of contexts from their parents, weighted by context count."""
    is_parent = np.bincount(contexts.parents, minlength=len(follower_counts)) > 0
    parents = pick(contexts.parents, pairs.states)
    counts = Shard(contexts, pairs.where(pick(is_parent, pairs.states))).suffix_counts(
        parents, pairs.words
    )
    parent_probs = smoothed_probabilities(
        contexts, follower_counts, parents, counts, left_out=1
    )
    counts[pick(contexts.depths, pairs.states), np.arange(len(parents))] = pairs.counts
    context_probs = smoothed_probabilities(
        contexts, follower_counts, pairs.states, counts, left_out=1
    )
    return pairs.counts * np.log(context_probs / parent_probs)


def _retained_suffixes(contexts: Contexts, is_divergent: np.ndarray) -> np.ndarray:
    """Return each context's longest retained suffix. Suffixes of divergent contexts are kept so the tree stays connected."""
    is_retained = is_divergent.copy()
    suffixes = np.arange(len(is_divergent), dtype=np.int32)
    for depth in range(contexts.depths[-1], 0, -1):
        is_retained[contexts.parents[is_retained & (contexts.depths == depth)]] = True
    for _ in range(contexts.depths[-1]):
        suffixes = np.where(is_retained[suffixes], suffixes, contexts.parents[suffixes])
    return suffixes


def _fetch_counts(
    blocks: DataFrame,
    hops: list[Hop],
    counts: DataFrame,
    shared: Broadcast,
    scratch: Scratch,
) -> DataFrame:
    """Route requests through the remaining ``hops`` and return each block's layout followed by its replies."""
    # Materialize so that requests and layouts come from the same task attempt.
    blocks = scratch.store(
        blocks.withColumn("is_layout", F.col("shard") == _LAYOUT_SHARD), "is_layout"
    )
    layouts, requests = (
        blocks.where(F.col("is_layout") == is_layout).drop("is_layout")
        for is_layout in (True, False)
    )
    if hops:
        relays = _map_step(
            _repartition_round_robin(requests, "shard", "block"),
            partial(_relay_requests, shared, hops[0]),
            _MESSAGE_SCHEMA,
        )
        replies = _map_step(
            _fetch_counts(relays, hops[1:], counts, shared, scratch),
            _relay_replies,
            _MESSAGE_SCHEMA,
        )
    else:
        shard_inputs = counts.withColumn("block", F.lit(_LAYOUT_SHARD)).unionByName(
            requests
        )
        replies = _map_step(
            _repartition_round_robin(shard_inputs, "shard", "block"),
            partial(_serve_requests, shared),
            _MESSAGE_SCHEMA,
        )
    return _repartition_round_robin(
        layouts.union(scratch.store(replies)), "block", "shard"
    )


def _build_request_batch(
    block: int, layout: Arrays, shard_slices: list[tuple[int, Pairs]]
) -> pa.RecordBatch:
    cells = [
        (_LAYOUT_SHARD, pack(*layout)),
        *((shard, pack(pairs.states, pairs.words)) for shard, pairs in shard_slices),
    ]
    return pa.RecordBatch.from_pylist(
        [{"block": block, "shard": shard, "cell": cell} for shard, cell in cells]
    )


def _emit_requests(
    shared: Broadcast, choices: Broadcast, hop: Hop, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, emit one request per shard and a layout that maps each token to its replies."""
    contexts, (retained, max_depth, key_filter) = shared.value, choices.value
    for batch_index, batch in enumerate(rebatch_by_text_size(batches, _BLOCK_BYTES)):
        block, (hashes, offsets) = (
            TaskContext.get().partitionId() << 32 | batch_index,
            _tokenize(batch["text"]),
        )
        words = contexts.shortened(hashes)
        longest_states = contexts.longest_before(words)
        pair_assignment = _assign_to_shards(
            contexts,
            Pairs(
                apply_in_chunks(partial(pick, retained), longest_states), words, None
            ),
            hop,
            block,
        )
        doc_ids = np.asarray(batch["doc_id"].fill_null(0))
        is_null_id = np.asarray(batch["doc_id"].is_null())
        layout = (
            doc_ids,
            is_null_id,
            offsets,
            pair_assignment.places(),
            pair_assignment.pairs.states,
            np.array([len(pair_assignment.shares)]),
        )

        subtree_positions, rows = extract_preceding_runs(
            contexts,
            words,
            np.arange(len(words)),
            longest_states,
            max_depth,
            key_filter,
        )
        distinct_runs, codes = Runs.distinct(longest_states[subtree_positions], rows)
        run_assignment = _assign_to_shards(contexts, distinct_runs, hop, block)
        yield _build_request_batch(
            block,
            (
                *layout,
                np.diff(subtree_positions, prepend=0),
                run_assignment.places()[codes],
            ),
            pair_assignment.shares + run_assignment.shares,
        )


def _relay_requests(
    shared: Broadcast, hop: Hop, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and forward each relay's requested pairs, with a layout that maps them back to their requesters."""
    for relay, relay_batches in iter_sorted_groups(batches, "shard"):
        requests = pa.concat_batches(list(relay_batches))
        states, words = zip(*unpack_cells([requests]))
        distinct_pairs, codes = (Runs if relay >= _SUBTREE_OFFSET else Pairs).distinct(
            np.concatenate(states), np.concatenate(words)
        )
        assignment = _assign_to_shards(shared.value, distinct_pairs, hop, relay)
        layout = (
            requests["block"].to_numpy(),
            lengths_to_offsets(list(map(len, states))),
            assignment.places()[codes],
        )
        yield _build_request_batch(relay, layout, assignment.shares)


def _relay_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for relay, cells in iter_sorted_groups(batches, "block"):
        (requesters, offsets, pair_indices), *replies = unpack_cells(cells)
        yield _build_reply_batch(
            relay, requesters.tolist(), np.hstack(replies)[:, pair_indices], offsets
        )


def _build_reply_batch(
    shard: int, requesters: list[int], counts: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    replies = zip(requesters, np.hsplit(counts, offsets[1:-1]))
    return pa.RecordBatch.from_pylist(
        [
            {"block": requester, "shard": shard, "cell": pack(*reply)}
            for requester, reply in replies
        ]
    )


def _serve_requests(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reply with the counts needed to compute each pair's probability; counts take far fewer bytes than probabilities."""
    contexts = shared.value
    empty_pairs = Pairs.summed([])
    for shard_id, shard_batches in iter_sorted_groups(batches, "shard"):
        is_subtree_shard = shard_id >= _SUBTREE_OFFSET
        shard = (
            SubtreeShard(empty_pairs.words, empty_pairs)
            if is_subtree_shard
            else Shard(contexts, empty_pairs)
        )
        for batch in shard_batches:
            requesters = batch["block"].to_pylist()
            cells = list(unpack_cells([batch]))
            if requesters[0] == _LAYOUT_SHARD:
                (_, *requesters), (shard_data, *cells) = requesters, cells
                pairs = Pairs(*shard_data[-3:])
                shard = (
                    SubtreeShard(shard_data[1], pairs)
                    if is_subtree_shard
                    else Shard(contexts, pairs)
                )
            if requesters:
                states, words = zip(*cells)
                counts = np.asarray(
                    shard.suffix_counts(np.concatenate(states), np.concatenate(words))
                )
                yield _build_reply_batch(
                    shard_id,
                    requesters,
                    counts,
                    lengths_to_offsets(list(map(len, states))),
                )


def _scores(
    shared: Broadcast, spread: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    contexts = shared.value
    follower_counts = spread.value
    for _, cells in iter_sorted_groups(batches, "block"):
        messages = unpack_cells(cells)
        (
            doc_ids,
            is_null_id,
            offsets,
            pair_indices,
            states,
            (num_frequent_replies,),
            position_deltas,
            run_indices,
        ) = next(messages)
        counts = np.hstack(list(islice(messages, num_frequent_replies)))
        pair_indices = pair_indices.astype(np.int64)
        frequent_probs = smoothed_probabilities(
            contexts, follower_counts, states, counts
        )
        token_metrics = {
            "n_known": pick(counts[0] > 0, pair_indices).astype(np.int64),
            "base_score": pick(
                np.log10(
                    smoothed_probabilities(
                        contexts, follower_counts, np.zeros_like(states), counts
                    )
                ),
                pair_indices,
            ),
            "score": pick(np.log10(frequent_probs), pair_indices),
        }
        if len(subtree_positions := np.cumsum(position_deltas)):
            subtree_probs, backoff_weights = np.hstack(
                list(map(twig_shares, messages))
            ).take(run_indices, axis=1)
            token_metrics["score"][subtree_positions] = np.log10(
                subtree_probs
                + backoff_weights
                * pick(frequent_probs, pick(pair_indices, subtree_positions))
            )
        doc_metrics = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in token_metrics.items()
        }
        yield pa.record_batch(
            {"doc_id": pa.array(doc_ids, mask=is_null_id), "n_tokens": np.diff(offsets)}
            | doc_metrics
        )
