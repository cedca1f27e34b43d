"""Skew-aware joins that broadcast only inputs known to be small and salt hot keys across tasks."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import map_int_values, row_bytes, total
from ordersieve.operators.skew import MIN_HOT_KEY_SHARE, estimate_hot_keys
from ordersieve.session import shuffle_partitions, get_conf_bytes
from ordersieve.sources.tables import estimated_bytes

_SALTS_PER_PARTITION = 4
"""Hot keys are split into salt buckets, each a quarter of the average partition size."""

_DECOMPRESSION_FACTOR = 8
"""Spark's broadcast threshold targets compressed files, so the uncompressed rows may be this many times as large."""


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``, both in its files and once unpacked.

    Parquet stores millions of equal rows in a few kilobytes, so a frame whose files are small is weighed as well.
    """
    if not _is_estimate_within_threshold(df):
        return False
    ((uncompressed_bytes,),) = df.coalesce(1).agg(total(row_bytes(df.schema))).collect()
    return uncompressed_bytes <= _DECOMPRESSION_FACTOR * _get_broadcast_threshold(df)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup fits. Sufficient when the other side is aggregated and so has no hot keys."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else _prevent_broadcast(lookup)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality. Intended for inputs without hot keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    joined = left.join(
        right.withColumnsRenamed(right_keys),
        _build_join_condition(right_keys, null_safe=True),
        how,
    )
    return joined.drop(*right_keys.values())


def prune_to_matching_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter the existing rows to the incoming keys if those can be broadcast; otherwise return all existing rows.

    Pruning a large table before joining it to a small batch means it is scanned but not shuffled.
    """
    incoming_keys = incoming.select(*keys)
    if not fits_broadcast(incoming_keys):
        return existing
    return join_null_safe(existing, F.broadcast(incoming_keys.distinct()), keys, "semi")


def find_rows_with_new_keys(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing`` (null-safe). Keys must be unique on both sides."""
    return join_null_safe(
        incoming,
        prune_to_matching_keys(existing.select(*keys), incoming, keys),
        keys,
        "anti",
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "left",
    *,
    spread_by: Sequence[str],
    null_safe: bool = False,
    strategy: Literal["merge", "shuffle_hash"] | None = None,
) -> DataFrame:
    """Join possibly skewed facts to a lookup of any size. Returns the fact columns, then the non-key lookup columns.

    A small enough lookup is broadcast. Otherwise both sides are shuffled: fact rows with hot keys are salted by a hash
    of the ``spread_by`` columns, which must vary within a key, and only those keys' lookup rows are replicated.
    Detecting hot keys takes an extra scan of the fact keys, so pass a materialized table rather than an expensive plan.

    ``null_safe`` lets null keys match each other, and ``strategy`` forces one of Spark's shuffle join strategies.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a {how} join would repeat unmatched lookup rows; aggregate the facts and join them plainly"
        )
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(lookup_keys)
    join_condition = _build_join_condition(lookup_keys, null_safe)

    if strategy is None and fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    else:
        facts, lookup = _salt_hot_keys(facts, lookup, lookup_keys, spread_by)
        join_condition &= F.col("_salt") == F.col("_lookup_salt")
        lookup = lookup.hint(strategy) if strategy else _prevent_broadcast(lookup)
    return facts.join(lookup, join_condition, how).drop(
        *lookup_keys.values(), "_salt", "_lookup_salt"
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")


def _is_estimate_within_threshold(df: DataFrame) -> bool:
    return estimated_bytes(df) <= _get_broadcast_threshold(df)


def _prevent_broadcast(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join where Spark would otherwise auto-broadcast based on file size alone."""
    return lookup.hint("merge") if _is_estimate_within_threshold(lookup) else lookup


def _build_join_condition(key_pairs: dict[str, str], null_safe: bool) -> Column:
    equality_op = "<=>" if null_safe else "="
    return F.expr(
        " AND ".join(
            f"`{left}` {equality_op} `{right}`" for left, right in key_pairs.items()
        )
    )


def _salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_keys: dict[str, str],
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    # Hashing supports any number and type of key columns; a collision only salts a key unnecessarily.
    cast_lookup_keys = [
        F.col(name).try_cast(facts.schema[key].dataType)
        for key, name in lookup_keys.items()
    ]
    facts = facts.withColumn("_key_hash", F.xxhash64(*lookup_keys))
    lookup = lookup.withColumn("_key_hash", F.xxhash64(*cast_lookup_keys))

    num_partitions = shuffle_partitions(facts.sparkSession)
    (hot_keys,) = estimate_hot_keys(
        facts, ["_key_hash"], max(0.5 / num_partitions, MIN_HOT_KEY_SHARE)
    ).values()
    salts = {
        key_hash: math.ceil(share * num_partitions * _SALTS_PER_PARTITION)
        for key_hash, share in hot_keys.items()
    }
    salt_count = map_int_values("_key_hash", salts, default=1)
    return (
        facts.withColumn("_salt", F.pmod(F.hash(*spread_by), salt_count)).drop(
            "_key_hash"
        ),
        lookup.withColumn(
            "_lookup_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        ).drop("_key_hash"),
    )
