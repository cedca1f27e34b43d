"""Bucket two tables on their join key so they can be joined repeatedly without a shuffle."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import hash_partition
from ordersieve.operators.joins import join_lookup
from ordersieve.session import run_concurrently, get_conf_bytes
from ordersieve.sources.buckets import get_catalog_table_name
from ordersieve.sources.sinks import read_with_schema_of
from ordersieve.sources.tables import ROW_TAG, estimated_bytes, with_row_tag
from ordersieve.sources.workspace import staged

_ORDINARY_KEYS_PER_BUCKET = 5
"""A key is hot if fewer than this many keys of its size would fill a bucket. This also bounds hot keys per bucket."""

_FEW_KEYS = 2000
"""Maximum number of hot keys whose lookup rows are broadcast regardless of the session's broadcast threshold."""


@dataclass(frozen=True)
class BucketedPair:
    """A fact table and its lookup table, both with the added columns ``partition_id`` and ``is_hot``.

    A bucketed join runs one task per bucket, so a hot key would cause skew. Hot and null keys are therefore stored in
    their own partition directory and handled by a separate broadcast or salted join.
    """

    facts: DataFrame
    lookup: DataFrame
    key: str
    hot_facts: DataFrame
    """The hot partition, read directly from its files. A catalog read would use only one task per bucket."""
    hot_keys: int

    def join(self, how: str = "inner") -> DataFrame:
        """Join the facts to the lookup table (inner, left, semi or anti) without shuffling non-hot keys."""
        hot_lookup = self.lookup.where("is_hot = 1").drop("partition_id", "is_hot")
        non_hot_lookup = self.lookup.where("is_hot = 0").drop("partition_id", "is_hot")
        if self.hot_keys <= _FEW_KEYS:
            hot_joined = self.hot_facts.join(F.broadcast(hot_lookup), self.key, how)
        else:
            tagged = with_row_tag(self.hot_facts)
            hot_joined = join_lookup(
                tagged, hot_lookup, [self.key], how, spread_by=[ROW_TAG]
            ).drop(ROW_TAG)
        return (
            self.facts.where("is_hot = 0")
            .join(non_hot_lookup, self.key, how)
            .unionByName(hot_joined)
            .drop("is_hot")
        )


def store_bucketed_pair(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    num_partitions: int,
    facts_path: str,
    lookup_path: str,
) -> BucketedPair:
    """Write both tables with matching hash partitioning on an integer join key that is unique in ``lookup``.

    The bucket count is chosen so that each bucket holds about one task's worth of bytes. It is a multiple of
    ``num_partitions`` and the hash function is the same, so every bucket falls within a single partition.
    """
    spark = facts.sparkSession
    num_tasks = max(map(estimated_bytes, (facts, lookup))) / get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = num_partitions * max(
        1, min(round(num_tasks), max_buckets) // num_partitions
    )

    hot_threshold = max(facts.count() / (num_buckets * _ORDINARY_KEYS_PER_BUCKET), 1)
    with staged(
        facts.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > hot_threshold)
    ) as hot_keys:

        def write_table(df: DataFrame, path: str) -> DataFrame:
            is_hot = (F.isnull(key) | F.isnotnull("_rows")).cast("int").alias("is_hot")
            added_cols = (
                hash_partition(key, num_partitions).alias("partition_id"),
                is_hot,
            )
            return _store(
                df.join(F.broadcast(hot_keys), key, "left").select(
                    *df.columns, *added_cols
                ),
                path,
                key,
                num_buckets,
            )

        writes = partial(write_table, facts, facts_path), partial(
            write_table, lookup, lookup_path
        )
        facts, lookup, num_hot_keys = run_concurrently(spark, *writes, hot_keys.count)
    return BucketedPair(
        facts,
        lookup,
        key,
        read_with_schema_of(facts, facts_path).where("is_hot = 1"),
        num_hot_keys,
    )


def _store(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    (
        df.withColumn("_bucket", hash_partition(key, num_buckets))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
        .write.mode("overwrite")
        .options(path=path, partitionOverwriteMode="static")
        .partitionBy("is_hot")
        .bucketBy(num_buckets, key)
        .sortBy(key)
        .saveAsTable(get_catalog_table_name(path), format="parquet")
    )
    return df.sparkSession.table(get_catalog_table_name(path))
