"""Incrementally ingest stored feeds in time-based batches, loading each row exactly once.

New rows are detected by content rather than by a timestamp watermark, so late-arriving rows and rows that share a
timestamp with an existing row are still ingested.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.functions.columns import isin_null_safe
from ordersieve.functions.days import timestamp_ntz_literal
from ordersieve.session import run_concurrently, shuffle_partitions
from ordersieve.sources import filesystem
from ordersieve.sources.committed import AppendTable
from ordersieve.sources.tables import create_literal_df, join_path, union_by_name

_COPIES_PER_TASK = 1 << 16

# Rows are hashed as JSON because Spark's hash functions skip nulls and can't distinguish which column is null.
_MICROSECOND_TIMESTAMP_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


class Inbox:
    """Landing area that stores named feeds as immutable batches (deliveries), numbered from 1."""

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType]
    ):
        self.path = path
        self._spark, self._schemas = spark, schemas
        self._intakes = AppendTable(spark, path, schema=None, label="intake")

    def lacking(self, name: str, feed: DataFrame) -> DataFrame:
        """Return the feed rows that have not been ingested yet."""
        delivery_ids = self.deliveries()
        return (
            find_new_rows(feed, self.read(name, delivery_ids)) if delivery_ids else feed
        )

    def add(self, feeds: Mapping[str, DataFrame], num_batches: int) -> None:
        """Split rows by ``received_at`` into up to ``num_batches`` new deliveries, atomically and without a shuffle."""
        if not (
            boundaries := compute_batch_boundaries(list(feeds.values()), num_batches)
        ):
            return
        first_id = max(self.deliveries(), default=0) + 1
        delivery_id = sum(
            ((position() > boundary).cast("int") for boundary in boundaries),
            F.lit(first_id),
        )

        def write_feed(name: str) -> None:
            writer = (
                feeds[name]
                .withColumn("delivery", delivery_id)
                .write.partitionBy("delivery")
            )
            writer.option("partitionOverwriteMode", "static").parquet(
                join_path(load_dir, name), mode="overwrite"
            )

        # Don't reuse an uncommitted load's ID, since its directory may contain feeds that this load won't overwrite.
        load_id = max(map(int, self._intakes.started_loads()), default=0) + 1
        load_dir = self._intakes.folder(load_id)
        run_concurrently(self._spark, *(partial(write_feed, name) for name in feeds))
        self._intakes.commit(load_id)

    def deliveries(self, after: int | None = None) -> list[int]:
        """Return the delivery IDs in ascending order, optionally only those greater than ``after``."""
        return sorted(
            {
                delivery_id
                for name in self._schemas
                for delivery_id in self.folders(name)
                if delivery_id > (after or 0)
            }
        )

    def folders(self, name: str) -> dict[int, str]:
        """Return a feed's partition directories, keyed by delivery ID."""
        feed_dirs = (
            join_path(self._intakes.folder(load_id), name)
            for load_id in self._intakes.numbers()
        )
        return {
            int(entry.removeprefix("delivery=")): join_path(feed_dir, entry)
            for feed_dir in feed_dirs
            for entry in filesystem.list_names(self._spark, feed_dir)
            if entry.startswith("delivery=")
        }

    def read(self, name: str, delivery_ids: Sequence[int]) -> DataFrame:
        paths = [
            path
            for delivery_id, path in self.folders(name).items()
            if delivery_id in delivery_ids
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schemas[name])
        return self._spark.read.schema(self._schemas[name]).parquet(*paths)


def find_new_rows(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference of ``feed`` and ``existing``, like ``EXCEPT ALL``.

    One scan of both inputs finds the arrival dates whose checksums differ. Only those dates are shuffled, with
    duplicates collapsed into counts, and the surplus counts are then exploded back into rows across multiple tasks.
    """
    signed = feed.withColumn("_sign", F.lit(1)).unionByName(
        existing.select(*feed.columns, F.lit(-1).alias("_sign"))
    )
    signed = signed.withColumn("_day", F.col("received_at").cast("date"))
    checksum = F.xxhash64(
        F.to_json(F.struct(*feed.columns), _MICROSECOND_TIMESTAMP_OPTIONS)
    ).cast("decimal(20, 0)")
    checksum_diff = F.sum(checksum * F.col("_sign"))
    changed_days = [
        day
        for day, _ in signed.groupBy("_day")
        .agg(checksum_diff.alias("sum"))
        .where("sum != 0")
        .collect()
    ]

    net_counts = (
        signed.where(isin_null_safe("_day", changed_days))
        .groupBy(*feed.columns)
        .agg(F.sum("_sign").alias("_due"))
    )
    chunks = net_counts.where("_due > 0").withColumn(
        "_from", F.expr(f"explode(sequence(1, _due, {_COPIES_PER_TASK}))")
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(feed.sparkSession), *feed.columns, "_from"
    )
    copy_index = F.expr(
        f"explode(sequence(_from, least(_due, _from + {_COPIES_PER_TASK - 1})))"
    )
    return repartitioned.withColumn("_copy", copy_index).select(*feed.columns)


def position() -> Column:
    """Return ``received_at`` as microseconds since ``datetime.min``."""
    # Avoid timestamp_diff: it converts through the session time zone, which shifts timestamps in a DST gap.
    seconds = (F.col("received_at") - timestamp_ntz_literal(datetime.min)).cast(
        "decimal(20, 6)"
    )
    return (seconds * 1_000_000).cast("long")


def compute_batch_boundaries(feeds: Sequence[DataFrame], num_batches: int) -> list[int]:
    """Return the end positions of ``num_batches`` equal time intervals, or fewer if the feeds' range is too short."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")
    positions = union_by_name(
        feed.select(position().alias("position")) for feed in feeds
    )
    start, end = positions.agg(F.min("position"), F.max("position")).first()
    return (
        []
        if start is None
        else sorted(
            {
                start + (end - start) * i // num_batches
                for i in range(1, num_batches + 1)
            }
        )
    )
