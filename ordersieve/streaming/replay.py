"""Replay stored feeds through a streaming job for backfills or testing."""

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordersieve.sources.arrivals import Inbox
from ordersieve.sources.committed import AppendTable
from ordersieve.sources.tables import join_path

DEFAULT_DELIVERY_COUNT = 3


class StreamingJob(Protocol):
    root: str
    """Root directory for the job's outputs and checkpoints."""
    start: Callable[..., Sequence[StreamingQuery]]
    """Starts the job's queries, given one streaming DataFrame per feed."""


def read_inbox(
    spark: SparkSession, path: str, schema: StructType, subdir_glob: str = "*"
) -> DataFrame:
    """Stream Parquet files from the subdirectories matching ``subdir_glob``, using an explicit schema."""
    return spark.readStream.schema(schema).parquet(join_path(path, subdir_glob))


def replay(
    job: StreamingJob,
    feeds: Mapping[str, DataFrame],
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay the feeds' unprocessed rows in ``received_at`` order, keeping equal timestamps in the same delivery.

    The job is started once per delivery, with one stream per feed covering the data up to that delivery. It processes
    the new data and terminates, so every batch after the first is also a restart from the checkpoint. An interrupted
    replay resumes where it stopped, then processes any rows added to the feeds since.
    """
    spark = next(iter(feeds.values())).sparkSession
    inbox = Inbox(
        spark,
        join_path(job.root, "inbox"),
        {name: feed_df.schema for name, feed_df in feeds.items()},
    )
    inbox.add(
        {name: inbox.lacking(name, feed_df) for name, feed_df in feeds.items()},
        num_deliveries,
    )

    def read_feed_stream(name: str, max_delivery_id: int) -> DataFrame:
        paths = (
            path
            for delivery_id, path in inbox.folders(name).items()
            if delivery_id <= max_delivery_id
        )
        subdirs = (
            ",".join(path.removeprefix(f"{inbox.path}/") for path in paths) or "nothing"
        )
        return read_inbox(spark, inbox.path, feeds[name].schema, "{" + subdirs + "}")

    commit_log = AppendTable(
        spark, join_path(job.root, "played"), schema=None, label="delivery"
    )
    for delivery_id in inbox.deliveries(after=commit_log.latest()):
        await_all(job.start(*(read_feed_stream(name, delivery_id) for name in feeds)))
        commit_log.commit(delivery_id)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
