"""Start streaming queries with exactly-once output across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordersieve.session import overridden
from ordersieve.sources.tables import join_path

# State holds one row per order, far more than fits on the heap. Session settings take precedence over these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_query(
    stream_df: DataFrame,
    root: str,
    name: str,
    write_batch: Callable[[int, DataFrame], bool],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_id, batch_df)`` for each micro-batch of new or updated rows.

    Spark replays the last batch after a failure, so ``write_batch`` must be idempotent and return False if it didn't
    consume the rows. If ``every`` sets a trigger interval, such as "1 minute", the query runs until stopped; otherwise
    it processes the available data and terminates. In both modes it resumes from its checkpoint, which is stored under
    ``root`` alongside its outputs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_id, batch_df):
            # Force evaluation: Spark only updates the query's state when the batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(root, "checkpoints", name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with overridden(
        spark,
        {
            key: value
            for key, value in STATE_STORE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        },
    ):
        return writer.start()
