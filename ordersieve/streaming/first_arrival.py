"""Deduplicate a stream with control over which record is kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.dedup import keep_lowest


def deduplicate_by_first_arrival(
    stream_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """In update mode, emit one row per key: the first by ``order_by`` in the earliest micro-batch containing the key.

    ``dropDuplicates`` would keep an arbitrary row from that batch and send all duplicates of a hot key to one task.
    Partial aggregation reduces them before the shuffle. ``current_timestamp`` is constant within a batch, even on
    retry, so a key is new if and only if it has a single distinct batch timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        keep_lowest(timestamped_df, keys, order_by, [is_new])
        .where("_is_new")
        .select(*stream_df.columns)
    )
