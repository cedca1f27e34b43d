"""Curate and quarantine orders as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordersieve.operators.alignment import align_schema
from ordersieve.orders import (
    ARRIVAL_SCHEMA,
    SURVIVOR_ORDER,
    is_invalid,
    is_valid,
    read_arrivals,
)
from ordersieve.sources.committed import AppendTable
from ordersieve.sources.tables import join_path
from ordersieve.sources.workspace import resolve_output_path
from ordersieve.streaming.first_arrival import deduplicate_by_first_arrival
from ordersieve.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from ordersieve.streaming.runner import start_query


class OrderCuration:
    """Writes each order's first valid record to ``curated`` and every invalid record to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.curated = AppendTable(spark, join_path(root, "curated"), ARRIVAL_SCHEMA)
        self.quarantine = AppendTable(
            spark, join_path(root, "quarantine"), ARRIVAL_SCHEMA
        )

    def start(
        self, raw_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        orders_df = align_schema(raw_df, ARRIVAL_SCHEMA)
        deduped_df = deduplicate_by_first_arrival(
            orders_df.where(is_valid()), ["order_id"], ["received_at", *SURVIVOR_ORDER]
        )
        return [
            start_query(deduped_df, self.root, "curated", self.curated.add, every),
            start_query(
                orders_df.where(is_invalid()),
                self.root,
                "quarantine",
                self.quarantine.add,
                every,
            ),
        ]


def stream_curate_orders(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the main feed through ``OrderCuration`` and return the curated orders."""
    job = OrderCuration(
        spark, resolve_output_path(spark, output_root, "streams/curation")
    )
    replay(job, {"orders_raw": read_arrivals(spark, data_dir)}, deliveries)
    return job.curated.read()
