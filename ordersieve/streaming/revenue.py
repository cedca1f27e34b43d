"""Streaming revenue aggregations over the order feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordersieve.functions.columns import totals
from ordersieve.operators.alignment import align_schema
from ordersieve.operators.dedup import build_sort_key
from ordersieve.operators.upserts import KeyedTable
from ordersieve.orders import (
    ARRIVAL_SCHEMA,
    ORDER_SCHEMA,
    SURVIVOR_ORDER,
    is_valid,
    read_arrivals,
    read_orders,
    survivors,
)
from ordersieve.plans.running_revenue import RunningRevenue
from ordersieve.session import run_concurrently
from ordersieve.sources.committed import AppendTable, VersionedTable
from ordersieve.sources.tables import extended, join_path, read_table, union_by_name
from ordersieve.sources.workspace import resolve_output_path, staged
from ordersieve.streaming.first_arrival import deduplicate_by_first_arrival
from ordersieve.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from ordersieve.streaming.runner import start_query


class LiveRevenue:
    """Maintain revenue by country and category, matching the batch job on the rows seen after each micro-batch.

    A later duplicate can replace a record that was already counted, which must then be retracted. Streaming
    aggregations don't emit replaced values, so deduplicated orders are upserted into a keyed table that tracks changes.
    """

    def __init__(self, root: str, products: DataFrame):
        self.root = root
        self.survivors = KeyedTable(
            products.sparkSession,
            join_path(root, "survivors"),
            ORDER_SCHEMA,
            ["order_id"],
        )
        self.revenue = RunningRevenue(join_path(root, "revenue"), products)

    def start(
        self, raw_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_query(
                align_schema(raw_df, ORDER_SCHEMA),
                self.root,
                "revenue",
                self._store,
                every,
            )
        ]

    def _store(self, batch_id: int, orders_df: DataFrame) -> bool:
        def has_lower_sort_key(incoming: Column, existing: Column) -> Column:
            return build_sort_key(incoming, SURVIVOR_ORDER) < build_sort_key(
                existing, SURVIVOR_ORDER
            )

        merged = self.survivors.merge(
            batch_id, survivors(orders_df), has_lower_sort_key
        )
        self.revenue.apply(
            batch_id, self.survivors.net_changes(batch_id).where(is_valid())
        )
        return merged


class DailyOrderTotals:
    """Aggregate revenue by order date, routing orders that arrive after the grace period to ``late_orders``.

    The grace period lasts ``grace_days`` from the end of the order date. Lateness is based on each order's arrival time
    rather than a watermark, so it doesn't depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 1):
        totals_schema = StructType.fromDDL(
            "order_day date, on_time_orders long, on_time_amount double, late_orders long"
        )
        self.root = root
        self.schema = extended(ARRIVAL_SCHEMA, "ordered_at timestamp_ntz")
        self.totals = VersionedTable(spark, join_path(root, "totals"), totals_schema)
        self.late_orders = AppendTable(
            spark, join_path(root, "late_orders"), self.schema
        )
        self._spark = spark
        self._grace_days = grace_days

    def start(
        self, raw_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        valid_df = align_schema(raw_df, self.schema).where(is_valid())
        new_orders_df = deduplicate_by_first_arrival(
            valid_df, ["order_id"], ["received_at", "ordered_at", "amount"]
        )
        return [start_query(new_orders_df, self.root, "totals", self._store, every)]

    def _store(self, batch_id: int, new_orders_df: DataFrame) -> bool:
        order_day = F.col("ordered_at").cast("date")
        is_late = order_day.isNull() | (
            F.datediff(F.col("received_at").cast("date"), order_day) > self._grace_days
        )
        with staged(new_orders_df) as orders_df:
            increments_df = orders_df.select(
                order_day.alias("order_day"),
                (~is_late).cast("long").alias("on_time_orders"),
                F.when(~is_late, F.col("amount")).alias("on_time_amount"),
                is_late.cast("long").alias("late_orders"),
            )
            grouped_by_day = union_by_name([self.totals.read(), increments_df]).groupBy(
                "order_day"
            )
            run_concurrently(
                self._spark,
                partial(
                    self.totals.replace,
                    batch_id,
                    grouped_by_day.agg(*totals(*increments_df.columns[1:])),
                ),
                partial(self.late_orders.add, batch_id, orders_df.where(is_late)),
            )
        return True


def stream_revenue(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the main feed through ``LiveRevenue`` and return the final revenue."""
    job = LiveRevenue(
        resolve_output_path(spark, output_root, "streams/revenue"),
        read_table(spark, data_dir, "products"),
    )
    replay(job, {"orders_raw": read_arrivals(spark, data_dir)}, deliveries)
    return job.revenue.read()


def stream_daily_order_totals(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the main feed through ``DailyOrderTotals`` and return the final totals."""
    job = DailyOrderTotals(
        spark, resolve_output_path(spark, output_root, "streams/daily_totals")
    )
    replay(
        job,
        {
            "orders_raw": read_orders(
                spark, data_dir, keep=["received_at", "ordered_at"]
            )
        },
        deliveries,
    )
    return job.totals.read()
