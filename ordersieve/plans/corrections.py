"""Incrementally apply corrections and cancellations to the curated orders and revenue aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.functions.columns import finite_or_null, zero_if_null
from ordersieve.operators.alignment import align_schema
from ordersieve.operators.dedup import keep_highest, build_sort_key
from ordersieve.operators.upserts import KeyedTable
from ordersieve.orders import (
    ARRIVAL_SCHEMA,
    ORDER_FIELDS,
    ORDER_SCHEMA,
    SURVIVOR_ORDER,
    is_valid,
    survivors,
)
from ordersieve.plans.running_revenue import RunningRevenue
from ordersieve.session import run_concurrently
from ordersieve.sources.arrivals import Inbox
from ordersieve.sources.committed import AppendTable
from ordersieve.sources.tables import (
    extended,
    create_literal_df,
    join_path,
    read_table,
    union_by_name,
)
from ordersieve.sources.workspace import resolve_output_path

# For each order, the correction that sorts highest on these columns takes precedence.
CORRECTION_ORDER = ("corrected_at", "correction_id")


def is_applicable() -> Column:
    """Return a predicate for corrections that either cancel an order or contain a valid one."""
    return F.col("is_cancel") | is_valid()


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction for each order by event time, regardless of arrival time."""
    return keep_highest(corrections_df, ["order_id"], CORRECTION_ORDER)


class CorrectedOrders:
    """A curated orders table that merges corrections and new rows from the main feed in numbered batches.

    Cancelled orders are kept as tombstones so that an older, late-arriving correction can't restore them. Invalid rows
    retained by deduplication are also kept but hidden, so that a later duplicate that sorts higher can't replace them.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = extended(
            ORDER_SCHEMA,
            "correction_id long, corrected_at timestamp_ntz, is_cancel boolean",
        )
        feed_schemas = {
            "orders": ARRIVAL_SCHEMA,
            "corrections": extended(schema, "received_at timestamp_ntz"),
        }
        file_log_schema = StructType.fromDDL(
            "file_path string, file_size long, modified long"
        )
        self.table = KeyedTable(
            spark, join_path(root, "curated/orders_corrected"), schema, ["order_id"]
        )
        self.rejected = AppendTable(
            spark, join_path(root, "quarantine/order_corrections"), schema
        )
        self._inbox = Inbox(
            spark, join_path(root, "progress/corrections_inbox"), feed_schemas
        )
        self._read_files = AppendTable(
            spark, join_path(root, "progress/order_files_read"), file_log_schema
        )
        self._spark = spark
        self._correction_columns = feed_schemas["corrections"].names

    def receive(
        self, raw_df: DataFrame, corrections_df: DataFrame, count: int
    ) -> list[int]:
        """Split new rows from both feeds into ``count`` batches and return the IDs of all batches pending a merge.

        The first call loads ``raw_df``, a Parquet table of orders, as batch 0. Later calls read only its new or
        modified files. Merges are idempotent, so reprocessing a rewritten file is safe.
        """
        modified_micros = F.unix_micros("_metadata.file_modification_time")
        files_df = raw_df.select(
            "_metadata.file_path", "_metadata.file_size", modified_micros
        )
        is_initial_load, current_files, processed_files = run_concurrently(
            self._spark,
            lambda: self.table.load(
                0, _to_uncorrected_records(align_schema(raw_df, ORDER_SCHEMA))
            ),
            files_df.distinct().collect,
            self._read_files.read().collect,
        )
        pending_files = sorted(set(current_files) - set(processed_files))
        new_rows_by_feed = {
            "corrections": self._inbox.lacking(
                "corrections", corrections_df.select(*self._correction_columns)
            )
        }
        if pending_files and not is_initial_load:
            is_pending = F.col("_metadata.file_path").isin(
                [file.file_path for file in pending_files]
            )
            new_rows_by_feed["orders"] = align_schema(
                raw_df.where(is_pending), ARRIVAL_SCHEMA
            )
        self._inbox.add(new_rows_by_feed, count)
        if pending_files:
            file_log_df = create_literal_df(
                self._spark, pending_files, self._read_files.schema
            )
            self._read_files.add((self._read_files.latest() or 0) + 1, file_log_df)
        return self._inbox.deliveries(after=self.table.last_batch())

    def correct(self, batch_id: int) -> None:
        """Merge a batch's orders and applicable corrections, and quarantine the remaining corrections."""
        orders_df = self._inbox.read("orders", [batch_id]).drop("received_at")
        corrections_df = self._inbox.read("corrections", [batch_id]).drop("received_at")
        self.rejected.add(batch_id, corrections_df.where(~is_applicable()))
        self.table.merge(
            batch_id,
            get_latest_corrections(
                union_by_name(
                    [
                        _to_uncorrected_records(orders_df),
                        corrections_df.where(is_applicable()),
                    ]
                )
            ),
            _supersedes,
        )

    def net_changes(self, batch_id: int) -> DataFrame:
        """Return the orders that a batch added (``sign`` 1) and retracted (``sign`` -1)."""
        return self.table.net_changes(batch_id).where(_is_visible())

    def read(self) -> DataFrame:
        """Return the current orders, each with the ID of its last applied correction, if any."""
        return (
            self.table.read()
            .where(_is_visible())
            .select(*ORDER_FIELDS, "correction_id")
        )


def upsert_order_corrections(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge the corrections and orders received since the last run into the table and return the current orders.

    The first run initializes the table with the main feed's clean orders.
    """
    orders = CorrectedOrders(spark, resolve_output_path(spark, output_root))
    for batch_id in orders.receive(*_read_feeds(spark, data_dir), count=1):
        orders.correct(batch_id)
    return orders.read()


def incremental_revenue_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the corrections received since the last run in batches, updating the revenue aggregates after each.

    Each update reads only the orders changed by its batch. Non-finite amounts are treated as zero.
    """
    root = resolve_output_path(spark, output_root, "revenue_refresh")
    orders = CorrectedOrders(spark, root)
    revenue = RunningRevenue(
        join_path(root, "aggregates/corrected_revenue"),
        read_table(spark, data_dir, "products"),
    )

    def update_revenue(batch_id: int, changes_df: DataFrame) -> None:
        revenue.apply(
            batch_id,
            changes_df.withColumn("amount", zero_if_null(finite_or_null("amount"))),
        )

    pending_batch_ids = orders.receive(*_read_feeds(spark, data_dir), batches)
    if last_batch_id := orders.table.last_batch():
        # The previous run may have stopped after its last merge but before updating revenue.
        update_revenue(last_batch_id, orders.net_changes(last_batch_id))
    else:
        update_revenue(0, orders.read().withColumn("sign", F.lit(1)))
    for batch_id in pending_batch_ids:
        orders.correct(batch_id)
        update_revenue(batch_id, orders.net_changes(batch_id))
    return revenue.read()


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "orders_raw"), read_table(
        spark, data_dir, "order_corrections"
    )


def _to_uncorrected_records(orders_df: DataFrame) -> DataFrame:
    correction_defaults = {
        "correction_id": F.lit(None),
        "corrected_at": F.lit(None),
        "is_cancel": F.lit(False),
    }
    return survivors(orders_df.where("order_id IS NOT NULL")).withColumns(
        correction_defaults
    )


def _is_visible() -> Column:
    return ~F.col("is_cancel") & is_valid()


def _supersedes(offered: Column, stored: Column) -> Column:
    """Return the condition under which an incoming row replaces the stored row.

    A correction replaces any uncorrected row or earlier correction. An uncorrected row only replaces an uncorrected
    duplicate that sorts higher on ``SURVIVOR_ORDER``.
    """
    sorts_lower = build_sort_key(offered, SURVIVOR_ORDER) < build_sort_key(
        stored, SURVIVOR_ORDER
    )
    is_newer = build_sort_key(offered, CORRECTION_ORDER) > build_sort_key(
        stored, CORRECTION_ORDER
    )
    is_uncorrected = stored["correction_id"].isNull()
    return F.when(
        offered["correction_id"].isNull(), is_uncorrected & sorts_lower
    ).otherwise(is_uncorrected | is_newer)
