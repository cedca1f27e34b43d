"""Load order tables incrementally instead of overwriting them."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.functions.columns import isin_null_safe, totals
from ordersieve.functions.days import in_date_range
from ordersieve.operators.dedup import keep_lowest
from ordersieve.operators.joins import find_rows_with_new_keys
from ordersieve.orders import (
    ORDER_FIELDS,
    ORDER_SCHEMA,
    clean,
    is_invalid,
    is_valid,
    read_orders,
    with_received_day,
)
from ordersieve.session import run_concurrently
from ordersieve.sources import filesystem
from ordersieve.sources.committed import VersionedTable
from ordersieve.sources.sinks import append, read_or_empty, replace_folders
from ordersieve.sources.tables import (
    extended,
    create_literal_df,
    join_path,
    union_by_name,
)
from ordersieve.sources.workspace import materialize, resolve_output_path, staged

log = logging.getLogger(__name__)


class LateArrivingDataError(RuntimeError):
    """Raised when the feed's row count for a day has increased since that day was loaded."""


class DailyLoader:
    """Load an insert-only curated table, adding each order on the first day it passes cleaning.

    Progress is committed last. If a run fails before that, the retry overwrites the same daily partitions, so neither
    orders nor quarantined rows are duplicated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._schema = extended(ORDER_SCHEMA, "loaded_day date")
        self._curated = join_path(root, "curated/orders_daily")
        self._quarantine = join_path(root, "quarantine/orders_daily")
        progress_schema = StructType.fromDDL("day date, row_count long")
        self._progress = VersionedTable(
            spark, join_path(root, "progress/orders_daily"), progress_schema
        )

    def last_loaded_day(self) -> date | None:
        version = self._progress.version()
        return version and date.fromordinal(version)

    def curated(self) -> DataFrame:
        return read_or_empty(self._spark, self._curated, self._schema)

    def quarantined(self) -> DataFrame:
        return read_or_empty(self._spark, self._quarantine, self._schema)

    def load(self, orders: DataFrame, through_day: date) -> None:
        """Load all pending days up to and including ``through_day``.

        Each day is loaded only once, so its data must be complete. If a loaded day's row count has increased,
        ``LateArrivingDataError`` is raised and nothing is written.
        """
        watermark, recorded_counts = self.last_loaded_day(), dict(
            self._progress.read().collect()
        )
        daily_counts = dict(
            with_received_day(orders).groupBy("received_day").count().collect()
        )
        if late_data_days := sorted(
            str(day)
            for day in daily_counts
            if watermark
            and day <= watermark
            and daily_counts[day] > recorded_counts.get(day, 0)
        ):
            raise LateArrivingDataError(
                f"loaded days have gained rows: {', '.join(late_data_days)}; load complete days into a new root"
            )
        if watermark and watermark >= through_day:
            return
        first_day = watermark and watermark + timedelta(days=1)
        pending_df = with_received_day(orders).where(
            in_date_range("received_day", first_day, through_day)
        )
        batch_df = pending_df.select(
            *ORDER_FIELDS, F.col("received_day").alias("loaded_day")
        )
        new_orders = keep_lowest(
            clean(batch_df, within=["loaded_day"]), ["order_id"], ["loaded_day"]
        )
        if watermark:
            # Both sides are unique on order_id, and the new orders are already partitioned by that join key.
            new_orders = new_orders.join(
                self.curated().where(F.col("loaded_day") <= watermark),
                "order_id",
                "anti",
            )
        run_concurrently(
            self._spark,
            partial(replace_folders, new_orders, self._curated, "loaded_day"),
            partial(
                replace_folders,
                batch_df.where(is_invalid()),
                self._quarantine,
                "loaded_day",
            ),
        )
        recorded_counts = {
            day: row_count
            for day, row_count in daily_counts.items()
            if day <= through_day
        } | recorded_counts
        progress = create_literal_df(
            self._spark, recorded_counts.items(), self._progress.versions.schema
        )
        self._progress.replace(through_day.toordinal(), progress)
        log.info(
            "loaded the days from %s through %s", first_day or "the first", through_day
        )


def incremental_curated_load(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    runs: int = 3,
    through_day: date | None = None,
) -> DataFrame:
    """Load the main feed incrementally in ``runs`` batches of whole days and return the curated table.

    If the feed's latest day is incomplete, exclude it with ``through_day``: rows can't be added to a loaded day.
    """
    orders = read_orders(spark, data_dir, keep=["received_day"])
    loader = DailyLoader(spark, resolve_output_path(spark, output_root))
    first_day, last_day = orders.agg(
        F.min("received_day"), F.max("received_day")
    ).first()
    if first_day:
        last_day = min(last_day, through_day or last_day)
        first_day = min(first_day, last_day)
        for run in range(1, runs + 1):
            loader.load(orders, first_day + (last_day - first_day) * run / runs)
    return loader.curated()


def append_by_order_day(orders: DataFrame, path: str) -> DataFrame:
    """Append valid rows to a deduplicated table partitioned by order day and return the full table.

    Only the affected partitions are read, and only rows not already present are appended. Existing files are never
    modified, so an interrupted or repeated run can't lose or duplicate rows.
    """
    spark = orders.sparkSession
    order_day = F.col("ordered_at").cast("date").alias("order_day")
    incoming_df = orders.where(is_valid()).select(*ORDER_FIELDS, order_day).distinct()
    if not filesystem.exists(spark, path):
        return append(incoming_df, path, "order_day")
    with staged(incoming_df) as incoming_df:
        affected_days = [
            day for (day,) in incoming_df.select("order_day").distinct().collect()
        ]
        existing_df = read_or_empty(spark, path, incoming_df.schema).where(
            isin_null_safe("order_day", affected_days)
        )
        return append(
            find_rows_with_new_keys(incoming_df, existing_df, incoming_df.columns),
            path,
            "order_day",
        )


def late_order_backfill(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load all but the feed's last received day, backfill that day, and report which order-day partitions changed."""
    orders = read_orders(spark, data_dir, keep=["ordered_at", "received_day"])
    path = resolve_output_path(spark, output_root, "curated/orders_by_order_day")
    is_latest_day = in_date_range(
        "received_day", orders.agg(F.max("received_day")).first()[0], None
    )

    def append_and_count(batch_df: DataFrame, count_column: str) -> DataFrame:
        return (
            append_by_order_day(batch_df, path)
            .groupBy("order_day")
            .agg(F.count("*").alias(count_column))
        )

    counts_before = materialize(
        append_and_count(orders.where(~is_latest_day), "rows_before")
    )
    counts_after = append_and_count(orders.where(is_latest_day), "rows_after")
    daily_counts = (
        union_by_name([counts_before, counts_after])
        .groupBy("order_day")
        .agg(*totals("rows_before", "rows_after"))
    )
    return daily_counts.withColumn(
        "changed", F.col("rows_before") != F.col("rows_after")
    )
