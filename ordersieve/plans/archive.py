"""Archive raw rows unmodified for audit and replay."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.days import in_date_range
from ordersieve.operators.alignment import SchemaDriftError, align_schema, detect_drift
from ordersieve.operators.profile import count_non_nulls
from ordersieve.orders import (
    ORDER_SCHEMA,
    is_invalid,
    is_valid,
    survivors,
    with_received_day,
)
from ordersieve.sources.committed import AppendTable
from ordersieve.sources.sinks import replace_folders
from ordersieve.sources.tables import read_table, union_by_name
from ordersieve.sources.workspace import resolve_output_path

log = logging.getLogger(__name__)


def archive_days(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``received_day`` partitions with complete days of unmodified raw rows and return the full archive."""
    return replace_folders(with_received_day(raw_df), path, "received_day")


def replay_days(
    archive_df: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Clean each archived day in the range independently and return daily row counts. Other partitions are pruned."""
    deduplicated_df = survivors(
        align_schema(
            archive_df.where(in_date_range("received_day", start_date, end_date)),
            ORDER_SCHEMA,
            keep=["received_day"],
        ),
        within=["received_day"],
        measures=[
            F.count("*").alias("copies"),
            F.count_if(is_invalid()).alias("invalid_copies"),
        ],
    )
    return deduplicated_df.groupBy("received_day").agg(
        F.sum("copies").alias("archived_rows"),
        F.count_if(is_valid()).alias("clean_rows"),
        F.sum("invalid_copies").alias("quarantined_rows"),
    )


def raw_archive_replay(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Archive the main feed, then replay every day using only the archive."""
    raw_df = read_table(spark, data_dir, "orders_raw")
    return replay_days(
        archive_days(
            raw_df, resolve_output_path(spark, output_root, "raw/orders_by_day")
        )
    )


def append_with_schema_evolution(
    table: AppendTable, load_id: str, df: DataFrame
) -> bool:
    """Append a load, allowing new or missing columns. Return False if the load is already committed.

    Raise ``SchemaDriftError`` if the load changes a column's type, since that would make the table unreadable.
    """
    if table.has(load_id):
        return False
    drift = detect_drift(df.schema, table.read().schema)
    if drift.retyped:
        raise SchemaDriftError(drift)
    if drift.extra:
        log.warning("load %s adds the columns %s", load_id, drift.extra)
    return table.add(load_id, df.withColumnsRenamed(drift.renamed))


def evolving_raw_table(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append the point-of-sale feed, then the wider main feed, to one table and count non-nulls per feed and column."""
    table = AppendTable(
        spark,
        resolve_output_path(spark, output_root, "raw/orders_all"),
        schema=None,
        label="feed",
    )
    feeds = "orders_store", "orders_raw"
    for feed in feeds:
        append_with_schema_evolution(table, feed, read_table(spark, data_dir, feed))

    combined_df = table.read(labelled=True)
    return union_by_name(
        count_non_nulls(combined_df.where(F.col("feed") == feed).drop("feed")).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed in feeds
    )
