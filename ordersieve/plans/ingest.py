"""Ingest feeds with different formats and schemas, and align them to the expected order schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.operators.alignment import align_schema
from ordersieve.operators.dedup import keep_lowest
from ordersieve.orders import (
    FEEDS,
    KNOWN_RENAMES,
    ORDER_FIELDS,
    ORDER_SCHEMA,
    SURVIVOR_ORDER,
    is_invalid,
    is_valid,
    read_messages,
    read_orders,
)
from ordersieve.session import run_concurrently
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import join_path, read_table, union_by_name
from ordersieve.sources.text_feeds import (
    MALFORMED,
    parse_csv_files,
    parse_json_messages,
)
from ordersieve.sources.workspace import resolve_output_path


def align_legacy_orders(
    spark: SparkSession,
    data_dir: str,
    expected_schema: StructType = ORDER_SCHEMA,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Align the legacy feed to the expected schema. Without ``renames``, ``cust_id`` is treated as an extra column."""
    return align_schema(
        read_table(spark, data_dir, "orders_legacy"), expected_schema, renames=renames
    )


def ingest_json_orders(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write deduplicated JSON messages in the expected schema, and quarantine malformed ones with their payloads."""
    messages = read_messages(spark, data_dir).select("message_id", "payload")
    # Redelivered messages are exact duplicates. Deduplicate after parsing to avoid shuffling large payloads.
    parsed_df = parse_json_messages(
        messages, "payload", ORDER_SCHEMA, KNOWN_RENAMES
    ).distinct()
    return _write_parsed_records(
        parsed_df, "payload", resolve_output_path(spark, output_root), "order_messages"
    )


def ingest_csv_orders(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each line of the uploaded CSV files in the expected schema, and quarantine malformed ones with their raw text."""
    files = read_table(spark, data_dir, "order_files").select("file_id", "content")
    parsed_df = parse_csv_files(files, "content", ORDER_SCHEMA, KNOWN_RENAMES)
    return _write_parsed_records(
        parsed_df, "line", resolve_output_path(spark, output_root), "order_files"
    )


def consolidate_order_feeds(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge all tabular feeds into one curated table, taking each order from the highest-priority feed where it is valid.

    ``feed_count`` is the number of feeds with a valid row for the order. Invalid rows are quarantined with their feed name.
    """
    root = resolve_output_path(spark, output_root)
    combined_df = union_by_name(
        read_orders(spark, data_dir, name, renames=KNOWN_RENAMES).withColumn(
            "trust", F.lit(priority)
        )
        for priority, name in enumerate(FEEDS)
    )
    feed = F.lit(list(FEEDS))[F.col("trust")].alias("feed")
    feed_count = F.expr("bit_count(bit_or(shiftleft(1, trust))) AS feed_count")
    survivors_df = keep_lowest(
        combined_df.where(is_valid()),
        ["order_id"],
        ["trust", *SURVIVOR_ORDER],
        [feed_count],
    )
    curated_df = survivors_df.select(*ORDER_FIELDS, feed, "feed_count")
    invalid_df = combined_df.where(is_invalid())
    stored_df, _ = run_concurrently(
        spark,
        partial(overwrite, curated_df, join_path(root, "curated/orders_consolidated")),
        partial(
            overwrite,
            invalid_df.select(*ORDER_FIELDS, feed),
            join_path(root, "quarantine/orders_consolidated"),
        ),
    )
    return stored_df


def _write_parsed_records(
    parsed_df: DataFrame, text_column: str, root: str, feed: str
) -> DataFrame:
    """Write all records with their parse status, then quarantine malformed ones from that output to avoid parsing twice."""
    stored_df = overwrite(parsed_df, join_path(root, "aligned", feed))
    overwrite(
        stored_df.where(F.col("status") == MALFORMED).drop(*ORDER_FIELDS),
        join_path(root, "quarantine", feed),
    )
    return stored_df.drop(text_column)
