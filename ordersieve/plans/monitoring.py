"""Data quality monitoring over time and per channel."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.functions.columns import zero_if_null, totals
from ordersieve.functions.days import in_date_range
from ordersieve.functions.id_blocks import (
    count_distinct_in_block,
    id_block,
    block_id_bitmask,
)
from ordersieve.operators.alignment import align_schema
from ordersieve.operators.checks import build_check_report, failure_counts
from ordersieve.operators.joins import join_lookup, join_null_safe
from ordersieve.orders import (
    DELIVERY_KEYS,
    DUPLICATE_CHECK,
    ORDER_SCHEMA,
    ROW_CHECKS,
    is_invalid,
    read_orders,
    with_received_day,
)
from ordersieve.session import run_concurrently
from ordersieve.sources.sinks import overwrite, replace_folders
from ordersieve.sources.tables import ROW_TAG, join_path, read_table, with_row_tag
from ordersieve.sources.workspace import resolve_output_path


def daily_quality_history(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write a quality report per received day, overwriting only the requested partitions, and return the full history.

    A duplicate is counted on the day it arrives, even if the order was first received on an earlier day. Daily counts
    therefore sum to the full feed's report, and later rows never change an earlier day.
    """
    orders = read_orders(spark, data_dir, keep=["received_day"])
    orders_to_date = orders.where(in_date_range("received_day", None, last_day))
    orders_in_range = orders.where(in_date_range("received_day", first_day, last_day))

    daily_counts = orders_in_range.groupBy("received_day").agg(
        F.count("*").alias("rows"), failure_counts(ROW_CHECKS).alias("checks")
    )
    duplicate_result = F.struct(
        F.lit(DUPLICATE_CHECK.name).alias("check_name"),
        (F.col("rows") - F.col("new_ids")).alias("failed_count"),
        F.col("rows").alias("total_count"),
    )
    history = daily_counts.join(
        _count_new_ids_per_day(orders_to_date), "received_day"
    ).select("received_day", F.inline(F.array_append("checks", duplicate_result)))
    return replace_folders(
        history,
        resolve_output_path(spark, output_root, "quality/dq_history"),
        "received_day",
    )


def delivery_gate(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Apply fail-fast validation per delivery: publish those that pass every check and hold the rest in raw form."""
    root = resolve_output_path(spark, output_root)
    raw = with_received_day(with_row_tag(read_table(spark, data_dir, "orders_raw")))
    orders = align_schema(raw, ORDER_SCHEMA, keep=[*DELIVERY_KEYS, ROW_TAG])
    validation_results = overwrite(
        _validate_deliveries(orders), join_path(root, "quality/delivery_verdicts")
    )

    def write_deliveries(df: DataFrame, name: str, *, passed: bool) -> DataFrame:
        deliveries = validation_results.where(F.col("passed") == passed).select(
            *DELIVERY_KEYS
        )
        matched = join_lookup(
            df, deliveries, DELIVERY_KEYS, "semi", spread_by=[ROW_TAG], null_safe=True
        )
        return overwrite(matched.drop(ROW_TAG), join_path(root, "deliveries", name))

    published, _ = run_concurrently(
        spark,
        partial(write_deliveries, orders, "published", passed=True),
        partial(write_deliveries, raw, "held", passed=False),
    )
    report = join_null_safe(
        validation_results,
        published.groupBy(*DELIVERY_KEYS).count(),
        DELIVERY_KEYS,
        "left",
    )
    return report.select(
        *validation_results.columns, zero_if_null("count").alias("published_rows")
    )


def quality_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    factor: int = 3,
    base_days: int = 7,
    min_invalid: int = 3,
) -> DataFrame:
    """Return the days on which a channel's invalid row rate exceeds ``factor`` times its trailing baseline rate."""
    daily_counts = (
        read_orders(spark, data_dir, keep=DELIVERY_KEYS)
        .groupBy("channel", "received_day")
        .agg(
            F.count("*").alias("total_count"),
            F.count_if(is_invalid()).alias("invalid_count"),
        )
    )
    baseline_window = (
        Window.partitionBy("channel")
        .orderBy(F.unix_date("received_day"))
        .rangeBetween(-base_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "base_total": F.sum("total_count").over(baseline_window),
            "base_invalid": F.sum("invalid_count").over(baseline_window),
        }
    )
    # Cross-multiply as decimals to stay exact at the threshold and avoid overflow with counts in the billions.
    current_scaled = F.col("invalid_count").cast("decimal(19, 0)") * F.col("base_total")
    baseline_scaled = F.col("base_invalid").cast("decimal(19, 0)") * F.col(
        "total_count"
    )
    return with_baseline.where(
        (F.col("invalid_count") >= min_invalid)
        & (current_scaled > baseline_scaled * factor)
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's distribution of days from order to arrival, to help choose how long to wait for late data.

    ``arrived_share`` is the cumulative fraction of the channel's rows received within that delay. A negative delay
    means that the sender's clock is ahead. Rows without an order time are excluded.
    """
    delays = (
        read_orders(spark, data_dir, keep=[*DELIVERY_KEYS, "ordered_at"])
        .where("ordered_at IS NOT NULL")
        .groupBy(
            "channel",
            F.datediff("received_day", F.col("ordered_at").cast("date")).alias(
                "delay_days"
            ),
        )
        .agg(F.count("*").alias("row_count"))
    )
    row_total = F.sum("row_count")
    window = Window.partitionBy("channel")
    return delays.withColumn(
        "arrived_share",
        row_total.over(window.orderBy("delay_days")) / row_total.over(window),
    )


def sampled_quality_report(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate row check failures from a random sample. Duplicates are omitted, as a sample can't estimate them."""
    sample = read_orders(spark, data_dir).sample(fraction=1 / one_in, seed=seed)
    return build_check_report(sample, ROW_CHECKS).select(
        "check_name",
        F.col("total_count").alias("sample_rows"),
        F.col("failed_count").alias("sample_failed"),
        (F.col("failed_count") * one_in).alias("estimated_failed"),
    )


def _count_new_ids_per_day(orders: DataFrame) -> DataFrame:
    """Count the order ids first seen on each day, treating null as one distinct id."""
    blocks = orders.groupBy(id_block("order_id").alias("block"), "received_day").agg(
        F.coalesce(block_id_bitmask("order_id"), F.lit(1)).alias("ids")
    )
    prior_days_window = (
        Window.partitionBy("block")
        .orderBy("received_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unseen_mask = F.bitwise_not(zero_if_null(F.bit_or("ids").over(prior_days_window)))
    new_id_counts = blocks.withColumn(
        "new_ids", F.bit_count(F.col("ids").bitwiseAND(unseen_mask))
    )
    return new_id_counts.groupBy("received_day").agg(*totals("new_ids"))


def _validate_deliveries(orders: DataFrame) -> DataFrame:
    row_count = F.count("*")
    row_failures = F.sum(sum(check.fails().cast("int") for check in ROW_CHECKS))
    duplicate_count = row_count - F.coalesce(
        count_distinct_in_block("order_id"), F.lit(1)
    )
    return (
        orders.groupBy(*DELIVERY_KEYS, id_block("order_id"))
        .agg(
            row_count.alias("total_count"),
            (row_failures + duplicate_count).alias("failed_total"),
        )
        .groupBy(*DELIVERY_KEYS)
        .agg(*totals("total_count", "failed_total"))
        .withColumn("passed", F.col("failed_total") == 0)
    )
