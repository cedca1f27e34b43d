"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

from ordersieve.functions.days import in_date_range
from ordersieve.orders import clean, read_orders
from ordersieve.plans import (
    archive,
    diagnostics,
    drift,
    duplicates,
    lookups,
    monitoring,
    quarantine,
    revenue,
)
from ordersieve.sources.tables import read_table
from tests.compare import get_physical_plan
from tests.feeds import timestamp_at


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single)", get_physical_plan(df)))


def test_clean_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    orders = clean(read_orders(spark, sample_dir))
    assert count_shuffles(orders) == 1
    assert "partial_min" in get_physical_plan(
        orders
    ) and "Window" not in get_physical_plan(orders)
    assert "remark" not in get_physical_plan(
        orders
    ) and "PushedFilters: [IsNotNull(order_id)]" in get_physical_plan(orders)


def test_validity_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(duplicates.latest_valid_orders(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(customer_id\)", plan)


def test_date_filter_prunes_daily_partitions(spark, awkward_dir, tmp_path):
    archive.archive_days(
        read_table(spark, awkward_dir, "orders_raw"),
        str(tmp_path / "orders_raw.parquet"),
    )
    orders = read_orders(spark, str(tmp_path), keep=["received_day"]).where(
        in_date_range("received_day", timestamp_at(9).date(), None)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2025-03-12", get_physical_plan(orders)
    )


def test_all_row_checks_share_one_scan(spark, sample_dir):
    assert (
        get_physical_plan(monitoring.sampled_quality_report(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_product_lookup_adds_no_shuffle(spark, sample_dir):
    enriched = lookups.orders_with_category(spark, sample_dir)
    assert count_shuffles(enriched) == 1 and "BroadcastHashJoin" in get_physical_plan(
        enriched
    )


def test_reconciliation_join_reuses_aggregation_partitioning(spark, sample_dir):
    assert count_shuffles(lookups.feed_reconciliation(spark, sample_dir)) == 2


def test_top_customers_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=100" in get_physical_plan(
        revenue.top_customers(spark, sample_dir)
    )


def test_sample_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_physical_plan(quarantine.quarantine_audit_sample(spark, sample_dir)),
    )


def test_skew_report_shuffles_once_per_key_and_collects_only_top_values(
    spark, sample_dir
):
    report = diagnostics.key_skew_report(spark, sample_dir)
    report.collect()
    final_plan, _, _ = get_physical_plan(report).partition("== Initial Plan ==")
    assert (
        final_plan.count("TakeOrderedAndProject(limit=20")
        == final_plan.count("FileScan")
        == 3
    )
    assert final_plan.count("ReusedExchange") == 3


def test_each_payload_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(drift.message_field_inventory(spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )
