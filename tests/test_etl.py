"""Tests for the batch ETL job's outputs, logging and error handling."""

import logging
import re

import pyarrow.parquet as pq
import pytest

from ordersieve.operators.alignment import SchemaDriftError
from ordersieve.operators.skew import partition_histogram
from ordersieve.orders import (
    CURATED_PATH,
    QUALITY_REPORT_PATH,
    QUARANTINE,
    REVENUE_PATH,
    clean,
    read_orders,
)
from ordersieve.orders_sql import ALIGNED_LEGACY, FIELDS, VALID_CONDITION
from ordersieve.plans import audit, etl, etl_sql, screening_sql
from ordersieve.plans.duplicates import latest_valid_orders
from ordersieve.plans.etl import Storage, orders_etl, orders_etl_drifted_feed, run_etl
from ordersieve.plans.etl_modes import orders_etl_restart, quality_policy_runs
from ordersieve.plans.ingest import consolidate_order_feeds
from ordersieve.plans.screening import QualityPolicy, QualityGateError
from ordersieve.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, get_parquet_mtimes
from tests.feeds import NAN, order, write_tables


def assert_outputs_are_complete(spark, root, data_dir):
    statements = {
        CURATED_PATH: screening_sql.CURATED_ORDERS,
        QUARANTINE: screening_sql.QUARANTINED_ORDERS,
        QUALITY_REPORT_PATH: screening_sql.UNTIMED_QUALITY_REPORT,
        REVENUE_PATH: etl_sql.ORDERS_ETL,
    }
    for output, statement in statements.items():
        assert_matches_sql(
            spark.read.parquet(str(root / output)).drop("checked_at"),
            statement,
            data_dir,
        )


def test_all_four_outputs_are_written(spark, data_dir, tmp_path):
    orders_etl(spark, data_dir, f"{tmp_path}/")
    assert_outputs_are_complete(spark, tmp_path, data_dir)


def test_restart_produces_same_outputs_as_single_run(spark, awkward_dir, tmp_path):
    orders_etl_restart(spark, awkward_dir, str(tmp_path))
    assert_outputs_are_complete(spark, tmp_path, awkward_dir)


def test_etl_logs_progress_sorts_revenue_and_clears_cache(
    spark, sample_dir, tmp_path, caplog
):
    raw = read_table(spark, sample_dir, "orders_raw")
    products = read_table(spark, sample_dir, "products")
    with caplog.at_level(logging.INFO, "ordersieve"):
        revenue = run_etl(raw, products, str(tmp_path), partitions=7)
    assert_matches_sql(revenue, etl_sql.ORDERS_ETL, sample_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()

    files = sorted(get_parquet_mtimes(tmp_path / REVENUE_PATH))
    amounts = [
        amount
        for file in files
        for amount in pq.read_table(file)["total_amount"].to_pylist()
    ]
    amounts = [float("inf") if amount != amount else amount for amount in amounts]
    assert amounts == sorted(amounts, reverse=True)

    curated, quarantine = (
        spark.read.parquet(str(tmp_path / output))
        for output in (CURATED_PATH, QUARANTINE)
    )
    partition_sizes = dict(
        sorted(partition_histogram(curated.repartition(7, "product_id")).collect())
    )
    assert (
        f"{raw.count()} raw rows: {curated.count()} clean, {quarantine.count()} invalid"
        in caplog.text
    )
    assert "dropping unexpected columns: ['coupon_code', 'channel'" in caplog.text
    assert "before regrouping: {0: " in caplog.text
    assert f"after regrouping by product_id: {partition_sizes}" in caplog.text


def test_null_amounts_give_null_total_under_continue_policy(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        orders_raw=[order(1, amount=None, country=None), order(2), order(2)],
    )
    raw = read_table(spark, data_dir, "orders_raw")
    products = read_table(spark, data_dir, "products")
    revenue = run_etl(
        raw, products, str(tmp_path / "output"), policy=QualityPolicy.CONTINUE
    )
    assert_same_rows(revenue, [(None, None, 1, None), ("US", None, 2, 20.0)])


def test_every_non_empty_partition_is_logged(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path / "data", orders_raw=[order(i, product_id=i) for i in range(4000)]
    )
    raw = read_table(spark, data_dir, "orders_raw")
    products = read_table(spark, data_dir, "products")
    with caplog.at_level(logging.INFO, "ordersieve"):
        run_etl(raw, products, str(tmp_path / "output"), partitions=300)
    logged_sizes = dict(
        re.findall(
            r"(\d+): (\d+)",
            " ".join(line for line in caplog.messages if "after regrouping" in line),
        )
    )
    assert len(logged_sizes) == 300 and sum(map(int, logged_sizes.values())) == 4000


@pytest.mark.parametrize(
    ("storage", "memory", "disk"),
    [
        (Storage.MEMORY, True, False),
        (Storage.DISK, False, True),
        (Storage.BOTH, True, True),
    ],
)
def test_storage_level_does_not_affect_outputs(
    spark, awkward_dir, tmp_path, monkeypatch, storage, memory, disk
):
    original_publish, storage_levels = etl.publish, []

    def record_storage_level_and_publish(orders, *args):
        storage_levels.append(
            (orders.storageLevel.useMemory, orders.storageLevel.useDisk)
        )
        return original_publish(orders, *args)

    monkeypatch.setattr(etl, "publish", record_storage_level_and_publish)
    raw = read_table(spark, awkward_dir, "orders_raw")
    products = read_table(spark, awkward_dir, "products")
    run_etl(raw, products, str(tmp_path), storage=storage)
    assert (
        storage_levels == [(memory, disk)]
        and spark._jsparkSession.sharedState().cacheManager().isEmpty()
    )
    assert_outputs_are_complete(spark, tmp_path, awkward_dir)


def test_audit_accounts_for_every_input_row(spark, tmp_path):
    inputs = [(1, "5"), (1, "5"), (1, "5.0"), (2, "12,50"), (3, "-1"), (3, "7")]
    rows = [
        {
            "order_id": key,
            "cust_id": 9,
            "product_id": "1",
            "amount": amount,
            "country": "UK",
        }
        for key, amount in inputs
    ]
    data_dir = write_tables(tmp_path / "data", orders_legacy=rows)
    root = str(tmp_path / "output")
    legacy = read_table(spark, data_dir, "orders_legacy")
    products = read_table(spark, data_dir, "products")
    run_etl(legacy, products, root, audit=True, renames={"cust_id": "customer_id"})

    reasons = "duplicate", "duplicate", "unreadable", "invalid", "duplicate"
    audit_trail = audit.read_audit_trail(spark, root).select(
        "order_id", "amount_text", "reason"
    )
    assert_same_rows(
        audit_trail, [(*row, reason) for row, reason in zip(inputs[1:], reasons)]
    )
    assert_same_rows(spark.read.parquet(f"{root}/{audit.ARCHIVE_PATH}"), legacy)
    drift_report = spark.read.parquet(f"{root}/{audit.DRIFT_REPORT_PATH}").select(
        "sent_column", "change"
    )
    changes = {"cust_id": "renamed", "product_id": "converted", "amount": "converted"}
    assert dict(drift_report.collect()) == changes | {
        "ship_to": "dropped",
        "tags": "dropped",
    }
    with pytest.raises(audit.AuditError, match="6 rows were archived"):
        audit.Audit(legacy, root, None).explain(legacy.limit(1), cleaned=True)


def test_fail_fast_writes_report_and_leaves_other_outputs_unchanged(spark, tmp_path):
    bad_orders = [
        order(1),
        order(1),
        order(2, customer_id=None, amount=-1.0, country="??"),
    ]
    data_dir = write_tables(
        tmp_path / "data", orders_store=[order(1)], orders_raw=bad_orders
    )
    root = tmp_path / "output"
    products = read_table(spark, data_dir, "products")
    run_etl(
        read_table(spark, data_dir, "orders_store"), products, str(root), fail_fast=True
    )
    mtimes_before = [
        get_parquet_mtimes(root / output)
        for output in (CURATED_PATH, QUARANTINE, REVENUE_PATH)
    ]

    with pytest.raises(QualityGateError, match="failed_total is 4"):
        run_etl(
            read_table(spark, data_dir, "orders_raw"),
            products,
            str(root),
            fail_fast=True,
        )
    assert (
        all(mtimes_before)
        and [
            get_parquet_mtimes(root / output)
            for output in (CURATED_PATH, QUARANTINE, REVENUE_PATH)
        ]
        == mtimes_before
    )
    report = spark.read.parquet(str(root / QUALITY_REPORT_PATH)).drop("checked_at")
    assert_matches_sql(report, screening_sql.UNTIMED_QUALITY_REPORT, data_dir)


def test_strict_schema_reports_drifted_columns_and_writes_nothing(
    spark, awkward_dir, tmp_path
):
    legacy = read_table(spark, awkward_dir, "orders_legacy")
    products = read_table(spark, awkward_dir, "products")
    error_pattern = (
        r"missing \['customer_id'\], extra \['cust_id', .*retyped \['product_id'"
    )
    with pytest.raises(SchemaDriftError, match=error_pattern):
        run_etl(legacy, products, str(tmp_path), strict_schema=True)
    assert not any(tmp_path.iterdir())


def test_unparseable_values_are_quarantined_with_other_invalid_rows(
    spark, awkward_dir, tmp_path, caplog
):
    orders_etl_drifted_feed(spark, awkward_dir, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / QUARANTINE))
    assert_matches_sql(
        quarantine,
        f"SELECT * FROM {ALIGNED_LEGACY} WHERE NOT {VALID_CONDITION}",
        awkward_dir,
    )
    assert "renaming columns: {'cust_id': 'customer_id'}" in caplog.text
    assert "converting columns: ['product_id', 'amount']" in caplog.text


def test_every_policy_writes_quality_report(spark, awkward_dir, tmp_path):
    quality_policy_runs(spark, awkward_dir, str(tmp_path))
    for policy in QualityPolicy:
        report = spark.read.parquet(str(tmp_path / policy / QUALITY_REPORT_PATH)).drop(
            "checked_at"
        )
        assert_matches_sql(report, screening_sql.UNTIMED_QUALITY_REPORT, awkward_dir)


def test_consolidation_tags_quarantined_rows_with_source_feed(
    spark, awkward_dir, tmp_path
):
    consolidate_order_feeds(spark, awkward_dir, str(tmp_path))
    sources = {
        "orders_raw": "orders_raw",
        "orders_store": "orders_store",
        "orders_legacy": ALIGNED_LEGACY,
    }
    invalid_row_queries = (
        f"SELECT {FIELDS}, '{feed}' AS feed FROM {source} WHERE NOT {VALID_CONDITION}"
        for feed, source in sources.items()
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine/orders_consolidated"))
    assert_matches_sql(quarantine, " UNION ALL ".join(invalid_row_queries), awkward_dir)


def test_clean_is_idempotent_and_unaffected_by_row_order_or_duplicates(
    spark, awkward_dir
):
    orders = read_orders(spark, awkward_dir)
    assert_same_rows(clean(orders.union(orders).repartition(5)), clean(orders))
    assert_same_rows(clean(clean(orders)), clean(orders))


def test_nan_amounts_are_kept_when_other_amounts_in_file_are_negative(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, orders_raw=[order(1, amount=-1.0), order(2, amount=NAN)]
    )
    assert [row.order_id for row in latest_valid_orders(spark, data_dir).collect()] == [
        2
    ]
