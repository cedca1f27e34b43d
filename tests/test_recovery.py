"""Incremental jobs are idempotent and recover from a failure at any step."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordersieve.functions.days import timestamp_ntz_literal
from ordersieve.operators.alignment import SchemaDriftError
from ordersieve.orders import read_orders, with_received_day
from ordersieve.orders_sql import FIELDS, VALID_CONDITION
from ordersieve.plans import (
    archive,
    archive_sql,
    corrections,
    corrections_sql,
    incremental,
    incremental_sql,
)
from ordersieve.plans.monitoring import daily_quality_history, delivery_gate
from ordersieve.plans.monitoring_sql import DAILY_QUALITY_HISTORY
from ordersieve.plans.quarantine import Quarantine, quarantine_remediation
from ordersieve.plans.quarantine_sql import QUARANTINE_REMEDIATION
from ordersieve.session import overridden
from ordersieve.sources.arrivals import position
from ordersieve.sources.committed import AppendTable
from ordersieve.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, get_parquet_mtimes
from tests.faults import stopping_at
from tests.feeds import (
    timestamp_at,
    generate_edge_case_tables,
    make_correction,
    order,
    write_tables,
)

REJECTED_CORRECTIONS_SQL = f"SELECT correction_id FROM order_corrections WHERE NOT is_cancel AND NOT {VALID_CONDITION}"


@pytest.fixture
def earlier_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with only the corrections received before day 5."""
    tables = generate_edge_case_tables()
    tables["order_corrections"] = [
        row
        for row in tables["order_corrections"]
        if row["received_at"] < timestamp_at(5)
    ]
    return write_tables(tmp_path_factory.mktemp("earlier"), **tables)


def get_changed_partitions(mtimes_before: dict, mtimes_after: dict) -> set[str]:
    return {
        file.parent.name for file, _ in mtimes_before.items() ^ mtimes_after.items()
    }


def test_daily_load_interrupted_after_write_resumes_without_duplicates(
    spark, awkward_dir, tmp_path
):
    loader = incremental.DailyLoader(spark, str(tmp_path))
    orders_df = read_orders(spark, awkward_dir, keep=["received_at"])
    loader.load(orders_df, timestamp_at(1).date())
    initial_mtimes = get_parquet_mtimes(tmp_path)
    with stopping_at("progress"):
        loader.load(orders_df, timestamp_at(9).date())
    assert loader.last_loaded_day() == timestamp_at(1).date()
    assert (
        loader.curated().agg(F.max("loaded_day")).first()[0] == timestamp_at(9).date()
    )

    curated_df = incremental.incremental_curated_load(
        spark, awkward_dir, str(tmp_path), runs=2
    )
    assert_matches_sql(
        curated_df, incremental_sql.INCREMENTAL_CURATED_LOAD, awkward_dir
    )
    invalid_sql = f"SELECT {FIELDS}, received_at::DATE AS loaded_day FROM orders_raw WHERE NOT {VALID_CONDITION}"
    assert_matches_sql(loader.quarantined(), invalid_sql, awkward_dir)

    final_mtimes = get_parquet_mtimes(tmp_path)
    incremental.incremental_curated_load(spark, awkward_dir, str(tmp_path))
    assert (
        get_parquet_mtimes(tmp_path) == final_mtimes
        and initial_mtimes.items() <= final_mtimes.items()
    )


def test_backfill_is_idempotent_and_writes_only_affected_partitions(spark, tmp_path):
    initial = [
        order(1),
        order(2, ordered_at=timestamp_at(1)),
        order(3, ordered_at=None),
    ]
    backfill = [
        order(4, ordered_at=timestamp_at(1)),
        *initial[1:],
        order(5, ordered_at=None),
    ]
    initial, backfill = (
        read_table(spark, write_tables(tmp_path / name, orders_raw=rows), "orders_raw")
        for name, rows in (("early", initial), ("late", backfill))
    )
    table_path = tmp_path / "table"
    incremental.append_by_order_day(initial, str(table_path))
    mtimes_before = get_parquet_mtimes(table_path)
    for _ in range(2):
        stored_df = incremental.append_by_order_day(backfill, str(table_path))
        assert sorted(row.order_id for row in stored_df.collect()) == [1, 2, 3, 4, 5]
    assert mtimes_before.items() <= get_parquet_mtimes(table_path).items()
    assert len(get_parquet_mtimes(table_path / "order_day=2025-03-03")) == 1


def test_corrections_upsert_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    orders = corrections.CorrectedOrders(spark, str(tmp_path))
    with stopping_at("changes/batch="):
        corrections.upsert_order_corrections(spark, awkward_dir, str(tmp_path))
    assert orders.read().where("correction_id IS NOT NULL").isEmpty()

    merged_df = corrections.upsert_order_corrections(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, corrections_sql.UPSERT_ORDER_CORRECTIONS, awkward_dir)
    assert_matches_sql(
        orders.rejected.read().select("correction_id"),
        REJECTED_CORRECTIONS_SQL,
        awkward_dir,
    )

    final_mtimes = get_parquet_mtimes(tmp_path)
    corrections.upsert_order_corrections(spark, awkward_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == final_mtimes

    redelivered_df = read_table(spark, awkward_dir, "order_corrections").withColumn(
        "received_at", timestamp_ntz_literal(timestamp_at(99))
    )
    (batch,) = orders.receive(
        read_table(spark, awkward_dir, "orders_raw"), redelivered_df, count=3
    )
    orders.correct(batch)
    assert orders.net_changes(batch).isEmpty()


def test_revenue_refresh_recovers_from_failure_between_order_and_revenue_commits(
    spark, awkward_dir, tmp_path
):
    with stopping_at("corrected_revenue/version=1"):
        corrections.incremental_revenue_refresh(
            spark, awkward_dir, str(tmp_path), batches=2
        )
    for _ in range(2):
        revenue_df = corrections.incremental_revenue_refresh(
            spark, awkward_dir, str(tmp_path), batches=2
        )
        assert_matches_sql(
            revenue_df, corrections_sql.INCREMENTAL_REVENUE_REFRESH, awkward_dir
        )


def test_revenue_refresh_rerun_applies_new_corrections(
    spark, awkward_dir, earlier_dir, tmp_path
):
    with stopping_at("quarantine/order_corrections", after_commit=True):
        corrections.incremental_revenue_refresh(
            spark, earlier_dir, str(tmp_path), batches=2
        )
    for data_dir in (earlier_dir, awkward_dir):
        revenue_df = corrections.incremental_revenue_refresh(
            spark, data_dir, str(tmp_path), batches=1
        )
        assert_matches_sql(
            revenue_df, corrections_sql.INCREMENTAL_REVENUE_REFRESH, data_dir
        )
    rejected_df = corrections.CorrectedOrders(
        spark, str(tmp_path / "revenue_refresh")
    ).rejected.read()
    assert_matches_sql(
        rejected_df.select("correction_id"), REJECTED_CORRECTIONS_SQL, awkward_dir
    )


def test_arrival_positions_are_independent_of_session_time_zone(spark, tmp_path):
    timestamps = [timestamp_at(6, hours) for hours in (1.5, 2.5, 3, 3.5)]
    data_dir = write_tables(
        tmp_path, orders_raw=[order(1, received_at=ts) for ts in timestamps]
    )
    with overridden(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        positions_df = read_table(spark, data_dir, "orders_raw").select(position())
        assert_same_rows(
            positions_df,
            [((ts - datetime.min) // timedelta(microseconds=1),) for ts in timestamps],
        )


def test_interrupted_remediation_resumes_without_losing_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    with stopping_at("open/version=1"):
        quarantine_remediation(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        quarantine_remediation(spark, awkward_dir, str(tmp_path)),
        QUARANTINE_REMEDIATION,
        awkward_dir,
    )

    quarantine = Quarantine(spark, str(tmp_path / "quarantine/orders_reviewed"))
    stored_df = (
        quarantine.open.read()
        .withColumn("outcome", F.lit("open"))
        .union(quarantine.closed.read())
    )
    expected_sql = f"""
        SELECT {FIELDS}, received_at, outcome FROM orders_raw
        JOIN (SELECT order_id AS id, outcome FROM ({QUARANTINE_REMEDIATION})) ON order_id IS NOT DISTINCT FROM id
        WHERE NOT {VALID_CONDITION}"""
    assert_matches_sql(stored_df, expected_sql, awkward_dir)
    assert quarantine.closed.read().where("outcome = 'open'").isEmpty()


def test_remediation_rerun_closes_newly_corrected_orders(spark, tmp_path):
    orders = [order(1, amount=None), order(2, amount=None), order(2)]
    output_dir = str(tmp_path / "output")
    first_run_df = quarantine_remediation(
        spark, write_tables(tmp_path / "before", orders_raw=orders), output_dir
    )
    assert_same_rows(
        first_run_df.select("order_id", "outcome"), [(1, "open"), (2, "resent")]
    )
    corrected_dir = write_tables(
        tmp_path / "after",
        orders_raw=orders,
        order_corrections=[make_correction(1, 1, timestamp_at(1))],
    )
    second_run_df = quarantine_remediation(spark, corrected_dir, output_dir)
    assert_same_rows(
        second_run_df.select("order_id", "outcome"), [(1, "corrected"), (2, "resent")]
    )
    assert (
        Quarantine(spark, f"{output_dir}/quarantine/orders_reviewed")
        .open.read()
        .isEmpty()
    )


def test_remediation_rerun_quarantines_only_new_rows(spark, tmp_path):
    initial_orders = [
        order(1, amount=None),
        order(2, amount=None, received_at=timestamp_at(1)),
        order(2),
    ]
    all_orders = [
        *initial_orders,
        *(
            order(order_id, country="??", received_at=timestamp_at(2))
            for order_id in (1, 3)
        ),
    ]
    output_dir = str(tmp_path / "output")
    quarantine_remediation(
        spark, write_tables(tmp_path / "early", orders_raw=initial_orders), output_dir
    )
    outcomes_df = quarantine_remediation(
        spark, write_tables(tmp_path / "later", orders_raw=all_orders), output_dir
    )
    assert_same_rows(
        outcomes_df,
        [
            (1, 2, timestamp_at(0), "open"),
            (2, 1, timestamp_at(1), "resent"),
            (3, 1, timestamp_at(2), "open"),
        ],
    )


def test_archive_rerun_overwrites_only_target_partition(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "orders_raw")
    archive.archive_days(raw_df, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    archived_df = archive.archive_days(
        raw_df.where("date(received_at) = '2025-03-04'"), str(tmp_path)
    )
    assert_same_rows(archived_df, with_received_day(raw_df))
    assert get_changed_partitions(mtimes_before, get_parquet_mtimes(tmp_path)) == {
        "received_day=2025-03-04"
    }

    expected_sql = f"FROM ({archive_sql.RAW_ARCHIVE_REPLAY}) WHERE received_day IN ('2025-03-04', '2025-03-05')"
    assert_matches_sql(
        archive.replay_days(
            archived_df, timestamp_at(1).date(), timestamp_at(2).date()
        ),
        expected_sql,
        awkward_dir,
    )


def test_schema_evolution_logs_new_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path, caplog
):
    archive.evolving_raw_table(spark, awkward_dir, str(tmp_path))
    assert (
        "load orders_raw adds the columns ['coupon_code', 'channel', 'ordered_at'"
        in caplog.text
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    archive.evolving_raw_table(spark, awkward_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before

    table = AppendTable(
        spark, str(tmp_path / "raw/orders_all"), schema=None, label="feed"
    )
    with pytest.raises(SchemaDriftError, match="retyped .'product_id', 'amount'"):
        archive.append_with_schema_evolution(
            table, "orders_legacy", read_table(spark, awkward_dir, "orders_legacy")
        )


def test_quality_history_rerun_overwrites_only_target_partition(
    spark, awkward_dir, tmp_path
):
    daily_quality_history(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    history_df = daily_quality_history(
        spark,
        awkward_dir,
        str(tmp_path),
        timestamp_at(5).date(),
        timestamp_at(5).date(),
    )
    assert_matches_sql(history_df, DAILY_QUALITY_HISTORY, awkward_dir)
    assert get_changed_partitions(mtimes_before, get_parquet_mtimes(tmp_path)) == {
        "received_day=2025-03-08"
    }


def test_every_delivered_row_is_published_or_held(spark, awkward_dir, tmp_path):
    delivery_gate(spark, awkward_dir, str(tmp_path))
    published_df, held_df = (
        spark.read.parquet(str(tmp_path / "deliveries" / name))
        for name in ("published", "held")
    )
    assert "remark" in held_df.columns and not published_df.isEmpty()
    assert_same_rows(
        published_df.union(held_df.select(*published_df.columns)),
        read_orders(spark, awkward_dir, keep=["received_day", "channel"]),
    )
