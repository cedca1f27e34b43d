"""Tests that loading a partial feed and then the full feed into the same output root matches a single fresh run."""

import pytest

from ordersieve.plans.incremental import LateArrivingDataError, incremental_curated_load
from ordersieve.sources.arrivals import find_new_rows
from ordersieve.sources.tables import create_literal_df
from tests.brute_force import get_first_drift_alerts
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    read_table_rows,
)
from tests.feeds import timestamp_at, generate_edge_case_tables, write_tables
from tests.test_jobs_against_sql import JOBS, SQL_STATEMENTS

FEEDS = "orders_raw", "order_corrections", "order_messages"


@pytest.fixture(scope="module")
def morning_dir(tmp_path_factory) -> str:
    """Write the edge-case feeds with a midday cutoff, leaving the last day incomplete."""
    tables = generate_edge_case_tables()
    tables |= {
        name: [
            row
            for row in tables[name]
            if row["received_at"] < timestamp_at(5, hours=12)
        ]
        for name in FEEDS
    }
    return write_tables(tmp_path_factory.mktemp("morning"), **tables)


@pytest.fixture(scope="module")
def patchy_dir(tmp_path_factory) -> str:
    """Write every other row of the edge-case feeds.

    The omitted rows have earlier, equal and later timestamps, and some are exact duplicates.
    """
    tables = generate_edge_case_tables()
    return write_tables(
        tmp_path_factory.mktemp("patchy"),
        **tables | {name: tables[name][::2] for name in FEEDS},
    )


@pytest.mark.parametrize(
    "name",
    [
        "upsert_order_corrections",
        "incremental_revenue_refresh",
        "quarantine_remediation",
        "compact_small_files",
        "stream_revenue",
        "stream_hourly_quality",
        "stream_latest_corrections",
        "stream_quarantine_fix_matches",
    ],
)
def test_new_rows_are_ingested_regardless_of_arrival_time(
    spark, patchy_dir, awkward_dir, tmp_path, name
):
    options = {"deliveries": 1} if name.startswith("stream_") else {}
    JOBS[name](spark, patchy_dir, str(tmp_path), **options)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, str(tmp_path), **options),
        SQL_STATEMENTS[name],
        awkward_dir,
    )


@pytest.mark.parametrize("name", ["stream_curate_orders", "stream_daily_order_totals"])
def test_first_arrival_streams_resume_after_partial_day(
    spark, morning_dir, awkward_dir, tmp_path, name
):
    for data_dir in (morning_dir, awkward_dir, awkward_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir, str(tmp_path), deliveries=1),
            SQL_STATEMENTS[name],
            data_dir,
        )


def test_drift_alerts_resume_after_partial_day(
    spark, morning_dir, awkward_dir, tmp_path
):
    for data_dir in (morning_dir, awkward_dir):
        alerts = JOBS["stream_drift_alerts"](
            spark, data_dir, str(tmp_path), deliveries=1
        )
        assert_same_rows(
            alerts, get_first_drift_alerts(read_table_rows(data_dir, "order_messages"))
        )


def test_incremental_load_raises_on_late_data_for_loaded_day(
    spark, morning_dir, awkward_dir, tmp_path
):
    incremental_curated_load(spark, morning_dir, str(tmp_path), runs=1)
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(LateArrivingDataError, match="rows: 2025-03-08;"):
        incremental_curated_load(spark, awkward_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_incremental_load_can_defer_incomplete_day(
    spark, morning_dir, awkward_dir, tmp_path
):
    incremental_curated_load(
        spark, morning_dir, str(tmp_path), runs=1, through_day=timestamp_at(4).date()
    )
    curated = incremental_curated_load(spark, awkward_dir, str(tmp_path), runs=1)
    assert_matches_sql(curated, SQL_STATEMENTS["incremental_curated_load"], awkward_dir)


def test_find_new_rows_distinguishes_nulls_microseconds_and_duplicate_counts(spark):
    schema = "low long, high long, received_at timestamp_ntz"
    one_microsecond_later = timestamp_at(1, hours=1 / 3_600_000_000)
    existing_rows = [
        (1, None, timestamp_at(0)),
        (1, 1, timestamp_at(1)),
        (2, 2, timestamp_at(2)),
        (3, 3, timestamp_at(3)),
    ]
    new_rows = [
        (None, 1, timestamp_at(0)),
        (1, 1, one_microsecond_later),
        *[(2, 2, timestamp_at(2))] * 70_000,
    ]
    feed = create_literal_df(spark, [*new_rows, *existing_rows[2:]], schema)
    assert_same_rows(
        find_new_rows(feed, create_literal_df(spark, existing_rows, schema)), new_rows
    )
