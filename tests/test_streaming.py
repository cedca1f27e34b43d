"""Streaming jobs produce the same output regardless of micro-batch boundaries and restarts."""

import pytest

from ordersieve.orders import ARRIVAL_SCHEMA
from ordersieve.orders_sql import FIELDS, VALID_CONDITION
from ordersieve.sources.tables import extended, create_literal_df
from ordersieve.streaming import (
    corrections,
    corrections_sql,
    curation,
    curation_sql,
    monitoring,
    revenue,
    revenue_sql,
)
from ordersieve.streaming.monitoring_sql import STREAM_HOURLY_QUALITY
from ordersieve.streaming.replay import await_all, read_inbox
from tests.brute_force import get_first_drift_alerts
from tests.compare import assert_matches_sql, assert_same_rows, read_table_rows
from tests.faults import stopping_at
from tests.feeds import NAN, timestamp_at, make_correction, order, write_table


def run_with_interruptions(job, spark, data_dir, output_dir, failure_path):
    """Run a job in two batches, restarting after injected failures just before and after its first output commit."""
    for after_commit in (False, True):
        with stopping_at(failure_path, after_commit=after_commit):
            job(spark, data_dir, str(output_dir), deliveries=2)
        assert not spark.streams.active
    return job(spark, data_dir, str(output_dir), deliveries=2)


@pytest.mark.parametrize(
    ("job", "statement", "output"),
    [
        (revenue.stream_revenue, revenue_sql.STREAM_REVENUE, "/survivors/"),
        (monitoring.stream_hourly_quality, STREAM_HOURLY_QUALITY, "/report/"),
        (
            corrections.stream_latest_corrections,
            corrections_sql.STREAM_LATEST_CORRECTIONS,
            "/latest/",
        ),
        (
            corrections.stream_quarantine_fix_matches,
            corrections_sql.STREAM_QUARANTINE_FIX_MATCHES,
            "/answers/",
        ),
    ],
    ids=["revenue", "hourly quality", "latest corrections", "quarantine answers"],
)
def test_job_resumes_after_interruption(
    spark, awkward_dir, tmp_path, job, statement, output
):
    assert_matches_sql(
        run_with_interruptions(job, spark, awkward_dir, tmp_path, output),
        statement,
        awkward_dir,
    )


def test_curation_writes_rows_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    curated_df = run_with_interruptions(
        curation.stream_curate_orders, spark, awkward_dir, tmp_path, "/curated/"
    )
    assert_matches_sql(curated_df, curation_sql.STREAM_CURATE_ORDERS, awkward_dir)
    quarantine_df = curation.OrderCuration(
        spark, str(tmp_path / "streams/curation")
    ).quarantine.read()
    assert_matches_sql(
        quarantine_df,
        f"SELECT {FIELDS}, received_at FROM orders_raw WHERE NOT {VALID_CONDITION}",
        awkward_dir,
    )


def test_replay_resumes_from_interrupted_batch(spark, awkward_dir, tmp_path):
    with stopping_at("/curated/batch=1"):
        curation.stream_curate_orders(spark, awkward_dir, str(tmp_path))
    curated_df = curation.stream_curate_orders(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(curated_df, curation_sql.STREAM_CURATE_ORDERS, awkward_dir)
    assert curation.OrderCuration(
        spark, str(tmp_path / "streams/curation")
    ).curated.numbers() == [0, 1, 2]


def test_daily_totals_record_late_orders_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    totals_df = run_with_interruptions(
        revenue.stream_daily_order_totals, spark, awkward_dir, tmp_path, "/late_orders/"
    )
    assert_matches_sql(totals_df, revenue_sql.STREAM_DAILY_ORDER_TOTALS, awkward_dir)
    late_orders_df = revenue.DailyOrderTotals(
        spark, str(tmp_path / "streams/daily_totals")
    ).late_orders.read()
    assert_same_rows(
        late_orders_df.selectExpr("date(ordered_at) AS day").groupBy("day").count(),
        totals_df.where("late_orders > 0").select("order_day", "late_orders"),
    )


def test_drift_alerts_are_not_duplicated_across_restarts(spark, awkward_dir, tmp_path):
    alerts_df = run_with_interruptions(
        monitoring.stream_drift_alerts, spark, awkward_dir, tmp_path, "/alerts/"
    )
    assert_same_rows(
        alerts_df,
        get_first_drift_alerts(read_table_rows(awkward_dir, "order_messages")),
    )


def test_running_revenue_retracts_superseded_duplicates(spark, tmp_path):
    inbox = tmp_path / "inbox"
    products_df = create_literal_df(
        spark, [(1, "audio"), (2, "garden")], "product_id long, category string"
    )
    batches = [
        (
            [order(1, amount=NAN), order(2, amount=1e300), order(3, amount=0.25)],
            [("US", "audio", 3, NAN)],
        ),
        (
            [order(1, amount=5.0, product_id=2)],
            [("US", "audio", 2, 1e300), ("US", "garden", 1, 5.0)],
        ),
        (
            [order(1, amount=-1.0), order(2, amount=1.0), order(3, amount=9.0)],
            [("US", "audio", 2, 1.25)],
        ),
    ]
    job = revenue.LiveRevenue(str(tmp_path / "job"), products_df)
    inbox.mkdir()
    (query,) = job.start(
        read_inbox(spark, str(inbox), ARRIVAL_SCHEMA), every="100 milliseconds"
    )
    try:
        for batch_id, (rows, expected) in enumerate(batches):
            write_table(tmp_path / "upload/orders.parquet", "orders_raw", rows)
            (tmp_path / "upload").rename(inbox / str(batch_id))
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(job.revenue.read(), expected)
    finally:
        query.stop()


def test_corrections_match_quarantined_orders_when_either_stream_lags(spark, tmp_path):
    job = corrections.QuarantineCorrectionMatcher(spark, str(tmp_path / "job"))
    correction_schema = extended(ARRIVAL_SCHEMA, corrections.CORRECTION_COLUMNS)

    def process_batch(
        batch_id: int, order_rows: list[dict], correction_rows: list[dict]
    ) -> None:
        write_table(
            tmp_path / f"orders/{batch_id}/rows.parquet", "orders_raw", order_rows
        )
        write_table(
            tmp_path / f"corrections/{batch_id}/rows.parquet",
            "order_corrections",
            correction_rows,
        )
        raw_df = read_inbox(spark, str(tmp_path / "orders"), ARRIVAL_SCHEMA)
        await_all(
            job.start(
                raw_df,
                read_inbox(spark, str(tmp_path / "corrections"), correction_schema),
            )
        )

    process_batch(
        1,
        [order(1, amount=None), order(3, amount=None, received_at=timestamp_at(40))],
        [make_correction(20, 2, timestamp_at(33))],
    )
    assert_same_rows(
        job.read(),
        [(1, timestamp_at(0), None, None), (3, timestamp_at(40), None, None)],
    )
    process_batch(
        2,
        [order(2, amount=None, received_at=timestamp_at(30))],
        [
            make_correction(10, 1, timestamp_at(3)),
            make_correction(11, 1, timestamp_at(3, 0.001)),
        ],
    )
    assert_same_rows(
        job.read(),
        [
            (1, timestamp_at(0), 10, timestamp_at(3)),
            (2, timestamp_at(30), 20, timestamp_at(33)),
            (3, timestamp_at(40), None, None),
        ],
    )
