"""Tests that results and counts stay exact after task failures and loss of completed shuffle output."""

import pytest
from pyspark import TaskContext

from ordersieve.orders import CURATED_PATH, QUALITY_REPORT_PATH, read_orders
from ordersieve.plans import screening, screening_sql
from ordersieve.sources.sinks import overwrite
from tests.compare import assert_matches_sql
from tests.faults import losing_shuffle_output
from tests.test_jobs_against_sql import JOBS, SQL_STATEMENTS


def assert_orders_and_report_are_exact(spark, root, data_dir):
    assert_matches_sql(
        spark.read.parquet(str(root / CURATED_PATH)),
        screening_sql.CURATED_ORDERS,
        data_dir,
    )
    report = spark.read.parquet(str(root / QUALITY_REPORT_PATH)).drop("checked_at")
    assert_matches_sql(report, screening_sql.UNTIMED_QUALITY_REPORT, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_orders",
        "ranked_orders_export",
        "hot_product_statistics",
        "sized_output_files",
    ],
)
def test_salting_and_ranking_recover_from_lost_shuffle_output(
    spark, sample_dir, no_broadcast, all_partitions, name
):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            JOBS[name](spark, sample_dir), SQL_STATEMENTS[name], sample_dir
        )


def test_salted_join_recovers_from_lost_shuffle_output(
    spark, sample_dir, tmp_path, no_broadcast, all_partitions
):
    with losing_shuffle_output(spark):
        output_df = overwrite(
            JOBS["orders_with_customer"](spark, sample_dir), str(tmp_path)
        )
    assert_matches_sql(output_df, SQL_STATEMENTS["orders_with_customer"], sample_dir)


def test_stage_retry_does_not_double_count(spark, sample_dir, tmp_path, all_partitions):
    with losing_shuffle_output(spark):
        screening.publish(read_orders(spark, sample_dir), str(tmp_path))
    assert_orders_and_report_are_exact(spark, tmp_path, sample_dir)


def test_write_retry_does_not_double_count(
    spark, sample_dir, tmp_path, all_partitions, monkeypatch
):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up by the test")

    def overwrite_with_forced_retry(df, path):
        return overwrite(
            df.mapInArrow(fail_first_attempt_after_last_batch, df.schema), path
        )

    monkeypatch.setattr(screening, "overwrite", overwrite_with_forced_retry)
    screening.publish(read_orders(spark, sample_dir), str(tmp_path))
    assert_orders_and_report_are_exact(spark, tmp_path, sample_dir)
