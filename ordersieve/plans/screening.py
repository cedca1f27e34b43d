"""Data quality stage: validate a feed, split it into clean and invalid rows, and publish them according to a policy."""

import logging
from enum import StrEnum

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.columns import total
from ordersieve.operators.checks import build_check_report, failure_counts
from ordersieve.orders import (
    ALL_CHECKS,
    CURATED_PATH,
    DUPLICATE_CHECK,
    QUALITY_REPORT_PATH,
    QUARANTINE,
    ROW_CHECKS,
    clean,
    is_invalid,
    is_valid,
    read_orders,
    survivors,
)
from ordersieve.session import run_concurrently
from ordersieve.sources import filesystem
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import create_literal_df, join_path
from ordersieve.sources.workspace import resolve_output_path

log = logging.getLogger(__name__)


class QualityPolicy(StrEnum):
    """How to handle rows that fail a check."""

    DROP = "drop"
    """Publish the clean orders and drop the rest."""
    QUARANTINE = "quarantine"
    """Publish the clean orders and quarantine the invalid rows for audit."""
    FAIL_FAST = "fail_fast"
    """Publish orders only if every check passes."""
    CONTINUE = "continue"
    """Publish every row unchanged and only record failures in the report."""


class QualityGateError(RuntimeError):
    """Raised when fail-fast aborts a run. ``failed_total`` counts a row once for each check it fails."""

    def __init__(self, failed_total: int):
        super().__init__(f"quality gate closed: failed_total is {failed_total}")
        self.failed_total = failed_total


def publish(
    orders: DataFrame,
    output_root: str,
    policy: QualityPolicy = QualityPolicy.QUARANTINE,
) -> DataFrame:
    """Overwrite the quality report for schema-aligned orders and, per the policy, the curated and quarantine tables.

    Returns the written curated orders. The report is written under every policy, even when fail-fast raises
    ``QualityGateError``. Policies that don't quarantine rows truncate any quarantine table left by an earlier run.
    """
    match QualityPolicy(policy):
        case QualityPolicy.QUARANTINE:
            return _publish_clean(orders, output_root, keep_invalid=True)
        case QualityPolicy.FAIL_FAST:
            return _publish_if_checks_pass(orders, output_root)
        case QualityPolicy.DROP:
            curated = _publish_clean(orders, output_root, keep_invalid=False)
        case QualityPolicy.CONTINUE:
            _write_quality_report(build_check_report(orders, ALL_CHECKS), output_root)
            curated = overwrite(orders, join_path(output_root, CURATED_PATH))
    if filesystem.exists(
        orders.sparkSession, quarantine_path := join_path(output_root, QUARANTINE)
    ):
        overwrite(orders.limit(0), quarantine_path)
    return curated


def curated_orders(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write one valid row per order, in the expected schema."""
    return overwrite(
        clean(read_orders(spark, data_dir)),
        resolve_output_path(spark, output_root, CURATED_PATH),
    )


def quarantined_orders(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all invalid rows to the quarantine table, including duplicates."""
    return overwrite(
        read_orders(spark, data_dir).where(is_invalid()),
        resolve_output_path(spark, output_root, QUARANTINE),
    )


def quality_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the number of feed rows that fail each check."""
    return _write_quality_report(
        build_check_report(read_orders(spark, data_dir), ALL_CHECKS),
        resolve_output_path(spark, output_root),
    )


def _publish_clean(
    orders: DataFrame, output_root: str, *, keep_invalid: bool
) -> DataFrame:
    """Publish the clean orders and the quality report using two scans, one shuffle and no caching.

    The report needs no extra pass: duplicates are counted while the deduplicated rows are written, and only invalid rows
    can fail a row check. Metrics are observed in the write stage, where Spark counts each partition exactly once even
    if a task is retried.
    """
    spark = orders.sparkSession
    observation = Observation()
    deduplicated = survivors(orders, measures=[F.count("*").alias("copies")]).observe(
        observation,
        total("copies").alias("rows"),
        F.count("*").alias("order_ids"),
        F.count_if(is_valid()).alias("clean_rows"),
    )

    def write_curated() -> DataFrame:
        return overwrite(
            deduplicated.where(is_valid()).drop("copies"),
            join_path(output_root, CURATED_PATH),
        )

    def count_invalid() -> tuple:
        invalid_orders = orders.where(is_invalid())
        if keep_invalid:
            invalid_orders = overwrite(
                invalid_orders, join_path(output_root, QUARANTINE)
            )
        return invalid_orders.agg(F.count("*"), failure_counts(ROW_CHECKS)).first()

    curated, (invalid_count, check_results) = run_concurrently(
        spark, write_curated, count_invalid
    )
    raw_count, distinct_count, clean_count = observation.get.values()
    _log_counts(raw_count, clean_count, invalid_count)

    failures = {check.check_name: check.failed_count for check in check_results} | {
        DUPLICATE_CHECK.name: raw_count - distinct_count
    }
    counts = [
        (name, failed_count, raw_count) for name, failed_count in failures.items()
    ]
    _write_quality_report(
        create_literal_df(
            spark, counts, "check_name string, failed_count long, total_count long"
        ),
        output_root,
    )
    return curated


def _publish_if_checks_pass(orders: DataFrame, output_root: str) -> DataFrame:
    """Publish the feed if every check passes. Such a feed needs no cleaning, so only its order IDs are shuffled."""
    report = _write_quality_report(
        build_check_report(orders, ALL_CHECKS), output_root
    ).collect()
    if failed_total := sum(check.failed_count for check in report):
        raise QualityGateError(failed_total)
    _log_counts(report[0].total_count, report[0].total_count, 0)
    overwrite(orders.limit(0), join_path(output_root, QUARANTINE))
    return overwrite(orders, join_path(output_root, CURATED_PATH))


def _write_quality_report(counts: DataFrame, output_root: str) -> DataFrame:
    """Write one row per check, with the dataset name and run timestamp, to a single file."""
    report = counts.selectExpr(
        "'orders' AS dataset", "*", "current_timestamp() AS checked_at"
    )
    return overwrite(report.coalesce(1), join_path(output_root, QUALITY_REPORT_PATH))


def _log_counts(raw_count: int, clean_count: int, invalid_count: int) -> None:
    log.info("%d raw rows: %d clean, %d invalid", raw_count, clean_count, invalid_count)
