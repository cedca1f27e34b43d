"""Run the batch ETL job with different validation gates and quality policies, and summarize each run's outputs."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.operators.alignment import SchemaDriftError
from ordersieve.orders import (
    CURATED_PATH,
    FEEDS,
    KNOWN_RENAMES,
    QUALITY_REPORT_PATH,
    QUARANTINE,
    REVENUE_PATH,
    read_orders,
)
from ordersieve.plans.audit import read_audit_trail
from ordersieve.plans.etl import Storage, run_etl
from ordersieve.plans.screening import QualityPolicy, QualityGateError, publish
from ordersieve.session import run_concurrently
from ordersieve.sources import filesystem
from ordersieve.sources.tables import (
    create_literal_df,
    join_path,
    read_table,
    union_by_name,
)
from ordersieve.sources.workspace import materialize, resolve_output_path


def orders_etl_fail_fast(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the job in fail-fast mode on the main and point-of-sale feeds, and report which pass the quality gate."""
    products = read_table(spark, data_dir, "products")

    def run_feed(feed: str) -> tuple:
        root = resolve_output_path(spark, output_root, feed)
        try:
            run_etl(read_table(spark, data_dir, feed), products, root, fail_fast=True)
            passed = True
        except QualityGateError:
            passed = False
        report = spark.read.schema("failed_count long, total_count long").parquet(
            join_path(root, QUALITY_REPORT_PATH)
        )
        counts = report.agg(F.max("total_count"), F.sum("failed_count")).first()
        return (
            feed,
            *counts,
            passed,
            *_count_output_rows(spark, root, CURATED_PATH, REVENUE_PATH),
        )

    return create_literal_df(
        spark,
        run_concurrently(
            spark, partial(run_feed, "orders_raw"), partial(run_feed, "orders_store")
        ),
        "feed string, total_count long, failed_total long, passed boolean, curated_rows long, revenue_rows long",
    )


def orders_etl_strict_schema(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the job in strict schema mode on every feed, and report which are rejected and which columns drifted."""
    products = read_table(spark, data_dir, "products")

    def run_feed(feed: str) -> tuple:
        root = resolve_output_path(spark, output_root, feed)
        drifted_columns = [], [], []
        try:
            run_etl(
                read_table(spark, data_dir, feed), products, root, strict_schema=True
            )
        except SchemaDriftError as error:
            drifted_columns = (
                error.drift.missing,
                error.drift.extra,
                error.drift.retyped,
            )
        normalized_names = (
            sorted(name.lower() for name in columns) for columns in drifted_columns
        )
        return (
            feed,
            *normalized_names,
            not any(drifted_columns),
            *_count_output_rows(spark, root, CURATED_PATH),
        )

    return create_literal_df(
        spark,
        run_concurrently(spark, *(partial(run_feed, feed) for feed in FEEDS)),
        "feed string, missing_columns array<string>, extra_columns array<string>, retyped_columns array<string>, "
        "accepted boolean, curated_rows long",
    )


def quality_policy_runs(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the main feed under each quality policy and compare the published and quarantined row counts."""
    orders = read_orders(spark, data_dir)

    def run_policy(policy: QualityPolicy) -> tuple:
        root = resolve_output_path(spark, output_root, policy)
        try:
            publish(orders, root, policy)
            stopped = False
        except QualityGateError:
            stopped = True
        return (
            policy.value,
            stopped,
            *_count_output_rows(spark, root, CURATED_PATH, QUARANTINE),
        )

    results = run_concurrently(
        spark, *(partial(run_policy, policy) for policy in QualityPolicy)
    )
    return create_literal_df(
        spark,
        results,
        "policy_name string, stopped boolean, published_rows long, quarantined_rows long",
    )


def orders_etl_with_policy(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    storage: str = Storage.NOWHERE,
) -> DataFrame:
    """Run the job once per policy against one output root and return each run's revenue and quarantined row count.

    A run aborted by the fail-fast policy contributes no rows.
    """
    root = resolve_output_path(spark, output_root)
    revenues = []
    raw_df = read_table(spark, data_dir, "orders_raw")
    products = read_table(spark, data_dir, "products")
    for policy in (
        QualityPolicy.FAIL_FAST,
        QualityPolicy.QUARANTINE,
        QualityPolicy.DROP,
        QualityPolicy.CONTINUE,
    ):
        with suppress(QualityGateError):
            revenue = run_etl(
                raw_df, products, root, policy=policy, storage=Storage(storage)
            )
            quarantined_count = (
                F.lit(*_count_output_rows(spark, root, QUARANTINE))
                .cast("long")
                .alias("quarantined_rows")
            )
            # Materialize now, because the next run overwrites the revenue output.
            revenues.append(
                materialize(
                    revenue.select(
                        F.lit(policy.value).alias("policy_name"), "*", quarantined_count
                    )
                )
            )
    return union_by_name(revenues)


def orders_etl_audit_trail(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the job with auditing on the legacy feed and return each rejected row with its raw values and a reason."""
    root = resolve_output_path(spark, output_root)
    legacy_df = read_table(spark, data_dir, "orders_legacy")
    products = read_table(spark, data_dir, "products")
    run_etl(legacy_df, products, root, audit=True, renames=KNOWN_RENAMES)
    return read_audit_trail(spark, root)


def orders_etl_restart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Simulate failure recovery: rerun the job over stale and partial outputs, and return each output's row count."""
    root = resolve_output_path(spark, output_root)
    raw_df = read_table(spark, data_dir, "orders_raw")
    products = read_table(spark, data_dir, "products")

    def simulate_failure() -> None:
        raise InterruptedError("stopped between the curated orders and the revenue")

    run_etl(read_table(spark, data_dir, "orders_store"), products, root)
    with suppress(InterruptedError):
        run_etl(raw_df, products, root, on_curated=simulate_failure)
    run_etl(raw_df, products, root)

    outputs = CURATED_PATH, QUARANTINE, QUALITY_REPORT_PATH, REVENUE_PATH
    counts = zip(outputs, _count_output_rows(spark, root, *outputs), strict=True)
    return create_literal_df(spark, counts, "output_name string, row_count long")


def _count_output_rows(spark: SparkSession, root: str, *outputs: str) -> list[int]:
    def count_rows(path: str) -> int:
        return spark.read.parquet(path).count() if filesystem.exists(spark, path) else 0

    return run_concurrently(
        spark, *(partial(count_rows, join_path(root, output)) for output in outputs)
    )
