"""End-to-end batch ETL from a raw feed to curated orders, quarantine, quality report and revenue."""

import logging
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from enum import StrEnum

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordersieve.operators.alignment import align_schema
from ordersieve.operators.skew import partition_histogram
from ordersieve.orders import KNOWN_RENAMES, ORDER_SCHEMA, REVENUE_PATH
from ordersieve.plans.audit import Audit
from ordersieve.plans.revenue import aggregate_order_totals, revenue_by_country_category
from ordersieve.plans.screening import QualityPolicy, publish
from ordersieve.session import cached, run_concurrently
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import join_path, read_table
from ordersieve.sources.workspace import resolve_output_path

log = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 20
PARTITIONS_PER_LOG_LINE = 200


class Storage(StrEnum):
    """Storage level for caching the aligned orders. Does not affect the outputs."""

    NOWHERE = "nowhere"
    """Skip caching and re-read the feed, which is the cheapest option for Parquet."""
    MEMORY = "memory"
    DISK = "disk"
    BOTH = "both"


_STORAGE_LEVELS = {
    Storage.MEMORY: StorageLevel.MEMORY_ONLY,
    Storage.DISK: StorageLevel.DISK_ONLY,
    Storage.BOTH: StorageLevel.MEMORY_AND_DISK,
}


def run_etl(
    raw_df: DataFrame,
    products: DataFrame,
    output_root: str,
    partitions: int = DEFAULT_PARTITIONS,
    fail_fast: bool = False,
    *,
    policy: QualityPolicy = QualityPolicy.QUARANTINE,
    storage: Storage = Storage.NOWHERE,
    audit: bool = False,
    strict_schema: bool = False,
    renames: Mapping[str, str] | None = None,
    on_curated: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Overwrite all four outputs under ``output_root`` and return the stored revenue.

    Each output is fully overwritten, so rerunning the job recovers from a partial run. Revenue is computed from the
    stored curated orders, so the two are always consistent.

    :param partitions: number of partitions when repartitioning by product for the lookup join. Orders are
        pre-aggregated before the shuffle, so a hot product can't overload a task.
    :param fail_fast: use the fail-fast policy: if any check fails, write only the report and raise ``QualityGateError``.
    :param policy: how to handle rows that fail a check.
    :param storage: where to cache the aligned orders, if the feed is expensive to read.
    :param audit: also write the raw feed, its schema drift, and every rejected row with its rejection reason.
    :param strict_schema: if the feed doesn't match the expected schema, write nothing and raise ``SchemaDriftError``.
    :param renames: mapping from legacy column names to expected column names.
    :param on_curated: called after the orders are published and before revenue is written, e.g. to trigger consumers.
    """
    orders = align_schema(raw_df, ORDER_SCHEMA, renames=renames, strict=strict_schema)
    policy = QualityPolicy.FAIL_FAST if fail_fast else QualityPolicy(policy)
    storage_level = _STORAGE_LEVELS.get(Storage(storage))
    if audit:
        audit_trail = Audit(raw_df, output_root, renames)
        orders = align_schema(audit_trail.archive, ORDER_SCHEMA, renames=renames)
    with cached(orders, storage_level) if storage_level else nullcontext():
        curated_df = publish(orders, output_root, policy)
    if audit:
        audit_trail.explain(curated_df, cleaned=policy != QualityPolicy.CONTINUE)
    on_curated()
    with cached(
        aggregate_order_totals(curated_df, "product_id", "country").repartition(
            partitions, "product_id"
        )
    ) as repartitioned_df:
        revenue = revenue_by_country_category(repartitioned_df, products).orderBy(
            F.desc("total_amount")
        )
        stored_df, histogram_before, histogram_after = run_concurrently(
            raw_df.sparkSession,
            lambda: overwrite(revenue, join_path(output_root, REVENUE_PATH)),
            partition_histogram(curated_df).collect,
            partition_histogram(repartitioned_df, weight="order_count").collect,
        )
    _log_partitions("before regrouping", histogram_before)
    _log_partitions("after regrouping by product_id", histogram_after)
    return stored_df


def orders_etl(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the ETL job on the main feed and return revenue by country and category."""
    raw_df = read_table(spark, data_dir, "orders_raw")
    products = read_table(spark, data_dir, "products")
    return run_etl(raw_df, products, resolve_output_path(spark, output_root))


def orders_etl_drifted_feed(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    renames: Mapping[str, str] = KNOWN_RENAMES,
) -> DataFrame:
    """Run the ETL job on the legacy feed, which has renamed, retyped and extra columns."""
    legacy_df = read_table(spark, data_dir, "orders_legacy")
    products = read_table(spark, data_dir, "products")
    return run_etl(
        legacy_df, products, resolve_output_path(spark, output_root), renames=renames
    )


def _log_partitions(label: str, histogram: list[Row]) -> None:
    counts = sorted(histogram)
    for offset in range(0, max(len(counts), 1), PARTITIONS_PER_LOG_LINE):
        chunk = dict(counts[offset : offset + PARTITIONS_PER_LOG_LINE])
        log.info("clean orders in %d partitions %s: %s", len(counts), label, chunk)
