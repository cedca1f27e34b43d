"""Analyze duplicate orders: discarded rows, conflicting versions and row count reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.columns import total
from ordersieve.functions.days import descending_timestamp_key
from ordersieve.operators.dedup import keep_lowest
from ordersieve.operators.differences import changes
from ordersieve.operators.joins import join_lookup
from ordersieve.orders import (
    ORDER_FIELDS,
    SURVIVOR_ORDER,
    is_invalid,
    is_valid,
    read_arrivals,
    read_orders,
    survivors,
)
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import ROW_TAG, with_row_tag
from ordersieve.sources.workspace import (
    Scratch,
    materialize,
    resolve_output_path,
    scratch_space,
)

DUPLICATES_PATH = "quarantine/orders_duplicate"


def find_duplicate_rows(orders: DataFrame, scratch: Scratch) -> DataFrame:
    """Filter tagged rows to those with a duplicated order id, including null, so later steps can skip unique orders."""
    duplicate_ids = scratch.store(
        orders.groupBy("order_id").count().where("count > 1").drop("count")
    )
    return join_lookup(
        orders, duplicate_ids, ["order_id"], "semi", spread_by=[ROW_TAG], null_safe=True
    ).drop(ROW_TAG)


def get_discarded_duplicates(
    duplicates: DataFrame, order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return all rows except each order's survivor (its first row by ``order_by``), with a ``same_as_survivor`` flag.

    Each row is joined to its order's survivor, because ranking with a window function would shuffle all rows of a hot
    key to one task.
    """
    tagged_df = with_row_tag(scratch.store(duplicates))
    version = F.struct(*order_by)
    survivors_df = keep_lowest(tagged_df, ["order_id"], order_by)
    survivor_lookup = scratch.store(
        survivors_df.select(
            "order_id", version.alias("survivor"), F.col(ROW_TAG).alias("survivor_tag")
        )
    )
    joined_df = join_lookup(
        tagged_df,
        survivor_lookup,
        ["order_id"],
        "inner",
        spread_by=[ROW_TAG],
        null_safe=True,
    )
    same_as_survivor = version.eqNullSafe(F.col("survivor")).alias("same_as_survivor")
    return joined_df.where(F.col(ROW_TAG) != F.col("survivor_tag")).select(
        *duplicates.columns, same_as_survivor
    )


def duplicate_orders(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the rows discarded by deduplication, flagging exact duplicates of the surviving row."""
    with scratch_space(spark) as scratch:
        duplicates = find_duplicate_rows(
            read_orders(spark, data_dir, keep=[ROW_TAG]), scratch
        )
        return overwrite(
            get_discarded_duplicates(duplicates, SURVIVOR_ORDER, scratch),
            resolve_output_path(spark, output_root, DUPLICATES_PATH),
        )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting duplicates, where the choice of survivor matters, and the fields that differ."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_fields = F.array_compact(
        F.array(*(F.when(has_conflict(name), name) for name in sorted(SURVIVOR_ORDER)))
    )
    counts = F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    with scratch_space(spark) as scratch:
        duplicates = find_duplicate_rows(
            read_orders(spark, data_dir, keep=[ROW_TAG]).where("order_id IS NOT NULL"),
            scratch,
        )
        per_order = duplicates.groupBy(*ORDER_FIELDS).count().groupBy("order_id")
        return materialize(
            per_order.agg(*counts, differing_fields.alias("differing_fields")).where(
                "version_count > 1"
            )
        )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts: raw = clean + quarantined + duplicates - quarantined duplicates.

    ``shadowed_orders`` counts orders that had a valid row but were lost because deduplication kept an invalid one.
    """
    per_order = survivors(
        read_orders(spark, data_dir),
        measures=[
            F.count("*").alias("copies"),
            F.count_if(is_invalid()).alias("invalid_copies"),
        ],
    )
    invalid_survivor = is_invalid()
    return per_order.agg(
        total("copies").alias("raw_rows"),
        F.count_if(~invalid_survivor).alias("clean_rows"),
        total("invalid_copies").alias("quarantined_rows"),
        (total("copies") - F.count("*")).alias("duplicate_rows"),
        (total("invalid_copies") - F.count_if(invalid_survivor)).alias(
            "quarantined_duplicates"
        ),
        F.count_if(
            invalid_survivor & (F.col("invalid_copies") < F.col("copies"))
        ).alias("shadowed_orders"),
    )


def latest_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid row per order. Validation runs first, so an invalid duplicate never displaces a valid row."""
    valid_df = read_arrivals(spark, data_dir).where(is_valid())
    order_by = [descending_timestamp_key("received_at"), *SURVIVOR_ORDER]
    return keep_lowest(
        valid_df, ["order_id"], order_by, [F.count("*").alias("valid_copies")]
    )


def cleaning_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated orders added or changed by keeping the latest valid row instead of the first in sort order.

    The rules can only differ for duplicated orders, so a single aggregation over those picks the survivor for each rule.
    """
    orders = read_orders(spark, data_dir, keep=["received_at", ROW_TAG]).where(
        "order_id IS NOT NULL"
    )
    valid_version = F.when(is_valid(), F.struct(*SURVIVOR_ORDER))
    latest_valid_version = F.min(
        F.when(
            is_valid(),
            F.struct(
                descending_timestamp_key("received_at"), valid_version.alias("copy")
            ),
        )
    )["copy"]
    with scratch_space(spark) as scratch:
        survivors_df = survivors(
            find_duplicate_rows(orders, scratch),
            measures=[latest_valid_version.alias("new")],
        )
        return materialize(
            changes(
                survivors_df.select("order_id", valid_version.alias("old"), "new"),
                "order_id",
            )
        )
