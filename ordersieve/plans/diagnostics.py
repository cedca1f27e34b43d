"""Diagnose data skew and straggler tasks with reports on partition sizes and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.functions.columns import hash_partition, row_bytes, totals
from ordersieve.operators.joins import fits_broadcast, join_lookup
from ordersieve.operators.skew import (
    get_top_key_values,
    find_hot_keys,
    unpivot_keys,
    compute_partition_balance,
    partition_histogram,
)
from ordersieve.orders import ID_FIELDS, clean, read_orders
from ordersieve.plans.etl import DEFAULT_PARTITIONS
from ordersieve.session import overridden, shuffle_partitions
from ordersieve.sources.tables import ROW_TAG, create_literal_df, read_table

_SHUFFLE_JOIN_STRATEGIES = ("merge", "shuffle_hash")

# AQE would coalesce and split partitions, masking the row distribution that a join produces.
_FIXED_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def input_partition_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share of total rows for each partition of the cleaned orders."""
    histogram_df = partition_histogram(clean(read_orders(spark, data_dir)))
    global_window = (
        Window.partitionBy()
    )  # Safe: the histogram has only one row per partition
    return histogram_df.withColumns(
        {
            "partition_count": F.count("*").over(global_window).cast("int"),
            "row_share": F.col("row_count") / F.sum("row_count").over(global_window),
        }
    ).orderBy("partition_id")


def product_partition_histogram(
    spark: SparkSession, data_dir: str, num_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Return order and product counts per partition when the clean orders are repartitioned by product.

    The result matches ``repartition(num_partitions, "product_id")``, but only aggregated counts are shuffled, so the
    job isn't affected by the skew it measures.
    """
    product_counts_df = (
        clean(read_orders(spark, data_dir)).groupBy("product_id").count()
    )
    return product_counts_df.groupBy(
        hash_partition("product_id", num_partitions).alias("partition_id")
    ).agg(F.sum("count").alias("row_count"), F.count("*").alias("product_count"))


def key_skew_report(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the most frequent values of each join and grouping key, with exact counts."""
    return get_top_key_values(
        read_orders(spark, data_dir), ID_FIELDS, top_n
    ).sortWithinPartitions("key_name", "rank_no")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share_threshold: float = 0.005
) -> DataFrame:
    """Find the key values whose share of rows exceeds ``share_threshold``, without shuffling the keys."""
    hot_keys_df = find_hot_keys(
        read_orders(spark, data_dir), ID_FIELDS, share_threshold
    )
    return hot_keys_df.select(
        "key_name", "key_value", F.col("row_count").alias("estimated_rows")
    )


def partition_key_comparison(
    spark: SparkSession,
    data_dir: str,
    partition_counts: Sequence[int] = (8, 16, 20, 40),
) -> DataFrame:
    """Compare candidate partition keys and partition counts by how evenly they would distribute rows."""
    return compute_partition_balance(
        read_orders(spark, data_dir), ID_FIELDS, partition_counts
    )


def partition_count_advice(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = 128 * 2**20,
    min_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Recommend a partition count and salt factor for repartitioning the raw feed by each key.

    Sizes are measured in bytes, since a remark can make one row a thousand times larger than another. ``salts`` is the
    number of salt buckets needed for the largest key group to fit an average partition. If it exceeds 1, adding
    partitions or executors won't speed up the slowest task.
    """
    raw_df = read_table(spark, data_dir, "orders_raw")
    row_sizes_df = unpivot_keys(
        raw_df.withColumn("row_bytes", row_bytes(raw_df.schema)), ID_FIELDS, "row_bytes"
    )
    group_sizes_df = row_sizes_df.groupBy("key_name", "key_value").agg(
        F.sum("row_bytes").alias("bytes")
    )
    total_bytes = F.sum("bytes")
    max_group_bytes = F.max("bytes")
    num_partitions = F.greatest(
        F.ceil(total_bytes / target_bytes), F.lit(min_partitions)
    )
    return group_sizes_df.groupBy("key_name").agg(
        total_bytes.alias("total_bytes"),
        max_group_bytes.alias("heaviest_value_bytes"),
        num_partitions.alias("partition_count"),
        F.ceil(max_group_bytes / total_bytes * num_partitions).alias("salts"),
    )


def join_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw orders to customers with each join strategy and compare task skew. All produce the same rows.

    'automatic' broadcasts the customers table if it is small enough; the other two always shuffle and salt hot keys.
    ``executed_as`` is the strategy that ran, and ``row_checksum`` matches when the joined rows are identical.
    ``skew_ratio`` is the maximum row count per task divided by the mean, including empty tasks. For shuffle joins,
    ``unsalted_skew_ratio`` is the same ratio without salting.
    """
    orders_df = read_orders(spark, data_dir, keep=[ROW_TAG])
    customers_df = read_table(spark, data_dir, "customers").select(
        "customer_id", "segment", F.lit(True).alias("known")
    )
    num_partitions = shuffle_partitions(spark)
    unsalted_skew_ratio = (
        compute_partition_balance(orders_df, ["customer_id"], [num_partitions])
        .first()
        .skew_ratio
    )

    def measure_join(strategy: str) -> tuple:
        if strategy == "broadcast":
            joined_df = orders_df.join(F.broadcast(customers_df), "customer_id", "left")
            task_count = orders_df.rdd.getNumPartitions()
        else:
            joined_df = join_lookup(
                orders_df,
                customers_df,
                ["customer_id"],
                spread_by=[ROW_TAG],
                strategy=strategy,
            )
            task_count = num_partitions
        checksum_expr = F.bit_xor(
            F.xxhash64(*orders_df.columns, "segment", "known")
        ).alias("checksum")
        count_exprs = F.count("*").alias("rows"), F.count("known").alias("known")
        task_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            *count_exprs, checksum_expr
        )
        row_count, matched_count, checksum, max_task_rows = task_stats_df.agg(
            *totals("rows", "known"), F.bit_xor("checksum"), F.max("rows")
        ).first()
        skew_ratio = max_task_rows * task_count / row_count if row_count else None
        return (
            row_count,
            matched_count,
            checksum,
            strategy,
            task_count,
            skew_ratio,
            None if strategy == "broadcast" else unsalted_skew_ratio,
        )

    strategies = {
        "automatic": "broadcast" if fits_broadcast(customers_df) else "merge"
    } | {name: name for name in _SHUFFLE_JOIN_STRATEGIES}
    with overridden(spark, _FIXED_PARTITION_SETTINGS):
        metrics = {
            strategy: measure_join(strategy) for strategy in set(strategies.values())
        }
    return create_literal_df(
        spark,
        [(name, *metrics[strategy]) for name, strategy in strategies.items()],
        "strategy string, joined_rows long, matched_rows long, row_checksum long, executed_as string, "
        "task_count long, skew_ratio double, unsalted_skew_ratio double",
    )
