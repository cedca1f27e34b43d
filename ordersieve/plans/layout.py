"""Write orders with the partitioning, file sizes and sort order that downstream readers need."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.functions.columns import hash_partition, isin_null_safe, totals
from ordersieve.operators.balance import with_balanced_partition
from ordersieve.operators.bucketing import store_bucketed_pair
from ordersieve.operators.joins import join_lookup
from ordersieve.operators.packing import compact, get_partition_stats, write_packed
from ordersieve.operators.ranking import with_rank
from ordersieve.orders import DELIVERY_KEYS, clean, read_orders, with_received_day
from ordersieve.plans.etl import DEFAULT_PARTITIONS
from ordersieve.session import shuffle_partitions
from ordersieve.sources.arrivals import find_new_rows
from ordersieve.sources.committed import PartitionedTable
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import (
    ROW_TAG,
    create_literal_df,
    join_path,
    read_table,
    union_by_name,
    with_row_tag,
)
from ordersieve.sources.workspace import (
    Scratch,
    resolve_output_path,
    scratch_space,
    staged,
)


def ranked_orders_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export all clean orders ranked by descending amount. The output is globally sorted across files."""
    with scratch_space(spark) as scratch:
        ranked = with_rank(
            clean(read_orders(spark, data_dir)),
            [F.desc("amount"), F.asc("order_id")],
            scratch=scratch,
        )
        return overwrite(
            ranked, resolve_output_path(spark, output_root, "exports/orders_ranked")
        )


def skew_balanced_partitions(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Write raw orders to evenly sized partitions by product, and return row counts per partition and product."""
    orders = read_orders(spark, data_dir, keep=[ROW_TAG])
    balanced = with_balanced_partition(
        orders, "product_id", partitions, spread_by=ROW_TAG
    ).drop(ROW_TAG)
    written = overwrite(
        balanced,
        resolve_output_path(spark, output_root, "layouts/orders_by_product"),
        "partition_id",
    )
    return written.groupBy("partition_id", "product_id").agg(
        F.count("*").alias("row_count")
    )


def customer_aligned_tables(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Write orders and customers co-bucketed by customer id, and return row and match counts per bucket."""
    root = resolve_output_path(spark, output_root, "layouts")
    pair = store_bucketed_pair(
        read_orders(spark, data_dir),
        read_table(spark, data_dir, "customers"),
        "customer_id",
        partitions,
        join_path(root, "orders_by_customer"),
        join_path(root, "customers_by_customer"),
    )
    dfs_by_metric = {
        "order_rows": pair.facts,
        "customer_rows": pair.lookup,
        "matched_rows": pair.join("semi"),
    }
    all_buckets = create_literal_df(
        spark, [(bucket,) for bucket in range(partitions)], "partition_id int"
    )
    indicators = (
        df.select("partition_id", F.lit(1).alias(name))
        for name, df in dfs_by_metric.items()
    )
    return (
        union_by_name([all_buckets, *indicators])
        .groupBy("partition_id")
        .agg(*totals(*dfs_by_metric))
    )


def sized_output_files(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_rows: int = 100_000,
) -> DataFrame:
    """Write clean orders partitioned by country in as few files as ``max_rows`` allows, and return file statistics."""
    output_path = resolve_output_path(spark, output_root, "layouts/orders_by_country")
    # Staging the rows from their current partitions numbers them without a shuffle, so packing needs only one shuffle.
    with staged(clean(read_orders(spark, data_dir)), "country") as staged_orders:
        return get_partition_stats(
            write_packed(staged_orders, output_path, "country", max_rows), "country"
        )


def compact_small_files(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Land the raw feed as delivered, one file per day and channel, then compact each daily partition.

    Partitions with new rows since the last load are rewritten with their existing and new rows. Others are untouched.
    """
    raw = with_received_day(read_table(spark, data_dir, "orders_raw"))
    table = PartitionedTable(
        spark,
        resolve_output_path(spark, output_root, "raw/orders_landed"),
        raw.schema,
        "received_day",
    )
    with scratch_space(spark) as scratch:
        if table.version() is not None:
            new_rows = scratch.store(find_new_rows(raw, table.read()))
            affected_days = [
                day for (day,) in new_rows.select("received_day").distinct().collect()
            ]
            raw = scratch.store(
                new_rows.unionByName(
                    table.read().where(isin_null_safe("received_day", affected_days))
                )
            )
        _write_deliveries(raw, table, scratch)
    return compact(table, max_rows)


def _write_deliveries(
    raw: DataFrame, table: PartitionedTable, scratch: Scratch
) -> None:
    day_window = Window.partitionBy("received_day").orderBy("channel")
    files = scratch.store(
        raw.select(*DELIVERY_KEYS)
        .distinct()
        .withColumn("_file_no", F.row_number().over(day_window))
    )
    (max_files_per_day,) = files.agg(F.max("_file_no")).first()
    if not max_files_per_day:
        return
    # A task writes one file per day in its input, so each of a day's deliveries must go to a different task.
    num_tasks = max(shuffle_partitions(raw.sparkSession), max_files_per_day)
    version = table.next_version()
    (
        join_lookup(
            with_row_tag(raw), files, DELIVERY_KEYS, spread_by=[ROW_TAG], null_safe=True
        )
        .repartitionById(
            num_tasks,
            (hash_partition("received_day", num_tasks) + F.col("_file_no")) % num_tasks,
        )
        .drop("_file_no", ROW_TAG)
        .write.partitionBy("received_day")
        .parquet(table.versions.folder(version), mode="overwrite")
    )
    table.versions.commit(version)
