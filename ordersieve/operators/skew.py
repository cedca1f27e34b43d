"""Detect hot keys and skewed partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.columns import hash_partition, isin_integers, total
from ordersieve.sources.tables import create_literal_df, union_by_name

MIN_HOT_KEY_SHARE = 0.001
"""Keys below this share of the rows are left to Spark's adaptive skew handling, so at most 2,000 keys count as hot."""

SUMMARY_TASKS = 8192
"""Maximum number of tasks for a scan that builds sketches, since a single task has to merge them all."""


def unpivot_keys(df: DataFrame, keys: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot the key columns into ``key_name`` and ``key_value`` rows, so that one scan covers all keys."""
    return df.unpivot(list(id_cols), list(keys), "key_name", "key_value")


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> dict[str, dict[int, float]]:
    """For each integer column, map the non-null values that may exceed ``min_share`` of the rows to estimated shares.

    A single scan builds a fixed-size frequent items sketch, so the keys are never shuffled. There are no false
    negatives, shares are overestimated by at most ``min_share / 3``, and at most ``2 / min_share`` values are returned
    per column.
    """
    top_k = math.ceil(2 / min_share)
    sketches = (
        F.call_function("approx_top_k", key, F.lit(top_k), F.lit(4 * top_k))
        for key in keys
    )
    row_count, *frequent_items = (
        df.select(*keys).coalesce(SUMMARY_TASKS).agg(F.count("*"), *sketches).first()
    )
    return {
        key: {
            value: count / row_count
            for value, count in counts
            if value is not None and count > min_share * row_count
        }
        for key, counts in zip(keys, frequent_items, strict=True)
    }


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Find the values of integer columns, including null, that account for more than ``min_share`` of the rows.

    Returns ``key_name``, ``key_value``, the exact ``row_count`` and ``row_share``, in fewer than ``1 / min_share`` rows
    per key. A second scan counts only the candidates returned by ``estimate_hot_keys``.
    """
    candidates = F.array(
        *(
            F.struct(
                F.lit(key).alias("key_name"),
                F.when(isin_integers(key, values), F.col(key)).alias("key_value"),
                F.isnull(key).alias("is_null"),
            )
            for key, values in estimate_hot_keys(df, keys, min_share).items()
        )
    )
    counts = (
        df.select(F.inline(candidates))
        .groupBy("key_name", "key_value", "is_null")
        .count()
    )
    return (
        counts.withColumn(
            "row_share",
            F.col("count") / F.sum("count").over(Window.partitionBy("key_name")),
        )
        .where(
            (F.col("key_value").isNotNull() | F.col("is_null"))
            & (F.col("row_share") > min_share)
        )
        .select("key_name", "key_value", F.col("count").alias("row_count"), "row_share")
    )


def get_top_key_values(df: DataFrame, keys: Sequence[str], top_k: int) -> DataFrame:
    """Return each key's ``top_k`` most frequent values, with their row share and its ratio to the mean share.

    Each key column is read separately and shuffled once. The top values are selected without a full sort of the counts.
    """
    order_by = F.desc("row_count"), F.asc_nulls_last("key_value")
    top_values, key_totals = [], []
    for key in keys:
        key_name = F.lit(key).alias("key_name")
        counts = df.groupBy(F.col(key).alias("key_value")).agg(
            F.count("*").alias("row_count")
        )
        top_values.append(counts.orderBy(*order_by).limit(top_k).select(key_name, "*"))
        key_totals.append(
            counts.agg(
                key_name,
                F.sum("row_count").alias("rows"),
                F.count("*").alias("distinct_values"),
            )
        )
    # These windows stay small: each holds only a key's top values and one row of totals.
    key_window = Window.partitionBy("key_name")
    ranked = union_by_name([*top_values, *key_totals]).withColumns(
        {
            "rank_no": F.row_number().over(key_window.orderBy(*order_by)),
            "rows": F.max("rows").over(key_window),
            "distinct_values": F.max("distinct_values").over(key_window),
        }
    )
    share = F.col("row_count") / F.col("rows")
    return ranked.where("row_count IS NOT NULL").select(
        "key_name",
        "rank_no",
        "key_value",
        "row_count",
        share.alias("row_share"),
        (share * F.col("distinct_values")).alias("times_mean"),
    )


def partition_histogram(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``partition_id`` and ``row_count`` for each non-empty partition under the current partitioning.

    For an aggregated DataFrame, ``weight`` names the column holding the number of source rows each row represents.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    return (
        df.withColumn("partition_id", F.spark_partition_id())
        .groupBy("partition_id")
        .agg(row_count.alias("row_count"))
    )


def compute_partition_balance(
    df: DataFrame, keys: Sequence[str], partition_counts: Sequence[int]
) -> DataFrame:
    """Compute the hash partition skew for each key and partition count, without repartitioning the data.

    Rows are counted once per key, by hash modulo the least common multiple of the partition counts. The distribution
    for each partition count is derived from those counts.
    """
    residues = (
        unpivot_keys(df, keys)
        .groupBy(
            "key_name",
            hash_partition("key_value", math.lcm(*partition_counts)).alias("residue"),
        )
        .agg(F.count("*").alias("rows"))
    )
    zero_counts = create_literal_df(
        df.sparkSession, [(key, 0, 0) for key in keys], residues.schema
    )
    partitions = (
        residues.union(zero_counts)
        .withColumn("partition_count", F.explode(F.lit(list(partition_counts))))
        .groupBy(
            "key_name", "partition_count", F.col("residue") % F.col("partition_count")
        )
        .agg(F.sum("rows").alias("rows"))
    )
    non_empty_count = F.count_if(F.col("rows") > 0)
    return partitions.groupBy("key_name", "partition_count").agg(
        non_empty_count.cast("int").alias("used_partitions"),
        F.when(non_empty_count == F.col("partition_count"), F.min("rows"))
        .otherwise(0)
        .alias("min_rows"),
        F.max("rows").alias("max_rows"),
        F.try_divide(F.max("rows") * F.col("partition_count"), total("rows")).alias(
            "skew_ratio"
        ),
    )
