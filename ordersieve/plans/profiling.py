"""Profile the raw feed to inform the choice of quality checks, keys and storage layouts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.columns import finite_or_null, is_finite, zero_if_null, total
from ordersieve.functions.days import in_date_range
from ordersieve.operators.joins import join_lookup, join_null_safe
from ordersieve.operators.profile import profile_columns
from ordersieve.operators.ranking import lower_median
from ordersieve.operators.skew import SUMMARY_TASKS
from ordersieve.orders import ID_FIELDS, clean, read_orders
from ordersieve.sources.sinks import replace_folders
from ordersieve.sources.tables import create_literal_df, read_table, union_by_name
from ordersieve.sources.workspace import materialize, resolve_output_path, scratch_space

SKETCH_PRECISION = 14
"""A HyperLogLog sketch of 2 ** 14 registers takes at most 16 KiB and has a standard error of 0.8%."""

QUANTILE_ACCURACY = 2000
"""Estimated quantiles are off by at most one 2,000th of the rows."""


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "orders_raw"
) -> DataFrame:
    """Return the null count, distinct count, top value frequency and maximum string length of every stored column."""
    return profile_columns(read_table(spark, data_dir, table))


def hot_product_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row and distinct customer counts and median and max finite amount per product, even under skew."""
    orders = read_orders(spark, data_dir).withColumn("amount", finite_or_null("amount"))
    product_stats = orders.groupBy("product_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.max("amount").alias("max_amount"),
    )
    medians = lower_median(orders, ["product_id"], "amount").withColumnRenamed(
        "amount", "median_amount"
    )
    return join_null_safe(product_stats, medians, ["product_id"], "left").select(
        "product_id", "row_count", "customer_count", "median_amount", "max_amount"
    )


def amount_outliers(spark: SparkSession, data_dir: str, factor: int = 100) -> DataFrame:
    """Return clean orders with non-finite or outlier amounts, which pass every check but distort revenue.

    An outlier is more than ``factor`` times the median of the product's positive, finite amounts.
    """
    with scratch_space(spark) as scratch:
        orders = scratch.store(clean(read_orders(spark, data_dir)))
        positive_orders = orders.where(is_finite("amount") & (F.col("amount") > 0))
        medians = lower_median(
            positive_orders, ["product_id"], "amount", scratch.store
        ).toDF("product_id", "median_amount")
        joined = join_lookup(orders, medians, ["product_id"], spread_by=["order_id"])
        return materialize(
            joined.where(
                ~is_finite("amount")
                | (F.col("amount") > F.col("median_amount") * factor)
            )
        )


def approx_key_cardinality(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Estimate distinct orders, customers and products per day and overall (reported with a null day).

    A small HyperLogLog sketch is stored per key for each requested day. Estimates come from all stored sketches, so a
    daily run only needs to read that day's orders.
    """

    def build_key_summary(key: str) -> Column:
        return F.struct(
            F.lit(key).alias("key_name"),
            F.count(key).alias("non_null_rows"),
            F.hll_sketch_agg(key, SKETCH_PRECISION).alias("sketch"),
        )

    summaries = (
        read_orders(spark, data_dir, keep=["received_day"])
        .where(in_date_range("received_day", first_day, last_day))
        .coalesce(SUMMARY_TASKS)
        .groupBy("received_day")
        .agg(F.array(*map(build_key_summary, ID_FIELDS)).alias("summaries"))
        .select(F.inline("summaries"), "received_day")
    )
    daily_sketches = replace_folders(
        summaries,
        resolve_output_path(spark, output_root, "quality/key_sketches"),
        "received_day",
    )
    all_keys = create_literal_df(
        spark, [(key,) for key in ID_FIELDS], "key_name string"
    )
    overall_sketches = (
        union_by_name([daily_sketches, all_keys])
        .groupBy("key_name")
        .agg(
            total("non_null_rows").alias("non_null_rows"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    estimate = zero_if_null(F.hll_sketch_estimate("sketch")).alias("distinct_estimate")
    return union_by_name([daily_sketches, overall_sketches]).select(
        "key_name", "received_day", "non_null_rows", estimate
    )


def approx_sort_bounds(
    spark: SparkSession, data_dir: str, ranges: int = 20
) -> DataFrame:
    """Estimate the boundaries that split the feed's finite amounts into ranges of similar row count, in one scan."""
    amounts = (
        read_orders(spark, data_dir)
        .where(is_finite("amount"))
        .select("amount")
        .coalesce(SUMMARY_TASKS)
    )
    quantiles = [i / ranges for i in range(1, ranges)]
    summary = amounts.agg(
        F.percentile_approx("amount", quantiles, QUANTILE_ACCURACY).alias("bounds"),
        F.count("*").alias("amount_count"),
    )
    return summary.select(F.posexplode("bounds"), "amount_count").selectExpr(
        "pos + 1 AS bound_no", "col AS bound_amount", "amount_count"
    )
