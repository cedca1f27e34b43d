"""Compare modified copies of a feed with the original to test checks and joins against simulated data problems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import finite_or_null, totals
from ordersieve.functions.id_blocks import count_distinct_in_block, id_block
from ordersieve.operators.alignment import align_schema
from ordersieve.operators.checks import build_check_report
from ordersieve.operators.joins import join_lookup
from ordersieve.orders import ALL_CHECKS, ORDER_SCHEMA
from ordersieve.sources.tables import ROW_TAG, union_by_name


def compare_quality(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Align two versions of a feed and compare failure counts per check; ``total_count`` comes from ``after_df``."""

    def build_report(df: DataFrame, count_column: str) -> DataFrame:
        return build_check_report(
            align_schema(df, ORDER_SCHEMA), ALL_CHECKS
        ).withColumnRenamed("failed_count", count_column)

    return (
        build_report(before_df, "failed_before")
        .drop("total_count")
        .join(build_report(after_df, "failed_after"), "check_name")
    )


def compare_category_totals(
    variants: Mapping[str, DataFrame], products: DataFrame
) -> DataFrame:
    """Compute row count, distinct customers and finite revenue by category for each uncleaned variant of a feed.

    Every row goes through the product lookup join so that skew simulations exercise it. Each variant must have a
    ``row_tag`` column.
    """
    combined_df = union_by_name(
        align_schema(df, ORDER_SCHEMA, keep=[ROW_TAG]).withColumn(
            "variant", F.lit(name)
        )
        for name, df in variants.items()
    )
    return (
        join_lookup(
            combined_df,
            products.select("product_id", "category"),
            ["product_id"],
            spread_by=[ROW_TAG],
        )
        .groupBy("variant", "category", id_block("customer_id"))
        .agg(
            F.count("*").alias("row_count"),
            count_distinct_in_block("customer_id").alias("customer_count"),
            F.sum(finite_or_null("amount")).alias("total_amount"),
        )
        .groupBy("variant", "category")
        .agg(*totals("row_count", "customer_count", "total_amount"))
    )
