"""Revenue reports built from clean orders.

Every report pre-aggregates orders by its join keys before joining lookup tables. Partial aggregation absorbs the skew
from hot products and accounts, so each key reaches the joins only a few times, regardless of the lookup size. Sums are
unrounded, and a NaN amount makes its group's sum NaN unless a report documents otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.functions.columns import finite_or_null, zero_if_null, totals
from ordersieve.functions.id_blocks import count_distinct_in_block, id_block
from ordersieve.operators.chains import resolve_chain_ends
from ordersieve.operators.joins import broadcast_if_small, fits_broadcast, join_lookup
from ordersieve.orders import COUNTRIES, clean, read_orders, with_category
from ordersieve.sources.tables import create_literal_df, read_table, union_by_name
from ordersieve.sources.workspace import materialize


def aggregate_order_totals(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``order_count`` and ``total_amount`` per group."""
    return orders.groupBy(*group_cols).agg(
        F.count("*").alias("order_count"), F.sum("amount").alias("total_amount")
    )


def revenue_by_country_category(
    product_totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up product and country totals to category level; unknown products get a null category.

    For uncleaned input, a group whose amounts are all null has a null total.
    """
    sum_exprs = (F.sum(name).alias(name) for name in ("order_count", "total_amount"))
    return (
        with_category(product_totals, products)
        .groupBy("country", "category")
        .agg(*sum_exprs)
    )


def categorize_orders(clean_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` to each order, for reports that can't pre-aggregate by product."""
    lookup = products.select("product_id", "category")
    # A lookup too large to broadcast triggers hot key detection, so materialize to avoid cleaning the orders twice.
    orders = clean_orders if fits_broadcast(lookup) else materialize(clean_orders)
    return join_lookup(orders, lookup, ["product_id"], spread_by=["order_id"])


def product_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue for every catalog product, with zeros for products without orders."""
    product_totals = aggregate_order_totals(
        clean(read_orders(spark, data_dir)), "product_id"
    )
    joined = product_totals.join(
        read_table(spark, data_dir, "products"), "product_id", "right"
    )
    return joined.select("product_id", "category", *_coalesce_totals_to_zero())


def country_product_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue for every catalog product in every country, including pairs with no sales."""
    order_totals = aggregate_order_totals(
        clean(read_orders(spark, data_dir)), "country", "product_id"
    )
    grid = read_table(spark, data_dir, "products").withColumn(
        "country", F.explode(F.lit(list(COUNTRIES)))
    )
    joined = grid.join(order_totals, ["country", "product_id"], "left")
    return joined.select(
        "country", "product_id", "category", *_coalesce_totals_to_zero()
    )


def top_customers(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Return the top customers by revenue, compared in cents so floating-point error can't change the ranking."""
    sort_cols = [F.round("total_amount", 2).desc(), F.asc("customer_id")]
    top_totals = (
        aggregate_order_totals(clean(read_orders(spark, data_dir)), "customer_id")
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    return top_totals.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*"
    )


def revenue_by_segment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, distinct customer count and revenue by customer segment and product category."""
    orders = categorize_orders(
        clean(read_orders(spark, data_dir)), read_table(spark, data_dir, "products")
    )
    segments = read_table(spark, data_dir, "customers").select("customer_id", "segment")
    order_count, total_amount = _sum_order_totals()
    return (
        aggregate_order_totals(orders, "customer_id", "category")
        .join(broadcast_if_small(segments), "customer_id", "left")
        .groupBy("segment", "category")
        .agg(order_count, F.count("*").alias("customer_count"), total_amount)
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, distinct customer count and revenue at every level of the country and category cube."""
    orders = categorize_orders(
        clean(read_orders(spark, data_dir)), read_table(spark, data_dir, "products")
    )
    level_name = F.lit(["country_category", "country", "category", "all"])[
        F.grouping_id().cast("int")
    ]
    grouping_sets = [
        ["block", *level]
        for level in (["country", "category"], ["country"], ["category"], [])
    ]
    grouped = orders.withColumn("block", id_block("customer_id")).groupingSets(
        grouping_sets, *grouping_sets[0]
    )
    block_totals = grouped.agg(
        level_name.alias("level_name"),
        F.count("*").alias("order_count"),
        count_distinct_in_block("customer_id").alias("customer_count"),
        F.sum("amount").alias("total_amount"),
    )
    # Ensure the grand total row exists even when there are no orders.
    grand_total = create_literal_df(spark, [("all",)], "level_name string")
    return (
        union_by_name([block_totals, grand_total])
        .groupBy("level_name", "country", "category")
        .agg(*totals("order_count", "customer_count", "total_amount"))
    )


def revenue_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum finite amounts by category before and after cleaning, to show the impact of invalid and duplicate rows."""
    orders = read_orders(spark, data_dir)
    amount = finite_or_null("amount")
    raw_totals = orders.groupBy("product_id").agg(
        F.count("*").alias("raw_rows"),
        F.sum(amount).alias("raw_amount"),
        F.sum(F.when(amount < 0, amount)).alias("negative_amount"),
    )
    clean_aggs = F.count("*").alias("clean_rows"), F.sum(amount).alias("clean_amount")
    clean_totals = clean(orders).groupBy("product_id").agg(*clean_aggs)
    return (
        with_category(
            union_by_name([raw_totals, clean_totals]),
            read_table(spark, data_dir, "products"),
        )
        .groupBy("category")
        .agg(
            *totals(
                "raw_rows",
                "raw_amount",
                "negative_amount",
                "clean_rows",
                "clean_amount",
            )
        )
    )


def revenue_by_merged_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer, resolving merge chains to the final account. Accounts in a cycle stay separate."""
    final_accounts = resolve_chain_ends(
        read_table(spark, data_dir, "customers"), "customer_id", "merged_into"
    )
    return (
        aggregate_order_totals(clean(read_orders(spark, data_dir)), "customer_id")
        .join(broadcast_if_small(final_accounts), "customer_id", "left")
        .groupBy(F.coalesce("merged_into", "customer_id").alias("final_customer_id"))
        .agg(F.count("*").alias("account_count"), *_sum_order_totals())
    )


def _sum_order_totals() -> list[Column]:
    return totals("order_count", "total_amount")


def _coalesce_totals_to_zero() -> list[Column]:
    return [zero_if_null(name).alias(name) for name in ("order_count", "total_amount")]
