"""Order joins to products, customers, coupons and other feeds, with integrity checks and join size forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.columns import finite_or_null, is_finite, zero_if_null, totals
from ordersieve.operators.join_size import compute_join_sizes
from ordersieve.operators.joins import broadcast_if_small, join_lookup
from ordersieve.operators.ranges import RangeCondition, count_in_ranges
from ordersieve.orders import clean, read_arrivals, read_orders
from ordersieve.plans.revenue import categorize_orders
from ordersieve.sources.tables import ROW_TAG, read_table, union_by_name

# The lookup table referenced by each foreign key of an order.
FOREIGN_KEYS = {"product_id": "products", "customer_id": "customers"}

# The tables that analysts join to the main feed, and their join keys.
COMMON_JOINS = {
    "products": "product_id",
    "orders_store": "product_id",
    "customers": "customer_id",
    "order_corrections": "order_id",
}

AMOUNT_TOLERANCE = 0.005


def orders_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean orders with their product category, or null if the product is unknown."""
    return categorize_orders(
        clean(read_orders(spark, data_dir)), read_table(spark, data_dir, "products")
    )


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join raw orders to customer details. Both tables may be large and skewed."""
    orders = read_orders(spark, data_dir, keep=[ROW_TAG]).select(
        "order_id", "customer_id", "amount", ROW_TAG
    )
    customers = read_table(spark, data_dir, "customers").select(
        "customer_id", "segment", "home_country", "address"
    )
    joinable_orders = orders.where("customer_id IS NOT NULL")
    return join_lookup(
        joinable_orders, customers, ["customer_id"], "inner", spread_by=[ROW_TAG]
    ).drop(ROW_TAG)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and customer ids missing from the lookup tables, with row counts and first and last seen times."""
    orders = read_arrivals(spark, data_dir)

    def find_orphan_keys(key: str, lookup_table: str) -> DataFrame:
        key_stats = (
            orders.where(F.isnotnull(key))
            .groupBy(key)
            .agg(
                F.count("*").alias("row_count"),
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
            )
        )
        unmatched = key_stats.join(
            broadcast_if_small(read_table(spark, data_dir, lookup_table).select(key)),
            key,
            "anti",
        )
        return unmatched.select(F.lit(key).alias("key_name"), "*").withColumnRenamed(
            key, "key_value"
        )

    return union_by_name(
        find_orphan_keys(key, lookup_table)
        for key, lookup_table in FOREIGN_KEYS.items()
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the main feed with the legacy export by comparing each order's minimum finite amount."""

    def aggregate_feed(name: str) -> DataFrame:
        orders = read_orders(spark, data_dir, f"orders_{name}").where(
            "order_id IS NOT NULL"
        )
        return orders.groupBy("order_id").agg(
            F.count("*").alias(f"{name}_rows"),
            F.min(finite_or_null("amount")).alias(f"{name}_amount"),
        )

    raw_amount = F.col("raw_amount")
    legacy_amount = F.col("legacy_amount")
    status = (
        F.when(F.isnull("legacy_rows"), "raw_only")
        .when(F.isnull("raw_rows"), "legacy_only")
        .when(
            raw_amount.eqNullSafe(legacy_amount)
            | (F.abs(raw_amount - legacy_amount) < AMOUNT_TOLERANCE),
            "match",
        )
        .otherwise("mismatch")
    )
    joined = aggregate_feed("raw").join(aggregate_feed("legacy"), "order_id", "full")
    row_counts = (
        zero_if_null(name).alias(name) for name in ("raw_rows", "legacy_rows")
    )
    return joined.select(
        "order_id", *row_counts, raw_amount, legacy_amount, status.alias("status")
    )


def coupon_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each coupon, count eligible rows, valid redemptions and redemptions that violate its terms.

    Rows without an order time or a finite amount can't be evaluated and are excluded.
    """
    coupons = read_table(spark, data_dir, "coupons")
    orders = read_orders(spark, data_dir, keep=["coupon_code", "ordered_at", ROW_TAG])
    orders = orders.where(F.isnotnull("ordered_at") & is_finite("amount"))

    eligible_counts = count_in_ranges(
        orders.select("ordered_at", "amount", ROW_TAG),
        coupons,
        "coupon_code",
        [
            RangeCondition("ordered_at", "valid_from", "valid_to"),
            RangeCondition("amount", "min_amount"),
        ],
        spread_by=ROW_TAG,
    )
    violates_terms = F.expr(
        "(ordered_at < valid_from OR ordered_at >= valid_to OR amount < min_amount) IS TRUE"
    )
    redemption_counts = (
        join_lookup(
            orders.where("coupon_code IS NOT NULL"),
            coupons,
            ["coupon_code"],
            "inner",
            spread_by=[ROW_TAG],
        )
        .groupBy("coupon_code")
        .agg(
            F.count_if(~violates_terms).alias("redeemed_rows"),
            F.count_if(violates_terms).alias("misused_rows"),
        )
    )
    return (
        union_by_name(
            [
                eligible_counts.withColumnRenamed("row_count", "eligible_rows"),
                redemption_counts,
            ]
        )
        .groupBy("coupon_code")
        .agg(*totals("eligible_rows", "redeemed_rows", "misused_rows"))
    )


def join_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute output row counts per join type for the main feed's common joins, without running those joins."""
    orders = read_orders(spark, data_dir)
    return union_by_name(
        compute_join_sizes(orders, read_table(spark, data_dir, table), key).select(
            F.lit(table).alias("right_table"), "*"
        )
        for table, key in COMMON_JOINS.items()
    )
