"""Generate a synthetic order feed of any size, for testing a cluster or configuration without real data.

Every value is derived from the order ID, so the feed is deterministic across runs and partition counts.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Feed size presets, in rows.
FEED_SIZES = {"small": 100_000, "medium": 1_000_000, "large": 5_000_000}

# Value ranges and distributions for the feed and its product lookup table.
NUM_CUSTOMERS = 100_000
NUM_PRODUCTS = 1000
NUM_CATEGORIES = 10
NUM_COUPONS = 5
MAX_AMOUNT = 500
COUNTRY_SHARES = {"US": 0.70, "IN": 0.255, "UK": 0.04275, "CA": 0.00225}
HOT_PRODUCT_ID = 1
HOT_PRODUCT_PERCENT = 55

# Injected defects as (column, modulus, invalid value). Each applies to the order IDs divisible by its modulus.
DEFECTS = (
    ("amount", 997, "-abs(amount)"),
    ("customer_id", 1237, "NULL"),
    ("country", 2089, "'UNKNOWN'"),
)


def generate_orders(
    spark: SparkSession,
    num_rows: int,
    *,
    skew: bool = True,
    drift: bool = True,
    defects: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Generate orders with IDs from 0. ``skew`` makes one product a hot key; ``drift`` adds an unexpected column."""

    def hash_to_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed} {salt}"), "id"), F.lit(upper_bound))

    def hash_to_fraction(salt: str) -> Column:
        return (hash_to_int(salt, 2**52) + 0.5) / 2**52

    product_id = hash_to_int("product", NUM_PRODUCTS)
    if skew:
        product_id = F.when(
            hash_to_int("skew", 100) < HOT_PRODUCT_PERCENT, HOT_PRODUCT_ID
        ).otherwise(product_id)
    *country_cutoffs, _ = accumulate(COUNTRY_SHARES.values())
    country = F.lit(list(COUNTRY_SHARES))[
        sum(
            (hash_to_fraction("country") >= cutoff).cast("int")
            for cutoff in country_cutoffs
        )
    ]
    columns = {
        "order_id": F.col("id"),
        "customer_id": hash_to_int("customer", NUM_CUSTOMERS),
        "product_id": product_id,
        "amount": hash_to_fraction("amount") * MAX_AMOUNT,
        "country": country,
    }
    if drift:
        columns["coupon_code"] = F.format_string("CPN_%d", F.col("id") % NUM_COUPONS)
    orders_df = spark.range(num_rows).withColumns(columns).drop("id")
    return inject_defects(orders_df) if defects else orders_df


def generate_products(spark: SparkSession) -> DataFrame:
    """Generate the product lookup table for the synthetic orders."""
    return spark.range(NUM_PRODUCTS).selectExpr(
        "id AS product_id", f"'category_' || (id % {NUM_CATEGORIES}) AS category"
    )


def inject_defects(orders_df: DataFrame) -> DataFrame:
    """Inject invalid values at known order IDs, so the expected quality report can be computed in advance."""
    return orders_df.withColumns(
        {
            column: F.expr(f"if(order_id % {modulus} = 0, {bad_value}, {column})")
            for column, modulus, bad_value in DEFECTS
        }
    )
