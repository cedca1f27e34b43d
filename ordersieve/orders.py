"""Order schema, data quality checks and deduplication rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ordersieve.operators.alignment import align_schema
from ordersieve.operators.checks import Check, CheckKind, fails_any, passes_all
from ordersieve.operators.dedup import keep_lowest
from ordersieve.operators.joins import broadcast_if_small
from ordersieve.sources.tables import (
    ROW_TAG,
    ensure_parallelism,
    read_table,
    with_row_tag,
)

# The expected order schema.
ORDER_SCHEMA = (
    StructType()
    .add("order_id", LongType())
    .add("customer_id", LongType())
    .add("product_id", LongType())
    .add("amount", DoubleType())
    .add("country", StringType())
)
ARRIVAL_SCHEMA = StructType(list(ORDER_SCHEMA)).add("received_at", TimestampNTZType())
ORDER_FIELDS = tuple(ORDER_SCHEMA.names)
ID_FIELDS = ("order_id", "customer_id", "product_id")

# The countries that the shop sells to.
COUNTRIES = ("US", "IN", "UK", "CA")

# Data quality checks, named as they appear in the quality report.
ROW_CHECKS = (
    Check("null_order_id", CheckKind.NOT_NULL, "order_id"),
    Check("null_customer_id", CheckKind.NOT_NULL, "customer_id"),
    Check("null_product_id", CheckKind.NOT_NULL, "product_id"),
    Check("null_amount", CheckKind.NOT_NULL, "amount"),
    Check("null_country", CheckKind.NOT_NULL, "country"),
    Check("negative_amount", CheckKind.NON_NEGATIVE, "amount"),
    Check("invalid_country", CheckKind.ACCEPTED_VALUES, "country", COUNTRIES),
)
DUPLICATE_CHECK = Check("duplicate_order_id", CheckKind.UNIQUE, "order_id")
ALL_CHECKS = (*ROW_CHECKS, DUPLICATE_CHECK)

# Deduplication keeps the row that sorts lowest on these columns, so conflicting amounts never overstate revenue.
SURVIVOR_ORDER = ("amount", "product_id", "customer_id", "country")

# Tabular order feeds, highest priority first, and legacy column names that some producers still use.
FEEDS = ("orders_raw", "orders_store", "orders_legacy")
KNOWN_RENAMES = {"cust_id": "customer_id"}

# A delivery is the set of rows received from one channel on one day.
DELIVERY_KEYS = ("received_day", "channel")

# Paths of the four published outputs, relative to the output root.
CURATED_PATH = "curated/orders_clean"
QUARANTINE = "quarantine/orders_invalid"
QUALITY_REPORT_PATH = "quality/dq_report"
REVENUE_PATH = "aggregates/revenue_by_country_category"


def read_orders(
    spark: SparkSession,
    data_dir: str,
    feed: str = "orders_raw",
    *,
    keep: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a feed aligned to ``ORDER_SCHEMA``. ``keep`` adds extra source columns, ``received_day`` or ``row_tag``."""
    raw_df = read_table(spark, data_dir, feed)
    if ROW_TAG in keep:
        raw_df = with_row_tag(raw_df)
    if "received_day" in keep:
        raw_df = with_received_day(raw_df)
    return align_schema(raw_df, ORDER_SCHEMA, renames=renames, keep=keep)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main feed aligned to ``ARRIVAL_SCHEMA``."""
    return read_orders(spark, data_dir, keep=["received_at"])


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON order messages with enough partitions to parse them in parallel."""
    return ensure_parallelism(read_table(spark, data_dir, "order_messages"))


def with_received_day(df: DataFrame) -> DataFrame:
    """Derive ``received_day`` from ``received_at``. An existing column is kept to preserve partition pruning."""
    if "received_day" in df.columns:
        return df
    return df.withColumn("received_day", F.col("received_at").cast("date"))


def is_valid() -> Column:
    """Return a predicate for rows that pass all row-level checks. A duplicate order ID doesn't make a row invalid."""
    return passes_all(ROW_CHECKS)


def is_invalid() -> Column:
    """Return a predicate for rows that fail any row-level check and should be quarantined."""
    return fails_any(ROW_CHECKS)


def survivors(
    orders_df: DataFrame, within: Sequence[str] = (), measures: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by order ID regardless of validity, either globally or within groups such as days."""
    return keep_lowest(orders_df, ["order_id", *within], SURVIVOR_ORDER, measures)


def clean(orders_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate, then validate. An order whose retained row is invalid is dropped even if it had valid duplicates."""
    return survivors(orders_df, within).where(is_valid())


def with_category(product_totals_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add ``category``, null for unknown products, to rows that are already aggregated by product."""
    return product_totals_df.join(
        broadcast_if_small(products_df.select("product_id", "category")),
        "product_id",
        "left",
    )
