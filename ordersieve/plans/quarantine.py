"""Quarantine management: failure reasons, audit samples and remediation of invalid rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.functions.conversion import normalize_to_upper
from ordersieve.operators.checks import failed_checks
from ordersieve.operators.joins import (
    join_lookup,
    join_null_safe,
    prune_to_matching_keys,
)
from ordersieve.orders import (
    ARRIVAL_SCHEMA,
    ORDER_FIELDS,
    ROW_CHECKS,
    is_invalid,
    is_valid,
    read_arrivals,
    read_orders,
)
from ordersieve.plans.corrections import is_applicable, get_latest_corrections
from ordersieve.sources.arrivals import find_new_rows
from ordersieve.sources.committed import AppendTable, VersionedTable
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import (
    ROW_TAG,
    extended,
    join_path,
    read_table,
    union_by_name,
    with_row_tag,
)
from ordersieve.sources.workspace import resolve_output_path

# Alternative ISO 3166 codes for the accepted countries.
COUNTRY_ALIASES = {"USA": "US", "IND": "IN", "GB": "UK", "GBR": "UK", "CAN": "CA"}


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid row with its channel, arrival time and failed checks."""
    invalid = read_orders(spark, data_dir, keep=["channel", "received_at"]).where(
        is_invalid()
    )
    return invalid.withColumn("failed_checks", failed_checks(ROW_CHECKS))


def quarantine_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """For each check and channel, return the failure count and a uniform sample of failing rows for manual review."""
    group_keys = ["check_name", "channel"]
    failures = quarantine_reasons(spark, data_dir).withColumn(
        "check_name", F.explode("failed_checks")
    )
    counts = failures.groupBy(*group_keys).agg(F.count("*").alias("failed_count"))
    # Spark applies the rank limit in each task before the shuffle, so a full group is never shuffled to one partition.
    sample = (
        failures.withColumn("lot", F.rand(seed))
        .withColumn(
            "sample_no",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy("lot")),
        )
        .where(F.col("sample_no") <= size)
    )
    return join_null_safe(sample, counts, group_keys).select(
        *group_keys, "sample_no", "failed_count", *ORDER_FIELDS
    )


def repair_country_spelling(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Repair and write rows quarantined only for their country spelling, keeping the original in ``sent_country``.

    Trims Unicode whitespace, normalizes case and full-width letters, and maps known country aliases. There is no
    fuzzy matching.
    """
    code = normalize_to_upper("country")
    canonical_code = F.coalesce(
        *(F.when(code == alias, country) for alias, country in COUNTRY_ALIASES.items()),
        code
    )
    invalid = read_arrivals(spark, data_dir).where(is_invalid())
    repaired = invalid.withColumns(
        {"sent_country": F.col("country"), "country": canonical_code}
    ).where(is_valid())
    return overwrite(
        repaired, resolve_output_path(spark, output_root, "suggestions/repaired_orders")
    )


class Quarantine:
    """Tables holding the open and closed quarantined rows and the outcomes of each review."""

    def __init__(self, spark: SparkSession, root: str):
        outcomes_ddl = "order_id long, invalid_rows long, quarantined_since timestamp_ntz, outcome string"
        self.open = VersionedTable(spark, join_path(root, "open"), ARRIVAL_SCHEMA)
        self.closed = AppendTable(
            spark,
            join_path(root, "closed"),
            extended(ARRIVAL_SCHEMA, "outcome string"),
            "review",
        )
        self.outcomes = AppendTable(
            spark,
            join_path(root, "outcomes"),
            StructType.fromDDL(outcomes_ddl),
            "review",
        )

    def has_unfinished_review(self) -> bool:
        return self.outcomes.has(self.open.next_version())

    def admit(self, invalid: DataFrame) -> None:
        """Add invalid rows to the open table unless they are already open or closed, regardless of arrival time."""
        if self.has_unfinished_review():
            raise RuntimeError("finish the stopped review first")
        new_rows = (
            invalid
            if self.open.version() is None
            else find_new_rows(invalid, self._all_rows())
        )
        self.open.replace(
            self.open.next_version(), self.open.read().unionByName(new_rows)
        )

    def review(self, orders: DataFrame, corrections: DataFrame) -> DataFrame:
        """Close orders that were cancelled, corrected or resent with valid data, and return every order's outcome.

        Outcomes are committed first and rows are moved based on those stored outcomes, so the next run completes an
        interrupted review with the same decisions. The result includes previously closed orders.
        """
        version = self.open.next_version()
        open_rows = with_row_tag(self.open.read())
        self.outcomes.add(
            version, _compute_review_outcomes(self._all_rows(), orders, corrections)
        )
        outcomes = self.outcomes.read([version])

        resolved = outcomes.where("outcome != 'open'").select("order_id", "outcome")
        reviewed_rows = join_lookup(
            open_rows, resolved, ["order_id"], spread_by=[ROW_TAG]
        )
        self.closed.add(version, reviewed_rows.where("outcome IS NOT NULL"))
        self.open.replace(version, reviewed_rows.where("outcome IS NULL"))
        return outcomes

    def _all_rows(self) -> DataFrame:
        return self.open.read().unionByName(self.closed.read().drop("outcome"))


def quarantine_remediation(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Add the feed's new invalid rows to the quarantine, and close the entries that have been resolved."""
    orders = read_arrivals(spark, data_dir)
    corrections = read_table(spark, data_dir, "order_corrections")
    quarantine = Quarantine(
        spark, resolve_output_path(spark, output_root, "quarantine/orders_reviewed")
    )
    if quarantine.has_unfinished_review():
        quarantine.review(orders, corrections)
    quarantine.admit(orders.where(is_invalid()))
    return quarantine.review(orders, corrections)


def _compute_review_outcomes(
    quarantined: DataFrame, orders: DataFrame, corrections: DataFrame
) -> DataFrame:
    # Aggregating the union of all three inputs takes one shuffle, and partial aggregation reduces hot or null ids first.
    events = union_by_name(
        [
            quarantined.selectExpr("order_id", "received_at", "1 AS invalid"),
            prune_to_matching_keys(
                orders.where(is_valid()), quarantined, ["order_id"]
            ).selectExpr("order_id", "true AS resent"),
            get_latest_corrections(corrections.where(is_applicable())).select(
                "order_id", "is_cancel"
            ),
        ]
    )
    is_cancelled = F.max("is_cancel")
    outcome = (
        F.when(F.isnull("order_id"), "open")
        .when(is_cancelled, "cancelled")
        .when(~is_cancelled, "corrected")
        .when(F.max("resent"), "resent")
        .otherwise("open")
    )
    order_outcomes = events.groupBy("order_id").agg(
        F.count("invalid").alias("invalid_rows"),
        F.min("received_at").alias("quarantined_since"),
        outcome.alias("outcome"),
    )
    return order_outcomes.where("invalid_rows > 0")
