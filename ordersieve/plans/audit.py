"""Audit trail for a batch run: the raw feed, its schema drift, and the reason each dropped row was excluded."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.columns import named
from ordersieve.operators.alignment import SchemaDrift, align_schema, detect_drift
from ordersieve.orders import ORDER_SCHEMA, SURVIVOR_ORDER, is_invalid, is_valid
from ordersieve.plans.duplicates import get_discarded_duplicates, find_duplicate_rows
from ordersieve.session import run_concurrently
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import (
    ROW_TAG,
    create_literal_df,
    join_path,
    with_row_tag,
)
from ordersieve.sources.workspace import scratch_space

# Paths of the audit outputs, relative to the output root.
ARCHIVE_PATH = "audit/feed_as_sent"
DRIFT_REPORT_PATH = "audit/schema_drift"
REJECTED_PATH = "audit/rejected_rows"
DISCARDED_PATH = "audit/discarded_duplicates"


class AuditError(RuntimeError):
    """Raised when the curated and audit trail row counts don't reconcile with the archived feed."""


class Audit:
    """Archives a feed and writes its schema drift report on construction. The run should then read from ``archive``."""

    def __init__(self, raw_df: DataFrame, root: str, renames: Mapping[str, str] | None):
        self._spark = raw_df.sparkSession
        self._root = root
        self._renames = renames
        self._drift = detect_drift(raw_df.schema, ORDER_SCHEMA, renames)
        self.archive = overwrite(raw_df, join_path(root, ARCHIVE_PATH))
        overwrite(
            _build_drift_report(self._spark, self._drift),
            join_path(root, DRIFT_REPORT_PATH),
        )

    def explain(self, curated_df: DataFrame, *, cleaned: bool) -> None:
        """Write the archived rows excluded from the curated output. Raise ``AuditError`` if row counts don't reconcile.

        ``reason`` is 'unreadable' if a type conversion nulled a value, else 'invalid', else 'duplicate'. Each converted
        column keeps its raw value in ``<name>_text``. If ``cleaned`` is False, the audit trail is empty.
        """
        raw_text_cols = {
            f"{name}_text": named(self._drift.sources[name].name).cast("string")
            for name in self._drift.retyped
        }
        raw_df = (
            with_row_tag(self.archive).withColumns(raw_text_cols).where(F.lit(cleaned))
        )
        orders_df = align_schema(
            raw_df, ORDER_SCHEMA, renames=self._renames, keep=[*raw_text_cols, ROW_TAG]
        )
        cast_failures = (
            F.when(F.isnull(name) & F.isnotnull(f"{name}_text"), "unreadable")
            for name in self._drift.retyped
        )
        rejected_df = (
            orders_df.where(is_invalid())
            .drop(ROW_TAG)
            .withColumn("reason", F.coalesce(*cast_failures, F.lit("invalid")))
        )

        def write_and_count(df: DataFrame, relative_path: str) -> int:
            return overwrite(
                df.select(*rejected_df.columns), join_path(self._root, relative_path)
            ).count()

        with scratch_space(self._spark) as scratch:
            duplicates_df = get_discarded_duplicates(
                find_duplicate_rows(orders_df, scratch),
                [*SURVIVOR_ORDER, *sorted(raw_text_cols)],
                scratch,
            )
            discarded_df = duplicates_df.where(is_valid()).withColumn(
                "reason", F.lit("duplicate")
            )
            actions = (
                curated_df.count,
                partial(write_and_count, rejected_df, REJECTED_PATH),
                partial(write_and_count, discarded_df, DISCARDED_PATH),
            )
            archived_count, *output_counts = run_concurrently(
                self._spark, self.archive.count, *actions
            )
        if archived_count != sum(output_counts):
            raise AuditError(
                f"{archived_count} rows were archived, but curated, rejected and discarded are {output_counts}"
            )


def read_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejected rows and discarded duplicates from the last audited run."""
    return spark.read.parquet(
        join_path(root, REJECTED_PATH), join_path(root, DISCARDED_PATH)
    )


def _build_drift_report(spark: SparkSession, drift: SchemaDrift) -> DataFrame:
    changes = [
        *(("renamed", old, new) for old, new in drift.renamed.items()),
        *(("converted", drift.sources[name].name, name) for name in drift.retyped),
        *(("missing", None, name) for name in drift.missing),
        *(("dropped", name, None) for name in drift.extra),
    ]
    source_types = {field.name: field.dataType.simpleString() for field in drift.actual}
    rows = [
        (change, source, source_types.get(source), expected)
        for change, source, expected in changes
    ]
    return create_literal_df(
        spark,
        rows,
        "change string, sent_column string, sent_type string, expected_column string",
    )
