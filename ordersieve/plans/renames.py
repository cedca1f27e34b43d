"""Detect renamed fields, which otherwise appear only as one missing and one unexpected column."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from ordersieve.functions.columns import folded, named, total
from ordersieve.functions.conversion import parse_text
from ordersieve.functions.json_fields import json_text, with_json_fields
from ordersieve.orders import ORDER_FIELDS, ORDER_SCHEMA, read_messages, read_orders
from ordersieve.sources.tables import read_table, union_by_name
from ordersieve.sources.text_feeds import explode_csv_lines, with_csv_header
from ordersieve.sources.workspace import materialize

# Score weights. Values seen in the main feed alone, or a similar name with plausible values, reach the threshold.
EVIDENCE_WEIGHTS = {
    "name_similarity": 0.4,
    "plausible_share": 0.2,
    "familiar_share": 0.4,
}
MIN_SUGGESTION_SCORE = 0.55

_CANDIDATE_KEYS = ["feed", "field_name", "expected_column"]


def suggest_field_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unexpected field against each expected column that is missing from the same records.

    ``value_count`` counts the field's values in those records. ``plausible_share`` is the fraction that parse as the
    column's type and fall within its length range in the main feed; ``familiar_share`` is the fraction found there.
    ``suggested`` marks each field's best match if its ``score`` meets the threshold, and ``build_rename_map`` converts
    these rows to a mapping for the jobs. Names that differ only in case need no rename and aren't listed.
    """
    candidates_by_feed = {
        "orders_legacy": _extract_table_candidates(
            read_table(spark, data_dir, "orders_legacy")
        ),
        "order_messages": _extract_json_candidates(read_messages(spark, data_dir)),
        "order_files": _extract_csv_candidates(
            read_table(spark, data_dir, "order_files")
        ),
    }
    candidates = union_by_name(
        df.withColumn("feed", F.lit(feed)) for feed, df in candidates_by_feed.items()
    )
    value_counts = materialize(_count_candidate_values(candidates))
    columns = [
        name for (name,) in value_counts.select("expected_column").distinct().collect()
    ]
    reference_values = _get_reference_values(read_orders(spark, data_dir), columns)
    length_bounds = reference_values.groupBy("expected_column").agg(
        F.min(F.length("value")).alias("shortest"),
        F.max(F.length("value")).alias("longest"),
    )

    def compute_share(condition: Column) -> Column:
        return total(F.when(condition, F.col("count"))) / F.sum("count")

    scores = (
        value_counts.join(
            reference_values.distinct().withColumn("familiar", F.lit(True)),
            ["expected_column", "value"],
            "left",
        )
        .join(
            F.broadcast(length_bounds), "expected_column", "left"
        )  # at most one row per expected column
        .groupBy(*_CANDIDATE_KEYS)
        .agg(
            F.sum("count").alias("value_count"),
            _similarity("field_name", "expected_column").alias("name_similarity"),
            compute_share(
                F.length("value").between(F.col("shortest"), F.col("longest"))
            ).alias("plausible_share"),
            compute_share(F.col("familiar")).alias("familiar_share"),
        )
        .withColumn(
            "score",
            sum(F.col(name) * weight for name, weight in EVIDENCE_WEIGHTS.items()),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("feed", "field_name").orderBy(
            F.desc("score"), "expected_column"
        )
    )
    return scores.withColumn(
        "suggested", (rank == 1) & (F.col("score") >= MIN_SUGGESTION_SCORE)
    )


def build_rename_map(suggestions: DataFrame, feed: str) -> dict[str, str]:
    """Return a feed's suggested renames as the field-to-column mapping used by schema alignment and ingestion."""
    feed_renames = suggestions.where(F.col("suggested") & (F.col("feed") == feed))
    return dict(feed_renames.select("field_name", "expected_column").collect())


def _extract_table_candidates(df: DataFrame) -> DataFrame:
    atomic_columns = (
        named(field.name) if isinstance(field.dataType, AtomicType) else F.lit(None)
        for field in df.schema
    )
    string_values = F.array(*(column.cast("string") for column in atomic_columns))
    return _build_rename_candidates(
        df.select(F.lit(df.columns).alias("names"), string_values.alias("texts"))
    )


def _extract_json_candidates(messages: DataFrame) -> DataFrame:
    records = with_json_fields(messages, "payload").selectExpr(
        "names", "tokens AS texts"
    )
    return _build_rename_candidates(records).withColumn(
        "text", json_text(F.col("text"))
    )


def _extract_csv_candidates(files: DataFrame) -> DataFrame:
    files_missing_columns = with_csv_header(files, "content").where(
        F.array_size(_missing_columns("header")) > 0
    )
    lines = explode_csv_lines(files_missing_columns, "content").where(
        "array_size(cells) = array_size(header)"
    )
    return _build_rename_candidates(
        lines.selectExpr("header AS names", "cells AS texts")
    )


def _build_rename_candidates(records: DataFrame) -> DataFrame:
    """Pair each unexpected field's ``text`` with each expected column missing from its record (at most five)."""
    return (
        records.withColumn("expected_column", F.explode(_missing_columns("names")))
        .selectExpr(
            "expected_column", "inline(arrays_zip(names, texts)) AS (field_name, text)"
        )
        .where(~folded(F.col("field_name")).isin(*ORDER_FIELDS))
    )


def _missing_columns(names_column: str) -> Column:
    return F.array_except(F.lit(list(ORDER_FIELDS)), F.transform(names_column, folded))


def _count_candidate_values(candidates: DataFrame) -> DataFrame:
    """Count each candidate's values, parsed as the expected column's type. Unparseable values become null."""
    parsed_values = (
        F.when(
            F.col("expected_column") == field.name,
            parse_text(F.col("text"), field.dataType).cast("string"),
        )
        for field in ORDER_SCHEMA
    )
    return (
        candidates.where("text != ''")
        .groupBy(*_CANDIDATE_KEYS, F.coalesce(*parsed_values).alias("value"))
        .count()
    )


def _get_reference_values(orders: DataFrame, columns: list[str]) -> DataFrame:
    column_values = F.array(
        *(F.struct(F.lit(name), F.col(name).cast("string")) for name in columns)
    )
    column_values = column_values.cast(
        "array<struct<expected_column: string, value: string>>"
    )
    return orders.select(F.inline(column_values)).where("value IS NOT NULL")


def _similarity(left: str, right: str) -> Column:
    """Return one minus the normalized Levenshtein distance, ignoring case and punctuation."""
    left_norm, right_norm = (
        F.regexp_replace(folded(F.col(name)), r"[^\p{L}\p{N}]", "")
        for name in (left, right)
    )
    return 1 - F.levenshtein(left_norm, right_norm) / F.greatest(
        F.length(left_norm), F.length(right_norm)
    )
