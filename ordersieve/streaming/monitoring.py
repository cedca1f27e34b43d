"""Streaming data quality metrics and schema drift alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ordersieve.functions.json_fields import json_type, with_json_fields
from ordersieve.operators.alignment import align_schema
from ordersieve.operators.checks import build_check_report
from ordersieve.operators.upserts import KeyedTable
from ordersieve.orders import (
    ARRIVAL_SCHEMA,
    ORDER_FIELDS,
    ORDER_SCHEMA,
    ROW_CHECKS,
    read_arrivals,
    read_messages,
)
from ordersieve.sources.committed import AppendTable
from ordersieve.sources.tables import join_path
from ordersieve.sources.workspace import resolve_output_path
from ordersieve.streaming.first_arrival import deduplicate_by_first_arrival
from ordersieve.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from ordersieve.streaming.runner import start_query


class HourlyQuality:
    """Aggregates row check counts by arrival hour. State is one row per hour, so late data can update any hour."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType.fromDDL(
            "hour_start timestamp_ntz, check_name string, failed_count long, total_count long"
        )
        self.root = root
        self.report = KeyedTable(
            spark, join_path(root, "report"), schema, ["hour_start", "check_name"]
        )

    def start(
        self, raw_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        orders_df = align_schema(raw_df, ARRIVAL_SCHEMA).withColumn(
            "hour_start", F.window("received_at", "1 hour")["start"]
        )
        report_df = build_check_report(orders_df, ROW_CHECKS, ["hour_start"])
        return [start_query(report_df, self.root, "report", self.report.upsert, every)]


class DriftAlerts:
    """Emits an alert the first time a channel sends a malformed message or a missing, wrongly typed or extra field."""

    def __init__(self, spark: SparkSession, root: str):
        schema_ddl = "channel string, drift string, field_name string, first_seen timestamp_ntz, message_id long"
        self.root = root
        self.alerts = AppendTable(
            spark, join_path(root, "alerts"), StructType.fromDDL(schema_ddl)
        )

    def start(
        self, messages_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        drift_df = _detect_schema_drift(messages_df).withColumnRenamed(
            "received_at", "first_seen"
        )
        alerts_df = deduplicate_by_first_arrival(
            drift_df, ["channel", "drift", "field_name"], ["first_seen", "message_id"]
        )
        return [start_query(alerts_df, self.root, "alerts", self.alerts.add, every)]


def stream_hourly_quality(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the main feed through ``HourlyQuality`` and return the final report."""
    job = HourlyQuality(
        spark, resolve_output_path(spark, output_root, "streams/hourly_quality")
    )
    replay(job, {"orders_raw": read_arrivals(spark, data_dir)}, deliveries)
    return job.report.read()


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the JSON messages through ``DriftAlerts`` and return all alerts."""
    job = DriftAlerts(
        spark, resolve_output_path(spark, output_root, "streams/drift_alerts")
    )
    replay(job, {"order_messages": read_messages(spark, data_dir)}, deliveries)
    return job.alerts.read()


def _detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Return one row, with ``drift`` and ``field_name``, for each schema mismatch in each message."""

    def get_token(name: str) -> Column:
        return F.get("tokens", (F.array_position("names", name) - 1).cast("int"))

    def get_name_if_type_mismatch(field: StructField) -> Column:
        expected_type = "string" if isinstance(field.dataType, StringType) else "number"
        return F.when(
            ~json_type(F.col(field.name)).isin("null", expected_type), field.name
        )

    expected_names = F.lit(list(ORDER_FIELDS))
    drift_columns = {
        "malformed": F.when(F.isnull("names"), F.lit([""])),
        "missing": F.array_except(expected_names, "names"),
        "retyped": F.array_compact(
            F.array(*map(get_name_if_type_mismatch, ORDER_SCHEMA))
        ),
        "extra": F.array_except("names", expected_names),
    }
    return (
        with_json_fields(messages_df, "payload")
        .withColumns({name: get_token(name) for name in ORDER_FIELDS})
        .withColumns(drift_columns)
        .unpivot(
            ["channel", "received_at", "message_id"],
            list(drift_columns),
            "drift",
            "field_name",
        )
        .withColumn("field_name", F.explode("field_name"))
    )
