"""Detect schema drift in the feeds, including when it started and how many values it affects."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StringType

from ordersieve.functions.columns import named
from ordersieve.functions.conversion import parse_text, mask_digit_runs
from ordersieve.operators.alignment import SchemaDrift, detect_drift
from ordersieve.orders import (
    DELIVERY_KEYS,
    FEEDS,
    ORDER_SCHEMA,
    read_messages,
    with_received_day,
)
from ordersieve.session import cached
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import read_table, union_by_name
from ordersieve.sources.text_feeds import extract_json_layouts, explode_layout_fields
from ordersieve.sources.workspace import resolve_output_path


def schema_drift_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a report of schema drift and non-null counts for every feed and column."""

    def build_feed_report(feed: str) -> DataFrame:
        feed_df = read_table(spark, data_dir, feed)
        findings = F.array(
            *_build_drift_findings(detect_drift(feed_df.schema, ORDER_SCHEMA))
        )
        return feed_df.agg(findings.alias("findings")).select(
            F.lit(feed).alias("feed"), F.inline("findings")
        )

    return overwrite(
        union_by_name(map(build_feed_report, FEEDS)),
        resolve_output_path(spark, output_root, "quality/schema_drift"),
    )


def conversion_failures(
    spark: SparkSession, data_dir: str, feed: str = "orders_legacy"
) -> DataFrame:
    """Report strings that schema alignment would convert to null, grouped by pattern, so they can be fixed upstream."""
    feed_df = read_table(spark, data_dir, feed)
    drift = detect_drift(feed_df.schema, ORDER_SCHEMA)

    def build_failure_struct(name: str) -> Column:
        raw_text = named(drift.sources[name].name)
        return F.struct(
            F.lit(name),
            F.when(
                parse_text(raw_text, ORDER_SCHEMA[name].dataType).isNull(), raw_text
            ),
        )

    string_cols = [
        name
        for name in drift.retyped
        if isinstance(drift.sources[name].dataType, StringType)
    ]
    failure_structs = F.array(*map(build_failure_struct, string_cols)).cast(
        "array<struct<column_name: string, text: string>>"
    )
    return (
        feed_df.select(F.inline(failure_structs))
        .where("text IS NOT NULL")
        .groupBy("column_name", mask_digit_runs("text").alias("shape"))
        .agg(F.count("*").alias("failed_count"), F.min("text").alias("example"))
    )


def message_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON feed's observed schema: message counts and first/last seen times by channel, field and type."""
    layouts_df = extract_json_layouts(
        read_messages(spark, data_dir), "payload"
    ).distinct()
    return (
        explode_layout_fields(layouts_df)
        .groupBy("channel", "field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def daily_drift_alerts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write an alert for each field that was added, was removed or changed type since a channel's previous active day.

    JSON nulls are ignored because they carry no type information. Malformed messages are excluded.
    """
    messages_df = with_received_day(read_messages(spark, data_dir)).select(
        *DELIVERY_KEYS, "payload"
    )
    with cached(extract_json_layouts(messages_df, "payload").distinct()) as layouts_df:
        alerts_df = _detect_type_changes(layouts_df.where("names IS NOT NULL"))
        return overwrite(
            alerts_df, resolve_output_path(spark, output_root, "quality/drift_alerts")
        )


def _detect_type_changes(layouts_df: DataFrame) -> DataFrame:
    channel_window = Window.partitionBy("channel").orderBy("received_day")
    adjacent_day_cols = {
        "previous_day": F.lag("received_day").over(channel_window),
        "next_day": F.lead("received_day").over(channel_window),
    }
    days_df = (
        layouts_df.select("channel", "received_day")
        .distinct()
        .withColumns(adjacent_day_cols)
    )
    field_types_df = (
        explode_layout_fields(layouts_df).where("json_type != 'null'").distinct()
    )
    # Emit each type twice: as new_type for its own day and as old_type for the channel's next active day.
    stacked_df = field_types_df.join(days_df, ["channel", "received_day"]).selectExpr(
        "channel",
        "field_name",
        """stack(2,
            if(previous_day IS NULL, NULL, received_day), NULL, json_type,
            next_day, json_type, NULL
        ) AS (received_day, old_type, new_type)""",
    )
    grouped_by_field = stacked_df.where("received_day IS NOT NULL").groupBy(
        "channel", "received_day", "field_name"
    )
    comparison_df = grouped_by_field.agg(
        F.sort_array(F.collect_set("old_type")).alias("old_types"),
        F.sort_array(F.collect_set("new_type")).alias("new_types"),
    )
    change_kind = (
        F.when(F.array_size("old_types") == 0, "added")
        .when(F.array_size("new_types") == 0, "removed")
        .otherwise("retyped")
    )
    return comparison_df.where("old_types != new_types").select(
        "channel",
        "received_day",
        "field_name",
        change_kind.alias("change_kind"),
        "old_types",
        "new_types",
    )


def _build_drift_findings(drift: SchemaDrift) -> list[Column]:
    def build_finding(
        name: str,
        drift_kind: str,
        expected_type: DataType | None,
        source_name: str | None,
    ) -> Column:
        return F.struct(
            F.lit(name.lower()).alias("column_name"),
            _type_name(expected_type).alias("expected_type"),
            _type_name(
                None if source_name is None else drift.actual[source_name].dataType
            ).alias("actual_type"),
            F.lit(drift_kind).alias("drift"),
            F.count(F.lit(None) if source_name is None else named(source_name)).alias(
                "non_null_rows"
            ),
        )

    expected_schema = drift.expected
    return [
        *(
            build_finding(
                name,
                "retyped" if name in drift.retyped else "none",
                expected_schema[name].dataType,
                source_field.name,
            )
            for name, source_field in drift.sources.items()
        ),
        *(
            build_finding(name, "missing", expected_schema[name].dataType, None)
            for name in drift.missing
        ),
        *(build_finding(name, "extra", None, name) for name in drift.extra),
    ]


def _type_name(data_type: DataType | None) -> Column:
    if data_type is None:
        return F.lit(None).cast("string")
    return F.lit(
        data_type.simpleString()
        if isinstance(data_type, AtomicType)
        else data_type.typeName()
    )
