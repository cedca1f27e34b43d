"""Test JSON and CSV feed parsing against Python's own parsers."""

import random
from itertools import pairwise

from ordersieve.functions.unlimited_json import parse_top_level_fields
from ordersieve.operators.skew import partition_histogram
from ordersieve.orders import KNOWN_RENAMES, ORDER_SCHEMA
from ordersieve.plans.drift import daily_drift_alerts, message_field_inventory
from ordersieve.plans.ingest import ingest_csv_orders, ingest_json_orders
from ordersieve.plans.renames import build_rename_map, suggest_field_renames
from ordersieve.sources.tables import create_literal_df
from ordersieve.sources.text_feeds import (
    extract_json_layouts,
    explode_layout_fields,
    parse_csv_files,
    parse_json_messages,
)
from ordersieve.streaming.monitoring import stream_drift_alerts
from tests import brute_force
from tests.compare import assert_same_rows, read_table_rows
from tests.feeds import FILE_CONTENTS, PAYLOADS, timestamp_at, order, write_tables


def read_deduplicated_messages(data_dir: str) -> list[dict]:
    return list(
        {
            message["message_id"]: message
            for message in read_table_rows(data_dir, "order_messages")
        }.values()
    )


def corrupt_texts(texts: list[str], tokens: list[str], count: int) -> list[str]:
    """Generate `count` fuzz inputs, each a randomly chosen text with one to three random edits."""
    rng = random.Random(0)
    results = []
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randint(0, 1) :]
            )
        results.append(text)
    return results


def test_json_ingestion_deduplicates_messages(spark, data_dir, tmp_path):
    messages = read_deduplicated_messages(data_dir)
    expected = [
        (message["message_id"], *brute_force.parse_json_order(message["payload"]))
        for message in messages
    ]
    assert_same_rows(ingest_json_orders(spark, data_dir, str(tmp_path)), expected)

    malformed = [
        message
        for message in messages
        if brute_force.parse_json_object(message["payload"]) is None
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine/order_messages")
    ).select("message_id", "payload")
    assert_same_rows(
        quarantine_df,
        [(message["message_id"], message["payload"]) for message in malformed],
    )


def test_fuzzed_json_parsing_matches_strict_parser(spark):
    seed_payloads = [
        payload
        for payload in PAYLOADS
        if payload and len(payload) < 200 and "\\ud" not in payload
    ]
    tokens = ["", "", " ", "null", "\\u0022", "\\\\", *'"\\{}[],:.-+eE01s\n\x00é']
    payloads = corrupt_texts(seed_payloads[:8] * 8 + seed_payloads, tokens, 20_000)
    messages_df = create_literal_df(
        spark, enumerate(payloads), "number long, payload string"
    )

    parsed_df = parse_json_messages(
        messages_df, "payload", ORDER_SCHEMA, KNOWN_RENAMES
    ).drop("payload")
    expected = [
        (index, *brute_force.parse_json_order(payload))
        for index, payload in enumerate(payloads)
    ]
    assert 2000 < sum(row[1] == "ok" for row in expected) < 18_000
    assert_same_rows(parsed_df, expected)
    schemas = [brute_force.infer_json_schema(payload) or {} for payload in payloads]
    expected_fields = [
        (index, *field)
        for index, schema in enumerate(schemas)
        for field in schema.items()
    ]
    assert_same_rows(
        explode_layout_fields(extract_json_layouts(messages_df, "payload")),
        expected_fields,
    )


def test_json_parsing_accepts_deep_nesting_and_long_field_names(spark):
    fields = [
        *('"deep":' + "[" * depth + "]" * depth for depth in (999, 1200, 200_000)),
        f'"{"n" * 60_000}":[]',
    ]
    messages_df = create_literal_df(
        spark, [("{" + field + ',"order_id":7}',) for field in fields], "payload string"
    )
    parsed_df = parse_json_messages(messages_df, "payload", ORDER_SCHEMA)
    assert_same_rows(parsed_df.select("status", "order_id"), [("ok", 7)] * 4)
    expected_fields = [
        *[("order_id", "number")] * 4,
        *[("deep", "array")] * 3,
        ("n" * 60_000, "array"),
    ]
    assert_same_rows(
        explode_layout_fields(extract_json_layouts(messages_df, "payload")),
        expected_fields,
    )


def test_parse_top_level_fields_matches_python_parser():
    seed_payloads = [
        payload
        for payload in PAYLOADS
        if payload and len(payload) < 200 and "\\ud" not in payload
    ]
    for payload in seed_payloads + corrupt_texts(
        seed_payloads[:8] * 8 + seed_payloads,
        ["", " ", "null", "[]", "{}", *'"\\{}[],:.-e01\n'],
        30_000,
    ):
        fields, expected = parse_top_level_fields(
            payload
        ), brute_force.parse_json_object(payload)
        assert (fields is None) == (expected is None), payload
        assert [name for name, _ in fields or []] == [
            name for name, _ in expected or []
        ]


def test_csv_files_are_ingested_line_by_line(spark, data_dir, tmp_path):
    files = {
        file["file_id"]: file["content"]
        for file in read_table_rows(data_dir, "order_files")
    }
    expected = [
        (file_id, *row)
        for file_id, content in files.items()
        for row in brute_force.parse_csv_orders(content)
    ]
    assert_same_rows(ingest_csv_orders(spark, data_dir, str(tmp_path)), expected)

    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/order_files")).select(
        "file_id", "line_no", "line"
    )
    assert_same_rows(
        quarantine_df,
        [
            (
                file_id,
                line_no,
                files[file_id].replace("\r\n", "\n").split("\n")[line_no - 1],
            )
            for file_id, line_no, status, *_ in expected
            if status == "malformed"
        ],
    )


def test_fuzzed_csv_parsing_matches_reference_parser(spark):
    contents = corrupt_texts(
        FILE_CONTENTS[:9], ["", "\r\n", "order_id", "CUST_ID", *',\n\r ﻿1.e"'], 3000
    )
    files_df = create_literal_df(
        spark, enumerate(contents), "number long, content string"
    )
    assert_same_rows(
        parse_csv_files(files_df, "content", ORDER_SCHEMA, KNOWN_RENAMES).drop("line"),
        [
            (index, *row)
            for index, content in enumerate(contents)
            for row in brute_force.parse_csv_orders(content)
        ],
    )


def test_large_csv_file_is_parsed_across_partitions(spark):
    files_df = create_literal_df(
        spark, [(1, "order_id" + "\n7" * 8000)], "number long, content string"
    )
    histogram = partition_histogram(
        parse_csv_files(files_df, "content", ORDER_SCHEMA)
    ).collect()
    assert (
        len(histogram) == spark.sparkContext.defaultParallelism
        and sum(partition.row_count for partition in histogram) == 8000
    )


def test_field_inventory(spark, data_dir):
    occurrences = [
        (message["channel"], name, json_type, message["received_at"])
        for message in read_deduplicated_messages(data_dir)
        for name, json_type in (
            brute_force.infer_json_schema(message["payload"]) or {}
        ).items()
    ]
    occurrences_by_field = brute_force.group_rows_by(occurrences, lambda row: row[:3])
    expected = [
        (*field, len(rows), min(rows)[3], max(rows)[3])
        for field, rows in occurrences_by_field.items()
    ]
    assert_same_rows(message_field_inventory(spark, data_dir), expected)


def test_daily_drift_alerts(spark, data_dir):
    daily_fields = {}
    for message in read_deduplicated_messages(data_dir):
        if (schema := brute_force.infer_json_schema(message["payload"])) is not None:
            daily_fields.setdefault(
                (message["channel"], message["received_at"].date()), set()
            ).update(schema.items())

    expected = []
    for previous_key, current_key in pairwise(sorted(daily_fields)):
        for name in {
            name for name, _ in daily_fields[previous_key] | daily_fields[current_key]
        }:
            old_types, new_types = (
                sorted(
                    json_type
                    for field, json_type in daily_fields[key]
                    if field == name and json_type != "null"
                )
                for key in (previous_key, current_key)
            )
            if previous_key[0] == current_key[0] and old_types != new_types:
                expected.append(
                    (
                        *current_key,
                        name,
                        (
                            "added"
                            if not old_types
                            else "removed" if not new_types else "retyped"
                        ),
                        old_types,
                        new_types,
                    )
                )
    assert_same_rows(daily_drift_alerts(spark, data_dir), expected)


def test_day_with_only_empty_objects_reports_all_fields_removed(spark, tmp_path):
    payloads = ['{"a":1}', "{}", "malformed", '{"a":"x"}']
    messages = [
        {
            "message_id": day,
            "channel": "web",
            "received_at": timestamp_at(day),
            "payload": payload,
        }
        for day, payload in enumerate(payloads)
    ]
    assert_same_rows(
        daily_drift_alerts(spark, write_tables(tmp_path, order_messages=messages)),
        [
            ("web", timestamp_at(1).date(), "a", "removed", ["number"], []),
            ("web", timestamp_at(3).date(), "a", "added", [], ["string"]),
        ],
    )


def test_streaming_drift_alerts(spark, data_dir):
    assert_same_rows(
        stream_drift_alerts(spark, data_dir),
        brute_force.get_first_drift_alerts(read_deduplicated_messages(data_dir)),
    )


def test_suggests_known_field_renames(spark, sample_dir):
    suggestions_df = suggest_field_renames(spark, sample_dir).where("suggested")
    assert_same_rows(
        suggestions_df.select("feed", "field_name", "expected_column"),
        [
            (feed, "cust_id", "customer_id")
            for feed in ("orders_legacy", "order_messages", "order_files")
        ],
    )


def test_fields_with_dissimilar_names_are_matched_by_value(spark, tmp_path):
    orders = [
        order(order_id, customer_id=5000 + order_id, country="UK")
        for order_id in range(20)
    ]
    lines = "".join(
        f"\n{order_id},{5000 + order_id},1,10,UK,{70 + order_id},kai"
        for order_id in range(20)
    )
    header = "order_id,buyer,product_id,amount,land,till,clerk"
    files = [{"file_id": 1, "received_at": timestamp_at(0), "content": header + lines}]
    suggestions_df = suggest_field_renames(
        spark, write_tables(tmp_path, orders_raw=orders, order_files=files)
    )
    assert build_rename_map(suggestions_df, "order_files") == {
        "buyer": "customer_id",
        "land": "country",
    }


def test_suggests_no_renames_for_empty_input(spark, empty_dir):
    assert suggest_field_renames(spark, empty_dir).isEmpty()
