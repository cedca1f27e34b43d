"""Brute-force reference implementations for job logic that can't be expressed in SQL."""

import json
import re
import struct
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

FIELDS = ("order_id", "customer_id", "product_id", "amount", "country")
KEYS = FIELDS[:3]
COUNTRIES = ("US", "IN", "UK", "CA")


class JsonNumber(str):
    """A JSON number preserved as its source text."""


class JsonObject(tuple):
    """A JSON object as (name, value) pairs, including duplicate keys."""


JSON_TYPES = {
    JsonNumber: "number",
    JsonObject: "object",
    str: "string",
    list: "array",
    bool: "boolean",
    type(None): "null",
}


def failed_checks(row: dict) -> list[str]:
    failures = [f"null_{name}" for name in FIELDS if row[name] is None]
    if row["amount"] is not None and row["amount"] < 0:
        failures.append("negative_amount")
    if row["country"] not in (None, *COUNTRIES):
        failures.append("invalid_country")
    return failures


def converted(field_name: str, text: str | None):
    if text is None or field_name == "country":
        return text
    text = text.strip(" ")
    if field_name == "amount":
        return (
            float(text)
            if re.fullmatch(
                r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text
            )
            else None
        )
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def map_to_expected_fields(pairs) -> dict:
    fields = {
        name.translate(str.maketrans(ascii_uppercase, ascii_lowercase)): value
        for name, value in pairs
    }
    fields.setdefault("customer_id", fields.get("cust_id"))
    return {name: fields.get(name) for name in FIELDS}


def parse_json_object(payload: str | None) -> JsonObject | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    number_hooks = {
        "parse_int": JsonNumber,
        "parse_float": JsonNumber,
        "parse_constant": reject_constant,
    }
    try:
        value = json.loads(payload or "", object_pairs_hook=JsonObject, **number_hooks)
    except ValueError:
        return None
    return value if isinstance(value, JsonObject) else None


def infer_json_schema(payload: str | None) -> dict[str, str] | None:
    pairs = parse_json_object(payload)
    return (
        None
        if pairs is None
        else {name: JSON_TYPES[type(value)] for name, value in pairs}
    )


def parse_json_order(payload: str | None) -> tuple:
    pairs = parse_json_object(payload)
    values = (
        (
            converted(name, value)
            if type(value) is str or (type(value) is JsonNumber and name != "country")
            else None
        )
        for name, value in map_to_expected_fields(pairs or ()).items()
    )
    return "malformed" if pairs is None else "ok", *values


def parse_csv_orders(content: str) -> list[tuple]:
    header, *lines = content.removeprefix("﻿").replace("\r\n", "\n").split("\n")
    column_names = [name.strip(" ") for name in header.split(",")]
    rows = []
    for line_number, line in enumerate(lines, start=2):
        values = line.split(",")
        if line and len(values) == len(column_names):
            fields = map_to_expected_fields(zip(column_names, values))
            rows.append(
                (
                    line_number,
                    "ok",
                    *(converted(name, text or None) for name, text in fields.items()),
                )
            )
        elif line:
            rows.append((line_number, "malformed", *[None] * 5))
    return rows


def get_first_drift_alerts(messages: list[dict]) -> list[tuple]:
    alerts = {}
    for message in sorted(
        messages, key=lambda message: (message["received_at"], message["message_id"])
    ):
        schema = infer_json_schema(message["payload"])
        drifts = (
            [("malformed", "")]
            if schema is None
            else [("missing", name) for name in FIELDS if name not in schema]
        )
        for name, json_type in (schema or {}).items():
            if name not in FIELDS:
                drifts.append(("extra", name))
            elif json_type not in ("null", "string" if name == "country" else "number"):
                drifts.append(("retyped", name))
        for drift in drifts:
            alerts.setdefault(
                (message["channel"], *drift),
                (message["received_at"], message["message_id"]),
            )
    return [(*key, *first_seen) for key, first_seen in alerts.items()]


def group_rows_by(rows, key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return dict(groups)


def get_partition_id(key: int | None, num_partitions: int) -> int:
    """Return the 32-bit Murmur3 hash (seed 42) of a 64-bit key, modulo ``num_partitions``."""
    if key is None:
        return 42 % num_partitions
    mask = 2**32 - 1

    def rotate_left(value: int, bits: int) -> int:
        return ((value & mask) << bits | (value & mask) >> (32 - bits)) & mask

    state = 42
    for word in struct.unpack("<II", struct.pack("<q", key)):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
            & mask
        )
    state ^= 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return struct.unpack("<i", struct.pack("<I", state))[0] % num_partitions
