"""Parse JSON objects without a known schema, preserving each value's JSON type.

Each object becomes two parallel arrays of top-level field names and tokens, in reverse order and including duplicate
names. A token encodes a value so that its first character identifies the type; see ``json_type`` and ``json_text``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.unlimited_json import (
    parse_top_level_fields,
    decode_json_string,
)
from ordersieve.sources.shipping import ship_package

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}

# Group 1 matches through the opening quote of the next string value, skipping field names; group 2 matches the rest of
# that string. An unterminated string consumes the remaining input, so a truncated payload is scanned only once.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NEXT_STRING_VALUE = (
    rf'(?s)\G((?:[^"]++|"{_STRING_CONTENT}"\s*+:)*+")({_STRING_CONTENT}"?)'
)
_STRING_MARKER = "s"

_MIN_OVER_LIMIT_LENGTH = 1000
"""Payloads with fewer bytes than this can't exceed any of Spark's parser limits."""


def with_json_fields(messages_df: DataFrame, payload_col: str) -> DataFrame:
    """Add ``names`` and ``tokens`` columns; both are null unless the payload is exactly one well-formed JSON object.

    ``from_json`` has two limitations here. It returns the same string for 12 and "12", so string values are prefixed
    with a marker first. It also ignores trailing content, so the payload is wrapped in an array that must end with an
    unmarked sentinel string, which the payload can't forge.

    Spark's parser also rejects about 1,000 levels of nesting and field names of 50,000 characters. The few long
    payloads it rejects fall back to a Python parser; no other payload leaves the JVM.
    """
    marked_payload = F.regexp_replace(
        payload_col, _NEXT_STRING_VALUE, f"$1{_STRING_MARKER}$2"
    )
    wrapped_payload = F.concat(
        F.lit("["), marked_payload, F.lit(',{"end":"unmarked"}]')
    )
    parsed_df = messages_df.withColumn(
        "_objects",
        F.from_json(wrapped_payload, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
    )
    is_single_object = F.expr(
        "array_size(_objects) = 2 AND get(_objects, 1)['end'] = 'unmarked'"
    )
    fields = F.when(is_single_object, F.get("_objects", 0))

    ship_package(messages_df.sparkSession)
    fallback_payload = F.when(
        fields.isNull() & (F.octet_length(payload_col) >= _MIN_OVER_LIMIT_LENGTH),
        F.make_valid_utf8(payload_col),
    )
    fallback_fields = F.arrow_udf(
        _reread, "struct<names: array<string>, tokens: array<string>>"
    )(fallback_payload)
    columns = {
        "names": F.reverse(F.coalesce(F.map_keys(fields), "_reread.names")),
        "tokens": F.reverse(F.coalesce(F.map_values(fields), "_reread.tokens")),
    }
    return (
        parsed_df.withColumn("_reread", fallback_fields)
        .withColumns(columns)
        .drop("_objects", "_reread")
    )


def json_type(token: Column) -> Column:
    """Return the token's JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    first_char = F.substring(token, 1, 1)
    return (
        F.when(token.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def json_text(token: Column, *, numbers: bool = True) -> Column:
    """Return the text of a string token or, if ``numbers`` is set, a number token; null for other types."""
    first_char = F.substring(token, 1, 1)
    text = F.when(first_char == _STRING_MARKER, F.substr(token, F.lit(2)))
    if numbers:
        # Spark returns a number that overflows a double as a quoted "Infinity".
        overflow_literal = F.when(token.contains("-"), "-1e999").otherwise("1e999")
        text = text.when(first_char == '"', overflow_literal).when(
            first_char.between("-", "9"), token
        )
    return text


def _reread(payloads: pa.Array) -> pa.Array:
    def to_token(value: str) -> str | None:
        return (
            _STRING_MARKER + decode_json_string(value)
            if value[0] == '"'
            else None if value == "null" else value
        )

    def parse_payload(payload: str | None) -> dict | None:
        if payload is None or (fields := parse_top_level_fields(payload)) is None:
            return None
        return {
            "names": [name for name, _ in fields],
            "tokens": [to_token(value) for _, value in fields],
        }

    string_list_type = pa.list_(pa.string())
    records = [
        parse_payload(payload) for payload in payloads.to_numpy(zero_copy_only=False)
    ]
    return pa.array(
        records, pa.struct({"names": string_list_type, "tokens": string_list_type})
    )
