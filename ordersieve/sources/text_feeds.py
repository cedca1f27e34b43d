"""Parse JSON messages and whole CSV files whose schemas vary from one to the next.

Field names are matched to the expected schema ignoring ASCII case; if several match, the last is used. A legacy name
from ``renames`` is used only when the expected name is missing. Missing fields and unparseable values become null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordersieve.functions.columns import folded, named
from ordersieve.functions.conversion import parse_text
from ordersieve.functions.json_fields import json_text, json_type, with_json_fields
from ordersieve.operators.alignment import accepted_names
from ordersieve.sources.tables import ensure_parallelism

OK = "ok"
MALFORMED = "malformed"


def parse_json_messages(
    messages_df: DataFrame,
    payload_column: str,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each message into its non-payload columns, ``status``, the schema's columns and, if malformed, the payload.

    A message is malformed unless it is a single well-formed JSON object. Numeric fields accept JSON numbers or strings,
    while string fields accept only strings. Nested fields are ignored.
    """
    parsed_df = with_json_fields(messages_df, payload_column).withColumn(
        "names", F.transform("names", folded)
    )
    tokens = {
        name: F.try_element_at("tokens", _place("names", name, renames))
        for name in schema.names
    }
    parsed_df = parsed_df.withColumns(tokens)

    def parse_field(field: StructField) -> Column:
        text = json_text(
            named(field.name), numbers=not isinstance(field.dataType, StringType)
        )
        return parse_text(text, field.dataType).alias(field.name)

    is_malformed = F.isnull("names")
    return parsed_df.select(
        *(name for name in messages_df.columns if name != payload_column),
        _status_column(is_malformed),
        *map(parse_field, schema),
        F.when(is_malformed, F.col(payload_column)).alias(payload_column),
    )


def extract_json_layouts(messages_df: DataFrame, payload_column: str) -> DataFrame:
    """Replace each payload with its layout, which most messages share: ``names`` and one-character ``tokens``."""
    token_prefixes = F.transform("tokens", lambda token: F.substring(token, 1, 1))
    return (
        with_json_fields(messages_df, payload_column)
        .withColumn("tokens", token_prefixes)
        .drop(payload_column)
    )


def explode_layout_fields(layouts_df: DataFrame) -> DataFrame:
    """Explode layouts into ``field_name`` and ``json_type`` rows, keeping a duplicate JSON key's last occurrence."""
    # An inner explode would add a filter for empty arrays, causing every payload to be parsed twice.
    fields_df = layouts_df.select(
        "*", F.posexplode_outer("names").alias("_index", "field_name")
    )
    deduped_df = fields_df.where(
        "array_position(names, field_name) <=> _index + 1 AND field_name IS NOT NULL"
    )
    return deduped_df.withColumn(
        "json_type", json_type(F.get("tokens", "_index"))
    ).drop("names", "tokens", "_index")


def parse_csv_files(
    files_df: DataFrame,
    content_column: str,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each data line into its file's non-content columns, ``line_no``, ``status``, the schema's columns and, if
    malformed, the raw ``line``.

    A line is malformed if its field count differs from the header's. Quoting is not supported, and empty fields become
    null. Each header is matched to the schema once per file, before the lines are exploded.
    """
    with_header_df = with_csv_header(files_df, content_column).withColumn(
        "_last_first", F.reverse(F.transform("header", folded))
    )
    indexes = F.struct(
        *((-_place("_last_first", name, renames)).alias(name) for name in schema.names)
    )
    lines_df = explode_csv_lines(
        with_header_df.withColumns(
            {"_indexes": indexes, "_width": F.array_size("header")}
        ),
        content_column,
    )
    is_malformed = F.array_size("cells") != F.col("_width")

    def parse_field(field: StructField) -> Column:
        cell = F.try_element_at("cells", F.col("_indexes")[field.name])
        return F.when(
            ~is_malformed & (cell != ""), parse_text(cell, field.dataType)
        ).alias(field.name)

    return lines_df.select(
        *(name for name in files_df.columns if name != content_column),
        "line_no",
        _status_column(is_malformed),
        *map(parse_field, schema),
        F.when(is_malformed, F.col("line")).alias("line"),
    )


def with_csv_header(files_df: DataFrame, content_column: str) -> DataFrame:
    """Add ``header``: the column names from each file's first line, trimmed and without a byte order mark."""
    header_line = F.regexp_extract(
        content_column, r"\A\x{FEFF}?([^\n]*?)(?:\r?\n|\z)", 1
    )
    return files_df.withColumn(
        "header", F.transform(F.split(header_line, ","), lambda name: F.trim(name))
    )


def explode_csv_lines(files_df: DataFrame, content_column: str) -> DataFrame:
    """Explode each file's content into non-empty data lines: ``line_no`` (the header is 1), ``line`` and ``cells``."""
    lines_df = files_df.select(
        "*", F.posexplode(F.split(content_column, r"\r?\n")).alias("line_no", "line")
    ).drop(content_column)
    # Repartition lines rather than files to avoid skew, since one file may contain most of the lines.
    data_lines_df = ensure_parallelism(lines_df.where("line_no > 0 AND line != ''"))
    return data_lines_df.withColumns(
        {"line_no": F.col("line_no") + 1, "cells": F.split("line", ",")}
    )


def _place(
    names_column: str, expected_name: str, renames: Mapping[str, str] | None
) -> Column:
    """Return the 1-based position of the first case-folded name matching an expected column, or null if none does."""
    positions = (
        F.array_position(names_column, candidate)
        for candidate in accepted_names(expected_name, renames)
    )
    return F.coalesce(*map(F.nullifzero, positions)).cast("int")


def _status_column(is_malformed: Column) -> Column:
    return F.when(is_malformed, MALFORMED).otherwise(OK).alias("status")
