"""Detect schema drift and align DataFrames with an expected schema."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordersieve.functions.columns import named
from ordersieve.functions.conversion import convert, is_same_type

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between the actual and expected schemas, ignoring column order and nullability."""

    expected: StructType
    actual: StructType
    sources: Mapping[str, StructField]
    """Maps each expected column name to its source field in the actual schema."""

    @property
    def missing(self) -> list[str]:
        return [name for name in self.expected.names if name not in self.sources]

    @property
    def extra(self) -> list[str]:
        used = {source.name for source in self.sources.values()}
        return [name for name in self.actual.names if name not in used]

    @property
    def retyped(self) -> list[str]:
        return [
            name
            for name, source in self.sources.items()
            if not is_same_type(source.dataType, self.expected[name].dataType)
        ]

    @property
    def renamed(self) -> dict[str, str]:
        return {
            source.name: name
            for name, source in self.sources.items()
            if source.name != name
        }

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra or self.retyped)


class SchemaDriftError(ValueError):
    """Raised in strict mode when a DataFrame doesn't match the expected schema."""

    def __init__(self, drift: SchemaDrift):
        super().__init__(
            f"schema drift: missing {drift.missing}, extra {drift.extra}, retyped {drift.retyped}"
        )
        self.drift = drift


def accepted_names(name: str, renames: Mapping[str, str] | None) -> list[str]:
    """Return a column's accepted source names, lowercased and in priority order: its own, then its former names."""
    name = name.lower()
    return [
        name,
        *(old.lower() for old, new in (renames or {}).items() if new.lower() == name),
    ]


def detect_drift(
    actual: StructType, expected: StructType, renames: Mapping[str, str] | None = None
) -> SchemaDrift:
    """Compare schemas, matching column names case-insensitively. ``renames`` maps old names to expected names."""
    actual_fields = {field.name.lower(): field for field in actual}
    sources = {}
    for name in expected.names:
        candidates = [
            actual_fields[alias]
            for alias in accepted_names(name, renames)
            if alias in actual_fields
        ]
        if candidates:
            sources[name] = candidates[0]
    return SchemaDrift(expected, actual, sources)


def align_schema(
    df: DataFrame,
    expected: StructType,
    *,
    renames: Mapping[str, str] | None = None,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the expected columns in schema order, followed by those named in ``keep``.

    Missing columns are added as null, mismatched types are converted (invalid values become null) and extra columns are
    dropped; each change is logged. With ``strict``, any of them raises ``SchemaDriftError`` before a row is read.
    """
    actual = StructType([field for field in df.schema if field.name not in keep])
    drift = detect_drift(actual, expected, renames)
    if strict and drift:
        raise SchemaDriftError(drift)
    for action, columns in (
        ("adding missing columns as null", drift.missing),
        ("renaming columns", drift.renamed),
        ("converting columns", drift.retyped),
        ("dropping unexpected columns", drift.extra),
    ):
        if columns:
            log.warning("schema drift: %s: %s", action, columns)
    return df.select(
        *(
            _convert_to_field(field, drift.sources.get(field.name))
            for field in expected
        ),
        *keep,
    )


def _convert_to_field(field: StructField, source: StructField | None) -> Column:
    if source is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    return convert(named(source.name), source.dataType, field.dataType).alias(
        field.name
    )
