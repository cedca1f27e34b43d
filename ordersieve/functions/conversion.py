"""Safe type casts: values that can't be converted become null instead of failing the job."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Spark's casts also accept tabs, "NaN", "Infinity", "1d" and hexadecimal, which upstream feeds never intend as numbers.
INTEGER_TEXT = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_TEXT = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

_FULL_WIDTH_OFFSET = ord("\N{FULLWIDTH LATIN CAPITAL LETTER A}") - ord("A")
_NUMERIC_TYPES = (NumericType, BooleanType)
_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse a string as the target type. Numbers must be standard base-10 literals, optionally padded with spaces."""
    if isinstance(target_type, StringType):
        return text
    if isinstance(target_type, NumericType):
        pattern = (
            INTEGER_TEXT if isinstance(target_type, IntegralType) else DECIMAL_TEXT
        )
        return F.when(text.rlike(pattern), text.try_cast(target_type))
    return text.try_cast(target_type)


def convert(column: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast between any two types, returning null for incompatible ones such as array to number."""
    if is_same_type(source_type, target_type):
        return column
    if not _is_same_type_family(source_type, target_type):
        return F.lit(None).cast(target_type)
    return (
        parse_text(column, target_type)
        if isinstance(source_type, StringType)
        else column.try_cast(target_type)
    )


def is_same_type(left: DataType, right: DataType) -> bool:
    """Check whether two types are equal, ignoring nullability."""
    return left.simpleString() == right.simpleString()


def mask_digit_runs(text: Column | str) -> Column:
    """Replace each run of digits with a single 9, so '12,50' and '7,1' both become '9,9'."""
    return F.regexp_replace(text, "[0-9]+", "9")


def normalize_to_upper(text: Column | str) -> Column:
    """Trim Unicode whitespace and convert ASCII and full-width Latin letters to ASCII uppercase."""
    full_width_letters = "".join(
        chr(ord(letter) + _FULL_WIDTH_OFFSET) for letter in ascii_letters
    )
    trimmed = F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")
    return F.translate(
        trimmed, ascii_lowercase + full_width_letters, ascii_uppercase * 3
    )


def _is_same_type_family(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(target_type, StringType):
        return True
    if isinstance(source_type, StringType):
        return isinstance(target_type, AtomicType)
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return _is_same_type_family(source_type.elementType, target_type.elementType)
    return any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in (_NUMERIC_TYPES, _DATETIME_TYPES)
    )
