"""Column expression helpers shared across jobs."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def named(name: str) -> Column:
    """Reference a top-level column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def folded(name: Column) -> Column:
    """Lowercase a name for comparison with ASCII names. The Kelvin sign is replaced first so it can't match "k"."""
    return F.lower(
        F.replace(name, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}"))
    )


def is_finite(name: str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(name) < float("inf")


def finite_or_null(name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(name), F.col(name))


def zero_if_null(column: Column | str) -> Column:
    """Replace null with zero. Unlike ``fillna``, this preserves NaN."""
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return zero_if_null(F.sum(column))


def totals(*names: str) -> list[Column]:
    """Apply ``total`` to each column, aliasing the result to the original column name."""
    return [total(name).alias(name) for name in names]


def isin_null_safe(name: str, values: Collection) -> Column:
    """Like ``isin``, but None among the values matches null."""
    return F.col(name).isin(*values) | (F.isnull(name) & (None in values))


def isin_integers(name: str, values: Collection[int]) -> Column:
    """Test membership in a large set of integers; false for null. Unlike ``isin``, it is built in a single call."""
    if not values:
        return F.lit(False)
    return F.expr(
        f"`{name}` IS NOT NULL AND `{name}` IN ({', '.join(f'{value:d}L' for value in values)})"
    )


def map_int_values(name: str, mapping: Mapping[int, int], default: int) -> Column:
    """Look up an integer column in ``mapping``, falling back to ``default``. Earlier entries are faster to look up."""
    if not mapping:
        return F.lit(default)
    entries = ", ".join(f"{key:d}L, {value:d}" for key, value in mapping.items())
    return F.when(
        isin_integers(name, mapping), F.expr(f"map({entries})[`{name}`]")
    ).otherwise(default)


def hash_partition(key: Column | str, num_partitions: int) -> Column:
    """Return the partition or bucket id that Spark's hash partitioning assigns to a key."""
    return F.pmod(F.hash(key), F.lit(num_partitions))


def row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a flat row: eight bytes per column plus the byte length of its strings."""
    string_columns = (
        named(field.name) for field in schema if isinstance(field.dataType, StringType)
    )
    return sum(
        (zero_if_null(F.octet_length(column)) for column in string_columns),
        F.lit(8 * len(schema)).cast("long"),
    )
