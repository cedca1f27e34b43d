"""Declarative data quality checks. Reports, valid-row filters and quarantine filters share the same expressions."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from ordersieve.functions.columns import named, total
from ordersieve.functions.id_blocks import count_distinct_in_block, id_block
from ordersieve.sources.tables import union_by_name


class CheckKind(StrEnum):
    NOT_NULL = "not_null"
    NON_NEGATIVE = "non_negative"
    ACCEPTED_VALUES = "accepted_values"
    UNIQUE = "unique"

    def suits(self, data_type: DataType) -> bool:
        """Return whether this kind of check supports the given data type."""
        required = {
            CheckKind.NON_NEGATIVE: NumericType,
            CheckKind.ACCEPTED_VALUES: StringType,
        }.get(self, DataType)
        return isinstance(data_type, required)


@dataclass(frozen=True)
class Check:
    """A named data quality check on a single column.

    Among row-level checks, nulls fail only ``not_null``, and NaN is not negative. ``unique`` is a table-level check:
    it counts one failure per duplicate after a value's first occurrence, treating all nulls as the same value.
    """

    name: str
    kind: CheckKind
    column: str
    accepted: tuple[str, ...] = ()

    def fails(self) -> Column:
        """Return a predicate for failing rows. It is never null, so every row is either valid or quarantined."""
        value = named(self.column)
        match self.kind:
            case CheckKind.NOT_NULL:
                return value.isNull()
            case CheckKind.NON_NEGATIVE:
                return value.isNotNull() & (value < 0)
            case CheckKind.ACCEPTED_VALUES:
                return value.isNotNull() & ~value.isin(*self.accepted)
        raise ValueError(f"{self.name} ({self.kind}) can't be judged on a single row")

    def passes(self) -> Column:
        """Return the negation of ``fails``, safe for Parquet predicate pushdown."""
        if self.kind == CheckKind.NON_NEGATIVE:
            # Many writers omit NaN from file statistics, so a pushed-down ">= 0" could skip valid rows.
            return ~self.fails() | F.isnan(named(self.column))
        return ~self.fails()


def passes_all(checks: Sequence[Check]) -> Column:
    """Return a predicate for rows that pass every check."""
    return reduce(operator.and_, (check.passes() for check in checks), F.lit(True))


def fails_any(checks: Sequence[Check]) -> Column:
    """Return a predicate for rows that fail at least one check."""
    return reduce(operator.or_, (check.fails() for check in checks), F.lit(False))


def failed_checks(checks: Sequence[Check]) -> Column:
    """Return an array of each row's failed check names, in ascending order."""
    sorted_checks = sorted(checks, key=lambda check: check.name)
    return F.array_compact(
        F.array(*(F.when(check.fails(), check.name) for check in sorted_checks))
    )


def failure_counts(checks: Sequence[Check]) -> Column:
    """Aggregate row-level check results into ``array<struct<check_name, failed_count, total_count>>``."""
    row_count = F.count("*").alias("total_count")
    return F.array(
        *(
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.count_if(check.fails()).alias("failed_count"),
                row_count,
            )
            for check in checks
        )
    )


def build_check_report(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``check_name``, ``failed_count`` and ``total_count`` for each check, overall or per ``by`` group.

    All row-level checks share one scan and shuffle only their counts. Each ``unique`` check reads and shuffles only
    its own column, which is cheaper than including the other checks' counters in that shuffle.
    """
    row_checks = [check for check in checks if check.kind != CheckKind.UNIQUE]
    reports = []
    if row_checks:
        reports.append(
            df.groupBy(*by)
            .agg(failure_counts(row_checks).alias("counts"))
            .select(*by, F.inline("counts"))
        )
    return union_by_name(
        [
            *reports,
            *(
                _count_duplicates(df, check, by)
                for check in checks
                if check.kind == CheckKind.UNIQUE
            ),
        ]
    )


def _count_duplicates(df: DataFrame, check: Check, by: Sequence[str]) -> DataFrame:
    group_key = named(check.column)
    num_distinct = F.lit(1)
    if isinstance(df.select(group_key).schema[0].dataType, IntegralType):
        group_key = id_block(check.column)
        num_distinct = F.coalesce(count_distinct_in_block(check.column), num_distinct)
    counts = df.groupBy(*by, group_key.alias("_group")).agg(
        F.count("*").alias("_rows"), num_distinct.alias("_values")
    )
    return counts.groupBy(*by).agg(
        F.lit(check.name).alias("check_name"),
        (total("_rows") - total("_values")).alias("failed_count"),
        total("_rows").alias("total_count"),
    )
