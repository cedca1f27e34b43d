"""Deterministic deduplication by key.

Uses an aggregate rather than a window, so each task reduces its rows to one per key before the shuffle, and a hot key
with billions of duplicates costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_lowest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, plus ``extra_aggs`` computed over all rows of that key.

    Columns given by name sort with nulls last and NaN highest. The remaining columns break ties. Null is a valid key.
    """
    sort_exprs = []
    for index, term in enumerate(order_by):
        if isinstance(term, str):
            sort_exprs += [F.isnull(term).alias(f"_order_{index}"), term]
        else:
            sort_exprs.append(term.alias(f"_order_{index}"))
    sort_cols = {term for term in order_by if isinstance(term, str)}
    other_cols = [
        name for name in df.columns if name not in keys and name not in sort_cols
    ]
    return _select_row_per_key(
        df, keys, F.min(F.struct(*sort_exprs, *other_cols)), extra_aggs
    )


def keep_highest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    return _select_row_per_key(df, keys, F.max(F.struct(*order_by, *other_cols)), ())


def build_sort_key(row: Column, order_by: Sequence[str]) -> Column:
    """Build a sort key for a row struct that matches the ordering of ``keep_lowest``."""
    sort_exprs = (term for name in order_by for term in (row[name].isNull(), row[name]))
    return F.struct(
        *(term.alias(f"_order_{index}") for index, term in enumerate(sort_exprs))
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(row_agg.alias("_winner"), *extra_aggs)
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return grouped.select(*columns, *grouped.columns[len(keys) + 1 :])
