"""Count the rows that fall in each of many overlapping ranges, without a cross join.

Only a value's position among the range bounds matters, so one scan reduces the rows to a grid of counts. The grid is
rolled up into aligned blocks of 1, 2, 4, ... positions per dimension, as in a segment tree. Each range decomposes into
a few such blocks, which are looked up with an equi-join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import total
from ordersieve.operators.joins import join_lookup
from ordersieve.operators.ranking import with_running_total
from ordersieve.sources.workspace import materialize

MAX_SEARCHABLE_BOUNDS = 10_000
"""Maximum distinct bounds to binary search within each task. Larger sets are sort-merged with the values."""


@dataclass(frozen=True)
class RangeCondition:
    """``lower <= value < upper``, comparing a row column to range columns. A null bound means unbounded."""

    value: str
    lower: str
    upper: str | None = None


def count_in_ranges(
    df: DataFrame,
    ranges: DataFrame,
    range_key: str,
    conditions: Sequence[RangeCondition],
    *,
    spread_by: str,
    searchable_limits: int = MAX_SEARCHABLE_BOUNDS,
) -> DataFrame:
    """Return each range's unique ``range_key`` and the ``row_count`` of rows that satisfy all its conditions.

    Rows with a null value match no range. ``spread_by`` is the salting column and must vary among equal values.
    """
    value_cols = [cond.value for cond in conditions]
    for value_col in value_cols:
        df = df.where(F.col(value_col).isNotNull())

    levels = {}
    for cond in conditions:
        bounds = _RangeBounds(ranges, cond, searchable_limits)
        levels[cond.value] = bounds.count.bit_length()
        df = bounds.locate(df, cond.value, spread_by)
        ranges = bounds.locate(ranges, cond.lower, range_key)
        start = F.coalesce(cond.lower, F.lit(0))
        end = F.lit(1 << levels[cond.value])
        if cond.upper:
            ranges = bounds.locate(ranges, cond.upper, range_key)
            end = F.coalesce(cond.upper, end)
        ranges = ranges.withColumn(
            f"_blocks_{cond.value}", _blocks_covering(start, end, levels[cond.value])
        )

    blocks = df.groupBy(*value_cols).agg(F.count("*").alias("row_count"))
    for value_col in value_cols:
        blocks = blocks.withColumn(
            value_col, F.explode(_blocks_containing(value_col, levels[value_col]))
        )
        blocks = blocks.groupBy(*value_cols).agg(F.sum("row_count").alias("row_count"))
        ranges = ranges.withColumn(value_col, F.explode_outer(f"_blocks_{value_col}"))
    joined = join_lookup(
        ranges.select(range_key, *value_cols),
        materialize(blocks),
        value_cols,
        spread_by=[range_key],
    )
    return joined.groupBy(range_key).agg(total("row_count").alias("row_count"))


class _RangeBounds:
    """The distinct bounds of one range condition."""

    def __init__(self, ranges: DataFrame, cond: RangeCondition, max_searchable: int):
        bounds = ranges.select(
            F.explode(F.array(*filter(None, (cond.lower, cond.upper)))).alias("limit")
        )
        self._table = bounds.where(F.col("limit").isNotNull()).distinct()
        # Cast to string so that timestamps and NaN round-trip through Python unchanged.
        rows = (
            self._table.orderBy("limit")
            .limit(max_searchable + 1)
            .select(F.col("limit").cast("string"))
            .collect()
        )
        if len(rows) <= max_searchable:
            self.count = len(rows)
            bound_type = self._table.schema["limit"].dataType.simpleString()
            self._sorted = F.split(
                F.lit(",".join(bound for (bound,) in rows)), ","
            ).cast(f"array<{bound_type}>")
        else:
            self._table = materialize(self._table)
            self.count = self._table.count()
            self._sorted = None

    def locate(self, df: DataFrame, name: str, spread_by: str) -> DataFrame:
        """Replace each value in a column with the number of bounds at or below it. Nulls are preserved."""
        indexed = (
            self._merge(df, name, spread_by)
            if self._sorted is None
            else self._search(df, name)
        )
        position = F.when(F.col(name).isNotNull(), F.col("_position").cast("long"))
        return indexed.withColumn(name, position).drop("_position")

    def _search(self, df: DataFrame, name: str) -> DataFrame:
        # Binary search with one projection per step, to stay within whole-stage codegen.
        df = df.withColumn("_position", F.lit(0))
        for bit in reversed(range(self.count.bit_length())):
            next_position = F.col("_position") + (1 << bit)
            can_advance = F.get(self._sorted, next_position - 1) <= F.col(name)
            df = df.withColumn(
                "_position",
                F.when(can_advance, next_position).otherwise(F.col("_position")),
            )
        return df

    def _merge(self, df: DataFrame, name: str, spread_by: str) -> DataFrame:
        merged = df.select(name, F.lit(0).alias("is_limit")).union(
            self._table.select("limit", F.lit(1))
        )
        merged = with_running_total(
            merged.groupBy(name).agg(F.max("is_limit").alias("is_limit")),
            [name],
            "is_limit",
        )
        positions = merged.select(
            name, (F.col("weight_before") + F.col("is_limit")).alias("_position")
        )
        return materialize(join_lookup(df, positions, [name], spread_by=[spread_by]))


def _blocks_containing(position_col: str, levels: int) -> Column:
    # Blocks are numbered like a binary heap: 1 is the root, and block n has children 2n and 2n + 1.
    leaf = F.col(position_col) + (1 << levels)
    return F.transform(
        F.sequence(F.lit(0), F.lit(levels)),
        lambda level: F.call_function("shiftright", leaf, level),
    )


def _blocks_covering(start: Column, end: Column, levels: int) -> Column:
    def get_boundary_blocks(level: Column) -> Column:
        # Of the in-range blocks at this level, only the first and last can lack the sibling needed to form a parent.
        first = F.call_function("shiftright", start + ((1 << levels) - 1), level) + 1
        last = (
            F.call_function("shiftright", end.cast("long") + (1 << levels), level) - 1
        )
        has_blocks = first <= last
        return F.array(
            F.when(has_blocks & (first % 2 == 1), first),
            F.when(has_blocks & (last % 2 == 0), last),
        )

    return F.array_compact(
        F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), get_boundary_blocks))
    )
