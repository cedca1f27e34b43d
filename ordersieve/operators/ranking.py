"""Compute exact ranks, running totals and medians without moving a whole table or group into a single task.

Rows are range-partitioned into slices. Each slice's offset is derived from the totals of the preceding slices, so the
slices can be processed independently. This materializes a full copy of the rows; pass a ``scratch`` space to have it
cleaned up after use.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.session import shuffle_partitions
from ordersieve.sources.workspace import Scratch, materialize, scratch_space

_ROW_OFFSET_BITS = 33
"""Number of low bits that hold the row offset in ``monotonically_increasing_id``. The rest hold the partition ID."""

_MAX_ORDERED_FILES = 100_000
"""Spark pads part file numbers to five digits, so more files than this would not sort correctly by name."""


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    rank_col: str = "rank_no",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Sort the rows and prepend a 1-based rank column. ``order_by`` must define a total order.

    Writing the result as is produces files that are globally sorted when read in file name order.
    """
    if shuffle_partitions(df.sparkSession) <= _MAX_ORDERED_FILES:
        sorted_df = df.orderBy(*order_by)
    else:
        sorted_df = df.repartitionByRange(
            _MAX_ORDERED_FILES, *order_by
        ).sortWithinPartitions(*order_by)
    scratch = scratch or Scratch(df.sparkSession)
    indexed = scratch.pin(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    first_ranks = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    first_rank = F.expr(f"array({', '.join(f'{rank}L' for rank in first_ranks)})")[
        partition_id
    ]
    return indexed.select(
        (first_rank + F.col("_place") % (1 << _ROW_OFFSET_BITS)).alias(rank_col),
        *df.columns,
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: str, scratch: Scratch | None = None
) -> DataFrame:
    """Add ``weight_before`` (sum of preceding rows) and ``weight_overall`` (total). ``order_by`` must be unique."""
    sliced, slices = _slice(
        df, [], order_by, weight, scratch or Scratch(df.sparkSession)
    )
    return _with_weight_before(sliced, slices, order_by, weight).select(
        *df.columns, "weight_before", "weight_overall"
    )


def lower_median(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the value at rank ceil(n / 2) of each group's n non-null values. Only this is stored, via ``persist``."""
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("_copies"))
    )

    def contains_median(offset: str, weight: str) -> Column:
        return F.expr("(weight_overall + 1) DIV 2").between(
            F.col(offset) + 1, F.col(offset) + F.col(weight)
        )

    with scratch_space(df.sparkSession) as scratch:
        counts, slices = _slice(counts, group_by, [value_col], "_copies", scratch)
        median_slices = slices.where(contains_median("_slice_before", "_slice_weight"))
        candidates = _with_weight_before(counts, median_slices, [value_col], "_copies")
        return persist(
            candidates.where(contains_median("weight_before", "_copies")).select(
                *group_by, value_col
            )
        )


def _slice(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    # Range boundaries are sampled, so materialize the rows to ensure both consumers see the same slices.
    slice_id = F.struct(*group_by, F.spark_partition_id().alias("number"))
    sliced = scratch.store(
        df.repartitionByRange(*group_by, *order_by).withColumn("_slice", slice_id)
    )
    group_window = Window.partitionBy(*(f"_slice.{name}" for name in group_by))
    slices = (
        sliced.groupBy("_slice")
        .agg(F.sum(weight).alias("_slice_weight"))
        .withColumns(
            {
                "_slice_before": F.sum("_slice_weight").over(
                    group_window.orderBy("_slice")
                )
                - F.col("_slice_weight"),
                "weight_overall": F.sum("_slice_weight").over(group_window),
            }
        )
    )
    return sliced, slices


def _with_weight_before(
    df: DataFrame, slices: DataFrame, order_by: Sequence[str], weight: str
) -> DataFrame:
    running_total = F.sum(weight).over(Window.partitionBy("_slice").orderBy(*order_by))
    return df.join(slices, "_slice").withColumn(
        "weight_before", F.col("_slice_before") + running_total - F.col(weight)
    )
