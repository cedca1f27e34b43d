"""Exact statistics for every column of a table."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from ordersieve.functions.columns import named, zero_if_null, total
from ordersieve.session import overridden, shuffle_partitions
from ordersieve.sources.tables import create_literal_df, union_by_name
from ordersieve.sources.workspace import materialize

CELLS_PER_TASK = 6_000_000
"""Target number of values per task. A task counts at most twice this many and holds the distinct ones in memory."""


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row, null and distinct counts, top value frequency and maximum string length per ``column_name``.

    All columns share one scan and one shuffle. Values are unpivoted into one slot per data type rather than cast to
    strings, which preserves Spark's equality semantics. On-disk size is a poor predictor of aggregation memory, so a
    large table is partitioned by cell count, both before and after the shuffle.
    """
    spark = df.sparkSession
    rows_per_task = math.ceil(CELLS_PER_TASK / len(df.columns))
    num_tasks = math.ceil(df.count() / rows_per_task)
    if num_tasks <= 1:
        return _compute_profile(df)
    conf_overrides = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.shuffle.partitions": str(max(num_tasks, shuffle_partitions(spark))),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf_overrides):
        (max_partition_rows,) = (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
        )
        if max_partition_rows > 2 * rows_per_task:
            # A scan can't split large row groups or a derived DataFrame, so these need an extra shuffle.
            df = df.repartition(num_tasks)
        return materialize(_compute_profile(df))


def _compute_profile(df: DataFrame) -> DataFrame:
    types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    slots = {data_type: f"_slot_{index}" for index, data_type in enumerate(types)}
    null_slots = {
        slot: F.lit(None).cast(data_type).alias(slot)
        for data_type, slot in slots.items()
    }

    def build_cell(field: StructField) -> Column:
        field_slot = slots[field.dataType]
        values = (
            named(field.name).alias(slot) if slot == field_slot else null
            for slot, null in null_slots.items()
        )
        return F.struct(F.lit(field.name).alias("column_name"), *values)

    cells = df.select(F.inline(F.array(*map(build_cell, df.schema))))
    counts = cells.groupBy(*cells.columns).agg(F.count("*").alias("rows"))
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, rows long",
    )
    is_not_null = F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in null_slots))
    return (
        union_by_name([counts, zero_counts])
        .groupBy("column_name")
        .agg(
            total("rows").alias("row_count"),
            total(F.when(~is_not_null, F.col("rows"))).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            zero_if_null(F.max(F.when(is_not_null, F.col("rows")))).alias("top_count"),
            F.max(F.length(slots[StringType()])).alias("max_length"),
        )
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``non_null_rows`` for every column, using a single scan."""
    row_count = F.count("*").alias("row_count")
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            row_count,
            F.count(named(name)).alias("non_null_rows"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
