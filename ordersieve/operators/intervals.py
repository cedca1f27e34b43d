"""Point-in-interval range join whose cost scales with the input size plus the output size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.joins import join_lookup
from ordersieve.operators.ranking import with_running_total
from ordersieve.sources.tables import union_by_name
from ordersieve.sources.workspace import Scratch

_POINTS_PER_BLOCK = 16


def join_points_to_intervals(
    intervals: DataFrame, points: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Join each interval to the points with the same key whose ``time`` is between ``start`` and ``end``, inclusive.

    Returns the columns of both sides. Neither side may contain duplicate rows, and they may share only the join key.
    Sorting the points together with the interval endpoints gives each point an index and each interval an index range.
    An interval joins only the blocks in its range, so a key that is hot on both sides is distributed across tasks
    without a Cartesian product.
    """
    interval = F.struct(*intervals.columns).alias("interval")
    point = F.struct(*points.drop(key).columns).alias("point")
    endpoints = intervals.select(
        key, interval, F.expr("stack(2, start, 0, end, 2) AS (time, turn)")
    )
    events = union_by_name(
        [endpoints, points.select(key, point, "time", F.lit(1).alias("turn"))]
    )
    events = events.withColumn("weight", F.isnotnull("point").cast("int"))
    indexed = with_running_total(
        events, [key, "time", "turn", "interval", "point"], "weight", scratch
    )
    indexed = scratch.store(
        indexed.select("interval", "point", F.col("weight_before").alias("number"))
    )

    bounds = F.min("number").alias("first"), (F.max("number") - 1).alias("last")
    ranges = (
        indexed.where("interval IS NOT NULL")
        .groupBy("interval")
        .agg(*bounds)
        .where("first <= last")
    )
    blocks = F.expr(
        f"explode(sequence(first DIV {_POINTS_PER_BLOCK}, last DIV {_POINTS_PER_BLOCK}))"
    )
    indexed_points = indexed.where("point IS NOT NULL").drop("interval")
    indexed_points = indexed_points.withColumn(
        "block", F.expr(f"number DIV {_POINTS_PER_BLOCK}")
    )
    joined = join_lookup(
        ranges.withColumn("block", blocks),
        indexed_points,
        ["block"],
        "inner",
        spread_by=["interval"],
    )
    return joined.where("number BETWEEN first AND last").select("interval.*", "point.*")
