"""Incremental counts and sums that support retractions.

Subtracting from a single floating-point total is unsafe: NaN and infinity cannot be retracted, and the precision lost
to a very large value is not restored by retracting it. Each group therefore stores its sum in bands of similar
magnitude, with separate bands for zero, NaN and the infinities. Retracting a band's last row drops the band along with
its accumulated rounding error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import is_finite, totals

BANDS_TYPE = "array<struct<unit: double, rows: long, units: double>>"
"""A band holds ``rows`` values that sum to ``units`` times ``unit``. Doubles span fewer than 300 bands."""


def aggregate_to_bands(
    changes: DataFrame, group_by: Sequence[str], value_col: str, sign: str
) -> DataFrame:
    """Aggregate inserts (``sign`` 1) and retractions (-1) to one row per group and band. Values must not be null."""
    is_finite_nonzero = is_finite(value_col) & (F.col(value_col) != 0)
    power_of_256 = F.expr(
        f"pow(2, 8 * greatest(-127, least(127, floor(log2(abs(`{value_col}`)) / 8))))"
    )
    banded = changes.withColumn(
        "unit", F.when(is_finite_nonzero, power_of_256).otherwise(F.col(value_col))
    )
    units = F.when(is_finite_nonzero, F.col(value_col) / F.col("unit")).otherwise(1.0)
    return banded.groupBy(*group_by, "unit").agg(
        F.sum(sign).alias("rows"), F.sum(units * F.col(sign)).alias("units")
    )


def apply_bands(
    sums: DataFrame,
    bands: DataFrame,
    group_by: Sequence[str],
    count_col: str,
    sum_col: str,
) -> DataFrame:
    """Merge bands into the previous sums and return the count, sum and ``bands`` of each non-empty group."""
    previous_bands = sums.select(*group_by, F.inline("bands"))
    return (
        previous_bands.unionByName(bands.select(*previous_bands.columns))
        .groupBy(*group_by, "unit")
        .agg(*totals("rows", "units"))
        .where("rows != 0")
        .groupBy(*group_by)
        .agg(
            F.sum("rows").alias(count_col),
            F.sum(F.col("unit") * F.col("units")).alias(sum_col),
            F.collect_list(F.struct("unit", "rows", "units")).alias("bands"),
        )
    )
