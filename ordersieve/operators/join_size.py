"""Compute exact join cardinality from per-key counts, without joining the rows themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import zero_if_null, total


def compute_join_sizes(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with the inner, left, right and full join sizes, and the maximum matched pairs for any one key.

    Sizes that overflow a 64-bit integer are null.
    """
    left_counts, right_counts = (df.groupBy(key).count() for df in (left, right))
    key_counts = left_counts.toDF(key, "on_left").join(
        right_counts.toDF(key, "on_right"), key, "full"
    )

    n_left = F.col("on_left")
    n_right = F.col("on_right")
    matched = n_left.isNotNull() & n_right.isNotNull()
    n_pairs = n_left.cast("decimal(19, 0)") * n_right
    inner = total(n_pairs)
    left_only = total(F.when(~matched, n_left))
    right_only = total(F.when(~matched, n_right))
    sizes = {
        "inner_rows": inner,
        "left_rows": inner + left_only,
        "right_rows": inner + right_only,
        "full_rows": inner + left_only + right_only,
        "largest_key_rows": zero_if_null(F.max(n_pairs)),
    }
    return key_counts.agg(
        *(size.try_cast("long").alias(name) for name, size in sizes.items())
    )
