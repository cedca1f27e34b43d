"""Assign rows to evenly sized partitions by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.joins import join_lookup
from ordersieve.operators.ranking import with_running_total
from ordersieve.operators.skew import find_hot_keys
from ordersieve.sources.workspace import materialize

_WHOLE_KEYS_PER_PARTITION = 5
_PIECES_PER_PARTITION = 64


def with_balanced_partition(
    df: DataFrame, key: str, num_partitions: int, *, spread_by: str
) -> DataFrame:
    """Add a ``partition_id`` that co-locates rows with the same key, splitting only hot keys.

    A key is hot if it fills more than a fifth of a partition. Hot keys are salted into small groups using
    ``spread_by``, an integer hash that differs between rows. Each salted group or non-hot key is assigned by its start
    offset in the cumulative row count, so no partition exceeds the mean by more than the size of one non-hot key.
    """
    num_salts = F.ceil(F.col("row_share") * (num_partitions * _PIECES_PER_PARTITION))
    hot_keys = find_hot_keys(
        df, [key], 1 / (num_partitions * _WHOLE_KEYS_PER_PARTITION)
    ).select(
        F.col("key_value").alias(key),
        num_salts.alias("_pieces"),
        (F.col("row_count") <= num_salts).alias("_row_by_row"),
    )
    salt = F.when(F.col("_row_by_row"), F.col(spread_by)).otherwise(
        F.pmod(spread_by, "_pieces")
    )
    salted = join_lookup(
        df, materialize(hot_keys), [key], spread_by=[spread_by], null_safe=True
    ).select(*df.columns, F.struct(key, salt.alias("part")).alias("_piece"))
    offsets = with_running_total(salted.groupBy("_piece").count(), ["_piece"], "count")
    assignments = offsets.selectExpr(
        "_piece",
        f"int(weight_before * {num_partitions:d} DIV weight_overall) AS partition_id",
    )
    return join_lookup(
        salted, materialize(assignments), ["_piece"], spread_by=[spread_by]
    ).drop("_piece")
