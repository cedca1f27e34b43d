"""Compare two versions of a table row by row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys of 'added', 'removed' and 'changed' rows, with ``changed_columns`` for the changed ones.

    ``key`` must be unique and non-null on both sides. The comparison is null-safe and covers only ``old``'s columns.
    """
    value_cols = sorted(name for name in old.columns if name != key)
    before, after = (
        df.select(key, F.struct(*value_cols).alias(side))
        for df, side in ((old, "old"), (new, "new"))
    )
    return changes(before.join(after, key, "full"), key)


def changes(joined: DataFrame, key: str) -> DataFrame:
    """Like ``diff_by_key``, for rows already joined into ``old`` and ``new`` structs. A null struct means no row."""
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    value_cols = sorted(joined.schema["old"].dataType.names)
    diff_exprs = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in value_cols
    )
    changed_columns = F.when(
        change_type == "changed", F.array_compact(F.array(*diff_exprs))
    )
    diff_rows = joined.where(~F.col("old").eqNullSafe(F.col("new")))
    return diff_rows.select(
        key, change_type.alias("change"), changed_columns.alias("changed_columns")
    )
