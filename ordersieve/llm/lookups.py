"""Join an operator's results back to documents that may have arbitrary extra columns."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import named
from ordersieve.operators.joins import join_lookup


def join_findings(
    documents: DataFrame,
    join_key: Column,
    findings: DataFrame,
    how: Literal["left", "semi", "anti"],
) -> DataFrame:
    """Join ``join_key`` (null-safe) to the first column of the materialized ``findings``, which must be unique.

    A left join appends the other columns of ``findings``. Each document row is wrapped in a struct to avoid column name
    collisions. To handle skew, rows with a hot key are distributed across tasks by all columns except ``text``.
    """
    key_col, *value_cols = findings.columns
    salt = F.to_json(F.struct(*map(named, documents.drop("text").columns)))
    wrapped_df = documents.select(
        F.struct("*").alias("row"), join_key.alias("key"), salt.alias("details")
    )
    lookup_df = findings.withColumnRenamed(key_col, "key")
    joined_df = join_lookup(
        wrapped_df, lookup_df, ["key"], how, spread_by=["details"], null_safe=True
    )
    return joined_df.select("row.*", *(value_cols if how == "left" else ()))
