"""Helpers for reading and preparing input tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersieve.session import get_conf_bytes

ROW_TAG = "row_tag"


def join_path(root: str, *segments: str) -> str:
    """Append path segments to a root directory or URI."""
    return "/".join((str(root).rstrip("/"), *segments))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` with its stored schema."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: for a stored table, its file size scaled to the selected columns.

    Spark overestimates filters, joins and aggregates, so materialize a derived DataFrame to get an accurate size.
    """
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition evenly before CPU-intensive work, such as parsing, if the scan would leave cores idle.

    Streaming DataFrames, and those large enough to give every core a task, are returned unchanged.
    """
    spark = frame.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    min_split_bytes = get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    if frame.isStreaming or estimated_bytes(frame) >= parallelism * min_split_bytes:
        return frame
    return frame.repartition(parallelism)


def with_row_tag(parquet_df: DataFrame) -> DataFrame:
    """Add ``row_tag``, a hash of each row's Parquet file path and row index.

    The tag distinguishes exact duplicates, so it can be used as a salt to spread them across tasks. Unlike ``rand()``,
    it is deterministic across task retries, so shuffling by it neither drops nor duplicates rows.
    """
    return parquet_df.withColumn(
        ROW_TAG, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as run results, without using Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def extended(schema: StructType, columns_ddl: str) -> StructType:
    """Return ``schema`` with the columns in ``columns_ddl`` appended."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])
