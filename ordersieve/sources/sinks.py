"""Plain Parquet sinks. Each function returns the stored table, so downstream steps use the data as written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersieve.session import get_conf_bytes
from ordersieve.sources import filesystem
from ordersieve.sources.tables import estimated_bytes, create_literal_df


def overwrite(rows: DataFrame, path: str, folder_by: str | None = None) -> DataFrame:
    """Overwrite the entire table, optionally partitioning it by ``folder_by``."""
    return _write(rows, path, folder_by, "overwrite", "static")


def replace_folders(rows: DataFrame, path: str, folder_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite), so a day can be rerun."""
    return _write(rows, path, folder_by, "overwrite", "dynamic")


def append(rows: DataFrame, path: str, folder_by: str | None = None) -> DataFrame:
    """Append rows to the table without modifying existing files."""
    return _write(rows, path, folder_by, "append", "static")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist. The explicit schema avoids an inference job."""
    if not filesystem.exists(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read back the table at ``path`` using the schema of ``rows``."""
    return read_or_empty(rows.sparkSession, path, rows.schema)


def _write(
    rows: DataFrame, path: str, folder_by: str | None, mode: str, overwrite_mode: str
) -> DataFrame:
    writer = (
        _rebalance_for_write(rows, folder_by).write.partitionBy(folder_by)
        if folder_by
        else rows.write
    )
    writer.mode(mode).option("partitionOverwriteMode", overwrite_mode).parquet(path)
    return read_with_schema_of(rows, path)


def _rebalance_for_write(rows: DataFrame, folder_by: str) -> DataFrame:
    """Repartition so that each small output partition is written by one task and large ones are split across tasks."""
    spark = rows.sparkSession
    if (
        estimated_bytes(rows)
        < get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes") / 4
    ):
        # No partition needs splitting, and rebalancing would leave a single task writing every file sequentially.
        return rows.repartition(spark.sparkContext.defaultParallelism, folder_by)
    return rows.hint("rebalance", folder_by)
