"""Parquet directories with a shared hash bucketing spec, so any subset can be read as one pre-shuffled table."""

import hashlib
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersieve.functions.columns import isin_integers
from ordersieve.session import shuffle_partitions
from ordersieve.sources import filesystem
from ordersieve.sources.tables import join_path

_COUNT_MARKER = "_BUCKETS-"


def get_catalog_table_name(path: str) -> str:
    """Return the catalog table name for the bucketed files at a path. Spark tracks bucketing only in the catalog."""
    return f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


class BucketedStore:
    """Reads and writes directories under ``path``, bucketed and sorted by ``bucket_column``.

    The files are the source of truth: any session can re-register them, and dropping the catalog entry loses no data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, bucket_column: str
    ):
        self._spark = spark
        self._path = path
        self._schema = schema.toNullable()
        self._column = bucket_column

    @cached_property
    def count(self) -> int:
        """The bucket count. As with streaming state, it is fixed by the first session's shuffle partition count."""
        for name in filesystem.list_names(self._spark, self._path):
            if name.startswith(_COUNT_MARKER):
                return int(name.removeprefix(_COUNT_MARKER))
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        num_buckets = min(shuffle_partitions(self._spark), max_buckets)
        filesystem.touch(
            self._spark, join_path(self._path, f"{_COUNT_MARKER}{num_buckets}")
        )
        return num_buckets

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows into one partition per bucket."""
        return df.repartition(self.count, self._column)

    def write(self, df: DataFrame, directory: str) -> None:
        """Overwrite a directory. Input repartitioned with ``deal`` produces one file per bucket."""
        writer = df.write.mode("overwrite").option("path", self._qualified(directory))
        writer.bucketBy(self.count, self._column).sortBy(self._column).saveAsTable(
            get_catalog_table_name(directory), "parquet"
        )
        self._spark.sql(f"DROP TABLE {get_catalog_table_name(directory)}")

    def read(
        self, partition_paths: Mapping[int, str], partition_column: str
    ) -> DataFrame:
        """Read directories as partitions keyed by ``partition_column``. A value must always map to the same path."""
        table_ddl = (
            f"({self._schema.toDDL()}, {partition_column} long) USING parquet PARTITIONED BY ({partition_column}) "
            f"CLUSTERED BY ({self._column}) INTO {self.count} BUCKETS {self._location(self._path)}"
        )
        table_name = get_catalog_table_name(table_ddl)
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        if partition_paths:
            specs = (
                f"PARTITION ({partition_column} = {value:d}) {self._location(path)}"
                for value, path in partition_paths.items()
            )
            self._spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        return self._spark.table(table_name).where(
            isin_integers(partition_column, partition_paths)
        )

    def _qualified(self, path: str) -> str:
        fs, hadoop_path = filesystem.locate(self._spark, path)
        return fs.makeQualified(hadoop_path).toString()

    def _location(self, path: str) -> str:
        escaped_path = self._qualified(path).replace("\\", "\\\\").replace("'", "\\'")
        return f"LOCATION '{escaped_path}'"
