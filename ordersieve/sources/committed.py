"""Parquet tables made of immutable, atomically committed directories.

A directory is visible only once its commit marker exists. An interrupted run therefore exposes no partial data, a
rerun skips its committed directory, and files that a reader may be using are never modified.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersieve.sources import filesystem
from ordersieve.sources.tables import create_literal_df, join_path

_MARKER = "_COMMITTED"
_REWRITE_MARKER = "_REWRITTEN"

Writer = Callable[[DataFrame, str], None]
"""A function that overwrites a directory with a DataFrame."""


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("overwrite").parquet(folder)


class AppendTable:
    """An append-only table made of the committed ``<label>=<load_id>`` directories under a path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        label: str = "batch",
        write: Writer = _write_parquet,
    ):
        """If ``schema`` is None, schemas are merged on read and newly added columns are null for earlier rows."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.label = label
        self._write = write

    def folder(self, load_id: int | str) -> str:
        return join_path(self.path, f"{self.label}={load_id}")

    def has(self, load_id: int | str) -> bool:
        return filesystem.exists(self.spark, join_path(self.folder(load_id), _MARKER))

    def commit(self, load_id: int | str) -> None:
        """Commit a directory that the caller has already written and validated."""
        filesystem.touch(self.spark, join_path(self.folder(load_id), _MARKER))

    def add(self, load_id: int | str, rows: DataFrame) -> bool:
        """Write and commit a load. Return False without evaluating ``rows`` if the load is already committed."""
        if self.has(load_id):
            return False
        self._write(
            rows.to(self.schema.toNullable()) if self.schema else rows,
            self.folder(load_id),
        )
        self.commit(load_id)
        return True

    def started_loads(self) -> list[str]:
        """Return the IDs of all loads that have a directory, committed or not."""
        prefix = f"{self.label}="
        names = filesystem.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def loads(self) -> list[str]:
        return [load_id for load_id in self.started_loads() if self.has(load_id)]

    def numbers(self) -> list[int]:
        """Return the committed load IDs as integers in ascending order. The IDs must be numeric."""
        return sorted(map(int, self.loads()))

    def latest(self) -> int | None:
        """Return the highest committed load ID, or None if there is none, without checking every commit marker."""
        descending_ids = sorted(map(int, self.started_loads()), reverse=True)
        return next(filter(self.has, descending_ids), None)

    def read(
        self, load_ids: Sequence[int | str] | None = None, *, labelled: bool = False
    ) -> DataFrame:
        """Read the given loads, or all committed loads by default. ``labelled`` includes the load ID as a column."""
        load_ids = self.loads() if load_ids is None else load_ids
        if load_ids:
            reader = (
                self.spark.read.schema(self.schema)
                if self.schema
                else self.spark.read.option("mergeSchema", True)
            )
            df = reader.option("basePath", self.path).parquet(
                *map(self.folder, load_ids)
            )
        else:
            df = create_literal_df(
                self.spark,
                [],
                StructType(list(self.schema or [])).add(self.label, "string"),
            )
        return df if labelled else df.drop(self.label)


class VersionedTable:
    """A table stored as full snapshots. The highest committed version is current; older ones may be expired."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        write: Writer = _write_parquet,
    ):
        self.versions = AppendTable(spark, path, schema, "version", write)

    def version(self) -> int | None:
        """Return the current version, or None if nothing has been committed."""
        return self.versions.latest()

    def next_version(self) -> int:
        current_version = self.version()
        return 0 if current_version is None else current_version + 1

    def replace(self, version: int, rows: DataFrame) -> bool:
        """Commit a new snapshot. Return False without evaluating ``rows`` if the table is at or past ``version``."""
        current_version = self.version()
        return (
            current_version is None or current_version < version
        ) and self.versions.add(version, rows)

    def read(self) -> DataFrame:
        current_version = self.version()
        return self.versions.read([] if current_version is None else [current_version])


class PartitionedTable(VersionedTable):
    """A table partitioned by one column, where each version replaces only the partitions it contains.

    An older version therefore remains in use, and must not be expired, until all of its partitions have been replaced.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, folder_by: str
    ):
        super().__init__(spark, path, schema)
        self.folder_by = folder_by

    def commit_rewrite(self, version: int) -> None:
        """Commit a version that rewrites existing rows into new files without changing the data."""
        filesystem.touch(
            self.versions.spark,
            join_path(self.versions.folder(version), _REWRITE_MARKER),
        )
        self.versions.commit(version)

    def read(self, *, rewritten: bool = True) -> DataFrame:
        """Read each partition's latest version. ``rewritten=False`` reads only the original files that still exist."""
        latest_partitions = {}
        for version in self.versions.numbers():
            names = filesystem.list_names(
                self.versions.spark, self.versions.folder(version)
            )
            if rewritten or _REWRITE_MARKER not in names:
                latest_partitions |= {
                    name: join_path(str(version), name)
                    for name in names
                    if name.startswith(f"{self.folder_by}=")
                }
        return self.versions.read(list(latest_partitions.values()))
