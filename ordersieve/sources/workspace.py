"""Intermediate data, kept in the cluster's shared storage so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordersieve.session import overridden
from ordersieve.sources import filesystem
from ordersieve.sources.sinks import read_with_schema_of
from ordersieve.sources.tables import join_path

# A table's shuffle files are unused once it is written; by default they would remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ordersieve-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return join_path(shared_folder(spark), "ordersieve", f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_path(
    spark: SparkSession, output_root: str | None, *segments: str
) -> str:
    """Return a path under ``output_root``, or under a new workspace directory if no root is given."""
    return join_path(output_root or new_workspace_path(spark, "output"), *segments)


def materialize(frame: DataFrame) -> DataFrame:
    """Truncate the lineage by writing to Parquet and reading back. The result is computed once and has a known size.

    The files remain until the shared directory is cleaned up; use ``staged`` for data with a known lifetime.
    """
    path = new_workspace_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return read_with_schema_of(frame, path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each write's shuffle files as soon as the write completes."""
    return overridden(spark, _SHUFFLE_CLEANUP_SETTINGS)


class Scratch:
    """Stores one computation's intermediate tables in a new directory until ``clear``; see ``scratch_space``."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folders = [new_workspace_path(spark, "staged")]

    def store(self, frame: DataFrame, *folder_by: str) -> DataFrame:
        """Materialize a DataFrame in the scratch directory, optionally partitioned by the ``folder_by`` columns."""
        path = join_path(self._own_folders[0], uuid.uuid4().hex)
        with overridden(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            frame.write.partitionBy(*folder_by).parquet(path)
        return read_with_schema_of(frame, path)

    def pin(self, frame: DataFrame) -> DataFrame:
        """Truncate the lineage with a reliable checkpoint, which fixes the partitioning and per-partition row order."""
        checkpointed_df = frame.checkpoint()
        self._own_folders.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    def clear(self) -> None:
        for directory in self._own_folders:
            fs, hadoop_path = filesystem.locate(self._spark, directory)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch space that is cleared on exit. Use ``materialize`` for results that must outlive it."""
    scratch = Scratch(spark)
    try:
        yield scratch
    finally:
        scratch.clear()


@contextmanager
def staged(frame: DataFrame, *folder_by: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a staging table that is deleted on exit."""
    with scratch_space(frame.sparkSession) as scratch:
        yield scratch.store(frame, *folder_by)
