"""Compact a stored table into as few files as a per-file row limit allows."""

import math
from typing import Any

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ordersieve.functions.columns import hash_partition, isin_null_safe
from ordersieve.operators.joins import join_lookup
from ordersieve.session import shuffle_partitions
from ordersieve.sources.committed import PartitionedTable
from ordersieve.sources.sinks import read_with_schema_of
from ordersieve.sources.tables import extended, create_literal_df
from ordersieve.sources.workspace import materialize


def get_file_stats(stored: DataFrame, folder_by: str) -> DataFrame:
    """Return the partition value, ``file_path`` and ``row_count`` for each file of a stored table."""
    return stored.groupBy(folder_by, "_metadata.file_path").agg(
        F.count("*").alias("row_count")
    )


def get_partition_stats(stored: DataFrame, folder_by: str) -> DataFrame:
    """Return ``row_count``, ``file_count`` and ``largest_file_rows`` for each partition of a stored table."""
    return (
        get_file_stats(stored, folder_by)
        .groupBy(folder_by)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.max("row_count").alias("largest_file_rows"),
        )
    )


def write_packed(
    stored: DataFrame, path: str, folder_by: str, max_rows: int
) -> DataFrame:
    """Copy whole partitions of a stored table to ``path``, in exactly ceil(rows / max_rows) files per partition.

    A row's index within its partition is its index in the source file plus the row counts of the preceding files. That
    determines its target file, so the rows are shuffled once and a large partition is written by many tasks.
    """
    if max_rows < 1:
        raise ValueError(f"a file must be allowed at least one row, not {max_rows}")
    running_total = F.sum("row_count").over(
        Window.partitionBy(folder_by).orderBy("file_path")
    )
    file_offsets = get_file_stats(stored, folder_by).select(
        F.col("file_path").alias("_file"),
        (running_total - F.col("row_count")).alias("_rows_before"),
    )
    indexed = stored.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
    )
    with_offsets = join_lookup(
        indexed, materialize(file_offsets), ["_file"], spread_by=["_place"]
    )
    file_id = F.expr(f"(_rows_before + _place) DIV {max_rows:d}")
    num_tasks = shuffle_partitions(stored.sparkSession)
    task_id = ((hash_partition(folder_by, num_tasks) + file_id) % num_tasks).cast("int")
    # A task may receive several target files of the same partition. At most one of them is not full, so
    # maxRecordsPerFile splits the rows into the same number of files.
    (
        with_offsets.repartitionById(num_tasks, task_id)
        .drop("_file", "_place", "_rows_before")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=max_rows, partitionOverwriteMode="static")
        .partitionBy(folder_by)
        .parquet(path)
    )
    return read_with_schema_of(stored, path)


def compact(table: PartitionedTable, max_rows: int) -> DataFrame:
    """Compact partitions as needed and return ``files_before``, ``files_after`` and ``row_count`` for every partition.

    The new files are committed only after each partition's row count is verified. Until then readers see the old
    files, so an interrupted compaction is safe to rerun. ``files_before`` is the number of files originally ingested
    for the partition, even if an earlier run compacted them.
    """
    stored, folder_by = table.read(), table.folder_by
    before = _collect_partition_stats(stored, folder_by)
    to_compact = {
        partition: size.row_count
        for partition, size in before.items()
        if not _is_compacted(size, max_rows)
    }
    if table.version():
        ingested = before | _collect_partition_stats(
            table.read(rewritten=False), folder_by
        )
    else:
        ingested = before
    after = before | (
        _compact_partitions(table, to_compact, max_rows) if to_compact else {}
    )

    report = [
        (name, ingested[name].file_count, size.file_count, size.row_count)
        for name, size in after.items()
    ]
    schema = extended(
        stored.select(folder_by).schema,
        "files_before long, files_after long, row_count long",
    )
    return create_literal_df(stored.sparkSession, report, schema)


def _compact_partitions(
    table: PartitionedTable, row_counts: dict[Any, int], max_rows: int
) -> dict[Any, Row]:
    """Compact the given partitions into the table's next version, and commit it if their row counts are unchanged."""
    version = table.next_version()
    folder_by = table.folder_by
    df = table.read().where(isin_null_safe(folder_by, row_counts))
    sizes = _collect_partition_stats(
        write_packed(df, table.versions.folder(version), folder_by, max_rows), folder_by
    )
    if {partition: size.row_count for partition, size in sizes.items()} != row_counts:
        raise RuntimeError(
            f"{table.versions.folder(version)} has the wrong row counts, so the old files stay in use"
        )
    table.commit_rewrite(version)
    return sizes


def _is_compacted(size: Row, max_rows: int) -> bool:
    return size.largest_file_rows <= max_rows and size.file_count == math.ceil(
        size.row_count / max_rows
    )


def _collect_partition_stats(stored: DataFrame, folder_by: str) -> dict[Any, Row]:
    # Safe to collect: one row per partition is far smaller than the file listing the driver already holds.
    sizes = (
        get_partition_stats(stored, folder_by).collect() if stored.inputFiles() else []
    )
    return {size[folder_by]: size for size in sizes}
