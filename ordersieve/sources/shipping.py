"""Distribute this package to the executors for jobs that use Python workers."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ordersieve.sources import filesystem
from ordersieve.sources.workspace import new_workspace_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, once per application.

    This is a no-op if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{new_workspace_path(spark, 'code')}.zip"
    filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.resolve_uri(spark, zip_path))
    _shipped_contexts.add(spark.sparkContext)
