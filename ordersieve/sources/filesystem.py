"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names, non-recursively. Return an empty list if the directory doesn't exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file with the given content, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that every node interprets it the same way."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
