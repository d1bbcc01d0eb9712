"""Path and marker file utilities for any file system Spark is configured to use."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. The catalog resolves relative paths in its own directory."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def literal(text: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][*?{},\\]", r"\\\g<0>", text)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = resolve(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of the files and directories matching a glob pattern."""
    filesystem, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return a sorted list of the files Spark would read from ``path``."""
    # A dummy schema skips schema inference, so Spark does not need to open a file.
    return sorted(
        map(unquote, spark.read.schema("unread int").parquet(path).inputFiles())
    )


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, visible atomically on any file system. Fail if it exists."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.create(hadoop_path, False).close()
