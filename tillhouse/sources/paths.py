"""Path utilities for any Hadoop-compatible file system accessible to the cluster."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern (empty if it does not exist)."""
    hadoop_path, file_system = _get_path_and_filesystem(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file and return its fully qualified URI."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    return qualify_path(spark, path)


def _get_path_and_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
