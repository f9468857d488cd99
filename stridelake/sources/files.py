"""File utilities for any Hadoop-compatible file system."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """File size and modification time, used for change detection."""

    n_bytes: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    # There may be thousands of paths, so fetch them as one string, '{a,b}', to avoid a Py4J call for each.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it exists. The file is empty, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def file_status(spark: SparkSession, path: str) -> FileStatus | None:
    """Return the size and modification time of an existing path, or None if it is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return (
        FileStatus(status.getLen(), status.getModificationTime())
        if status.isFile()
        else None
    )


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path if it exists. Use only on paths named and created by the current job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that Arrow file systems can resolve on any node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:",
        "s3:",
        file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
    )
