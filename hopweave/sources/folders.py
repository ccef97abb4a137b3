"""Directory utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

import hashlib

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_numbered_children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the version directories allocated by :func:`next_version_path`, oldest first."""
    return [
        name
        for name in list_child_names(spark, path)
        if name.partition("-")[0].isdigit()
    ]


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next version path under ``path``, unused by any earlier write, committed or not."""
    latest_version = max(
        (int(name.partition("-")[0]) for name in list_numbered_children(spark, path)),
        default=0,
    )
    return f"{path}/{latest_version + 1:010d}"


def latest_committed_version(spark: SparkSession, path: str, marker: str) -> str | None:
    """Return the latest version directory under ``path`` that contains the ``marker`` file, or None."""
    version_paths = (
        f"{path}/{name}" for name in reversed(list_numbered_children(spark, path))
    )
    return next(
        (
            version_path
            for version_path in version_paths
            if exists(spark, f"{version_path}/{marker}")
        ),
        None,
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of all files under a path or glob, without opening them."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stack = list(file_system.globStatus(hadoop_path) or ())
    entries = []
    while stack:
        status = stack.pop()
        if status.isDirectory():
            stack += file_system.listStatus(status.getPath())
        else:
            entries.append(
                f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
            )
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()
