"""File system utilities not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_PROGRESS_MARKER = "_PROGRESS"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_unique_dir(
    spark: SparkSession, parent: str, prefix: str, *, remove_on_exit: bool = False
) -> str:
    """Create a uniquely named directory under ``parent``, optionally deleting it on application exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if remove_on_exit:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str, *, keep_on_failure: bool = False
) -> Iterator[str]:
    """Yield a directory from ``create_unique_dir`` and delete it recursively when the context exits."""
    path = create_unique_dir(spark, parent, prefix)
    succeeded = False
    try:
        yield path
        succeeded = True
    finally:
        if succeeded or not keep_on_failure:
            file_system, hadoop_path = _get_fs_and_path(spark, path)
            file_system.delete(hadoop_path, True)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.writeBytes(text)
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a table was fully written and has no unfinished update."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}") and not has_progress_marker(
        spark, folder
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write Spark's ``_SUCCESS`` marker. In a new directory, this creates an empty table."""
    _write_text(spark, f"{folder}/{_SUCCESS_MARKER}", "")


@contextmanager
def work_in_progress(spark: SparkSession, folder: str) -> Iterator[None]:
    """Set a directory's progress marker during a multi-step update. It stays set if the update fails."""
    _write_text(spark, f"{folder}/{_PROGRESS_MARKER}", "unfinished\n")
    yield
    _write_text(spark, f"{folder}/{_PROGRESS_MARKER}", "")


def has_progress_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether an update wrapped in ``work_in_progress`` is still running or was interrupted."""
    file_system, marker_path = _get_fs_and_path(spark, f"{folder}/{_PROGRESS_MARKER}")
    return (
        file_system.exists(marker_path)
        and file_system.getFileStatus(marker_path).getLen() > 0
    )
