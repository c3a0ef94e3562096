"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Writer option that disables the _SUCCESS marker, for outputs whose completion is tracked another way.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, epoch_ms, -1)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a folder for deletion on exit. Use only for folders the caller created during this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only for folders the caller wrote during this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging path next to ``path``, ignored by Spark readers and deleted unless committed."""
    staging_path = posixpath.join(
        posixpath.dirname(path), f"_staging-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path
    finally:
        remove_folder(spark, staging_path)


def commit(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move staged data to its final path with a single rename. Never overwrites an existing path."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_resolve_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    with staging(spark, path) as staging_path:
        fs, hadoop_path = _resolve_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        commit(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
