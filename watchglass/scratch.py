"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from watchglass import files
from watchglass.session import is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchglass-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory in shared storage, deleted when its :func:`scope` ends or, if unscoped, at application exit."""
    path = posixpath.join(shared_folder(spark), f"watchglass-{uuid.uuid4().hex}")
    files.make_folder(spark, path)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        files.remove_at_exit(spark, path)
    else:
        scoped_dirs.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch directories created within the block and delete them on exit."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scoped_dirs:
            files.remove_folder(spark, path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give Spark accurate size statistics."""
    spark = spark or rows.sparkSession
    path = create_scratch_dir(spark)
    rows.write.mode("append").options(**files.NO_SUCCESS_MARKER).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_dir_by_df[materialized_df] = path
    return materialized_df


def release(*stored: DataFrame) -> None:
    """Delete the directories backing these :func:`materialize` results. They must not be read afterwards."""
    for df in stored:
        files.remove_folder(df.sparkSession, _scratch_dir_by_df.pop(df))


def materialize_with(
    rows: DataFrame, aggregate: Column, spark: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute ``aggregate`` over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, aggregate.alias("value")), spark
    )
    return materialized_df, observation.get["value"]
