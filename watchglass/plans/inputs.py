"""Helpers for reading named input tables from a data directory and running jobs on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchglass.jobs.result import JobResult
from watchglass.scratch import create_scratch_dir
from watchglass.sources.tables import (
    read_sanctioned_names,
    read_table,
    read_terms,
    table_path,
)
from watchglass.streaming.runner import REPLAY_SETTINGS


def table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), name, spread=spread)


def terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_terms(spark, table_path(data_dir, "watch_terms"))


def load_sanctioned_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sanctioned_names(spark, table_path(data_dir, "entity_updates"))


def run(
    job: Callable[..., JobResult],
    spark: SparkSession,
    data_dir: str,
    *names: str,
    **options,
) -> JobResult:
    """Run a job on the named tables, writing its outputs to a new scratch directory."""
    return job(
        spark,
        *(table_path(data_dir, name) for name in names),
        create_scratch_dir(spark),
        **options,
    )


def replay(
    job: Callable[..., JobResult],
    spark: SparkSession,
    data_dir: str,
    *names: str,
    **options,
) -> JobResult:
    """Replay the named tables through a streaming job from the beginning, closing all windows at the end."""
    return run(job, spark, data_dir, *names, settings=REPLAY_SETTINGS, **options)
