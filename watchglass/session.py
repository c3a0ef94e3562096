"""Spark session defaults."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
EXCLUDED_RULES_CONF = "spark.sql.optimizer.excludedRules"
MIN_CLUSTER_PARTITIONS = 200

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("watchglass").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, get_shuffle_partitions(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to one per core (with a minimum on clusters)."""
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF, None)
    if configured_partitions:
        return int(configured_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores if is_local(spark) else max(num_cores, MIN_CLUSTER_PARTITIONS)


def run_concurrently[T](
    spark: SparkSession, write_fns: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent writes concurrently so that a small write does not leave the cluster idle."""
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(write_fn)
            )
            for name, write_fn in write_fns.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values the user has configured."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def without_rule(spark: SparkSession, rule: str) -> Iterator[None]:
    """Temporarily add ``rule`` to the excluded optimizer rules."""
    with default_settings(spark, {EXCLUDED_RULES_CONF: ""}):
        excluded_rules = spark.conf.get(EXCLUDED_RULES_CONF)
        spark.conf.set(EXCLUDED_RULES_CONF, f"{excluded_rules},{rule}")
        try:
            yield
        finally:
            spark.conf.set(EXCLUDED_RULES_CONF, excluded_rules)
