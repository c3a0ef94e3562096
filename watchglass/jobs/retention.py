"""Streaming job that maintains the live sanctions lookup and removes expired records."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from watchglass.functions.times import DAY, ingest_ms
from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import entities, retention
from watchglass.session import run_concurrently
from watchglass.sinks.entity_tables import EntityTables
from watchglass.sinks.keyed import KeyedTable
from watchglass.streaming.runner import LIVE_SETTINGS, StreamJob, StreamSettings

log = logging.getLogger(__name__)


def live_lookup(
    spark: SparkSession, out: str, lifetime_ms: int = entities.LOOKUP_TTL_MS
) -> KeyedTable:
    merge_fn = partial(retention.merge_stays, lifetime_ms=lifetime_ms)
    return KeyedTable(
        spark,
        f"{out}/live_lookup",
        retention.RETENTION_PERIOD_SCHEMA,
        ["entity_id"],
        merge_fn,
        keep_replaced=False,
    )


def retain_sanctioned(
    spark: SparkSession,
    entity_updates: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    lifetime_days: int = entities.LOOKUP_TTL_MS // DAY,
) -> JobResult:
    """Maintain the sanctions lookup, remove expired records and log each removal so screening gaps are visible.

    Expiry is checked against the latest ingest time of any update. Names never expire from the name set.
    Returns the lookup's records as ACTIVE and the logged removals as REMOVED. A removal rewrites the record's
    bucket, whichever run wrote it. Superseded files are deleted only if this run wrote them; the rest are logged.
    """
    job = StreamJob(spark, out, settings)
    lifetime_ms = lifetime_days * DAY
    lookup = live_lookup(spark, out, lifetime_ms)
    names_table = EntityTables(spark, out).names
    removal_log = job.output("removals", retention.RETENTION_PERIOD_SCHEMA)
    clock_state = job.output("state/clock", "clock_ms bigint")

    @job.rereading
    def update_lookup(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        max_ingest_df = (
            clock_state.latest(batch_id)
            .union(batch_df.select(ingest_ms()))
            .agg(F.max("clock_ms").alias("clock_ms"))
        )
        clock_state.replace(max_ingest_df, batch_id)
        writes = {
            "stays": partial(
                lookup.upsert,
                retention.to_retention_periods(batch_df, lifetime_ms),
                batch_id,
            ),
            "names": partial(
                names_table.upsert, entities.to_name_rows(batch_df), batch_id
            ),
        }
        metrics = run_concurrently(spark, writes)
        is_expired = col("expires_ms") < lit(clock_state.latest().first().clock_ms)
        return {
            **metrics,
            "removed": (
                lookup.compact(batch_id, is_expired, removal_log)
                if lookup.may_hold(is_expired)
                else 0
            ),
        }

    required_columns = (
        "msg_id",
        "ingest_time",
        "entity_id",
        "entity_name",
        "entity_type",
        "source_name",
    )
    job.each_batch(
        "retention",
        job.feed(entity_updates, "entity_updates").select(*required_columns),
        update_lookup,
    )
    metrics = job.run()
    if superseded_dirs := lookup.superseded():
        log.warning(
            "earlier runs left folders that may hold expired records and can be deleted: %s",
            superseded_dirs,
        )
    active_df = lookup.read().withColumn("lookup_status", lit("ACTIVE"))
    removed_df = removal_log.read()
    return finish_job(
        active_df.union(removed_df.withColumn("lookup_status", lit("REMOVED"))).drop(
            "msg_id"
        ),
        metrics,
    )
