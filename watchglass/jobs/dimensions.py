"""Jobs that maintain the entity and relation dimension tables."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchglass import files
from watchglass.functions.times import DAY, SECOND, epoch_ms, ingest_ms
from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import entities, growth, relations
from watchglass.operators.mentions import dated
from watchglass.operators.windows import buffer_until_window_close
from watchglass.schemas import TABLE_SCHEMAS
from watchglass.session import run_concurrently
from watchglass.sinks.entity_tables import EntityTables
from watchglass.sinks.keyed import KeyedTable
from watchglass.sinks.network_tables import NetworkTables
from watchglass.sources.tables import read_table
from watchglass.streaming.runner import LIVE_SETTINGS, StreamJob, StreamSettings

RELATIONS_SCHEMA = """source_entity string, target_entity string, row_key string, relation_type string, strength double,
    occurrence_count bigint, first_seen_ms bigint, last_seen_ms bigint, contexts string"""


def update_entities(
    spark: SparkSession,
    entity_updates: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Upsert entity updates into three dimensions by type, and into the sanctioned lookup and names tables."""
    job = StreamJob(spark, out, settings)
    tables = EntityTables(spark, out)
    quarantine = job.output(
        "rejected_entities",
        f"{TABLE_SCHEMAS['entity_updates']}, dimension string, reason string",
    )

    @job.rereading
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        routed_df = entities.route_to_dimensions(batch_df)
        valid_df = entities.to_dimension_rows(routed_df)
        is_expired = col("expires_ms") < batch_df.select(F.max(ingest_ms())).scalar()
        writes = {
            "rejected": partial(
                quarantine.write, routed_df.where(col("reason").isNotNull()), batch_id
            ),
            "sanctioned_lookup": partial(
                tables.lookup.upsert,
                entities.to_lookup_rows(batch_df),
                batch_id,
                is_expired,
            ),
            "sanctioned_names": partial(
                tables.names.upsert, entities.to_name_rows(batch_df), batch_id
            ),
        }
        for name, table in tables.dimensions.items():
            writes[name] = partial(
                table.upsert, valid_df.where(col("dimension") == name), batch_id
            )
        return run_concurrently(spark, writes)

    job.each_batch(
        "entity_dimensions", job.feed(entity_updates, "entity_updates"), upsert_batch
    )
    metrics = job.run()
    return finish_job(tables.read_dimensions(), metrics, quarantine.read())


def update_sanctioned_names(
    spark: SparkSession,
    entity_updates: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Maintain only the sanctioned names table. Names are never removed once added."""
    job = StreamJob(spark, out, settings)
    tables = EntityTables(spark, out)
    names_df = entities.to_name_rows(job.feed(entity_updates, "entity_updates"))
    job.each_batch(
        "sanctioned_names",
        names_df,
        lambda batch_df, batch_id: {"names": tables.names.upsert(batch_df, batch_id)},
    )
    metrics = job.run()
    return finish_job(tables.read_names(), metrics)


def update_sanctioned_lookup(
    spark: SparkSession, entity_updates: str, out: str, now: str | None = None
) -> JobResult:
    """Refresh the sanctioned entity lookup as of ``now`` (UTC, default: current time), dropping expired records."""
    if files.exists(spark, f"{out}/checkpoints"):
        raise ValueError(f"the tables in {out} are kept by a streaming job")
    now_ms = epoch_ms(now) if now else int(time.time() * SECOND)
    tables = EntityTables(spark, out)
    updates_df = read_table(spark, entity_updates, "entity_updates").where(
        ingest_ms() <= now_ms
    )
    is_expired = col("expires_ms") < now_ms
    batch_id = tables.lookup.next_batch()
    record_count = tables.lookup.upsert(
        entities.to_lookup_rows(updates_df).where(~is_expired), batch_id, is_expired
    )
    if batch_id and tables.lookup.may_hold(is_expired):
        tables.lookup.compact(batch_id, is_expired)
    return finish_job(tables.read_lookup(now_ms), {"records": record_count})


def update_relations(
    spark: SparkSession,
    mentions: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Upsert the co-occurrences of each closed daily window into the relation dimension (last write wins)."""
    job = StreamJob(spark, out, settings)
    table = KeyedTable(
        spark,
        f"{out}/relations",
        RELATIONS_SCHEMA,
        relations.PAIR_KEY,
        relations.merge_relations,
    )

    def upsert_batch(extents_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "relations": table.upsert(
                relations.build_daily_relations(extents_df), batch_id
            )
        }

    mentions_df = relations.filter_document_mentions(
        job.feed(mentions, "mentions", spread=True, order=col("timestamp_ms"))
    )
    job.each_close(
        "relations",
        relations.compute_entity_extents(job.in_event_time(mentions_df)),
        DAY,
        upsert_batch,
        mentions_df,
    )
    metrics = job.run()
    return finish_job(table.read(), metrics)


def update_network(
    spark: SparkSession,
    mentions: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Update cumulative relations, their strengths and each entity's network degree as daily windows close.

    Documents per pair and neighbours per entity are distinct counts across all days.
    """
    job = StreamJob(spark, out, settings)
    tables = NetworkTables(spark, out)
    observations_output = job.output("state/sightings", growth.OBSERVATION_SCHEMA)

    def write_observations(
        closed_windows_df: DataFrame, batch_id: int
    ) -> dict[str, int]:
        return {
            "sightings": observations_output.write(
                growth.sightings(closed_windows_df), batch_id
            )
        }

    mentions_df = dated(job.feed(mentions, "mentions", order=col("timestamp_ms")))
    positions_df = mentions_df.select(
        "entity", "source_id", "timestamp_ms", "char_pos", "msg_id"
    )
    job.each_close(
        "closed_days",
        buffer_until_window_close(job.in_event_time(positions_df)),
        DAY,
        write_observations,
        mentions_df,
    )
    job.follow("network", observations_output, growth.news, job.rereading(tables.add))
    metrics = job.run()
    return finish_job(tables.read(), metrics)
