"""Entity queries: dimensions, sanctions lookups, version history and change data capture (CDC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchglass.jobs import backfill, change_log, dimensions, retention
from watchglass.operators import changes, entities
from watchglass.operators.registry import Registration
from watchglass.plans.inputs import replay, run, table

_MID_MARCH = "2025-03-16 00:00:00"
_CDC_TABLE_SCHEMAS = {
    "financial_entity": "id string, entity_name string, entity_type string, risk_level string",
    "financial_transaction": """transaction_id string, receiver_id string, amount double, currency string,
        description string""",
    "complaint_record": """complaint_id string, company string, issue_type string, response_status string,
        consumer_disputed string""",
}
# Both databases start with the same tables. In mid-March, both add a column and compliance adds a table.
REGISTRY = [
    *(
        Registration(database, *table_spec)
        for database in ("compliance", "sandbox")
        for table_spec in _CDC_TABLE_SCHEMAS.items()
    ),
    Registration("compliance", "financial_entity", "jurisdiction string", _MID_MARCH),
    Registration("sandbox", "financial_entity", "jurisdiction string", _MID_MARCH),
    Registration("compliance", "login_audit", "id string, attempts bigint", _MID_MARCH),
]


def entity_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the institution, individual and sanctioned entity dimensions from the entity stream."""
    return replay(dimensions.update_entities, spark, data_dir, "entity_updates").rows


def sanctioned_name_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the set of lowercase sanctioned names from the entity stream. Names never expire."""
    return replay(
        dimensions.update_sanctioned_names, spark, data_dir, "entity_updates"
    ).rows


def sanctioned_lookup_expiry(
    spark: SparkSession, data_dir: str, now: str = "2025-04-01 00:00:00"
) -> DataFrame:
    """Return the sanctioned entity lookup table as of ``now``. Records have a 90-day TTL."""
    return run(
        dimensions.update_sanctioned_lookup, spark, data_dir, "entity_updates", now=now
    ).rows


def sanctioned_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's active and expired retention periods in the live sanctions lookup."""
    return replay(retention.retain_sanctioned, spark, data_dir, "entity_updates").rows


def entity_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entity version with its validity interval (SCD Type 2)."""
    return run(backfill.build_entity_history, spark, data_dir, "entity_updates").rows


def mention_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve mentions against current names and aliases, assigning an entity ID only for unique matches."""
    mentions, updates = (
        table(spark, data_dir, name, spread=True)
        for name in ("mentions", "entity_updates")
    )
    return entities.resolve_mentions(mentions.select("msg_id", "entity"), updates).drop(
        "entity"
    )


def unregistered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a draft entity record for each mentioned name that matches no current name or alias."""
    return entities.build_draft_entities(
        table(spark, data_dir, "mentions"), table(spark, data_dir, "entity_updates")
    )


def change_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest row-level changes from the CDC stream into one output table per source table."""
    return replay(change_log.ingest_changes, spark, data_dir, "change_log").rows


def change_log_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the CDC stream into typed tables using an evolving schema registry."""
    return replay(
        change_log.route_changes, spark, data_dir, "change_log", registry=REGISTRY
    ).rows


def change_log_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the entity table from out-of-order CDC events."""
    return replay(change_log.replicate_table, spark, data_dir, "change_log").rows


def change_log_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of every field changed by a database update."""
    messages = table(spark, data_dir, "change_log").distinct()
    return changes.build_field_audit(
        changes.explode_row_changes(changes.parse_envelopes(messages))
    )
