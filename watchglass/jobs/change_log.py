"""Jobs that process the change data capture (CDC) stream."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, lit, to_json, when

from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import changes
from watchglass.operators.registry import Field, Registration, Registry, TableName
from watchglass.scratch import materialize_with
from watchglass.session import run_concurrently
from watchglass.sinks.batches import BatchOutput
from watchglass.sinks.keyed import KeyedTable
from watchglass.streaming.dedup import deduplicate_messages
from watchglass.streaming.refresh import AppendOnlyRegistry
from watchglass.streaming.runner import (
    LIVE_SETTINGS,
    REJECTED_MESSAGES_SCHEMA,
    StreamJob,
    StreamSettings,
)

_CHANGE_SCHEMA = """msg_id bigint, row_index int, database_name string, table_name string, op string, ts_ms bigint,
    record_key string"""
_FIELD_VALUES_TYPE = "array<struct<field_name: string, field_value: string>>"


def route_changes(
    spark: SparkSession,
    change_log: str,
    out: str,
    registry: str | Sequence[Registration],
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Write each registered source table's changes, including old values, to its own typed table.

    ``registry`` is a list of registrations or the path to a JSON file that is reloaded every micro-batch.
    Tables and columns can be added at any time; existing rows have null in the new columns. Returns the
    union of all tables, with a column for each non-key field.
    """
    job = StreamJob(spark, out, settings)
    live_registry = AppendOnlyRegistry(job, registry)
    quarantine = job.output("rejected_envelopes", REJECTED_MESSAGES_SCHEMA)

    def get_output(name: TableName, fields: list[Field]) -> BatchOutput:
        return job.output(
            "/".join(("tables", *name)),
            f"{_CHANGE_SCHEMA}, old_values {_FIELD_VALUES_TYPE}, {_columns(fields)}",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        current_registry = live_registry.reload()
        envelopes_df = changes.parse_envelopes(
            batch_df, current_registry, objects_only=True, quoted_ts=True
        )
        return _route_batch(
            envelopes_df, batch_id, current_registry, get_output, quarantine
        )

    job.each_batch(
        "changes", _read_deduplicated_changes(job, change_log), process_batch
    )
    metrics = job.run()
    tables = live_registry.current.tables.items()
    table_dfs = [
        get_output(name, fields).read().drop("old_values", fields[0].name)
        for name, fields in tables
    ]
    return finish_job(
        _union_tables([spark.createDataFrame([], _CHANGE_SCHEMA).limit(0), *table_dfs]),
        metrics,
        quarantine.read(),
    )


def ingest_changes(
    spark: SparkSession,
    change_log: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Flatten CDC envelopes into one record per changed row and write one output table per source table."""
    job = StreamJob(spark, out, settings)
    registry = Registry(changes.COMPLIANCE_REGISTRATIONS)
    quarantine = job.output("rejected_envelopes", REJECTED_MESSAGES_SCHEMA)

    def get_output(name: TableName, fields: list[Field]) -> BatchOutput:
        schema = f"{_CHANGE_SCHEMA}, new_values {_FIELD_VALUES_TYPE}, old_values {_FIELD_VALUES_TYPE}, {_columns(fields)}"
        return job.output(f"{name[1]}_changes", schema)

    def process_batch(envelopes_df: DataFrame, batch_id: int) -> dict[str, int]:
        return _route_batch(envelopes_df, batch_id, registry, get_output, quarantine)

    job.each_batch(
        "changes",
        changes.parse_envelopes(
            _read_deduplicated_changes(job, change_log), registry, objects_only=True
        ),
        process_batch,
    )
    metrics = job.run()
    table_dfs = [
        get_output(name, fields).read().drop(*(f.name for f in fields))
        for name, fields in registry.tables.items()
    ]
    return finish_job(
        _union_tables(table_dfs).drop("database_name"), metrics, quarantine.read()
    )


def replicate_table(
    spark: SparkSession,
    change_log: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    table: str = "financial_entity",
    database: str = "compliance",
    registry: str | Sequence[Registration] | None = None,
) -> JobResult:
    """Maintain a replica of one registered table, handling out-of-order changes."""
    job = StreamJob(spark, out, settings)
    current_registry = AppendOnlyRegistry(
        job, registry or changes.COMPLIANCE_REGISTRATIONS
    ).current
    if (database, table) not in current_registry.tables:
        raise ValueError(
            f"the table must be one of {', '.join('.'.join(name) for name in current_registry.tables)}"
        )
    fields = current_registry.tables[database, table]
    schema = f"{_CHANGE_SCHEMA}, {_columns(fields)}"
    replica = KeyedTable(
        spark, f"{out}/{table}", schema, ["record_key"], changes.merge_changes
    )
    quarantine = job.output(
        f"rejected_{table}", "msg_id bigint, payload string, reason string"
    )

    @job.rereading
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        changes_df = changes.explode_row_changes(
            batch_df.where(changes.is_from_table((database, table)))
        )
        malformed_df = batch_df.where(
            ~col("reason").isin(
                changes.SCHEMA_CHANGE_REASON, changes.UNREGISTERED_TABLE_REASON
            )
        )
        missing_key_df = changes_df.where(col("record_key").isNull()).select(
            "msg_id", to_json("new"), lit("no key")
        )
        valid_df = changes.to_typed_changes(
            changes_df.where(col("record_key").isNotNull()), fields
        )
        return {
            "rejected": quarantine.write(
                malformed_df.select(quarantine.columns).union(missing_key_df), batch_id
            ),
            "merged": replica.upsert(
                valid_df.drop("new_values", "old_values"), batch_id
            ),
        }

    job.each_batch(
        f"{table}_replica",
        changes.parse_envelopes(
            _read_deduplicated_changes(job, change_log), current_registry
        ),
        upsert_batch,
    )
    metrics = job.run()
    active_df = replica.read().where(col("op") != "DELETE")
    value_cols = (field.name for field in fields[1:])
    return finish_job(
        active_df.select("record_key", *value_cols, "ts_ms"), metrics, quarantine.read()
    )


def _route_batch(
    envelopes_df: DataFrame,
    batch_id: int,
    registry: Registry,
    get_output: Callable[[TableName, list[Field]], BatchOutput],
    quarantine: BatchOutput,
) -> Mapping[str, int]:
    """Materialize the flattened batch once, sorted by table, and write the tables it contains concurrently."""
    flattened_df = changes.flatten_envelopes(envelopes_df).sortWithinPartitions(
        "database_name", "table_name"
    )
    source_table = when(col("reason").isNull(), array("database_name", "table_name"))
    changes_df, source_tables = materialize_with(
        flattened_df, collect_set(source_table), quarantine.spark
    )
    writes = {
        "rejected": partial(
            quarantine.write,
            changes_df.where(col("reason") != changes.SCHEMA_CHANGE_REASON),
            batch_id,
        )
    }
    for name in map(tuple, source_tables):
        fields = registry.tables[name]
        typed_df = changes.to_typed_changes(
            changes_df.where(
                col("row_index").isNotNull() & changes.is_from_table(name)
            ),
            fields,
        )
        writes[".".join(name)] = partial(
            get_output(name, fields).write, typed_df, batch_id
        )
    return run_concurrently(quarantine.spark, writes)


def _union_tables(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, casting columns with conflicting types to string."""
    type_counts = Counter(
        name for name, _ in {column for table in dfs for column in table.dtypes}
    )
    aligned_dfs = (
        table.withColumns(
            {
                name: col(name).cast("string")
                for name in table.columns
                if type_counts[name] > 1
            }
        )
        for table in dfs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aligned_dfs)


def _read_deduplicated_changes(job: StreamJob, change_log: str) -> DataFrame:
    return deduplicate_messages(
        job.feed(change_log, "change_log"), job.settings.remember_ids
    )


def _columns(fields: list[Field]) -> str:
    return ", ".join(f"`{field.name}` {field.kind.simpleString()}" for field in fields)
