"""Jobs that load sanctions lists and use them for risk scoring and screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, now, unix_millis

from watchglass.functions.times import MINUTE
from watchglass.jobs.dictionaries import (
    build_sanctions_dictionary,
    load_sanction_lists,
    merged_lists_output,
)
from watchglass.jobs.result import JobResult, finish_job
from watchglass.messages import LIST_HIT, LIST_HIT_TOPIC
from watchglass.operators import risk, screening
from watchglass.operators.sanction_lists import build_entity_records
from watchglass.operators.skew import lookup_join
from watchglass.session import run_concurrently
from watchglass.sinks.batches import BatchOutput, next_batch
from watchglass.sinks.entity_tables import EntityTables
from watchglass.sinks.keyed import create_upsert_table
from watchglass.sinks.topics import Producer
from watchglass.sources.tables import read_table
from watchglass.streaming.refresh import ReloadedTable
from watchglass.streaming.runner import LIVE_SETTINGS, StreamJob, StreamSettings

_RECORDS_SCHEMA = """entity_id string, entity_name string, entity_type string, jurisdiction string, is_sanctioned boolean,
    risk_level string, source_name string, sanctions_detail string, version int"""
_ENTRIES_SCHEMA = "name_key string, entity_id string, entity_name string, entity_type string, list_code string"


def onboard_sanctions(
    spark: SparkSession, sanction_lines: DataFrame, mentions: str, out: str
) -> JobResult:
    """Upsert sanctions list entries as entity records and sanctioned names, and score the mentions against them.

    Returns each record with the count and maximum of the daily scores for its name. Other jobs can use
    this job's output directory as their ``listings``. Loading the same lists again is idempotent.
    """
    lists_result = load_sanction_lists(spark, sanction_lines, out)
    tables = EntityTables(spark, out)
    dimension = create_upsert_table(
        spark, f"{out}/listed_entities", _RECORDS_SCHEMA, ["entity_id"], ["version"]
    )
    version = next_batch(spark, dimension.changes.path)
    changed_df = build_entity_records(lists_result.rows).subtract(
        dimension.read().drop("version")
    )
    names_df = lists_result.rows.select(
        lower("entity_name").alias("name_lc"), "entity_id"
    )
    new_names_df = names_df.subtract(tables.names.read().select(names_df.columns))
    writes = {
        "changed_records": lambda: dimension.upsert(
            changed_df.withColumn("version", lit(version)), version
        ),
        "new_names": lambda: tables.names.upsert(
            new_names_df.withColumn("first_listed_ms", unix_millis(now()))
        ),
    }
    metrics = {**lists_result.figures, **run_concurrently(spark, writes)}

    scored_df = risk.daily_scores(
        read_table(spark, mentions, "mentions"), tables.read_names()
    )
    scores_output = BatchOutput(spark, f"{out}/daily_scores", scored_df.schema)
    metrics["scored_days"] = scores_output.replace(scored_df)
    score_stats_df = (
        scores_output.latest()
        .where(col("sanction_score") > 0)
        .groupBy(lower("entity").alias("name_lc"))
        .agg(count("*").alias("score_count"), F.max("score").alias("peak_score"))
    )
    records_df = lookup_join(
        dimension.read().withColumn("name_lc", lower("entity_name")),
        score_stats_df,
        ["name_lc"],
        "left",
    )
    return finish_job(
        records_df.drop("name_lc", "version").fillna(0, ["score_count"]),
        metrics,
        lists_result.rejected,
    )


def screen_against_lists(
    spark: SparkSession,
    sanction_lines: DataFrame,
    payments: str,
    complaints: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    reload_minutes: int = 60,
) -> JobResult:
    """Build the sanctions dictionary, screen the party and text fields of both feeds, and publish the hits.

    The dictionary is written to ``<out>/lists`` and reloaded from there, so rebuilding it in that
    directory updates the running job.
    """
    job = StreamJob(spark, out, settings)
    lists_dir = f"{out}/lists"
    build_result = build_sanctions_dictionary(spark, sanction_lines, lists_dir)

    def load_dictionary() -> DataFrame:
        entries_df = merged_lists_output(spark, lists_dir).latest()
        if not entries_df.inputFiles():
            raise FileNotFoundError(f"no dictionary at {lists_dir}")
        return entries_df

    dictionary = ReloadedTable(
        job,
        "sanctions_dictionary",
        _ENTRIES_SCHEMA,
        load_dictionary,
        reload_minutes * MINUTE,
    )
    id_columns = ["source_msg_id", "field_name", "name_key"]
    producer = Producer(
        spark, f"{out}/{LIST_HIT_TOPIC}", "list_hits", LIST_HIT, id_columns
    )

    @job.rereading
    def publish_batch(fields_df: DataFrame, batch_id: int) -> dict[str, int]:
        hits_df = screening.list_hits(
            fields_df, dictionary.current(fields_df, batch_id)
        )
        return {
            "hits": producer.publish(
                hits_df.withColumnRenamed("msg_id", "source_msg_id"), batch_id
            )
        }

    streams = job.feed(payments, "payments", spread=True), job.feed(
        complaints, "complaints", spread=True
    )
    job.each_batch(
        producer.name,
        DataFrame.union(*map(screening.screened_fields, streams)),
        publish_batch,
    )
    metrics = {**build_result.figures, **job.run()}
    published_df = (
        producer.read().drop("msg_id").withColumnRenamed("source_msg_id", "msg_id")
    )
    return finish_job(published_df, metrics, build_result.rejected)
