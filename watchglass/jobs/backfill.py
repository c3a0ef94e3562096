"""Batch jobs that process full tables for backfills and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from watchglass import files
from watchglass.jobs.alerting import risk_alert_producer
from watchglass.jobs.extraction import mention_producer
from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import alerts, risk
from watchglass.operators.entities import build_version_history
from watchglass.operators.frequency import anomalies
from watchglass.operators.mentions import (
    dated,
    extract_complaint_mentions,
    extract_payment_mentions,
)
from watchglass.operators.merchants import risky_weeks
from watchglass.operators.payments import with_event_time
from watchglass.operators.summaries import build_daily_summaries
from watchglass.scratch import materialize
from watchglass.sinks.batches import BatchOutput
from watchglass.sinks.keyed import KeyedTable, create_upsert_table
from watchglass.sources.tables import (
    read_sanctioned_names,
    read_table,
    read_terms,
    check_input_fingerprint,
)

DAILY_SCORE_KEY = ["entity", "window_end_ms"]
DAILY_SCORES_SCHEMA = """entity string, window_end_ms bigint, mention_count bigint, frequency_score double,
    sanction_score double, complaint_score double, network_score double, score double, risk_level string,
    late_count bigint, first_score double, first_level string"""
VERSION_HISTORY_SCHEMA = """entity_id string, version_no int, entity_name string, entity_type string, risk_level string,
    jurisdiction string, is_sanctioned boolean, valid_from_ms bigint, valid_to_ms bigint"""


def backfill_alerts(
    spark: SparkSession,
    payments: str,
    complaints: str,
    dictionary: str,
    listings: str,
    out: str,
) -> JobResult:
    """Extract and publish mentions from the full input tables, then publish their alerts.

    A rerun with the same input files skips completed stages. A rerun with different files is rejected,
    because published messages cannot be retracted.
    """
    check_input_fingerprint(
        spark,
        f"{out}/state/input_fingerprint",
        [payments, complaints, dictionary, listings],
    )
    mention_sink = mention_producer(spark, out, "backfill")
    alert_sink = risk_alert_producer(spark, out, "backfill")
    metrics = {}
    if not mention_sink.output.numbers():
        terms = read_terms(spark, dictionary)
        risky_weeks_df = risky_weeks(
            extract_payment_mentions(
                read_table(spark, payments, "payments", spread=True), terms
            )
        )
        summaries_df = build_daily_summaries(
            extract_complaint_mentions(
                read_table(spark, complaints, "complaints", spread=True), terms
            )
        )
        metrics["mentions"] = mention_sink.publish(
            risky_weeks_df.unionByName(summaries_df), 0
        )
    if not alert_sink.output.numbers():
        mentions_df = materialize(
            mention_sink.read().select(
                "entity", "timestamp_ms", "source_type", "context"
            )
        )
        scores_df = risk.daily_scores(
            mentions_df,
            read_sanctioned_names(spark, listings),
            risk.EXTRACTED_MENTIONS_MODEL,
        )
        alerts_df = alerts.build_anomaly_alerts(anomalies(mentions_df)).union(
            alerts.build_score_alerts(scores_df)
        )
        metrics["alerts"] = alert_sink.publish(alerts_df, 0)
    return finish_job(alert_sink.read().drop("msg_id"), metrics)


def daily_score_table(spark: SparkSession, out: str) -> KeyedTable:
    """Return the daily scores table. Mentions only accumulate, so the highest count marks a key's latest row."""
    return create_upsert_table(
        spark,
        f"{out}/daily_scores",
        DAILY_SCORES_SCHEMA,
        DAILY_SCORE_KEY,
        ["mention_count"],
    )


def score_days(
    spark: SparkSession, mentions: str, listings: str, out: str
) -> JobResult:
    """Store risk scores for days that have not been scored yet, using only on-time mentions."""
    table = daily_score_table(spark, out)
    on_time_df = dated(read_table(spark, mentions, "mentions")).where(risk.is_on_time())
    initial_scores_df = risk.daily_scores(
        on_time_df, read_sanctioned_names(spark, listings)
    ).withColumns(
        {
            "late_count": lit(0).cast("long"),
            "first_score": col("score"),
            "first_level": col("risk_level"),
        }
    )
    scored_count = table.upsert(
        initial_scores_df.join(table.read(), DAILY_SCORE_KEY, "left_anti")
    )
    return finish_job(table.read(), {"scored_days": scored_count})


def restate_scores(
    spark: SparkSession, mentions: str, listings: str, out: str
) -> JobResult:
    """Recompute the stored score for each entity and day affected by late-arriving mentions."""
    table = daily_score_table(spark, out)
    rescored_df = risk.rescore_late_days(
        read_table(spark, mentions, "mentions"), read_sanctioned_names(spark, listings)
    )
    stored_df = table.read().select(
        *DAILY_SCORE_KEY,
        "first_score",
        "first_level",
        col("mention_count").alias("stored_count"),
    )
    changed_df = rescored_df.join(stored_df, DAILY_SCORE_KEY, "left").where(
        ~col("mention_count").eqNullSafe(col("stored_count"))
    )
    restated_count = table.upsert(changed_df)
    return finish_job(table.read(), {"restated_days": restated_count})


def build_entity_history(
    spark: SparkSession, entity_updates: str, out: str
) -> JobResult:
    """Write the entity history dimension (SCD Type 2): one row per entity version, with its validity period."""
    history = BatchOutput(spark, f"{out}/entity_history", VERSION_HISTORY_SCHEMA)
    version_count = history.replace(
        build_version_history(read_table(spark, entity_updates, "entity_updates"))
    )
    return finish_job(history.latest(), {"versions": version_count})


def archive_payments(spark: SparkSession, payments: str, out: str) -> JobResult:
    """Append new payments to the archive, partitioned by day and sorted by event time within each file."""
    path = f"{out}/payments"
    payments_df = with_event_time(read_table(spark, payments, "payments"))

    def read_archive() -> DataFrame:
        return spark.read.schema(payments_df.schema).parquet(path)

    new_df = (
        payments_df.join(read_archive(), ["dt", "msg_id"], "left_anti")
        if files.exists(spark, path)
        else payments_df
    )
    observation = Observation()
    (
        new_df.repartitionByRange("event_ms", "msg_id")
        .observe(
            observation,
            count("*").alias("archived"),
            count_if(col("time_source") == "ingest_time").alias("timed_by_arrival"),
        )
        .sortWithinPartitions("dt", "event_ms", "msg_id")
        .write.partitionBy("dt")
        .mode("append")
        .parquet(path)
    )
    return finish_job(read_archive(), observation.get)
