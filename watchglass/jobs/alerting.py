"""Streaming jobs that monitor mentions and payments and publish alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from watchglass import files
from watchglass.jobs.result import JobResult, finish_job
from watchglass.messages import (
    ALERT_TOPIC,
    DAILY_SCORE,
    RISK_ALERT,
    SANCTION_ALERT,
    SCORE_TOPIC,
    TRANSACTION_ALERT,
)
from watchglass.operators import alerts, entities, risk
from watchglass.operators.frequency import AnomalyRule, detect_anomalies
from watchglass.operators.mentions import dated, mention_reject_reason
from watchglass.schemas import TABLE_SCHEMAS
from watchglass.sinks.entity_tables import EntityTables
from watchglass.sinks.topics import Producer
from watchglass.sources.tables import read_sanctioned_names, stream_sanctioned_names
from watchglass.streaming.levels import with_listing_and_previous_day
from watchglass.streaming.runner import LIVE_SETTINGS, StreamJob, StreamSettings
from watchglass.streaming.sliding import SlidingHistory

LEVEL_CHANGES_SCHEMA = """entity string, window_end_ms bigint, risk_level string, score double, previous_level string,
    previous_score double, previous_end_ms bigint, direction string"""


def risk_alert_producer(spark: SparkSession, out: str, name: str) -> Producer:
    return Producer(
        spark,
        f"{out}/{ALERT_TOPIC}",
        name,
        RISK_ALERT,
        ["entity", "alert_type", "timestamp_ms"],
    )


def watch_risk(
    spark: SparkSession,
    mentions: str,
    listings: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    z_threshold: float = AnomalyRule.threshold,
    is_complaint: str = risk.RiskModel.is_complaint,
) -> JobResult:
    """Publish alerts for mention frequency anomalies and high daily risk scores to the same topic."""
    job = StreamJob(spark, out, settings)
    mentions_df = filter_valid_mentions(job, mentions)
    frequency_producer = _add_frequency_alerts(
        job, mentions_df, AnomalyRule(threshold=z_threshold)
    )
    high_risk_producer = _add_high_risk_alerts(
        job, mentions_df, listings, risk.RiskModel(is_complaint=is_complaint)
    )
    metrics = job.run()
    return finish_job(
        frequency_producer.read().unionByName(high_risk_producer.read()).drop("msg_id"),
        metrics,
    )


def watch_risk_levels(
    spark: SparkSession,
    mentions: str,
    listings: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Record changes in entity risk levels as each daily window closes.

    Each day is scored against the names that are sanctioned when its window closes.
    """
    job = StreamJob(spark, out, settings)
    model = risk.RiskModel()
    table = job.output("level_changes", LEVEL_CHANGES_SCHEMA)
    names_df = stream_sanctioned_names(spark, listings)

    def write_level_changes(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "level_changes": table.write(
                risk.filter_level_changes(
                    risk.score_with_previous_day(batch_df, model)
                ),
                batch_id,
            )
        }

    mentions_df = dated(job.feed(mentions, "mentions", order=col("timestamp_ms")))
    daily_counts_df = risk.aggregate_daily_counts(job.in_event_time(mentions_df), model)
    enriched_df = with_listing_and_previous_day(
        daily_counts_df, names_df.withColumn("first_listed_ms", lit(0).cast("long"))
    )
    job.each_close(
        "level_changes", enriched_df, model.window_ms, write_level_changes, mentions_df
    )
    metrics = job.run()
    return finish_job(table.read(), metrics)


def score_with_live_listings(
    spark: SparkSession,
    mentions: str,
    entity_updates: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Maintain the sanctioned names and publish daily scores in one job. A sanction applies from its listing day.

    Only mentions advance the watermark, so an idle entity stream does not delay scoring. Every micro-batch
    reads all available entity updates, regardless of the batch limit, so they never lag behind the mentions.
    """
    job = StreamJob(spark, out, settings)
    tables = EntityTables(spark, out)
    model = risk.RiskModel()
    producer = Producer(
        spark,
        f"{out}/{SCORE_TOPIC}",
        "daily_scores",
        DAILY_SCORE,
        ["entity", "window_end_ms"],
    )
    listing = col("listing")

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        name_count = tables.names.upsert(
            batch_df.where(listing.isNotNull()).select("listing.*"), batch_id
        )
        scores_df = risk.score_with_previous_day(
            batch_df.where(listing.isNull()), model
        )
        return {"names": name_count, "scores": producer.publish(scores_df, batch_id)}

    mentions_df = filter_valid_mentions(job, mentions)
    names_df = entities.to_name_rows(
        job.feed(entity_updates, "entity_updates", limited=False)
    )
    enriched_df = with_listing_and_previous_day(
        risk.aggregate_daily_counts(job.in_event_time(mentions_df), model), names_df
    )
    combined_df = enriched_df.unionByName(
        names_df.select(struct("*").alias("listing")), allowMissingColumns=True
    )
    job.each_close(
        producer.name, combined_df, model.window_ms, process_batch, mentions_df
    )
    metrics = job.run()
    return finish_job(producer.read().drop("msg_id"), metrics)


def watch_sanctioned(
    spark: SparkSession,
    mentions: str,
    listings: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Publish an alert with evidence for every mention of an already sanctioned name."""
    read_names = make_sanctioned_names_reader(spark, listings)
    job = StreamJob(spark, out, settings)
    producer = Producer(
        spark, f"{out}/{ALERT_TOPIC}", "sanctioned_entities", SANCTION_ALERT
    )

    def publish_alerts(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "alerts": producer.publish(
                alerts.build_sanction_alerts(batch_df, read_names()), batch_id
            )
        }

    job.each_batch(producer.name, job.feed(mentions, "mentions"), publish_alerts)
    metrics = job.run()
    return finish_job(producer.read(), metrics)


def watch_payments(
    spark: SparkSession,
    payments: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Publish an alert for every payment that is flagged as suspicious or has a high risk score."""
    job = StreamJob(spark, out, settings)
    alerts_df = alerts.build_payment_alerts(job.feed(payments, "payments"))
    producer = Producer(
        spark, f"{out}/{ALERT_TOPIC}", "suspicious_transactions", TRANSACTION_ALERT
    )
    job.each_batch(
        producer.name,
        alerts_df,
        lambda batch_df, batch_id: {"alerts": producer.publish(batch_df, batch_id)},
    )
    metrics = job.run()
    return finish_job(producer.read(), metrics)


def filter_valid_mentions(job: StreamJob, mentions: str) -> DataFrame:
    """Return the stream of mentions that have an entity and a timestamp. Quarantine and count the rest."""
    mentions_df = job.feed(mentions, "mentions", order=col("timestamp_ms"))
    checked_df = mentions_df.withColumn("reason", mention_reject_reason())
    job.set_aside(
        "unusable_mentions", checked_df, f"{TABLE_SCHEMAS['mentions']}, reason string"
    )
    return dated(mentions_df)


def make_sanctioned_names_reader(
    spark: SparkSession, listings: str
) -> Callable[[], DataFrame]:
    """Return a function that reloads the sanctioned names on every call, so a running job picks up new listings."""
    if not files.exists(spark, listings):
        raise FileNotFoundError(f"no listings at {listings}")
    return lambda: read_sanctioned_names(spark, listings)


def _add_frequency_alerts(
    job: StreamJob, mentions: DataFrame, rule: AnomalyRule
) -> Producer:
    producer = risk_alert_producer(job.spark, job.out, "frequency_anomalies")
    history = SlidingHistory(
        rule.window,
        ["mention_count"],
        rule.history,
        report_from=rule.highest_usual_count,
        forget_after_ms=job.settings.forget_after_ms,
    )

    def publish_alerts(windows_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "frequency_alerts": producer.publish(
                alerts.build_anomaly_alerts(detect_anomalies(windows_df, rule)),
                batch_id,
            )
        }

    counts_df = mentions.select(
        "entity", "timestamp_ms", lit(1).cast("long").alias("mention_count")
    )
    job.each_result(
        producer.name,
        history.closed_windows(job.in_event_time(counts_df)),
        publish_alerts,
    )
    return producer


def _add_high_risk_alerts(
    job: StreamJob, mentions: DataFrame, listings: str, model: risk.RiskModel
) -> Producer:
    producer = risk_alert_producer(job.spark, job.out, "high_risk_entities")
    read_names = make_sanctioned_names_reader(job.spark, listings)

    def publish_alerts(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        scores_df = risk.score_daily_counts(batch_df, read_names(), model)
        return {
            "high_risk_alerts": producer.publish(
                alerts.build_score_alerts(scores_df), batch_id
            )
        }

    daily_counts_df = risk.aggregate_daily_counts(job.in_event_time(mentions), model)
    job.each_close(
        producer.name, daily_counts_df, model.window_ms, publish_alerts, mentions
    )
    return producer
