"""Streaming jobs that run user-defined logic and publish its results. Each has a default implementation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchglass.functions.times import DAY, event_ms
from watchglass.hooks.extractors import Extractor, apply_extractor
from watchglass.hooks.keyed_rules import KeyedRule, apply_keyed_rule
from watchglass.hooks.summaries import Summary, summarise
from watchglass.hooks.window_rules import WindowRule, apply_window_rule
from watchglass.jobs.result import JobResult, finish_job
from watchglass.messages import (
    ACCOUNT_DAY_TOPIC,
    ALERT_TOPIC,
    FACT_TOPIC,
    PAYMENT_DAY_TOPIC,
    MessageFormat,
    alert_format,
)
from watchglass.operators.facts import FACT_EXTRACTOR
from watchglass.operators.mentions import dated
from watchglass.operators.pass_through import (
    ACCOUNT_KEY,
    PASS_THROUGH_RULE,
    to_ledger_entries,
    filter_transfers,
)
from watchglass.operators.shortlists import (
    GROUP_KEYS,
    ParetoFrontier,
    filter_reviewable_payments,
)
from watchglass.operators.silence import InactivityDetector
from watchglass.operators.windows import buffer_until_window_close
from watchglass.sinks.topics import Producer
from watchglass.streaming.runner import LIVE_SETTINGS, StreamJob, StreamSettings

_DAY_COLUMN_RENAMES = {"window_start_ms": "day_start_ms"}


def watch_entities(
    spark: SparkSession,
    mentions: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    rule: KeyedRule = InactivityDetector(),
) -> JobResult:
    """Run a rule with per-entity state and timers; by default, alert when a busy entity is inactive for a day.

    Only mentions advance event time. Draining the feed fires no timers, since end of input is not inactivity.
    """
    job = StreamJob(spark, out, settings)
    producer = _make_producer(
        job, ALERT_TOPIC, "entity_rule", alert_format(f"entity string, {rule.columns}")
    )

    def publish_batch(alerts_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {"alerts": producer.publish(alerts_df, batch_id)}

    mentions_df = dated(job.feed(mentions, "mentions", order=col("timestamp_ms")))
    job.each_close(
        producer.name,
        apply_keyed_rule(job.in_event_time(mentions_df, drains=False), "entity", rule),
        1,
        publish_batch,
        mentions_df,
    )
    metrics = job.run()
    return finish_job(producer.read_messages(), metrics)


def extract_facts(
    spark: SparkSession,
    complaints: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    extractor: Extractor = FACT_EXTRACTOR,
) -> JobResult:
    """Publish the facts extracted from each complaint; by default, amounts, waiting times and case numbers."""
    job = StreamJob(spark, out, settings)
    message_format = MessageFormat(
        f"msg_id bigint, complaint_id string, item_no int, {extractor.columns}",
        "complaint_id",
        {},
    )
    producer = _make_producer(
        job, FACT_TOPIC, "facts", message_format, ["msg_id", "item_no"]
    )
    facts_df = apply_extractor(
        job.feed(complaints, "complaints", spread=True),
        extractor,
        ["msg_id", "complaint_id"],
    )
    job.each_batch(
        producer.name,
        facts_df,
        lambda batch_df, batch_id: {"facts": producer.publish(batch_df, batch_id)},
    )
    metrics = job.run()
    return finish_job(producer.read_messages(), metrics)


def summarise_payment_days(
    spark: SparkSession,
    payments: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    summary: Summary = ParetoFrontier(),
) -> JobResult:
    """Publish a summary per day, transaction type and currency; by default, the Pareto frontier of payments to review."""
    job = StreamJob(spark, out, settings)
    schema = f"day_start_ms bigint, transaction_type string, currency string, {summary.columns}"
    producer = _make_producer(
        job,
        PAYMENT_DAY_TOPIC,
        "payment_days",
        MessageFormat(schema, "transaction_type", {}),
    )

    def publish_batch(summaries_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "results": producer.publish(
                summaries_df.withColumnsRenamed(_DAY_COLUMN_RENAMES), batch_id
            )
        }

    payments_df = filter_reviewable_payments(
        job.feed(payments, "payments", order=event_ms())
    )
    job.each_result(
        producer.name,
        summarise(job.in_event_time(payments_df), GROUP_KEYS, summary),
        publish_batch,
    )
    metrics = job.run()
    return finish_job(producer.read_messages(), metrics)


def review_account_days(
    spark: SparkSession,
    payments: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    rule: WindowRule = PASS_THROUGH_RULE,
) -> JobResult:
    """Apply a rule to each closed daily window per party and currency; by default, detect pass-through transfers."""
    job = StreamJob(spark, out, settings)
    schema = f"party_id string, currency string, day_start_ms bigint, {rule.columns}"
    producer = _make_producer(
        job, ACCOUNT_DAY_TOPIC, "account_days", MessageFormat(schema, "party_id", {})
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        results_df = apply_window_rule(to_ledger_entries(batch_df), ACCOUNT_KEY, rule)
        return {
            "results": producer.publish(
                results_df.withColumnsRenamed(_DAY_COLUMN_RENAMES), batch_id
            )
        }

    transfers_df = filter_transfers(job.feed(payments, "payments", order=event_ms()))
    job.each_close(
        producer.name,
        buffer_until_window_close(job.in_event_time(transfers_df)),
        DAY,
        publish_batch,
        transfers_df,
    )
    metrics = job.run()
    return finish_job(producer.read_messages(), metrics)


def _make_producer(
    job: StreamJob,
    topic: str,
    name: str,
    message_format: MessageFormat,
    id_columns: Sequence[str] = (),
) -> Producer:
    """Create a producer. A user-defined schema has no known unique key, so ``id_columns`` defaults to all columns."""
    return Producer(
        job.spark,
        f"{job.out}/{topic}",
        name,
        message_format,
        id_columns or message_format.schema.names,
    )
