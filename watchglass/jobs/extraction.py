"""Jobs that extract, score and publish entity mentions from payments and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchglass.functions.times import DAY, MINUTE, event_ms
from watchglass.jobs.result import JobResult, finish_job
from watchglass.messages import MENTION_TOPIC, SCORED_MENTION
from watchglass.operators import mentions, merchants
from watchglass.operators.summaries import build_daily_summaries
from watchglass.sinks.topics import Producer
from watchglass.sources.tables import snapshot_terms
from watchglass.streaming.refresh import RefreshedDictionary
from watchglass.streaming.runner import LIVE_SETTINGS, StreamJob, StreamSettings
from watchglass.streaming.sliding import SlidingHistory

WORD_MATCHES_SCHEMA = (
    "msg_id bigint, start_pos int, entity string, entry_id bigint, entity_type string"
)


def mention_producer(spark: SparkSession, out: str, name: str) -> Producer:
    return Producer(
        spark,
        f"{out}/{MENTION_TOPIC}",
        name,
        SCORED_MENTION,
        ["entity", "category", "window_end_ms"],
    )


def extract_mentions(
    spark: SparkSession,
    payments: str,
    complaints: str,
    dictionary: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Run the merchant risk and complaint summary queries together, publishing to one mentions topic."""
    terms_df = snapshot_terms(spark, dictionary)
    job = StreamJob(spark, out, settings)
    risk_producer = _add_merchant_risk(job, payments, terms_df)
    summary_producer = _add_summaries(job, complaints, terms_df, per_topic=True)
    metrics = job.run()
    return finish_job(
        risk_producer.read().unionByName(summary_producer.read()), metrics
    )


def score_merchants(
    spark: SparkSession,
    payments: str,
    dictionary: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Score each entity mentioned in payments over a one-week sliding window and publish the risky windows."""
    terms_df = snapshot_terms(spark, dictionary)
    job = StreamJob(spark, out, settings)
    producer = _add_merchant_risk(job, payments, terms_df)
    metrics = job.run()
    return finish_job(producer.read(), metrics)


def summarise_complaints(
    spark: SparkSession,
    complaints: str,
    dictionary: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    per_topic: bool = True,
) -> JobResult:
    """Publish a daily summary of each entity mentioned in complaints, per topic or across topics."""
    terms_df = snapshot_terms(spark, dictionary)
    job = StreamJob(spark, out, settings)
    producer = _add_summaries(job, complaints, terms_df, per_topic)
    metrics = job.run()
    return finish_job(producer.read(), metrics)


def match_descriptions(
    spark: SparkSession,
    payments: str,
    dictionary: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    reload_minutes: int = 60,
) -> JobResult:
    """Match payment descriptions against a dictionary that is reloaded while the job runs."""
    job = StreamJob(spark, out, settings)
    matcher = RefreshedDictionary(job, dictionary, reload_minutes * MINUTE)
    matches_output = job.output("matches", WORD_MATCHES_SCHEMA)

    @job.rereading
    def match_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "matches": matches_output.write(
                matcher.match(batch_df, "description", batch_id), batch_id
            )
        }

    descriptions_df = job.feed(payments, "payments", spread=True).select(
        "msg_id", "ingest_time", "description"
    )
    job.each_batch("matches", descriptions_df, match_batch)
    metrics = job.run()
    return finish_job(matches_output.read(), metrics)


def _add_summaries(
    job: StreamJob, complaints: str, terms_df: DataFrame, per_topic: bool
) -> Producer:
    """Register the streaming query that publishes daily complaint summaries."""
    producer = mention_producer(
        job.spark, job.out, "topic_summaries" if per_topic else "entity_summaries"
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {"summaries": producer.publish(batch_df, batch_id)}

    complaints_df = job.feed(complaints, "complaints", spread=True, order=event_ms())
    daily_df = build_daily_summaries(
        job.in_event_time(mentions.extract_complaint_mentions(complaints_df, terms_df)),
        per_topic=per_topic,
    )
    job.each_close(
        producer.name,
        daily_df,
        DAY,
        publish_batch,
        complaints_df.withColumn("timestamp_ms", event_ms()),
    )
    return producer


def _add_merchant_risk(job: StreamJob, payments: str, terms_df: DataFrame) -> Producer:
    producer = mention_producer(job.spark, job.out, "merchant_risk")
    history = SlidingHistory(
        merchants.WEEKLY_WINDOW,
        merchants.COUNT_COLUMNS,
        merchants.HISTORY_WINDOWS,
        include_current=False,
        earliest=merchants.FIRST_MENTION_COLUMNS,
        forget_after_ms=job.settings.forget_after_ms,
    )

    def publish_batch(weekly_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "risky_weeks": producer.publish(
                merchants.score_weekly_windows(weekly_df), batch_id
            )
        }

    mentions_df = mentions.extract_payment_mentions(
        job.feed(payments, "payments", spread=True, order=event_ms()), terms_df
    )
    job.each_result(
        producer.name,
        history.closed_windows(job.in_event_time(merchants.with_counts(mentions_df))),
        publish_batch,
    )
    return producer
