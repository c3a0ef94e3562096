"""Streaming jobs that aggregate, deduplicate and join the traffic feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, struct

from watchglass.functions.times import HOUR, event_ms, floor_to, ingest_ms
from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import companies, heavy_hitters
from watchglass.operators.mentions import dated
from watchglass.operators.windows import flag_late_rows, aggregate_tumbling_windows
from watchglass.schemas import INGEST_ORDER, TABLE_SCHEMAS
from watchglass.scratch import materialize_with
from watchglass.sinks.keyed import create_upsert_table
from watchglass.streaming.dedup import FirstArrivalDeduplicator
from watchglass.streaming.joins import LookbackAggregator
from watchglass.streaming.progress import LATE_ROWS_METRIC
from watchglass.streaming.runner import LIVE_SETTINGS, StreamJob, StreamSettings

PROFILES_SCHEMA = """msg_id bigint, company string, complaint_count bigint, average_severity double, first_seen_ms bigint,
    severity_sum double"""
FEED_HOURS_SCHEMA = """feed string, hour_start_ms bigint, row_count bigint, missing_id_count bigint, last_record_id string,
    last_ingest_ms bigint"""
ADMITTED_SCHEMA = (
    "entity string, timestamp_ms bigint, mention_count bigint, newest_ms bigint"
)
COMPLAINT_PAYMENTS_SCHEMA = """msg_id bigint, complaint_id string, event_ms bigint, payment_count bigint,
    suspicious_count bigint, last_payment_ms bigint"""


def count_daily_mentions(
    spark: SparkSession,
    mentions: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Count mentions per entity and day; each window is written once, when it closes, and its state is then evicted.

    A window is closed by the first mention whose event time is past the window end by the allowed lateness.
    Lateness is evaluated per row, before aggregation, so the counts do not depend on micro-batch boundaries.
    """
    job = StreamJob(spark, out, settings)
    partials_output = job.output("state/admitted", ADMITTED_SCHEMA)
    counts_output = job.output(
        "daily_counts", "entity string, window_start_ms bigint, mention_count bigint"
    )

    def count_on_time_rows(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        materialized_df, (input_count, batch_max_ms) = materialize_with(
            batch_df, array(count("*"), F.max("timestamp_ms")), spark
        )
        previous_state = partials_output.latest(batch_id).first()
        previous_max_ms = previous_state.newest_ms if previous_state else 0
        on_time_df = flag_late_rows(
            materialized_df, settings.disorder_ms, previous_max_ms
        ).where("NOT is_overdue")
        max_event_ms = (
            lit(max(previous_max_ms, batch_max_ms or 0)).cast("long").alias("newest_ms")
        )
        aggs = (
            F.max("timestamp_ms").alias("timestamp_ms"),
            count("*").alias("mention_count"),
            max_event_ms,
        )
        partials_df, on_time_count = materialize_with(
            aggregate_tumbling_windows(on_time_df, ["entity"], *aggs),
            F.sum("mention_count"),
        )
        partials_output.write(partials_df, batch_id)
        return {LATE_ROWS_METRIC: input_count - (on_time_count or 0)}

    def sum_partial_counts(partials_df: DataFrame) -> DataFrame:
        return aggregate_tumbling_windows(
            job.in_event_time(partials_df),
            ["entity"],
            F.sum("mention_count").alias("mention_count"),
        )

    mentions_df = dated(job.feed(mentions, "mentions")).select(
        *INGEST_ORDER, "entity", "timestamp_ms"
    )
    job.each_batch("daily_counts", mentions_df, count_on_time_rows)
    job.follow(
        "closed_days",
        partials_output,
        sum_partial_counts,
        lambda df, batch_id: {"entity_days": counts_output.write(df, batch_id)},
    )
    metrics = job.run()
    return finish_job(counts_output.read(), metrics)


def track_heavy_hitters(
    spark: SparkSession,
    mentions: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    share: float = 0.005,
) -> JobResult:
    """Track the entities that account for a given share of all mentions, using a fixed-size summary."""
    job = StreamJob(spark, out, settings)
    summary_output = job.output("heavy_hitters", heavy_hitters.SUMMARY_SCHEMA)

    def update_summary(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        summary_output.replace(
            heavy_hitters.update_summary(batch_df, summary_output.latest(batch_id)),
            batch_id,
        )
        return {}

    job.each_batch(
        "heavy_hitters", job.feed(mentions, "mentions").select("entity"), update_summary
    )
    metrics = job.run()
    return finish_job(
        heavy_hitters.find_heavy_hitters(summary_output.latest(), share), metrics
    )


def drop_resent_payments(
    spark: SparkSession,
    payments: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Deduplicate payments by transaction id, keeping the first arrival regardless of how late a duplicate arrives."""
    job = StreamJob(spark, out, settings)
    output = job.output(
        "unique_payments", f"{TABLE_SCHEMAS['payments']}, event_ms bigint"
    )
    deduplicator = FirstArrivalDeduplicator(
        job.feed(payments, "payments"), "transaction_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "passed": output.write(
                deduplicator.passed(batch_df).withColumn("event_ms", event_ms()),
                batch_id,
            )
        }

    job.each_batch("unique_payments", deduplicator.stream, write_batch, mode="update")
    metrics = job.run()
    return finish_job(output.read(), metrics)


def profile_companies(
    spark: SparkSession,
    complaints: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Maintain each company's running complaint count and mean severity, and log them after every complaint."""
    job = StreamJob(spark, out, settings)
    changelog = job.output("profile_updates", PROFILES_SCHEMA)
    profiles_table = create_upsert_table(
        spark,
        f"{out}/company_profiles",
        PROFILES_SCHEMA,
        ["company"],
        ["complaint_count"],
    )

    @job.rereading
    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        existing_df = profiles_table.read(
            before=batch_id, keys=batch_df.select("company").distinct()
        )
        update_count = changelog.write(
            companies.build_running_profiles(batch_df, existing_df), batch_id
        )
        if update_count:
            profiles_table.upsert(changelog.read([batch_id]), batch_id)
        return {"profile_updates": update_count}

    complaints_df = job.feed(complaints, "complaints").select(
        "msg_id", "ingest_time", "company", "severity_score"
    )
    job.each_batch("company_profiles", complaints_df, upsert_profiles)
    metrics = job.run()
    return finish_job(changelog.read().drop("severity_sum"), metrics)


def join_recent_payments(
    spark: SparkSession,
    complaints: str,
    payments: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
    lookback_hours: int = 24,
) -> JobResult:
    """Enrich each complaint with aggregates of the payments its company received in the lookback window.

    Uses a watermarked interval join, so Spark evicts old state. Payments are pre-aggregated by time to
    avoid joining a high-volume company's complaints to every individual payment. A complaint's result is
    emitted once the watermark of the slower stream has passed its event time.
    """
    job = StreamJob(spark, out, settings)
    output = job.output("complaint_payments", COMPLAINT_PAYMENTS_SCHEMA)
    aggregator = LookbackAggregator(
        ["company_key"], ["payment_count", "suspicious_count"], lookback_hours * HOUR
    )

    def write_batch(matches_df: DataFrame, batch_id: int) -> dict[str, int]:
        totals_df = aggregator.totals(matches_df).withColumnRenamed(
            "last_ms", "last_payment_ms"
        )
        return {"complaints": output.write(totals_df, batch_id)}

    streams = (
        companies.to_complaint_events(
            job.feed(complaints, "complaints", order=event_ms())
        ),
        companies.to_payment_events(
            job.feed(payments, "payments", spread=True, order=event_ms())
        ),
    )
    matches_df = aggregator.matches(
        *(job.in_event_time(stream, "event_ms") for stream in streams)
    )
    event_times_df = DataFrame.union(
        *(stream.select(col("event_ms").alias("timestamp_ms")) for stream in streams)
    )
    job.each_close("complaint_payments", matches_df, 1, write_batch, event_times_df)
    metrics = job.run()
    return finish_job(output.read(), metrics)


def log_feed_progress(
    spark: SparkSession,
    complaints: str,
    entity_updates: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Maintain hourly ingestion statistics for the complaint and entity update feeds."""
    job = StreamJob(spark, out, settings)
    stats_table = create_upsert_table(
        spark,
        f"{out}/feed_hours",
        FEED_HOURS_SCHEMA,
        ["feed", "hour_start_ms"],
        ["row_count"],
    )

    def read_ingest_events(location: str, table_name: str, id_column: str) -> DataFrame:
        row = struct(
            ingest_ms().alias("last_ingest_ms"),
            "msg_id",
            col(id_column).alias("last_record_id"),
        )
        hour_start = floor_to(ingest_ms(), HOUR)
        return job.feed(location, table_name).select(
            lit(table_name).alias("feed"),
            hour_start.alias("hour_start_ms"),
            row.alias("row"),
        )

    hourly_stats_df = (
        read_ingest_events(complaints, "complaints", "complaint_id")
        .union(read_ingest_events(entity_updates, "entity_updates", "entity_id"))
        .groupBy("feed", "hour_start_ms")
        .agg(
            count("*").alias("row_count"),
            count_if(col("row.last_record_id").isNull()).alias("missing_id_count"),
            F.max("row").alias("row"),
        )
        .select(
            "feed",
            "hour_start_ms",
            "row_count",
            "missing_id_count",
            "row.last_record_id",
            "row.last_ingest_ms",
        )
    )
    job.each_batch(
        "feed_hours",
        hourly_stats_df,
        lambda df, batch_id: {"hours": stats_table.upsert(df, batch_id)},
        mode="update",
    )
    metrics = job.run()
    return finish_job(stats_table.read(), metrics)
