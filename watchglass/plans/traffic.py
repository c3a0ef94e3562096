"""Reporting and maintenance queries for the payment, complaint and mention feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchglass.jobs import backfill, rules, traffic
from watchglass.operators import companies, payments
from watchglass.plans.inputs import replay, run, table


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the company name variants in complaints and payments by normalised name."""
    return companies.summarize_name_variants(
        table(spark, data_dir, "complaints"), table(spark, data_dir, "payments")
    )


def company_complaint_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaint metrics per company, relative to the number of payments it receives."""
    return companies.build_scorecard(
        table(spark, data_dir, "complaints"), table(spark, data_dir, "payments")
    )


def complaint_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints with a narrative, a location and a valid date, per submission channel."""
    return companies.compute_completeness(table(spark, data_dir, "complaints"))


def complaint_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's running complaint count and mean severity after each streamed complaint."""
    return replay(traffic.profile_companies, spark, data_dir, "complaints").rows


def complaint_payment_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed complaint to the payments its company received in the preceding 24 hours."""
    return replay(
        traffic.join_recent_payments, spark, data_dir, "complaints", "payments"
    ).rows


def device_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payment's key-value device string into one row per attribute."""
    return payments.explode_device_attributes(
        table(spark, data_dir, "payments", spread=True)
    )


def location_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payment's location JSON into typed fields, tolerating malformed input."""
    return payments.parse_location_fields(
        table(spark, data_dir, "payments", spread=True)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per type, merchant category and currency, for setting thresholds."""
    return payments.compute_amount_quantiles(table(spark, data_dir, "payments"))


def payment_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment in the daily archive with its event time and timestamp source."""
    archive_df = run(backfill.archive_payments, spark, data_dir, "payments").rows
    return archive_df.select(
        "msg_id", "transaction_id", "event_ms", "time_source", "dt", "event_text"
    )


def payment_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment stream by transaction ID."""
    deduplicated_df = replay(
        traffic.drop_resent_payments, spark, data_dir, "payments"
    ).rows
    return deduplicated_df.select(
        "msg_id",
        "transaction_id",
        "sender_id",
        "receiver_id",
        "amount",
        "currency",
        "event_ms",
    )


def daily_counts_with_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed mentions per entity and day, emitting each daily window once when it closes."""
    return replay(traffic.count_daily_mentions, spark, data_dir, "mentions").rows


def heavy_hitter_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities that account for roughly 0.5% or more of the mention stream."""
    return replay(traffic.track_heavy_hitters, spark, data_dir, "mentions").rows


def feed_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly log of rows read from the complaint and entity streams."""
    return replay(
        traffic.log_feed_progress, spark, data_dir, "complaints", "entity_updates"
    ).rows


def complaint_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract amounts in pounds, wait times in minutes and case numbers from streamed complaints."""
    facts_df = replay(rules.extract_facts, spark, data_dir, "complaints").rows
    return facts_df.select(
        "msg_id",
        "start_pos",
        "complaint_id",
        "fact_type",
        "fact_text",
        "fact_value",
        "context",
    )


def payment_shortlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto frontier of streamed payments by amount and risk, per day, type and currency."""
    shortlist_df = replay(
        rules.summarise_payment_days, spark, data_dir, "payments"
    ).rows
    return shortlist_df.select("msg_id", *shortlist_df.drop("msg_id").columns)


def pass_through_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect funds received and forwarded on the same day in the payment stream, per party and currency."""
    return replay(rules.review_account_days, spark, data_dir, "payments").rows
