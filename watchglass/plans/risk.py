"""Queries that compute frequencies, risk scores and alerts from mentions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchglass.functions.times import DAY
from watchglass.jobs import alerting, backfill, profiles, reviews, rules
from watchglass.operators import frequency, risk
from watchglass.plans.inputs import load_sanctioned_names, replay, run, table
from watchglass.scratch import create_scratch_dir
from watchglass.sources.tables import table_path
from watchglass.streaming.runner import REPLAY_SETTINGS


def entity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per entity in four-hour sliding windows with a ten-minute slide."""
    return frequency.count_per_window(table(spark, data_dir, "mentions"))


def frequency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows in which an entity's mention count is far above its rolling baseline."""
    return frequency.anomalies(table(spark, data_dir, "mentions"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping anomalous windows into one episode per burst of mentions."""
    return frequency.merge_anomaly_episodes(frequency_anomalies(spark, data_dir))


def hourly_ring_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling z-score of each hourly mention count over the entity's last 100 counts."""
    return frequency.compute_hourly_z_scores(table(spark, data_dir, "mentions"))


def late_mention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mentions arriving over a minute behind the latest event time, and the windows they would have missed."""
    return frequency.find_late_arrivals(table(spark, data_dir, "mentions"))


def entity_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each entity's daily risk from mention frequency, sanctions status, complaints and high-risk contexts."""
    return risk.daily_scores(
        table(spark, data_dir, "mentions"), load_sanctioned_names(spark, data_dir)
    )


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk factors for each daily risk score."""
    return risk.rank_top_factors(entity_risk_scores(spark, data_dir))


def daily_top_risk_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities by risk score for each day."""
    return risk.rank_riskiest_per_day(entity_risk_scores(spark, data_dir))


def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an entity's risk level changed."""
    return risk.find_level_transitions(entity_risk_scores(spark, data_dir))


def risk_transition_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk level transitions emitted from the mention stream as each daily window closes."""
    return replay(
        alerting.watch_risk_levels, spark, data_dir, "mentions", "entity_updates"
    ).rows


def risk_score_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and restated values of stored daily scores affected by late-arriving mentions."""
    paths = (
        table_path(data_dir, "mentions"),
        table_path(data_dir, "entity_updates"),
        create_scratch_dir(spark),
    )
    backfill.score_days(spark, *paths)
    restated = backfill.restate_scores(spark, *paths).rows.where(col("late_count") > 0)
    return restated.select(
        "entity",
        "window_end_ms",
        "late_count",
        "first_score",
        "first_level",
        col("score").alias("final_score"),
        col("risk_level").alias("final_level"),
    )


def risk_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly and high-risk alerts published from the mention stream."""
    return replay(
        alerting.watch_risk, spark, data_dir, "mentions", "entity_updates"
    ).rows


def end_to_end_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts end to end, using mentions extracted and published from payments and complaints."""
    input_tables = ("payments", "complaints", "watch_terms", "entity_updates")
    return run(backfill.backfill_alerts, spark, data_dir, *input_tables).rows


def live_listing_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily scores from the mention and entity streams, applying each listing from the day it arrives."""
    return replay(
        alerting.score_with_live_listings, spark, data_dir, "mentions", "entity_updates"
    ).rows


def live_entity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build entity profiles, with their latest risk factors, from the mention and complaint streams."""
    return replay(
        profiles.update_profiles,
        spark,
        data_dir,
        "mentions",
        "complaints",
        "entity_updates",
    ).rows


def entity_risk_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered entity's assigned risk level with the level computed from its mentions."""
    return run(
        reviews.review_entity_risk, spark, data_dir, "mentions", "entity_updates"
    ).rows


def alert_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all alerts into one case per party and day, ranked for review."""
    return run(
        reviews.build_alert_cases,
        spark,
        data_dir,
        "mentions",
        "payments",
        "entity_updates",
    ).rows


def quiet_entity_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming alerts raised when an entity is inactive for a day after at least ten mentions."""
    return replay(rules.watch_entities, spark, data_dir, "mentions").rows


def recent_history_alerts(
    spark: SparkSession, data_dir: str, idle_days: int = 2
) -> DataFrame:
    """Return mention stream alerts, expiring entity history after ``idle_days`` of inactivity to bound state size."""
    settings = replace(REPLAY_SETTINGS, forget_after_ms=idle_days * DAY)
    return run(
        alerting.watch_risk,
        spark,
        data_dir,
        "mentions",
        "entity_updates",
        settings=settings,
    ).rows
