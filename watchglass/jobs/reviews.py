"""Batch jobs that build risk reviews and alert cases for analysts. Each run writes a new version of its tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import alerts, reviews, risk
from watchglass.operators.entities import resolve_mentions
from watchglass.operators.frequency import anomalies
from watchglass.operators.screening import get_sanctioned_names
from watchglass.scratch import materialize, materialize_with
from watchglass.sinks.batches import BatchOutput
from watchglass.sources.tables import read_table


def review_entity_risk(
    spark: SparkSession, mentions: str, entity_updates: str, out: str
) -> JobResult:
    """Score every registered entity across its names, and flag those whose computed risk exceeds the assigned level."""
    updates_df = read_table(spark, entity_updates, "entity_updates")
    mentions_df = read_table(spark, mentions, "mentions", spread=True).select(
        "entity", "timestamp_ms", "category", "context"
    )
    skipped_agg = struct(
        count_if(col("candidate_count") > 1).alias("ambiguous_mentions"),
        count_if(col("candidate_count") == 0).alias("unknown_mentions"),
        count_if(coalesce("timestamp_ms", lit(0)) <= 0).alias("undated_mentions"),
    )
    resolved_df, skipped_counts = materialize_with(
        resolve_mentions(mentions_df, updates_df), skipped_agg
    )
    review_df = reviews.build_risk_reviews(resolved_df, updates_df)
    table = BatchOutput(spark, f"{out}/risk_review", review_df.schema)
    metrics = {"entities": table.replace(review_df), **skipped_counts.asDict()}
    return finish_job(table.latest(), metrics)


def build_alert_cases(
    spark: SparkSession, mentions: str, payments: str, entity_updates: str, out: str
) -> JobResult:
    """Group anomaly, score, sanction and payment alerts into one case per party and day, and rank each day's cases."""
    mentions_df = read_table(spark, mentions, "mentions")
    updates_df = read_table(spark, entity_updates, "entity_updates")
    names_df = get_sanctioned_names(updates_df)
    scored_df = alerts.build_anomaly_alerts(anomalies(mentions_df)).union(
        alerts.build_score_alerts(risk.daily_scores(mentions_df, names_df))
    )
    entity_alerts_df = materialize(
        scored_df.unionByName(
            alerts.build_sanction_alerts(mentions_df, names_df),
            allowMissingColumns=True,
        )
    )
    payment_alerts_df = alerts.build_payment_alerts(
        read_table(spark, payments, "payments")
    )

    case_alerts_df = reviews.assign_alerts_to_cases(
        entity_alerts_df, payment_alerts_df, updates_df
    )
    alert_table = BatchOutput(spark, f"{out}/alerts", case_alerts_df.schema)
    metrics = {"alerts": alert_table.replace(case_alerts_df)}
    cases_df = reviews.rank_cases(alert_table.latest())
    case_table = BatchOutput(spark, f"{out}/cases", cases_df.schema)
    metrics["cases"] = case_table.replace(cases_df)
    return finish_job(case_table.latest(), metrics)
