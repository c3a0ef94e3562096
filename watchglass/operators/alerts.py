"""Builders for the four alert types. All support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, lower, struct, when

from watchglass.functions.arrays import present
from watchglass.functions.grades import (
    HIGH_RISK_THRESHOLD,
    risk_level,
    round_score,
    severity,
)
from watchglass.functions.text import truncate_context
from watchglass.functions.times import event_ms
from watchglass.operators.skew import lookup_join

_STATISTIC_COLUMNS = ("z_score", "observed_value", "expected_value")


def build_anomaly_alerts(anomalies: DataFrame) -> DataFrame:
    return anomalies.select(
        "entity",
        lit("FREQUENCY_ANOMALY").alias("alert_type"),
        "timestamp_ms",
        "severity",
        lit(None).cast("double").alias("score"),
        *_STATISTIC_COLUMNS,
        "description",
    )


def build_score_alerts(
    scores: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Build an alert for each daily score above ``threshold``, with the same schema as anomaly alerts."""
    score = round_score("score")
    return scores.where(score > threshold).select(
        "entity",
        lit("HIGH_RISK_ENTITY").alias("alert_type"),
        col("window_end_ms").alias("timestamp_ms"),
        severity(score).alias("severity"),
        "score",
        *(lit(None).cast("double").alias(name) for name in _STATISTIC_COLUMNS),
        concat(
            lit("High risk entity detected: "), "entity", lit(" with score "), score
        ).alias("description"),
    )


def build_sanction_alerts(
    mentions: DataFrame, sanctioned_names: DataFrame
) -> DataFrame:
    """Build an alert for each mention of a sanctioned name, with the surrounding text as evidence."""
    projected = mentions.select(
        "msg_id", "entity", "source_id", "timestamp_ms", "context", "char_pos"
    )
    hits = lookup_join(
        projected.withColumn("name_lc", lower("entity")), sanctioned_names, ["name_lc"]
    )
    return hits.select(
        "msg_id",
        "entity",
        lit("SANCTIONED_ENTITY").alias("alert_type"),
        "source_id",
        "timestamp_ms",
        truncate_context(col("context"), col("char_pos")).alias("evidence"),
    )


def build_payment_alerts(
    payments: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Build an alert for each payment that the source system flagged or scored above ``threshold``."""

    def make_risk_factor(name: str, value: Column) -> Column:
        return struct(lit(name).alias("factor_type"), value.alias("score"))

    score = coalesce("risk_score", lit(0.0))
    is_flagged = col("is_suspicious")
    is_high_risk = col("risk_score") > threshold
    factors = present(
        when(is_flagged, make_risk_factor("FLAGGED", lit(1.0))),
        when(is_high_risk, make_risk_factor("HIGH_SCORE", score)),
    )
    return payments.where(is_flagged | is_high_risk).select(
        "msg_id",
        lit("SUSPICIOUS_TRANSACTION").alias("alert_type"),
        "transaction_id",
        col("receiver_id").alias("entity_id"),
        score.alias("risk_score"),
        risk_level(score).alias("risk_level"),
        factors.alias("risk_factors"),
        event_ms().alias("timestamp_ms"),
    )
