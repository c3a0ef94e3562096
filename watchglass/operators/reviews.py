"""Analyst work queues: risk reviews of registered entities and alerts grouped into cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from watchglass.functions.grades import risk_level, round_score
from watchglass.functions.text import null_to_empty
from watchglass.functions.times import DAY, floor_to
from watchglass.operators import risk
from watchglass.operators.entities import (
    get_current_records,
    resolve_mentions,
    filter_sanctioned,
)
from watchglass.operators.mentions import dated
from watchglass.operators.ordering import ordered_scan, row_count

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
CASE_KEY = ("subject_kind", "subject", "day_start_ms")


def build_risk_reviews(resolved_mentions: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each current entity's assigned risk level with its peak daily level across all name variants.

    ``resolved_mentions`` must have the ``entity_id`` added by :func:`resolve_mentions`. An assigned
    level takes precedence, but is flagged ``is_understated`` if the computed level is higher.
    """
    sanctioned = (
        filter_sanctioned(updates)
        .select(col("entity_id").alias("entity"), lit(True).alias("is_listed"))
        .distinct()
    )
    daily_counts = risk.aggregate_daily_counts(
        dated(resolved_mentions.withColumn("entity", col("entity_id")))
    )
    scores = risk.score_flagged_counts(
        daily_counts.join(sanctioned, "entity", "left").fillna(False, ["is_listed"])
    )
    score_stats = scores.groupBy(col("entity").alias("entity_id")).agg(
        count("*").alias("scored_days"), F.max("score").alias("peak_score")
    )
    assigned = col("risk_level")
    computed = risk_level(round_score("peak_score"))
    assigned_rank, computed_rank = (
        array_position(lit(list(RISK_LEVELS)), level) for level in (assigned, computed)
    )
    records = get_current_records(updates, "entity_name", "risk_level")
    return (
        records.join(score_stats, "entity_id", "left")
        .fillna(0, ["scored_days", "peak_score"])
        .select(
            "entity_id",
            "entity_name",
            assigned.alias("assigned_level"),
            "scored_days",
            "peak_score",
            computed.alias("computed_level"),
            risk_level(round_score("peak_score"), assigned).alias("effective_level"),
            assigned_rank.between(1, computed_rank - 1)
            .eqNullSafe(True)
            .alias("is_understated"),
        )
    )


def assign_alerts_to_cases(
    entity_alerts: DataFrame, payment_alerts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Union entity and payment alerts, adding the :data:`CASE_KEY` columns for each alert's subject and day.

    The subject is the entity ID if a name resolves to exactly one entity, and otherwise the name itself.
    """
    has_id = col("entity_id").isNotNull()
    resolved_alerts = resolve_mentions(entity_alerts, updates).drop(
        "match_kind", "candidate_count"
    )
    resolved_alerts = resolved_alerts.withColumns(
        {
            "subject_kind": when(has_id, "ID").otherwise("NAME"),
            "subject": coalesce("entity_id", "entity"),
        }
    )
    keyed_payment_alerts = payment_alerts.withColumns(
        {
            "subject_kind": when(has_id, "ID").otherwise("NONE"),
            "subject": null_to_empty("entity_id"),
        }
    )
    # High-risk alerts are timestamped at the window end, so subtract 1 ms to assign them to the day they cover.
    adjusted_ms = col("timestamp_ms") - (col("alert_type") == "HIGH_RISK_ENTITY").cast(
        "int"
    )
    day_start = when(col("timestamp_ms") > 0, floor_to(adjusted_ms, DAY)).otherwise(0)
    return resolved_alerts.unionByName(
        keyed_payment_alerts, allowMissingColumns=True
    ).withColumn("day_start_ms", day_start)


def rank_cases(case_alerts: DataFrame) -> DataFrame:
    """Return one row per case, ranked within its day by most distinct alert types, then by most alerts."""
    cases = case_alerts.groupBy(*CASE_KEY).agg(
        count("*").alias("alert_count"),
        sort_array(collect_set("alert_type")).alias("alert_types"),
        F.min("timestamp_ms").alias("first_alert_ms"),
        F.max("timestamp_ms").alias("last_alert_ms"),
    )
    sort_key = struct(
        -size("alert_types"), -col("alert_count"), "subject_kind", "subject"
    )
    ranked = ordered_scan(
        cases.withColumn("urgency", sort_key), ["day_start_ms"], ["urgency"]
    ).before(ahead=row_count())
    return ranked.rows().select(*cases.columns, (col("ahead") + 1).alias("rank_no"))
