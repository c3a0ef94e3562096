"""Incremental entity profiles built from partial aggregates of mentions, complaints and daily risk factors.

:func:`merge_parts` is associative and commutative, so a batch never has to read existing profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from watchglass.functions.arrays import present
from watchglass.functions.grades import round_score
from watchglass.operators.risk import RISK_FACTORS

# Each risk factor column holds the latest daily window in which the factor applied, and its score.
PARTIAL_PROFILE_SCHEMA = """entity string, mention_count bigint, first_seen_ms bigint, last_seen_ms bigint, complaint_count bigint,
    severity_sum double, is_listed boolean, """ + ", ".join(
    f"{factor} struct<window_end_ms: bigint, factor_score: double>"
    for factor in RISK_FACTORS
)


def build_activity_partials(mentions: DataFrame, complaints: DataFrame) -> DataFrame:
    """Build a partial profile per timestamped mention and per complaint with a company. Supports streaming."""
    mention_partials = mentions.selectExpr(
        "entity",
        "1L AS mention_count",
        "timestamp_ms AS first_seen_ms",
        "timestamp_ms AS last_seen_ms",
    )
    complaint_partials = complaints.where(col("company").isNotNull()).selectExpr(
        "company AS entity", "1L AS complaint_count", "severity_score AS severity_sum"
    )
    return mention_partials.unionByName(complaint_partials, allowMissingColumns=True)


def build_factor_partials(scores: DataFrame) -> DataFrame:
    """Build a partial profile per daily score, with the risk factors that exceed their thresholds."""
    factors = (
        when(
            round_score(column) > threshold,
            struct("window_end_ms", col(column).alias("factor_score")),
        ).alias(factor)
        for factor, (column, threshold) in RISK_FACTORS.items()
    )
    return scores.select("entity", *factors)


def merge_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("entity").agg(
        *(
            F.sum(name).alias(name)
            for name in ("mention_count", "complaint_count", "severity_sum")
        ),
        F.min("first_seen_ms").alias("first_seen_ms"),
        *(
            F.max(name).alias(name)
            for name in ("last_seen_ms", "is_listed", *RISK_FACTORS)
        ),
    )


def finalize_profiles(merged_partials: DataFrame) -> DataFrame:
    """Convert merged partials to final profiles, filling null numeric columns with 0."""
    factors = (
        when(
            col(factor).isNotNull(),
            struct(lit(factor).alias("factor"), f"{factor}.factor_score"),
        )
        for factor in sorted(RISK_FACTORS)
    )
    return merged_partials.select(
        "entity",
        "mention_count",
        "first_seen_ms",
        "last_seen_ms",
        "complaint_count",
        (col("severity_sum") / col("complaint_count")).alias(
            "average_complaint_severity"
        ),
        col("is_listed").alias("is_sanctioned"),
        present(*factors).alias("risk_factors"),
    ).fillna(0)
