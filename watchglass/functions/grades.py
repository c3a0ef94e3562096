"""Risk levels and alert severities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, rint, when

# Inclusive lower bounds for medium and high risk scores.
MEDIUM_RISK_THRESHOLD = 0.4
HIGH_RISK_THRESHOLD = 0.7
# Scores above which severity rises to 2, 3, 4 and 5, and the names of severities 1 to 5.
SEVERITY_THRESHOLDS = (0.6, 0.7, 0.8, 0.9)
SEVERITY_NAMES = ("VERY LOW", "LOW", "MEDIUM", "HIGH", "VERY HIGH")


def round_score(score: Column | str) -> Column:
    """Round a score to nine decimal places so that floating-point error does not affect comparisons."""
    return rint((col(score) if isinstance(score, str) else score) * 1e9) / 1e9


def risk_level(score: Column, assigned: Column | None = None) -> Column:
    """Map a score to HIGH, MEDIUM or LOW. A non-empty ``assigned`` level takes precedence."""
    level = (
        when(score >= HIGH_RISK_THRESHOLD, "HIGH")
        .when(score >= MEDIUM_RISK_THRESHOLD, "MEDIUM")
        .otherwise("LOW")
    )
    return (
        level if assigned is None else when(assigned != "", assigned).otherwise(level)
    )


def severity(
    score: Column, thresholds: tuple[float, ...] = SEVERITY_THRESHOLDS
) -> Column:
    """Return the severity: 5 minus the number of thresholds that the score does not exceed."""
    return len(SEVERITY_NAMES) - sum(
        (score <= threshold).cast("int") for threshold in thresholds
    )


def severity_text(level: Column) -> Column:
    return coalesce(get(lit(list(SEVERITY_NAMES)), level - 1), lit("UNKNOWN"))
