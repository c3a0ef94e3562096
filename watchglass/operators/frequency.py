"""Entity mention frequencies and anomaly detection against each entity's own history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from watchglass.functions.grades import round_score, severity, severity_text
from watchglass.functions.times import DAY, HOUR, MINUTE, floor_to
from watchglass.operators.mentions import dated
from watchglass.operators.ordering import running_max, ordered_scan
from watchglass.operators.windows import SlidingWindow, RollingStats
from watchglass.schemas import INGEST_ORDER

FOUR_HOUR_WINDOW = SlidingWindow(4 * HOUR, 10 * MINUTE)
RING_BUFFER_HOURS = 100
# Fallback z-score for a count above the mean of a zero-variance history.
ZERO_VARIANCE_Z_SCORE = 3.0


@dataclass(frozen=True)
class AnomalyRule:
    """Flags a window whose count is more than ``threshold`` standard deviations above the entity's mean.

    The mean and standard deviation cover the last ``history`` non-empty windows, including the current one,
    and require at least ``warm_up`` windows. The standard deviation is floored at 1.
    """

    threshold: float = 2.5
    history: int = 168
    warm_up: int = 24
    window: SlidingWindow = FOUR_HOUR_WINDOW

    def __post_init__(self) -> None:
        if self.threshold < 0 or not 1 <= self.warm_up <= self.history:
            raise ValueError(
                "the threshold cannot be negative, and the warm-up must fit in the history"
            )

    @property
    def highest_usual_count(self) -> float:
        """The count a window must exceed to be anomalous, since mean and standard deviation are both at least 1."""
        return 1 + self.threshold


def compute_count_spans(
    mentions: DataFrame, window: SlidingWindow = FOUR_HOUR_WINDOW
) -> DataFrame:
    """Return each entity's non-empty windows as disjoint spans of equal ``mention_count``."""
    grouped = dated(mentions).groupBy("entity", *window.span(col("timestamp_ms")))
    return window.add_up(
        grouped.agg(count("*").alias("mention_count")), "entity", ["mention_count"]
    )


def count_per_window(
    mentions: DataFrame, window: SlidingWindow = FOUR_HOUR_WINDOW
) -> DataFrame:
    """Count mentions per entity in each non-empty sliding window."""
    return window.each_window(compute_count_spans(mentions, window)).select(
        "entity",
        (col("window_end_ms") - window.size_ms).alias("window_start_ms"),
        "window_end_ms",
        "mention_count",
        (col("mention_count") * (HOUR / window.size_ms)).alias("hourly_rate"),
    )


def anomalies(mentions: DataFrame, rule: AnomalyRule = AnomalyRule()) -> DataFrame:
    """Return the anomalous windows, each timestamped with its last millisecond."""
    # Most entities never reach a count that could be anomalous, so avoid expanding their spans into windows.
    is_candidate = col("mention_count") > rule.highest_usual_count
    last_candidate_ms = F.max(when(is_candidate, col("last_end_ms"))).over(
        Window.partitionBy("entity")
    )
    spans = compute_count_spans(mentions, rule.window).withColumn(
        "last_high_ms", last_candidate_ms
    )
    windows = rule.window.each_window(
        spans.where(col("first_end_ms") <= col("last_high_ms"))
    )
    rolling_stats = RollingStats(
        "entity", "window_end_ms", "mention_count", rule.history
    )
    return detect_anomalies(windows.withColumns(rolling_stats.history()), rule)


def detect_anomalies(
    windows: DataFrame, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Detect anomalies in windows that already have history columns. Supports streaming."""
    observed = col("mention_count")
    expected = col("history_mean")
    z_score = round_score("z_score")
    severity_level = severity(z_score, (1.5 * rule.threshold, 2 * rule.threshold))
    description = concat(
        lit("Unusual activity detected for entity "),
        "entity",
        lit(". Observed frequency ("),
        observed,
        lit(") is "),
        z_score.cast("long"),
        lit(" standard deviations above expected ("),
        round_score(expected).cast("long"),
        lit(")."),
    )
    return (
        windows.withColumn(
            "z_score", (observed - expected) / greatest("history_deviation", lit(1.0))
        )
        .where(
            (observed > rule.highest_usual_count)
            & (col("history_size") >= rule.warm_up)
        )
        .where(z_score > rule.threshold)
        .select(
            "entity",
            (col("window_end_ms") - 1).alias("timestamp_ms"),
            severity_level.alias("severity"),
            severity_text(severity_level).alias("severity_text"),
            "z_score",
            observed.cast("double").alias("observed_value"),
            expected.alias("expected_value"),
            (100 * (observed / expected - 1)).alias("deviation_pct"),
            description.alias("description"),
        )
    )


def merge_anomaly_episodes(
    alerts: DataFrame, window: SlidingWindow = FOUR_HOUR_WINDOW
) -> DataFrame:
    """Merge each entity's consecutive anomalies with overlapping windows into one row per episode."""
    entity_window = Window.partitionBy("entity").orderBy("timestamp_ms")
    gap = col("timestamp_ms") - lag("timestamp_ms").over(entity_window)
    return (
        alerts.withColumn("gap_ms", gap)
        .withColumn(
            "episode", count_if(col("gap_ms") >= window.size_ms).over(entity_window)
        )
        .groupBy("entity", "episode")
        .agg(
            F.min("timestamp_ms").alias("first_alert_ms"),
            F.max("timestamp_ms").alias("last_alert_ms"),
            count("*").alias("alert_count"),
            F.max("severity").alias("peak_severity"),
            F.max("z_score").alias("peak_z_score"),
            F.max("observed_value").cast("long").alias("peak_count"),
        )
        .drop("episode")
    )


def compute_hourly_z_scores(
    mentions: DataFrame, history_size: int = RING_BUFFER_HOURS
) -> DataFrame:
    """Compute hourly z-scores over each entity's last ``history_size`` counts, with and without the current hour."""
    hour_start = floor_to(col("timestamp_ms"), HOUR).alias("hour_start_ms")
    hourly_counts = (
        dated(mentions)
        .groupBy("entity", hour_start)
        .agg(count("*").alias("mention_count"))
    )
    rolling_stats = RollingStats(
        "entity", "hour_start_ms", "mention_count", history_size
    )
    prior_stats = RollingStats(
        "entity", "hour_start_ms", "mention_count", history_size, include_current=False
    )
    delta, prior_delta = (
        col("mention_count") - col(mean_col)
        for mean_col in ("mean_count", "prior_mean")
    )
    return (
        hourly_counts.withColumns(
            {
                "frame_size": rolling_stats.size(),
                "mean_count": rolling_stats.mean(),
                "std_count": rolling_stats.deviation(sample=False),
                "prior_mean": prior_stats.mean(),
                "prior_std": prior_stats.deviation(sample=False),
            }
        )
        .withColumn("z_score", coalesce(try_divide(delta, "std_count"), lit(0.0)))
        .withColumn(
            "prior_z_score",
            coalesce(
                try_divide(prior_delta, "prior_std"),
                when(prior_delta > 0, ZERO_VARIANCE_Z_SCORE).otherwise(0.0),
            ),
        )
        .drop("prior_mean", "prior_std")
    )


def find_late_arrivals(
    mentions: DataFrame,
    allowed_lateness_ms: int = MINUTE,
    window: SlidingWindow = FOUR_HOUR_WINDOW,
) -> DataFrame:
    """Return the mentions that arrived behind the watermark, with the number of windows each one missed."""
    events = dated(mentions).select("msg_id", "ingest_time", "entity", "timestamp_ms")
    event_time = col("timestamp_ms")
    with_max_time = (
        ordered_scan(events, [], INGEST_ORDER)
        .before(high_mark=running_max(event_time))
        .rows()
    )
    lateness = col("high_mark") - event_time
    watermark = col("high_mark") - allowed_lateness_ms
    closed_slides = (
        floor_to(watermark, window.slide_ms) - floor_to(event_time, window.slide_ms)
    ) / window.slide_ms
    return with_max_time.where(lateness > allowed_lateness_ms).select(
        "msg_id",
        "entity",
        event_time,
        lateness.alias("behind_ms"),
        least(closed_slides, lit(window.overlap))
        .cast("int")
        .alias("closed_frequency_windows"),
        (floor_to(event_time, DAY) + DAY <= watermark).alias("day_closed"),
    )
