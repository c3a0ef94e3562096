"""Weekly activity of payment receivers, compared with their own historical baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from watchglass.functions.entity_types import SANCTIONED
from watchglass.functions.grades import round_score
from watchglass.functions.times import DAY, HOUR, event_ms
from watchglass.operators.windows import SlidingWindow, RollingStats

WEEKLY_WINDOW = SlidingWindow(7 * DAY, 12 * HOUR)
HISTORY_WINDOWS = 30

# Weights of the two risk factors, and how much each sanctioned mention adds to the sanction factor.
FREQUENCY_WEIGHT = 0.6
SANCTION_WEIGHT = 0.4
SCORE_PER_SANCTIONED_MENTION = 0.2
# An entity at its baseline volume with no sanctioned mentions scores exactly this, and is not reported.
REPORT_THRESHOLD = 0.3
# Columns summed over each weekly window and columns taken from its earliest mention, respectively.
COUNT_COLUMNS = ("mention_count", "sanctioned_count")
FIRST_MENTION_COLUMNS = (
    "timestamp_ms",
    "msg_id",
    "category",
    "char_pos",
    "entity_type",
    "context",
)


def with_counts(mentions: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` with each mention's contribution to the totals. Supports streaming."""
    sanctioned_count = col("entity_type").eqNullSafe(SANCTIONED).cast("long")
    return mentions.withColumns(
        {"mention_count": lit(1).cast("long"), "sanctioned_count": sanctioned_count}
    )


def risky_weeks(
    mentions: DataFrame,
    window: SlidingWindow = WEEKLY_WINDOW,
    threshold: float = REPORT_THRESHOLD,
) -> DataFrame:
    """Return a scored mention for each entity and weekly sliding window whose risk score exceeds ``threshold``."""
    grouped = with_counts(mentions).groupBy("entity", *window.span(col("timestamp_ms")))
    spans = grouped.agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.min(struct(*FIRST_MENTION_COLUMNS)).alias("first"),
    )
    weekly_counts = window.each_window(
        window.add_up(spans, "entity", COUNT_COLUMNS, earliest=["first"])
    ).select("*", "first.*")
    return score_weekly_windows(
        _with_history(weekly_counts, "entity", "mention_count"), window, threshold
    )


def score_weekly_windows(
    weekly_counts: DataFrame,
    window: SlidingWindow = WEEKLY_WINDOW,
    threshold: float = REPORT_THRESHOLD,
) -> DataFrame:
    """Score weekly windows that already have history columns and keep those above ``threshold``.

    Each window is represented by its first mention. Supports streaming.
    """
    sanction_factor = least(
        lit(1.0), col("sanctioned_count") * SCORE_PER_SANCTIONED_MENTION
    )
    risk_score = (
        _frequency_factor("mention_count") * FREQUENCY_WEIGHT
        + sanction_factor * SANCTION_WEIGHT
    )
    return (
        weekly_counts.withColumn("risk_score", risk_score)
        .where(round_score("risk_score") > threshold)
        .select(
            "entity",
            (col("window_end_ms") - window.size_ms).alias("window_start_ms"),
            "window_end_ms",
            "mention_count",
            "risk_score",
            "entity_type",
            "category",
            "char_pos",
            "context",
            "timestamp_ms",
            lit("").alias("source_type"),
            lit("").alias("source_id"),
            lit(1.0).alias("confidence"),
        )
    )


def compute_volume_baseline(
    payments: DataFrame, window: SlidingWindow = WEEKLY_WINDOW
) -> DataFrame:
    """Count payments per receiver and weekly sliding window, with a trailing baseline and frequency factor."""
    spans = (
        _get_received_payments(payments, window)
        .groupBy("receiver_id", "first_end_ms", "last_end_ms")
        .agg(_payment_count())
    )
    weekly_counts = window.each_window(
        window.add_up(spans, "receiver_id", ["payment_count"])
    )
    return _with_history(weekly_counts, "receiver_id", "payment_count").select(
        "receiver_id",
        "window_end_ms",
        "payment_count",
        "history_size",
        col("history_mean").alias("baseline"),
        _frequency_factor("payment_count").alias("frequency_factor"),
    )


def count_distinct_senders(
    payments: DataFrame, window: SlidingWindow = WEEKLY_WINDOW
) -> DataFrame:
    """Count payments and distinct senders per receiver and weekly sliding window.

    A sender is counted only in windows not already covered by its previous payment to that receiver.
    This reduces the distinct count to a sum, which is exact and avoids merging sketches per window.
    """
    spans = (
        _get_received_payments(payments, window)
        .groupBy("receiver_id", "sender_id", "first_end_ms", "last_end_ms")
        .agg(_payment_count())
    )
    previous_end_ms = lag("last_end_ms").over(
        Window.partitionBy("receiver_id", "sender_id").orderBy("first_end_ms")
    )
    zero = lit(0).cast("long")
    payment_increment = struct(
        "first_end_ms", "payment_count", zero.alias("sender_count")
    )
    sender_increment = struct(
        greatest("first_end_ms", col("covered_ms") + window.slide_ms).alias(
            "first_end_ms"
        ),
        zero.alias("payment_count"),
        col("sender_id").isNotNull().cast("long").alias("sender_count"),
    )
    count_cols = ["payment_count", "sender_count"]
    increments = (
        spans.withColumn("covered_ms", previous_end_ms)
        .select(
            "receiver_id",
            "last_end_ms",
            inline(array(payment_increment, sender_increment)),
        )
        .groupBy("receiver_id", "first_end_ms", "last_end_ms")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    weekly_counts = window.each_window(
        window.add_up(increments, "receiver_id", count_cols)
    )
    return weekly_counts.select("receiver_id", "window_end_ms", *count_cols)


def _get_received_payments(payments: DataFrame, window: SlidingWindow) -> DataFrame:
    return payments.where(col("receiver_id").isNotNull()).select(
        "*", *window.span(event_ms())
    )


def _payment_count() -> Column:
    return count("*").alias("payment_count")


def _with_history(weekly_counts: DataFrame, key_col: str, count_col: str) -> DataFrame:
    return weekly_counts.withColumns(
        RollingStats(
            key_col, "window_end_ms", count_col, HISTORY_WINDOWS, include_current=False
        ).history()
    )


def _frequency_factor(count_col: str) -> Column:
    """Score volume against the baseline: 0.5 at the baseline or with no history, capped at 1 from twice the baseline."""
    relative_volume = least(lit(1.0), col(count_col) / (2 * col("history_mean")))
    return when(col("history_size") > 0, relative_volume).otherwise(0.5)
