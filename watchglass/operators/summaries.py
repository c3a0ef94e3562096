"""Daily summaries of the mentions found in complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, least, lit, log10, struct

from watchglass.operators.windows import aggregate_tumbling_windows

_TIE_BREAK_COLUMNS = ("msg_id", "category", "source_type", "char_pos")


def build_daily_summaries(mentions: DataFrame, *, per_topic: bool = True) -> DataFrame:
    """Build one scored summary mention per entity and day, optionally per topic. Supports streaming.

    The risk score grows logarithmically with the mention count and reaches 1 at 99 mentions.
    """
    daily_aggregates = aggregate_tumbling_windows(
        mentions,
        ["entity", "category"] if per_topic else ["entity"],
        F.count("*").alias("mention_count"),
        F.max(struct("timestamp_ms", *_TIE_BREAK_COLUMNS, "entity_type")).alias("last"),
        F.min(struct(-col("timestamp_ms"), *_TIE_BREAK_COLUMNS, "context")).alias(
            "first_of_latest"
        ),
    )
    count = col("mention_count")
    context = concat(
        lit("Entity mentioned in "),
        count,
        lit(" complaints. Latest: "),
        "first_of_latest.context",
    )
    return daily_aggregates.select(
        "entity",
        "last.category",
        "window_start_ms",
        "window_end_ms",
        count,
        "last.entity_type",
        lit(0).alias("char_pos"),
        context.alias("context"),
        "last.timestamp_ms",
        lit("COMPLAINT_SUMMARY").alias("source_type"),
        lit("").alias("source_id"),
        lit(1.0).alias("confidence"),
        least(lit(1.0), log10(count + 1) / 2).alias("risk_score"),
    )
