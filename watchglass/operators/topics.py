"""Regex-based topic classification of complaints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode_outer, lower, when

from watchglass.functions.arrays import evaluate_once, array_or_fallback, present
from watchglass.functions.text import null_to_empty


@dataclass(frozen=True)
class TopicPattern:
    """A case-insensitive regular expression that can match anywhere in a text.

    ``cues`` are optional lowercase keywords, and every match must contain at least one. They act as a
    prefilter that skips the much slower regex search for most texts.
    """

    pattern: str
    cues: tuple[str, ...] = ("",)


# The pattern that identifies each topic.
TOPIC_PATTERNS = {
    "fees": TopicPattern(r"(hidden|excessive|unexpected|undisclosed)\s+fee", ("fee",)),
    "interest_rates": TopicPattern(
        r"(high|excessive|undisclosed)\s+interest\s+rate", ("interest",)
    ),
    "customer_service": TopicPattern(
        r"(poor|terrible|inadequate)\s+(service|support|response)",
        ("poor", "terrible", "inadequate"),
    ),
    "account_access": TopicPattern(
        r"(unable|difficult|impossible)\s+to\s+access", ("access",)
    ),
    "fraud": TopicPattern(
        r"fraud|scam|unauthorized|suspicious",
        ("fraud", "scam", "unauthorized", "suspicious"),
    ),
    "data_privacy": TopicPattern(
        r"data\s+breach|privacy\s+violation|personal\s+information",
        ("breach", "violation", "information"),
    ),
}


def _detect_topics(patterns: Mapping[str, TopicPattern]) -> Column:
    text = col("complaint_text")

    def matches(topic: TopicPattern, text_lc: Column) -> Column:
        return reduce(or_, map(text_lc.contains, topic.cues)) & text.rlike(
            f"(?i){topic.pattern}"
        )

    return evaluate_once(
        lower(text),
        lambda text_lc: present(
            *(when(matches(topic, text_lc), name) for name, topic in patterns.items())
        ),
    )


def topics(patterns: Mapping[str, TopicPattern] = TOPIC_PATTERNS) -> Column:
    """Return a complaint's topics as an array, falling back to its issue type if no pattern matches."""
    return array_or_fallback(_detect_topics(patterns), null_to_empty("issue_type"))


def classify(
    complaints: DataFrame, patterns: Mapping[str, TopicPattern] = TOPIC_PATTERNS
) -> DataFrame:
    """Return one row per complaint and ``topic``; ``is_fallback`` flags rows that fell back to the issue type."""
    return complaints.withColumn(
        "topic", explode_outer(_detect_topics(patterns))
    ).withColumns(
        {
            "is_fallback": col("topic").isNull(),
            "topic": coalesce("topic", null_to_empty("issue_type")),
        }
    )
