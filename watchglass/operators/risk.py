"""Daily entity risk scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    lag,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    when,
)

from watchglass.functions.arrays import present
from watchglass.functions.grades import risk_level, round_score, severity, severity_text
from watchglass.functions.times import DAY, MINUTE, floor_to, ingest_ms
from watchglass.operators.mentions import dated
from watchglass.operators.ordering import top_per_key
from watchglass.operators.screening import flag_sanctioned
from watchglass.operators.skew import lookup_join
from watchglass.operators.windows import aggregate_tumbling_windows

# Each factor's score column, and the threshold above which it is reported as a contributing factor.
RISK_FACTORS = {
    "FREQUENCY": ("frequency_score", 0.3),
    "SANCTION": ("sanction_score", 0.0),
    "COMPLAINT": ("complaint_score", 0.3),
    "NETWORK": ("network_score", 0.3),
}

# Saturation rates: how quickly a factor score approaches 1 per qualifying mention.
FREQUENCY_RATE = 0.05
COMPLAINT_RATE = 0.1
NETWORK_RATE = 0.2


@dataclass(frozen=True)
class RiskModel:
    """Scoring configuration: the four factor weights, a SQL predicate for complaints and risk keywords."""

    frequency_weight: float = 0.3
    sanction_weight: float = 0.4
    complaint_weight: float = 0.2
    network_weight: float = 0.1
    is_complaint: str = "category = 'COMPLAINT'"
    risky_words: tuple[str, ...] = ("fraud", "sanction", "money laundering")
    window_ms: int = DAY


# Extracted mentions store a topic in their category, so complaints are identified by source type.
EXTRACTED_MENTIONS_MODEL = RiskModel(is_complaint="source_type LIKE 'COMPLAINT%'")


def aggregate_daily_counts(
    mentions: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Count mentions, complaints and risky contexts per entity and day. Supports streaming."""
    is_risky = reduce(
        or_, (lower("context").contains(word) for word in model.risky_words), lit(False)
    )
    return aggregate_tumbling_windows(
        mentions,
        ["entity"],
        F.count("*").alias("mention_count"),
        count_if(expr(model.is_complaint)).alias("complaint_count"),
        count_if(is_risky).alias("risky_count"),
        size_ms=model.window_ms,
    )


def score_daily_counts(
    daily_counts: DataFrame, sanctioned_names: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    return score_flagged_counts(flag_sanctioned(daily_counts, sanctioned_names), model)


def score_flagged_counts(
    daily_counts: DataFrame, model: RiskModel = RiskModel(), keep: Sequence[str] = ()
) -> DataFrame:
    """Score daily counts that already have an ``is_listed`` flag."""
    scores = _score_columns(
        struct("mention_count", "complaint_count", "risky_count"),
        col("is_listed"),
        model,
    )
    return daily_counts.withColumns(scores).select(
        "entity", "window_end_ms", "mention_count", *keep, *scores
    )


def score_with_previous_day(
    daily_counts: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Like :func:`with_previous_day`, but score daily counts that include ``listed_ms`` and a ``previous`` struct."""
    previous = col("previous")
    previous_scores = _score_columns(previous, previous["listed_ms"].isNotNull(), model)
    previous_columns = {
        "previous_level": when(previous.isNotNull(), previous_scores["risk_level"]),
        "previous_score": previous_scores["score"],
        "previous_end_ms": previous["window_end_ms"],
    }
    flagged = daily_counts.withColumns(
        {"is_listed": col("listed_ms").isNotNull(), **previous_columns}
    )
    return _with_direction(
        score_flagged_counts(flagged, model, keep=["listed_ms", *previous_columns])
    )


def _score_columns(
    counts: Column, is_listed: Column, model: RiskModel
) -> dict[str, Column]:
    complaint_ratio = counts["complaint_count"] / counts["mention_count"]
    factors = {
        "frequency_score": _saturating_score(counts["mention_count"], FREQUENCY_RATE),
        "sanction_score": is_listed.cast("double"),
        "complaint_score": complaint_ratio
        * _saturating_score(counts["complaint_count"], COMPLAINT_RATE),
        "network_score": _saturating_score(counts["risky_count"], NETWORK_RATE),
    }
    score = (
        factors["frequency_score"] * model.frequency_weight
        + factors["sanction_score"] * model.sanction_weight
        + factors["complaint_score"] * model.complaint_weight
        + factors["network_score"] * model.network_weight
    )
    return {**factors, "score": score, "risk_level": risk_level(round_score(score))}


def daily_scores(
    mentions: DataFrame, sanctioned_names: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Score each entity per day from its mention frequency, sanctions status, complaints and risky contexts."""
    return score_daily_counts(
        aggregate_daily_counts(dated(mentions), model), sanctioned_names, model
    )


def _saturating_score(count: Column, rate: float) -> Column:
    return 1 - exp(count * -rate)


def rank_top_factors(scores: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top contributing factors of each score, with one ranked row per factor."""
    factors = (
        when(
            round_score(column) > threshold,
            struct(
                (-round_score(column)).alias("order"),
                lit(name).alias("factor"),
                col(column).alias("score"),
            ),
        )
        for name, (column, threshold) in RISK_FACTORS.items()
    )
    ranked = scores.select(
        "entity",
        "window_end_ms",
        posexplode(F.slice(sort_array(present(*factors)), 1, limit)),
    )
    return ranked.select(
        "entity",
        "window_end_ms",
        (col("pos") + 1).alias("rank_no"),
        "col.factor",
        col("col.score").alias("factor_score"),
    )


def rank_riskiest_per_day(scores: DataFrame, limit: int = 10) -> DataFrame:
    level = severity(round_score("score"))
    return top_per_key(
        scores, ["window_end_ms"], [round_score("score").desc(), "entity"], limit
    ).select(
        "window_end_ms",
        "rank_no",
        "entity",
        "score",
        "risk_level",
        level.alias("severity"),
        severity_text(level).alias("severity_text"),
    )


def find_level_transitions(scores: DataFrame) -> DataFrame:
    """Return the days on which an entity's risk level differs from its previous scored day."""
    return filter_level_changes(with_previous_day(scores))


def with_previous_day(scores: DataFrame) -> DataFrame:
    """Add the entity's previous scored day, if any, and the ``direction`` of the risk level change."""
    window = Window.partitionBy("entity").orderBy("window_end_ms")
    previous = {
        "previous_level": "risk_level",
        "previous_score": "score",
        "previous_end_ms": "window_end_ms",
    }
    return _with_direction(
        scores.withColumns(
            {name: lag(column).over(window) for name, column in previous.items()}
        )
    )


def _with_direction(scores: DataFrame) -> DataFrame:
    direction = when(col("score") > col("previous_score"), "UP").otherwise("DOWN")
    return scores.withColumn(
        "direction", when(col("risk_level") != col("previous_level"), direction)
    )


def filter_level_changes(scores_with_previous: DataFrame) -> DataFrame:
    """Keep the scores whose risk level changed since the previous scored day."""
    return scores_with_previous.where(col("direction").isNotNull()).select(
        "entity",
        "window_end_ms",
        "risk_level",
        "score",
        "previous_level",
        "previous_score",
        "previous_end_ms",
        "direction",
    )


def day_end() -> Column:
    return floor_to(col("timestamp_ms"), DAY) + DAY


def is_on_time(allowed_lateness_ms: int = MINUTE) -> Column:
    """Return whether a mention was ingested before its day was scored."""
    return ingest_ms() < day_end() + allowed_lateness_ms


def rescore_late_days(mentions: DataFrame, sanctioned_names: DataFrame) -> DataFrame:
    """Recompute full scores for only the entity days affected by late mentions, adding ``late_count``."""
    keys = ["entity", "window_end_ms"]
    late_mentions = (
        dated(mentions).where(~is_on_time()).withColumn("window_end_ms", day_end())
    )
    affected = late_mentions.groupBy(*keys).agg(F.count("*").alias("late_count"))
    candidates = dated(mentions).select(
        "entity", "timestamp_ms", "category", "context", day_end().alias(keys[1])
    )
    return daily_scores(
        lookup_join(candidates, affected, keys, "left_semi"), sanctioned_names
    ).join(affected, keys)
