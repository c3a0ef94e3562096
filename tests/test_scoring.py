"""Check windowed counts and scores against values computed from their definitions."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import (
    T0,
    assert_same_rows,
    make_input_df,
    ms_to_datetime,
    collect_tuples,
)
from watchglass.functions.times import DAY, HOUR, MINUTE
from watchglass.operators import companies, frequency, merchants, risk, screening
from watchglass.operators.summaries import build_daily_summaries
from watchglass.operators.windows import SlidingWindow, RollingStats
from watchglass.streaming.joins import LookbackAggregator


def window_ends(timestamp_ms: int, window: SlidingWindow) -> range:
    start = timestamp_ms - timestamp_ms % window.slide_ms
    return range(start + window.slide_ms, start + window.size_ms + 1, window.slide_ms)


@pytest.mark.parametrize(
    "rule",
    [
        frequency.AnomalyRule(),
        frequency.AnomalyRule(0.9, 12, 5, SlidingWindow(HOUR, HOUR)),
    ],
)
def test_anomalies_match_reference_z_scores(spark, rule):
    rng = random.Random(3)
    timestamps = [T0 + rng.randrange(5 * DAY) for _ in range(120)] + [T0] * 9
    timestamps += [
        T0 + day * DAY + 10 * MINUTE
        for day, burst_size in ((1, 7), (3, 40))
        for _ in range(burst_size)
    ]
    counts = sorted(
        Counter(
            end for ms in timestamps for end in window_ends(ms, rule.window)
        ).items()
    )
    expected = []
    for num_windows, (end, count) in list(enumerate(counts, 1))[rule.warm_up - 1 :]:
        recent_counts = [value for _, value in counts[:num_windows][-rule.history :]]
        z = (count - statistics.mean(recent_counts)) / max(
            statistics.stdev(recent_counts), 1
        )
        if round(z, 9) > rule.threshold:
            expected.append(
                (end - 1, 3 + (z > 1.5 * rule.threshold) + (z > 2 * rule.threshold), z)
            )
    edge_cases = [
        {"entity": None, "timestamp_ms": T0},
        {"entity": "a", "timestamp_ms": 0},
        {"entity": "A", "timestamp_ms": T0},
    ]
    mentions = make_input_df(
        spark,
        "mentions",
        [{"entity": "a", "timestamp_ms": ms} for ms in timestamps] + edge_cases,
    )
    assert {severity for _, severity, _ in expected} == {3, 4, 5}
    assert_same_rows(
        frequency.anomalies(mentions, rule).select(
            "timestamp_ms", "severity", "z_score"
        ),
        expected,
    )


def test_rolling_stddev_keeps_precision_after_large_spike(spark):
    counts = [4 * 10**11, 4 * 10**11, 4 * 10**11, 7, 7, 7, 8]
    df = spark.createDataFrame(
        [("a", *pair) for pair in enumerate(counts)], "key string, at int, n bigint"
    )
    stddev_df = df.select(
        "at", RollingStats("key", "at", "n", 3).deviation(sample=False)
    )
    assert_same_rows(
        stddev_df,
        [(i, statistics.pstdev(counts[max(i - 2, 0) : i + 1])) for i in range(7)],
    )


def test_window_size_must_be_multiple_of_slide():
    with pytest.raises(ValueError):
        SlidingWindow(HOUR, 7 * MINUTE)


def test_risky_weeks_match_reference_scores(spark):
    rng = random.Random(4)
    rows = [
        {
            "entity": "a",
            "timestamp_ms": T0 + rng.choice([*range(50), 90, 91]) * 12 * HOUR,
            "context": str(i),
        }
        | {"entity_type": rng.choice(["MERCHANT"] * 6 + ["SANCTIONED_ENTITY"])}
        for i in range(90)
    ]
    rows_by_window = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["timestamp_ms"]):
        for end in window_ends(row["timestamp_ms"], merchants.WEEKLY_WINDOW):
            rows_by_window[end].append(row)
    expected, history = [], []
    for end, window_rows in sorted(rows_by_window.items()):
        volume_factor = (
            min(1, len(window_rows) / (2 * statistics.mean(history[-30:])))
            if history
            else 0.5
        )
        score = 0.6 * volume_factor + 0.4 * min(
            1, 0.2 * sum(row["entity_type"] != "MERCHANT" for row in window_rows)
        )
        history.append(len(window_rows))
        if round(score, 9) > 0.3:
            expected.append(
                ("a", end, len(window_rows), score, window_rows[0]["context"])
            )
    low_risk_row = {"entity": "steady", "entity_type": "MERCHANT", "timestamp_ms": T0}
    result_df = merchants.risky_weeks(
        make_input_df(spark, "mentions", [*rows, low_risk_row])
    )
    assert_same_rows(
        result_df.select(
            "entity", "window_end_ms", "mention_count", "risk_score", "context"
        ),
        expected,
    )


def test_summary_reaches_max_risk_at_99_mentions_and_breaks_ties_by_msg_id(spark):
    rows = [
        {
            "entity": "a",
            "timestamp_ms": T0 + (n > 96),
            "context": f"c{n}",
            "entity_type": f"t{n}",
        }
        for n in range(99)
    ]
    summary = build_daily_summaries(make_input_df(spark, "mentions", rows)).first()
    assert (summary.risk_score, summary.entity_type) == (1.0, "t98")
    assert summary.context == "Entity mentioned in 99 complaints. Latest: c97"


def test_daily_score_and_top_factors(spark):
    rows = [
        ("COMPLAINT", "Money LAUNDERING"),
        ("COMPLAINT", None),
        ("complaint", "money-laundering"),
        (None, "unsanctioned"),
    ]
    mentions = make_input_df(
        spark,
        "mentions",
        [
            {"entity": "ACME", "timestamp_ms": T0, "category": a, "context": b}
            for a, b in rows
        ],
    )
    updates = make_input_df(
        spark,
        "entity_updates",
        [{"entity_name": "Acme", "entity_type": "SANCTIONED_ENTITY"}] * 2,
    )
    expected_score = (
        0.3 * (1 - math.exp(-0.2))
        + 0.4
        + 0.2 * 0.5 * (1 - math.exp(-0.2))
        + 0.1 * (1 - math.exp(-0.4))
    )
    scores = risk.daily_scores(mentions, screening.get_sanctioned_names(updates))
    assert_same_rows(
        scores.select("window_end_ms", "score", "risk_level"),
        [(T0 + DAY, expected_score, "MEDIUM")],
    )
    assert collect_tuples(
        risk.rank_top_factors(scores).select("rank_no", "factor")
    ) == [(1, "SANCTION"), (2, "NETWORK")]


def test_screen_as_of_includes_listing_time_and_90_day_boundary(spark, either_size):
    listing = {
        "entity_id": "x",
        "entity_type": "SANCTIONED_ENTITY",
        "ingest_time": ms_to_datetime(T0),
    }
    updates = make_input_df(
        spark,
        "entity_updates",
        [{**listing, "entity_name": name} for name in ("z", "last", None)],
    )
    delays = [-1, 0, 1, 2, 90 * DAY, 90 * DAY + 1]
    payments = make_input_df(
        spark,
        "payments",
        [{"sender_id": "x", "timestamp_ms": T0 + delay} for delay in delays],
    )
    hits_df = screening.screen_as_of(payments, updates).select(
        col("event_ms") - T0, "entity_name", "lookup_status"
    )
    assert_same_rows(
        hits_df,
        [
            (delay, "last", "EXPIRED" if delay > 90 * DAY else "ACTIVE")
            for delay in delays[1:]
        ],
    )


def test_payment_lookback_window_bounds_are_inclusive(spark, either_size):
    payments = [
        {
            "receiver_name": " ACME",
            "timestamp_ms": T0 + offset_ms,
            "is_suspicious": offset_ms == 0 or None,
        }
        for offset_ms in (-1, 0, 0, DAY, DAY + 1)
    ]
    complaints = [
        {"company": name, "timestamp_ms": T0 + ms}
        for name, ms in (("acme\t", DAY), ("acme", 3 * DAY), (" ", DAY))
    ]
    aggregator = LookbackAggregator(
        ["company_key"], ["payment_count", "suspicious_count"], DAY
    )
    matches = aggregator.matches(
        companies.to_complaint_events(make_input_df(spark, "complaints", complaints)),
        companies.to_payment_events(make_input_df(spark, "payments", payments)),
    )
    totals_df = aggregator.totals(matches).drop(
        "company_key", "complaint_id", "event_ms"
    )
    assert_same_rows(totals_df, [(1, 3, 2, T0 + DAY), (2, 0, 0, None)])
