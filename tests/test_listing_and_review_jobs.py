"""Tests for the listing, profile, review and reconciliation jobs. Expected values are hand-computed; all names and cards are synthetic."""

import math
from dataclasses import replace

import pytest

from tests.support import (
    T0,
    assert_same_rows,
    make_input_df,
    ms_to_datetime,
    collect_tuples,
)
from watchglass.functions.times import DAY, HOUR, MINUTE
from watchglass.jobs import alerting, listings, profiles, reconciliation, reviews
from watchglass.sources.tables import read_sanctioned_names
from watchglass.streaming.runner import StreamSettings

CATCH_UP = StreamSettings(until="caught-up", retries=0)
DRAIN = replace(CATCH_UP, until="drained")
SANCTIONED_FIELDS = {"entity_type": "SANCTIONED_ENTITY"}
SINGLE_MENTION_SCORE = 0.3 * (1 - math.exp(-0.05))


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


def make_mention(entity: str | None, offset_ms: int, **overrides) -> dict:
    return {"entity": entity, "timestamp_ms": T0 + offset_ms, **overrides}


def lines(spark, table: str, lines_by_file: dict[str, list[str]], **extra_columns):
    rows = [
        {"file_name": name, "line_text": text, **extra_columns}
        for name in lines_by_file
        for text in lines_by_file[name]
    ]
    return make_input_df(spark, table, rows)


def test_sanctions_onboarding_raises_score_and_is_idempotent(spark, deliver, out):
    sanctions_df = lines(
        spark,
        "sanction_lines",
        {"a": ["ID,NAME", "1,Old", "1,New", "2,Unseen", "3"]},
        list_code="FCDO",
    )
    mentions_path = deliver(
        "mentions",
        make_mention("NEW", 0),
        make_mention("new", DAY),
        make_mention("old", 0),
        make_mention(" new", 0),
    )
    first_run, second_run = (
        listings.onboard_sanctions(spark, sanctions_df, mentions_path, out)
        for _ in range(2)
    )
    common_fields = ("GENERIC", "", True, "HIGH", "FCDO", "UK FCDO Sanctions List")
    expected = [
        ("FCDO-1", "New", *common_fields, 2, 0.4 + SINGLE_MENTION_SCORE),
        ("FCDO-2", "Unseen", *common_fields, 0, None),
    ]
    assert_same_rows(second_run.rows, expected)
    counts = [
        [run.figures[name] for name in ("rejected", "changed_records", "new_names")]
        for run in (first_run, second_run)
    ]
    assert counts == [[1, 2, 3], [1, 0, 0]]
    assert_same_rows(
        read_sanctioned_names(spark, out), [("old",), ("new",), ("unseen",)]
    )


def test_screening_matches_names_by_key_and_text_by_phrase_once_across_runs(
    spark, deliver, out
):
    sanctions_df = lines(
        spark, "sanction_lines", {"a": ["NAME", "Acme Ltd", "Иван"]}, list_code="FCDO"
    )
    payment = {
        "sender_name": " acme,  limited ",
        "receiver_name": "Пётр",
        "description": "ACME ltd. and acme ltd",
    }
    feed_paths = deliver("payments", payment), deliver(
        "complaints", {"complaint_text": "Acme Limited and Иван"}
    )
    listings.screen_against_lists(spark, sanctions_df, *feed_paths, out, CATCH_UP)
    deliver("complaints", {"company": "Acme Ltd."})
    hits_df = listings.screen_against_lists(
        spark, sanctions_df, *feed_paths, out, CATCH_UP
    ).rows
    fields = [(1, "sender_name"), (1, "description"), (3, "company")]
    assert_same_rows(
        hits_df,
        [
            (*field, "ACME LIMITED", "FCDO-0", "Acme Ltd", "GENERIC", "FCDO", T0)
            for field in fields
        ],
    )


def test_listing_applies_from_its_ingest_day_across_restarts(spark, deliver, out):
    updates_path = deliver(
        "entity_updates",
        {
            "entity_name": "B",
            "ingest_time": ms_to_datetime(T0 + DAY),
            **SANCTIONED_FIELDS,
        },
    )
    mentions_path = deliver(
        "mentions",
        make_mention("a", 0),
        make_mention("b", 0),
        make_mention("a", DAY + HOUR),
        make_mention(None, 0),
    )
    assert (
        alerting.score_with_live_listings(
            spark, mentions_path, updates_path, out, CATCH_UP
        ).figures["unusable_mentions"]
        == 1
    )
    deliver(
        "entity_updates",
        {
            "entity_name": "A",
            "ingest_time": ms_to_datetime(T0 + 2 * DAY - 1),
            **SANCTIONED_FIELDS,
        },
    )
    alerting.score_with_live_listings(spark, mentions_path, updates_path, out, CATCH_UP)
    deliver("mentions", make_mention("b", 5 * DAY), make_mention("a", 0))
    result = alerting.score_with_live_listings(
        spark, mentions_path, updates_path, out, DRAIN
    )
    assert result.figures["daily_scores.late_rows"] == 1
    unlisted = (None, 0.0, SINGLE_MENTION_SCORE, "LOW", None, None)
    escalated = (1.0, 0.4 + SINGLE_MENTION_SCORE, "MEDIUM", "LOW", "UP")
    assert_same_rows(
        result.rows,
        [
            ("a", T0 + DAY, 1, *unlisted),
            ("b", T0 + DAY, 1, *unlisted),
            ("a", T0 + 2 * DAY, 1, T0 + 2 * DAY - 1, *escalated),
            ("b", T0 + 6 * DAY, 1, T0 + DAY, *escalated),
        ],
    )


def test_profiles_update_counts_immediately_and_keep_latest_value_per_risk_factor(
    spark, deliver, out
):
    updates_path = deliver("entity_updates", {"entity_name": "B", **SANCTIONED_FIELDS})
    feed_paths = (
        deliver("mentions", *[make_mention("a", 0, context="fraud")] * 10),
        deliver(
            "complaints", {"company": "b", "severity_score": 1.0}, {"company": None}
        ),
    )
    initial_df = profiles.update_profiles(
        spark, *feed_paths, updates_path, out, CATCH_UP
    ).rows
    assert_same_rows(
        initial_df,
        [("a", 10, T0, T0, 0, 0.0, False, []), ("b", 0, 0, 0, 1, 1.0, True, [])],
    )

    deliver("mentions", *[make_mention("a", DAY, context="fraud")] * 2)
    deliver("complaints", {"company": "b"})
    profile_a, profile_b = sorted(
        profiles.update_profiles(
            spark, *feed_paths, updates_path, out, DRAIN
        ).rows.collect()
    )
    assert (profile_a[:4], profile_b[4:6]) == (("a", 12, T0, T0 + DAY), (2, 0.5))
    assert dict(profile_a.risk_factors) == pytest.approx(
        {"FREQUENCY": 1 - math.exp(-0.5), "NETWORK": 1 - math.exp(-0.4)}
    )


def test_reconciliation_adds_changed_files_and_ignores_unchanged_ones(spark, out):
    def make_card_line(transaction_id: str) -> str:
        return f"{transaction_id}|0000111122223333|2025-03-01 00:00:00|fuel|1.5|m|1|2|0"

    complaints_df = lines(
        spark,
        "complaint_lines",
        {"a": ["date,company,complaint_id", "2025-03-01,Acme,", "bad"]},
    )
    for card_files in (
        {
            "a": ["header", make_card_line("t"), make_card_line("t"), ""],
            "bare": ["header"],
        },
        {"a": ["header", make_card_line("u")]},
    ):
        report_df = reconciliation.reconcile_deliveries(
            spark, lines(spark, "card_lines", card_files), complaints_df, out
        ).rows
    expected = [
        ("CARD", "a", 4, 1, 3, 2, T0, T0, 4.5),
        ("CARD", "bare", 0, 0, 0, 0, None, None, None),
        ("COMPLAINT", "a", 2, 1, 1, 1, T0, T0, None),
    ]
    assert_same_rows(report_df, expected)


def test_assigned_risk_level_takes_precedence_but_is_flagged_when_computed_level_is_higher(
    spark, deliver, out
):
    updates_path = deliver(
        "entity_updates",
        {"entity_id": "x", "entity_name": "Former", **SANCTIONED_FIELDS},
        {
            "entity_id": "x",
            "entity_name": "Acme Ltd",
            "aliases": ["AC"],
            "risk_level": "LOW",
        },
        {"entity_id": "X", "entity_name": "Twin", "risk_level": ""},
        {"entity_id": "z", "entity_name": "Twin", "risk_level": "odd"},
    )
    mentions = [
        make_mention(name, 0) for name in ("acme limited", "ac", "twin", "former")
    ]
    result = reviews.review_entity_risk(
        spark,
        deliver("mentions", *mentions, make_mention("ac", -T0)),
        updates_path,
        out,
    )
    assert result.figures == {
        "entities": 3,
        "ambiguous_mentions": 1,
        "unknown_mentions": 1,
        "undated_mentions": 1,
    }
    assert_same_rows(
        result.rows,
        [
            (
                "x",
                "Acme Ltd",
                "LOW",
                1,
                0.4 + 0.3 * (1 - math.exp(-0.1)),
                "MEDIUM",
                "LOW",
                True,
            ),
            ("X", "Twin", "", 0, 0.0, "LOW", "LOW", False),
            ("z", "Twin", "odd", 0, 0.0, "LOW", "odd", False),
        ],
    )


def test_alerts_are_grouped_into_ranked_cases_by_party_and_day(spark, deliver, out):
    deliver(
        "entity_updates", {"entity_id": "x", "entity_name": "A", **SANCTIONED_FIELDS}
    )
    updates_path = deliver("entity_updates", {"entity_name": "B", **SANCTIONED_FIELDS})
    mentions_path = deliver(
        "mentions",
        *[make_mention("a", MINUTE, category="COMPLAINT")] * 20,
        make_mention("b", -T0),
    )
    suspicious = {"is_suspicious": True, "timestamp_ms": T0}
    payments_path = deliver(
        "payments",
        {"receiver_id": "x", **suspicious},
        *[suspicious] * 30,
        {"receiver_id": "w", **suspicious},
    )
    result = reviews.build_alert_cases(
        spark, mentions_path, payments_path, updates_path, out
    )
    payment_alert_types = ["SUSPICIOUS_TRANSACTION"]
    assert collect_tuples(result.rows.orderBy("day_start_ms", "rank_no")) == [
        ("NAME", "b", 0, 1, ["SANCTIONED_ENTITY"], 0, 0, 1),
        (
            "ID",
            "x",
            T0,
            22,
            ["HIGH_RISK_ENTITY", "SANCTIONED_ENTITY", *payment_alert_types],
            T0,
            T0 + DAY,
            1,
        ),
        ("NONE", "", T0, 30, payment_alert_types, T0, T0, 2),
        ("ID", "w", T0, 1, payment_alert_types, T0, T0, 3),
    ]
