"""Query tests on small inputs with hand-computed results. All names and payloads are synthetic."""

import hashlib
import json
import math

import pytest

from tests.support import T0, assert_same_rows, ms_to_datetime
from watchglass.functions.times import DAY, HOUR, MINUTE
from watchglass.operators.frequency import merge_anomaly_episodes
from watchglass.plans import (
    dictionary,
    entities,
    extraction,
    network,
    risk,
    screening,
    traffic,
)

SANCTIONED_FIELDS = {"entity_type": "SANCTIONED_ENTITY"}


@pytest.fixture
def ask(spark, deliver, tmp_path, configure):
    """Return a helper that writes the given input tables and runs a query on them."""
    configure({"spark.sql.shuffle.partitions": 2})

    def run_query(query, **tables: list[dict]):
        for name, rows in tables.items():
            deliver(name, *rows)
        return query(spark, str(tmp_path))

    return run_query


def make_mention(entity: str | None, offset_ms: int, **extra_fields) -> dict:
    return {"entity": entity, "timestamp_ms": T0 + offset_ms, **extra_fields}


def volume_score(mention_count: int) -> float:
    return 0.3 * (1 - math.exp(-0.05 * mention_count))


def test_hourly_ring_buffer_evicts_after_100_observed_hours(ask):
    counts = [5] + [1] * 100 + [2]
    mentions = [
        make_mention("a", 2 * step * HOUR)
        for step, count in enumerate(counts)
        for _ in range(count)
    ]
    rows = [
        row[2:]
        for row in ask(risk.hourly_ring_zscores, mentions=mentions)
        .orderBy("hour_start_ms")
        .collect()
    ]
    stddev_with_five = math.sqrt(1.24 - 1.04**2)
    stddev_with_two = math.sqrt(1.03 - 1.01**2)
    assert rows[:2] == [(5, 1, 5, 0, 0, 3), (1, 2, 3, 2, -1, 0)]
    assert rows[100] == pytest.approx((1, 100, 1, 0, 0, -0.04 / stddev_with_five))
    assert rows[101] == pytest.approx(
        (2, 100, 1.01, stddev_with_two, 0.99 / stddev_with_two, 3)
    )


def test_anomaly_episode_ends_at_full_window_gap(spark):
    alerts = [
        ("a", 0, 3, 3.0, 9.0),
        ("a", 4 * HOUR - 1, 5, 6.0, 7.0),
        ("a", 8 * HOUR - 1, 4, 4.0, 5.0),
    ]
    schema = "entity string, timestamp_ms long, severity int, z_score double, observed_value double"
    expected = [
        ("a", 0, 4 * HOUR - 1, 2, 5, 6.0, 9),
        ("a", 8 * HOUR - 1, 8 * HOUR - 1, 1, 4, 4.0, 5),
    ]
    assert_same_rows(
        merge_anomaly_episodes(spark.createDataFrame(alerts, schema)), expected
    )


def test_mention_is_late_when_delay_exceeds_one_minute(ask):
    offsets_ms = [DAY + MINUTE, DAY, DAY - 1, 0]
    late_df = ask(
        risk.late_mention_audit,
        mentions=[
            make_mention("a", offset_ms, ingest_time=ms_to_datetime(T0))
            for offset_ms in offsets_ms
        ],
    )
    assert_same_rows(
        late_df,
        [
            (3, "a", T0 + DAY - 1, MINUTE + 1, 1, True),
            (4, "a", T0, DAY + MINUTE, 24, True),
        ],
    )


def test_daily_top_ten_breaks_ties_by_name(ask):
    top_df = ask(
        risk.daily_top_risk_entities,
        mentions=[make_mention(name, 0) for name in "abcdefghijkzz"],
        entity_updates=[],
    )
    ranked = [
        (rank, name, volume_score(1 + (name == "z")))
        for rank, name in enumerate("zabcdefghi", 1)
    ]
    assert_same_rows(top_df, [(T0 + DAY, *row, "LOW", 1, "VERY LOW") for row in ranked])


def test_risk_level_transitions_span_gaps_between_scored_days(ask):
    mentions = [
        make_mention("a", 0),
        *[make_mention("a", 3 * DAY, category="COMPLAINT")] * 20,
        make_mention("a", 4 * DAY),
    ]
    listings = [{"entity_name": "A", **SANCTIONED_FIELDS}]
    transitions_df = ask(
        risk.risk_level_transitions,
        mentions=[*mentions, make_mention("a", 5 * DAY)],
        entity_updates=listings,
    )
    baseline_score = 0.4 + volume_score(1)
    spike_score = 0.4 + volume_score(20) + 0.2 * (1 - math.exp(-2))
    up_transition = (
        "a",
        T0 + 4 * DAY,
        "HIGH",
        spike_score,
        "MEDIUM",
        baseline_score,
        T0 + DAY,
        "UP",
    )
    assert_same_rows(
        transitions_df,
        [
            up_transition,
            (
                "a",
                T0 + 5 * DAY,
                "MEDIUM",
                baseline_score,
                "HIGH",
                spike_score,
                T0 + 4 * DAY,
                "DOWN",
            ),
        ],
    )


def test_lookback_ends_just_before_first_listing(ask):
    payment_rows = [
        ("x", "y", 1.25, "gbp", 1),
        ("y", "x", 2.0, "GBP", 9),
        ("x", "y", 5.0, "GBP", 10),
    ]
    payment_rows.append(("x", "x", 7.0, "GBP", 1))
    fields = ("sender_id", "receiver_id", "amount", "currency")
    payments = [
        {**dict(zip(fields, row)), "timestamp_ms": T0 + row[-1]} for row in payment_rows
    ]
    listings = [
        {
            "entity_id": "x",
            "ingest_time": ms_to_datetime(T0 + offset_ms),
            **SANCTIONED_FIELDS,
        }
        for offset_ms in (10, 20)
    ]
    lookback_df = ask(
        screening.new_listing_lookback, payments=payments, entity_updates=listings
    )
    assert_same_rows(lookback_df, [("x", "y", "GBP", T0 + 10, 2, 1.25, 2.0, T0 + 9)])


ENTITY_UPDATES = [
    {"entity_id": "x", "entity_name": "Former"},
    {"entity_id": "x", "entity_name": "Acme Ltd", "aliases": ["Shared", "Own", "own"]},
    {"entity_id": "y", "entity_name": "Other", "aliases": ["shared", "ACME LIMITED"]},
]


def test_entity_resolution_prefers_current_name_over_alias(ask):
    mentions = [
        make_mention(name, 0)
        for name in ("acme  limited", "OWN", "Shared", "Former", None)
    ]
    expected = [(1, "NAME", 1, "x"), (2, "ALIAS", 1, "x"), (3, "ALIAS", 2, None)]
    expected += [(4, "NONE", 0, None), (5, "NONE", 0, None)]
    assert_same_rows(
        ask(
            entities.mention_entity_resolution,
            mentions=mentions,
            entity_updates=ENTITY_UPDATES,
        ),
        expected,
    )


def test_unregistered_entities_include_names_without_timestamps(ask):
    mentions = [
        make_mention("FORMER", -T0),
        make_mention("former", DAY, entity_type="PEP"),
        make_mention("Ghost", -T0),
        make_mention("Own", 0),
    ]
    former_id, ghost_id = (
        hashlib.sha256(name).hexdigest() for name in (b"FORMER", b"GHOST")
    )
    assert_same_rows(
        ask(
            entities.unregistered_entities,
            mentions=[*mentions, make_mention(None, 0)],
            entity_updates=ENTITY_UPDATES,
        ),
        [
            (former_id, "former", "PEP", "MEDIUM", "", "2025-03-02", False, 2),
            (ghost_id, "Ghost", "GENERIC", "MEDIUM", "", None, False, 1),
        ],
    )


def test_identity_clusters_link_names_transitively_across_versions(ask):
    extra_updates = [
        {"entity_id": "z", "entity_name": " FORMER ", **SANCTIONED_FIELDS},
        {"entity_id": "w", "entity_name": ""},
    ]
    clusters_df = ask(
        network.entity_identity_clusters, entity_updates=ENTITY_UPDATES + extra_updates
    )
    assert_same_rows(
        clusters_df,
        [*((entity_id, "x", 3, True) for entity_id in "xyz"), ("w", "w", 1, False)],
    )


def test_field_audit_distinguishes_null_from_empty_and_skips_malformed_envelopes(ask):
    envelope = {
        "database": "compliance",
        "table": "financial_entity",
        "type": "UPDATE",
        "ts": 5,
    }
    rows = {
        "data": [{"id": "k", "a": "", "b": "same"}, {"id": "j"}],
        "old": [{"a": None, "b": "same", "c": "gone"}],
    }
    message = {"msg_id": 1, "payload": json.dumps(envelope | rows)}
    malformed_message = {"payload": message["payload"] + '],"x":[1'}
    assert_same_rows(
        ask(
            entities.change_log_field_audit,
            change_log=[message, message, malformed_message],
        ),
        [
            (1, 0, "a", "financial_entity", "k", None, "", 5),
            (1, 0, "c", "financial_entity", "k", "gone", None, 5),
        ],
    )


COMPLAINTS = [
    {
        "complaint_id": "c",
        "company": "Acme Ltd",
        "timely_response": "Yes",
        "severity_score": 0.5,
    },
    {"complaint_id": "c", "company": "Acme Ltd", "timely_response": "No"},
    {"company": "ACME  limited", "timely_response": "No", "consumer_disputed": "N/A"},
]
PAYMENTS = [
    {
        "transaction_id": "t",
        "receiver_name": "acme ltd",
        "amount": 2.5,
        "currency": "GBP",
    }
]


def test_scorecard_deduplicates_resent_complaints(ask):
    scorecard_df = ask(
        traffic.company_complaint_scorecard,
        complaints=COMPLAINTS,
        payments=PAYMENTS * 2,
    )
    assert_same_rows(scorecard_df, [("ACME LIMITED", 2, 0.5, None, 0.5, 1, 2000.0)])


def test_name_variants_are_grouped_by_normalized_name(ask):
    variants_df = ask(
        traffic.company_name_variants, complaints=COMPLAINTS, payments=[*PAYMENTS, {}]
    )
    assert_same_rows(
        variants_df, [("ACME LIMITED", 3, 1, 3, "Acme Ltd"), ("", 0, 1, 0, None)]
    )


def test_company_mentions_skip_blank_names(ask):
    complaints = [{**COMPLAINTS[0], "complaint_text": "t"}, {"company": " "}]
    assert_same_rows(
        ask(extraction.company_mentions, complaints=complaints, payments=PAYMENTS),
        [
            ("COMPLAINT", 1, "ACME LIMITED", "COMPANY", "c", "t", T0),
            (
                "TRANSACTION",
                3,
                "ACME LIMITED",
                "COMPANY",
                "t",
                "Transaction t of 2.5 GBP",
                T0,
            ),
        ],
    )


def test_completeness_counts_invalid_and_mismatched_dates(ask):
    complaints = [
        {"complaint_text": " ", "complaint_date": "2025-03-01"},
        {
            "complaint_text": "",
            "issue_type": "Fee",
            "zip_code": "1",
            "complaint_date": "2025-02-30",
        },
        {"submission_channel": "", "complaint_date": "2025-02-28"},
    ]
    assert_same_rows(
        ask(traffic.complaint_completeness, complaints=complaints),
        [("", 3, 1, 2, 1, 1, 1)],
    )


def test_sanction_lists_conflict_only_when_both_specify_a_type(ask):
    files = {
        "UKCH": ["NAME,DIRECTOR_ID", "Jo Roe,1", "Al Doe,2", "Solo,3"],
        "FCDO": ["NAME,ENTITY_TYPE", "JO ROE.,Ship", "Al Doe"],
    }
    lines = [
        {"file_name": code, "list_code": code, "line_text": text}
        for code in files
        for text in files[code]
    ]
    assert_same_rows(
        ask(dictionary.sanction_list_overlap, sanction_lines=lines),
        [
            ("JO ROE", ["FCDO", "UKCH"], ["INDIVIDUAL", "VESSEL"], 2, 2, True),
            ("AL DOE", ["FCDO", "UKCH"], ["GENERIC", "INDIVIDUAL"], 2, 1, False),
        ],
    )


TERMS = [
    {"term": "Bad Bank", **SANCTIONED_FIELDS},
    {"term": "ex", **SANCTIONED_FIELDS},
    {"term": "EX", "entity_type": "PEP"},
    {"term": "a-b"},
]
PAYMENTS_WITH_DESCRIPTIONS = [
    {"description": "bad bank, BAD BANK! ex a-b", "sender_id": "s", "timestamp_ms": ms}
    for ms in (5, 7)
]


def test_sanctioned_term_is_counted_once_per_payment(ask):
    hits_df = ask(
        screening.sanctioned_term_hits,
        payments=PAYMENTS_WITH_DESCRIPTIONS,
        watch_terms=TERMS,
    )
    assert_same_rows(hits_df, [("bad bank", 2, 1, 5, 7)])


def test_term_usage_flags_unmatchable_terms(ask):
    complaints = [{"complaint_text": "Ex"}]
    usage_df = ask(
        dictionary.dictionary_term_usage,
        complaints=complaints,
        payments=PAYMENTS_WITH_DESCRIPTIONS,
        watch_terms=TERMS,
    )
    expected = [("Bad Bank", True, 0, 2), ("EX", True, 1, 2), ("a-b", False, 0, 0)]
    assert_same_rows(usage_df.drop("entity_type", "type_description"), expected)


def test_term_frequency_ignores_case_and_punctuation(ask):
    complaints = [
        {"complaint_text": text} for text in ("Fee, fee!\tdon't ...", "FEE é-1", None)
    ]
    expected = [("fee", 3, 5, 3), ("don't", 1, 5, 3), ("é1", 1, 5, 3)]
    assert_same_rows(ask(dictionary.term_frequency, complaints=complaints), expected)


def test_entity_version_is_valid_until_tracked_field_changes(ask):
    updates = [
        {
            "entity_id": "x",
            "risk_level": level,
            "source_name": str(offset_ms),
            "ingest_time": ms_to_datetime(T0 + offset_ms),
        }
        for offset_ms, level in enumerate(["LOW", "LOW", None, "LOW"])
    ]
    history_df = ask(
        entities.entity_version_history,
        entity_updates=[*updates, {"risk_level": "HIGH"}],
    )
    assert_same_rows(
        history_df.select("version_no", "risk_level", "valid_from_ms", "valid_to_ms"),
        [(1, "LOW", T0, T0 + 2), (2, None, T0 + 2, T0 + 3), (3, "LOW", T0 + 3, None)],
    )


def test_sender_is_counted_once_per_seven_day_sliding_window(ask):
    payment_rows = [("s", 0), ("s", DAY), ("t", DAY), (None, DAY)]
    payments = [
        {"receiver_id": "r", "sender_id": sender, "timestamp_ms": T0 + offset_ms}
        for sender, offset_ms in payment_rows
    ]
    counts = [(1, 1)] * 2 + [(4, 2)] * 12 + [(3, 2)] * 2
    expected = [
        ("r", T0 + 12 * HOUR * step, *pair) for step, pair in enumerate(counts, 1)
    ]
    assert_same_rows(
        ask(extraction.approx_distinct_senders, payments=payments), expected
    )
