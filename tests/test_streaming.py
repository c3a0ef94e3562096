"""Tests for how streaming jobs handle restarts, failures and late data."""

import json
import logging
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    CATCH_UP,
    DRAIN,
    T0,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    fail_after,
    ms_to_datetime,
    make_mention,
    collect_tuples,
)
from watchglass.functions.times import DAY, HOUR, MINUTE, SECOND
from watchglass.jobs import (
    alerting,
    change_log,
    dimensions,
    extraction,
    retention,
    rules,
    traffic,
)
from watchglass.operators.mentions import extract_payment_mentions
from watchglass.operators.merchants import risky_weeks
from watchglass.operators.skew import estimate_size_bytes
from watchglass.plans import risk_sql, traffic_sql
from watchglass.sinks.batches import BatchOutput
from watchglass.sinks.entity_tables import EntityTables
from watchglass.sinks.keyed import KeyedTable
from watchglass.sinks.topics import Producer, to_kafka_records
from watchglass.sources.feeds import Start, from_kafka, build_kafka_options
from watchglass.sources.tables import read_table, read_terms, table_path
from watchglass.streaming.runner import StreamSettings

pytestmark = pytest.mark.usefixtures("few_partitions")

ARRIVAL_MS = "epoch_ms(ingest_time)"
# Timestamps that split the feeds into input batches. Each falls in the middle of a day and of a ten-minute slide.
CUTOFFS_MS = [
    T0 + 17 * DAY + 13 * HOUR + 4 * MINUTE,
    T0 + 19 * DAY + 9 * HOUR + 27 * MINUTE,
]


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        (alerting.watch_risk, ["mentions", "entity_updates"], risk_sql.RISK_ALERTS),
        (
            alerting.score_with_live_listings,
            ["mentions", "entity_updates"],
            risk_sql.SCORES_AS_THEN_LISTED,
        ),
        (traffic.profile_companies, ["complaints"], traffic_sql.RUNNING_PROFILES),
    ],
    ids=["by event time", "beside a whole feed", "by arrival"],
)
def test_large_history_is_replayed_in_ordered_batches(spark, out, job, tables, sql):
    input_dir = data_dir("sf0.01")
    input_paths = [table_path(input_dir, name) for name in tables]
    file_bytes = estimate_size_bytes(spark.read.parquet(input_paths[0])) // 7
    result = job(
        spark, *input_paths, out, replace(DRAIN, history_file_bytes=file_bytes)
    )
    assert_matches_sql(result.rows, sql, input_dir)
    assert all(
        len(list(query_dir.glob("*.json"))) >= 4
        for query_dir in Path(out, "progress").iterdir()
    )
    with pytest.raises(ValueError, match="other input"):
        job(
            spark,
            table_path(data_dir("sf0.001"), tables[0]),
            *input_paths[1:],
            out,
            replace(DRAIN, history_file_bytes=1),
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (traffic.count_daily_mentions, "mentions"),
        (dimensions.update_network, "mentions"),
        (rules.watch_entities, "mentions"),
        (rules.extract_facts, "complaints"),
        (rules.summarise_payment_days, "payments"),
        (rules.review_account_days, "payments"),
        (retention.retain_sanctioned, "entity_updates"),
        (partial(change_log.route_changes, registry=[]), "change_log"),
    ],
)
def test_batches_without_valid_rows_produce_no_output(spark, deliver, out, job, table):
    deliver(table)
    assert (
        job(
            spark, deliver(table, {}), out, settings=replace(CATCH_UP, batch_limit=1)
        ).rows.count()
        == 0
    )


def test_late_mention_handling_is_independent_of_batch_size(spark, tmp_path):
    input_dir, late_counts = data_dir("sf0.01"), []
    feed = table_path(input_dir, "mentions")
    for file_bytes in (None, estimate_size_bytes(spark.read.parquet(feed)) // 9):
        out = tmp_path / str(file_bytes)
        result = traffic.count_daily_mentions(
            spark, feed, str(out), replace(DRAIN, history_file_bytes=file_bytes)
        )
        assert_matches_sql(result.rows, traffic_sql.DAILY_COUNTS, input_dir)
        late_counts.append(result.figures["daily_counts.late_rows"])
    assert (
        late_counts[0] == late_counts[1] > 0
        and len(list(out.glob("progress/daily_counts/*.json"))) >= 5
    )


def test_daily_windows_are_emitted_once_and_late_rows_are_counted(spark, deliver, out):
    feed = deliver(
        "mentions", make_mention("a", 0), make_mention("b", DAY + 59 * SECOND)
    )
    assert traffic.count_daily_mentions(spark, feed, out, CATCH_UP).rows.count() == 0

    deliver("mentions", make_mention("a", DAY - 1), make_mention("b", DAY + MINUTE))
    assert collect_tuples(
        traffic.count_daily_mentions(spark, feed, out, CATCH_UP).rows
    ) == [("a", T0, 2)]

    deliver("mentions", make_mention("a", 5), make_mention("a", 6))
    deliver("mentions", make_mention("c", 7), make_mention("b", DAY))
    result = traffic.count_daily_mentions(
        spark, feed, out, replace(DRAIN, batch_limit=1)
    )
    assert_same_rows(result.rows, [("a", T0, 2), ("b", T0 + DAY, 3)])
    progress_log = [
        json.loads(path.read_text())
        for path in Path(out).glob("progress/daily_counts/*.json")
    ]
    assert (
        result.figures["daily_counts.late_rows"]
        == sum(entry["late_rows"] for entry in progress_log)
        == 3
    )


@pytest.mark.parametrize(
    "arrival",
    [5 * SECOND, DAY + 2 * MINUTE],
    ids=["seemingly punctual", "plainly late"],
)
def test_late_row_is_counted_in_open_sliding_windows(spark, deliver, out, arrival):
    dictionary = deliver(
        "watch_terms", {"term": "bad", "entity_type": "SANCTIONED_ENTITY"}
    )
    matching_payment = {"description": "bad", "timestamp_ms": T0 + 5}
    now_ms = T0 + DAY + 2 * MINUTE
    feed = deliver(
        "payments", matching_payment, {"receiver_id": "clock", "timestamp_ms": now_ms}
    )
    extraction.score_merchants(spark, feed, dictionary, out, CATCH_UP)

    deliver(
        "payments",
        {
            **matching_payment,
            "timestamp_ms": T0 + 1,
            "ingest_time": ms_to_datetime(T0 + arrival),
        },
    )
    result = extraction.score_merchants(spark, feed, dictionary, out, DRAIN)
    windows = collect_tuples(
        result.rows.orderBy("window_end_ms").select(
            "mention_count", col("timestamp_ms") - T0
        )
    )
    assert windows == [(1, 5)] * 2 + [(2, 1)] * 12
    assert result.figures["merchant_risk.late_rows"] == 1


def test_late_burst_raises_alerts_only_for_open_windows(spark, deliver, out):
    listings = deliver("entity_updates")
    baseline_mentions = [make_mention("a", 4 * HOUR * step) for step in range(8)]
    feed = deliver(
        "mentions", *baseline_mentions, make_mention("clock", 31 * HOUR + 32 * MINUTE)
    )
    alerting.watch_risk(spark, feed, listings, out, CATCH_UP)

    # These rows look on time by their ingest time, and arrive in a batch that closes no window.
    deliver("mentions", *[make_mention("a", 28 * HOUR)] * 9, make_mention("a", 0))
    assert (
        alerting.watch_risk(spark, feed, listings, out, CATCH_UP).figures[
            "frequency_anomalies.late_rows"
        ]
        == 10
    )
    deliver("mentions", make_mention("clock", 31 * HOUR + 42 * MINUTE))
    alerting.watch_risk(spark, feed, listings, out, CATCH_UP)
    alerts_df = alerting.watch_risk(spark, feed, listings, out, DRAIN).rows
    open_window_ends = [T0 + 31 * HOUR + minutes * MINUTE for minutes in (40, 50, 60)]
    assert_same_rows(
        alerts_df.select("timestamp_ms", "observed_value"),
        [(end - 1, 10.0) for end in open_window_ends],
    )


def test_listing_added_between_daily_windows_raises_risk_level(
    spark, deliver, out, monkeypatch
):
    listings = deliver("entity_updates")
    for day in range(2):
        feed = deliver("mentions", make_mention("a", day * DAY + HOUR))
    original_write = BatchOutput.write

    def write_then_add_listing(*args):
        rows_written = original_write(*args)
        deliver(
            "entity_updates", {"entity_name": "A", "entity_type": "SANCTIONED_ENTITY"}
        )
        return rows_written

    monkeypatch.setattr(BatchOutput, "write", write_then_add_listing)
    changes = alerting.watch_risk_levels(
        spark, feed, listings, out, replace(DRAIN, batch_limit=1)
    ).rows
    assert collect_tuples(
        changes.select("window_end_ms", "risk_level", "direction")
    ) == [(T0 + 2 * DAY, "MEDIUM", "UP")]


def test_stream_join_retains_payment_state_for_one_day(spark, deliver, out):
    for ms in (0, HOUR, DAY, DAY + 1):
        heartbeat = {
            "receiver_name": "clock",
            "company": "clock",
            "timestamp_ms": T0 + ms + (ms < DAY) * 5 * MINUTE,
        }
        payments = deliver(
            "payments", {"receiver_name": "a", "timestamp_ms": T0 + ms}, heartbeat
        )
        complaints = deliver(
            "complaints",
            {"company": "a", "complaint_id": "c", "timestamp_ms": T0 + ms},
            heartbeat,
        )
        result = traffic.join_recent_payments(
            spark, complaints, payments, out, DRAIN if ms > DAY else CATCH_UP
        )
    counts = (
        result.rows.where("complaint_id = 'c'")
        .orderBy("event_ms")
        .select("payment_count")
    )
    assert collect_tuples(counts) == [(1,), (2,), (3,), (3,)]


def test_drain_waits_for_rows_deferred_by_batch_limit(spark, deliver, out):
    for day in range(3):
        feed = deliver("mentions", make_mention("a", day * DAY))
    result = traffic.count_daily_mentions(
        spark, feed, out, replace(DRAIN, batch_limit=1)
    )
    assert_same_rows(result.rows, [("a", T0 + day * DAY, 1) for day in range(3)])


def test_drain_stopped_before_final_batch_completes_on_next_run(
    spark, deliver, out, configure
):
    configure({"spark.sql.streaming.noDataMicroBatches.enabled": False})
    feed = deliver("mentions", make_mention("a", 0))
    assert [
        traffic.count_daily_mentions(spark, feed, out, DRAIN).rows.count()
        for _ in range(3)
    ] == [0, 1, 1]


def test_retries_are_idempotent_and_raise_when_exhausted(
    spark, deliver, out, monkeypatch
):
    retry_settings = replace(CATCH_UP, retries=1, retry_seconds=0)
    feed = deliver("complaints", {"company": "a", "severity_score": 1.0})
    traffic.profile_companies(spark, feed, out, retry_settings)
    deliver("complaints", {"company": "a"}, {"company": None})
    fail_after(monkeypatch, KeyedTable, "upsert", times=3)
    with pytest.raises(StreamingQueryException):
        traffic.profile_companies(spark, feed, out, retry_settings)
    assert_same_rows(
        traffic.profile_companies(spark, feed, out, retry_settings).rows,
        [(1, "a", 1, 1.0, T0), (2, "a", 2, 0.5, T0)],
    )


def test_failure_after_publish_does_not_duplicate_windows(
    spark, deliver, out, monkeypatch
):
    dictionary = deliver(
        "watch_terms", {"term": "bad", "entity_type": "SANCTIONED_ENTITY"}
    )
    feed = deliver(
        "payments",
        *(
            {"description": "bad", "timestamp_ms": T0 + ms}
            for ms in (0, 3 * DAY + HOUR)
        ),
    )
    fail_after(monkeypatch, Producer, "publish", times=1)
    extraction.score_merchants(
        spark, feed, dictionary, out, replace(CATCH_UP, retries=1, retry_seconds=0)
    )
    published = extraction.score_merchants(spark, feed, dictionary, out, DRAIN).rows
    expected = risky_weeks(
        extract_payment_mentions(
            read_table(spark, feed, "payments"), read_terms(spark, dictionary)
        )
    )
    assert published.count() == 14
    assert_same_rows(published.select(expected.columns), expected)


@pytest.mark.parametrize(
    "start",
    [("timestamp", None), ("timestamp", "2025-02-30 00:00:00"), ("newest", None)],
)
def test_invalid_start_position_is_rejected(start):
    with pytest.raises(ValueError):
        Start(*start)


def test_running_job_reloads_dictionary_and_falls_back_on_load_failure(
    spark, deliver, out, caplog, monkeypatch
):
    def make_entry(term: str, offset_ms: int) -> dict:
        return {
            "term": term,
            "entity_type": term.upper(),
            "added_time": ms_to_datetime(T0 + offset_ms),
        }

    def process_payment(offset_ms: int) -> None:
        deliver(
            "payments",
            {"description": "old new", "ingest_time": ms_to_datetime(T0 + offset_ms)},
        )
        spark.streams.active[0].processAllAvailable()

    def raise_file_not_found(spark, path):
        raise FileNotFoundError(path)

    dictionary = deliver("watch_terms", make_entry("old", 0))
    feed = deliver("payments")
    with ThreadPoolExecutor(1) as pool, caplog.at_level(logging.WARNING):
        settings = StreamSettings(trigger_seconds=0, retries=0)
        job_future = pool.submit(
            extraction.match_descriptions, spark, feed, dictionary, out, settings
        )
        while not spark.streams.active and not job_future.done():
            sleep(0.1)
        try:
            process_payment(MINUTE)
            deliver("watch_terms", make_entry("new", 2 * MINUTE))
            process_payment(HOUR - 1)
            process_payment(HOUR)
            Path(dictionary, "damaged.parquet").write_text("unreadable on purpose")
            process_payment(2 * HOUR)
            monkeypatch.setattr(
                "watchglass.streaming.refresh.read_dictionary_entries",
                raise_file_not_found,
            )
            process_payment(3 * HOUR)
        finally:
            for query in spark.streams.active:
                query.stop()
    matched_terms = [
        row.entity
        for row in job_future.result().rows.orderBy("msg_id", "start_pos").collect()
    ]
    assert matched_terms == ["old", "old", "old", "new", "old", "new", "old", "new"]
    assert caplog.text.count("keeping the one last loaded") == 2


@pytest.mark.parametrize(
    "job",
    [
        extraction.score_merchants,
        extraction.summarise_complaints,
        extraction.match_descriptions,
    ],
)
def test_job_fails_fast_when_dictionary_is_missing(spark, tmp_path, out, job):
    with pytest.raises(FileNotFoundError, match="no dictionary"):
        job(spark, str(tmp_path), str(tmp_path / "absent"), out, DRAIN)


@pytest.mark.parametrize("job", [alerting.watch_risk, alerting.watch_sanctioned])
def test_job_fails_fast_when_listings_are_missing(spark, deliver, tmp_path, out, job):
    with pytest.raises(FileNotFoundError, match="no listings"):
        job(spark, deliver("mentions"), str(tmp_path / "absent"), out, DRAIN)


def test_payment_deduplication_keeps_first_arrival_across_runs(spark, deliver, out):
    def payment(transaction_id: str | None, offset_ms: int) -> dict:
        return {
            "transaction_id": transaction_id,
            "ingest_time": ms_to_datetime(T0 + offset_ms),
        }

    feed = deliver(
        "payments",
        payment("t", 9),
        payment("t", 5),
        payment("t", 5),
        payment(None, 1),
        payment(None, 1),
    )
    traffic.drop_resent_payments(spark, feed, out, CATCH_UP)
    deliver("payments", payment("t", 0), payment("t", 400 * DAY), payment("T", 0))
    assert sorted(
        row.msg_id
        for row in traffic.drop_resent_payments(
            spark, feed, out, CATCH_UP
        ).rows.collect()
    ) == [2, 4, 5, 8]


def test_out_of_order_update_does_not_restore_deleted_row(spark, deliver, out):
    def cdc_event(op: str, ts: int, data) -> dict:
        envelope = {
            "database": "compliance",
            "table": "financial_entity",
            "type": op,
            "ts": ts,
            "data": data,
        }
        return {"payload": json.dumps(envelope)}

    feed = deliver(
        "change_log",
        cdc_event("DELETE", 5, [{"id": "a"}]),
        cdc_event("ALTER", 6, None),
        {"payload": "{"},
    )
    change_log.replicate_table(spark, feed, out, CATCH_UP)
    deliver(
        "change_log",
        cdc_event(
            "UPDATE",
            4,
            [
                {"id": "a"},
                {"id": "b"},
                7,
                {"id": "b", "entity_name": "B"},
                {"id": None},
            ],
        ),
    )
    result = change_log.replicate_table(spark, feed, out, CATCH_UP)
    assert collect_tuples(result.rows) == [("b", "B", None, None, None, 4)]
    assert_same_rows(
        result.rejected.select("msg_id", "reason"),
        [(3, "not a JSON object"), (4, "no key"), (4, "no key")],
    )


def test_entity_job_maintains_quarantine_lookup_and_name_tables(spark, deliver, out):
    listing = {
        "entity_id": "x",
        "entity_name": "Old Name",
        "entity_type": "SANCTIONED_ENTITY",
    }
    feed = deliver(
        "entity_updates",
        listing,
        {**listing, "entity_name": "New Name"},
        {"entity_type": "VESSEL"},
    )
    result = dimensions.update_entities(spark, feed, out, DRAIN)
    tables = EntityTables(spark, out)
    assert (
        collect_tuples(result.rejected.select("reason")) == [("no jurisdiction",)] * 2
    )
    assert_same_rows(tables.read_names(), [("old name", T0, 1), ("new name", T0, 1)])
    assert collect_tuples(tables.read_lookup(T0 + 90 * DAY).select("entity_name")) == [
        ("New Name",)
    ]
    assert tables.read_lookup(T0 + 90 * DAY + 1).count() == 0

    mentions = deliver(
        "mentions", make_mention("OLD NAME", 0), make_mention("Other", 0)
    )
    alerts = alerting.watch_sanctioned(spark, mentions, out, f"{out}-alerts", DRAIN)
    assert collect_tuples(alerts.rows.select("entity")) == [("OLD NAME",)]


def test_kafka_options_and_record_conversion(spark):
    kafka_url = "kafka://one.example:9092,two.example:9092/payments"
    assert (
        build_kafka_options(kafka_url, Start())["kafka.bootstrap.servers"]
        == "one.example:9092,two.example:9092"
    )
    assert [
        build_kafka_options(kafka_url, Start(mode))["startingOffsets"]
        for mode in ("committed", "latest")
    ] == ["earliest", "latest"]
    assert build_kafka_options(kafka_url, Start("timestamp", "2025-03-01 00:00:00"))[
        "startingTimestamp"
    ] == str(T0)

    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = from_kafka(
        spark.createDataFrame(
            [(b"k", "é".encode(), "payments", 1, 7, ms_to_datetime(T0))], schema
        )
    )
    record = to_kafka_records(messages).first()
    assert (record.key, record.value, int(record.headers[0].value)) == (
        "k",
        "é",
        2**48 + 7,
    )
