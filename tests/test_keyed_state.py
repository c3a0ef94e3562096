"""Tests for the state that stateful streaming jobs keep: window histories and stream-stream join state."""

import random
import sys
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, size

from tests.support import (
    CATCH_UP,
    DRAIN,
    T0,
    assert_same_rows,
    make_mention,
    collect_tuples,
    read_query_state,
)
from watchglass.functions.times import DAY, HOUR, MINUTE
from watchglass.jobs import alerting, dimensions, extraction, traffic
from watchglass.streaming import sliding
from watchglass.streaming.joins import LookbackAggregator, interval_join
from watchglass.streaming.partials import aggregate_within_partitions
from watchglass.streaming.runner import StreamJob

pytestmark = pytest.mark.usefixtures("few_partitions")


def make_payment(receiver: str, offset_ms: int) -> dict:
    return {
        "receiver_id": receiver,
        "receiver_name": receiver,
        "timestamp_ms": T0 + offset_ms,
    }


def test_hot_key_is_aggregated_to_one_row_per_partition(spark):
    df = spark.range(30_000, numPartitions=3)
    df = df.selectExpr("1 AS key", "1L AS n", "-id AS at", "nullif(id % 9999, 0) AS v")
    aggregated_df = aggregate_within_partitions(
        df, ["key"], {"n": "sum", "at": "max", "v": "first"}, ["at"]
    )
    assert_same_rows(
        aggregated_df,
        [(1, 10_000, 0, None), (1, 10_000, -10_000, 1), (1, 10_000, -20_000, 2)],
    )


def test_batch_updates_only_active_entities_and_history_is_bounded(spark, deliver, out):
    terms_path = deliver("watch_terms", {"term": "unused", "entity_type": "GENERIC"})
    idle = [make_payment(f"idle{n}", 0) for n in range(50)]
    active = [make_payment("busy", day * DAY) for day in range(40)]
    payments_path = deliver("payments", *idle, *active)
    extraction.score_merchants(spark, payments_path, terms_path, out, CATCH_UP)
    deliver("payments", make_payment("busy", 41 * DAY))
    extraction.score_merchants(spark, payments_path, terms_path, out, CATCH_UP)

    state_df = read_query_state(spark, out, "merchant_risk", stateVarName="windows")
    history_sizes = dict(state_df.select("key.entity", size("value.history")).collect())
    assert history_sizes == {"busy": 30, **{f"idle{n}": 14 for n in range(50)}}
    changes_df = read_query_state(
        spark,
        out,
        "merchant_risk",
        stateVarName="windows",
        readChangeFeed=True,
        changeStartBatchId=2,
    )
    assert collect_tuples(changes_df.select("key.entity").distinct()) == [("busy",)]


def test_closed_windows_do_not_accumulate_in_task_memory(
    spark, deliver, out, monkeypatch
):
    class MemoryCheckingProcessor(sliding._Processor):
        timers = objects = 0

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            self.timers += 1
            if self.timers <= 10:
                self.objects = sys.getallocatedblocks()
            if sys.getallocatedblocks() - self.objects > 25_000:
                raise MemoryError("the windows of earlier entities are still held")
            return super().handleExpiredTimer(key, timerValues, expiredTimerInfo)

    monkeypatch.setattr(sliding, "_Processor", MemoryCheckingProcessor)
    terms_path = deliver("watch_terms", {"term": "unused", "entity_type": "GENERIC"})
    payments_path = deliver(
        "payments",
        *(
            make_payment(f"shop{n}", 7 * week * DAY)
            for n in range(200)
            for week in [*range(20), 19]
        ),
    )
    risk_df = extraction.score_merchants(
        spark, payments_path, terms_path, out, DRAIN
    ).rows
    assert_same_rows(
        risk_df.groupBy("entity").count(), [(f"shop{n}", 14) for n in range(200)]
    )


@pytest.mark.parametrize("in_one_batch", [False, True])
def test_idle_history_expires_by_event_time(spark, deliver, out, in_one_batch):
    terms_path = deliver("watch_terms", {"term": "unused", "entity_type": "GENERIC"})
    settings = replace(CATCH_UP, forget_after_ms=2 * DAY)
    payments_path = deliver(
        "payments",
        make_payment("in time", 0),
        make_payment("too late", -1),
        make_payment("clock", 8 * DAY + 13 * HOUR),
    )
    if not in_one_batch:
        extraction.score_merchants(spark, payments_path, terms_path, out, settings)
        state_df = read_query_state(spark, out, "merchant_risk", stateVarName="windows")
        assert_same_rows(
            state_df.select("key.entity", size("value.history")),
            [("in time", 14), ("clock", 0)],
        )
    deliver(
        "payments",
        *[
            make_payment("in time", 8 * DAY + 14 * HOUR),
            make_payment("too late", 8 * DAY + 14 * HOUR),
        ]
        * 3,
    )
    risk_df = extraction.score_merchants(
        spark, payments_path, terms_path, out, replace(settings, until="drained")
    ).rows
    assert collect_tuples(risk_df.select("entity").distinct()) == [("in time",)]


def test_risk_levels_reflect_sanctioned_names_updated_by_another_job(
    spark, deliver, tmp_path, out
):
    def add_sanctioned_name(name: str) -> str:
        updates_path = deliver(
            "entity_updates", {"entity_name": name, "entity_type": "SANCTIONED_ENTITY"}
        )
        dimensions.update_sanctioned_names(
            spark, updates_path, str(tmp_path / "names"), CATCH_UP
        )
        return str(tmp_path / "names")

    mentions_path = deliver(
        "mentions",
        *(
            make_mention(name, day * DAY + HOUR)
            for name in ("a", "A", "b")
            for day in range(2)
        ),
    )
    alerting.watch_risk_levels(
        spark, mentions_path, add_sanctioned_name("B"), out, CATCH_UP
    )
    changes_df = alerting.watch_risk_levels(
        spark, mentions_path, add_sanctioned_name("A"), out, DRAIN
    ).rows
    assert_same_rows(
        changes_df.select("entity", "previous_level", "direction"),
        [("a", "LOW", "UP"), ("A", "LOW", "UP")],
    )


@pytest.mark.parametrize(
    ("lookback_ms", "fan_out"), [(0, 2), (63, 4), (64, 4), (200, 3)]
)
def test_time_buckets_cover_lookback_window_exactly_with_few_matches(
    spark, lookback_ms, fan_out
):
    rng = random.Random(lookback_ms)
    events = [
        (rng.choice("aaab"), rng.randrange(-20, 400), rng.randrange(3))
        for _ in range(3000)
    ]
    probes = [
        (probe_id, rng.choice("abc"), rng.randrange(450)) for probe_id in range(400)
    ]
    aggregator = LookbackAggregator(["key"], ["amount"], lookback_ms, fan_out=fan_out)
    matches_df = aggregator.matches(
        spark.createDataFrame(probes, "id long, key string, event_ms long"),
        spark.createDataFrame(events, "key string, event_ms long, amount long"),
    )
    expected = []
    for probe_id, key, probe_ms in probes:
        in_window = [
            event
            for event in events
            if event[0] == key and probe_ms - lookback_ms <= event[1] <= probe_ms
        ]
        expected.append(
            (
                probe_id,
                key,
                probe_ms,
                sum(event[2] for event in in_window),
                max((e[1] for e in in_window), default=None),
            )
        )
    assert_same_rows(aggregator.totals(matches_df), expected)
    assert matches_df.groupBy("id").count().agg(F.max("count")).first()[0] <= 20


def test_interval_join_bounds_are_inclusive(spark, deliver, out):
    mentions_path = deliver(
        "mentions", make_mention("a", HOUR), make_mention("b", HOUR)
    )
    for offset_ms in (-1, 0, HOUR + MINUTE, HOUR + MINUTE + 1):
        payments_path = deliver("payments", make_payment("a", offset_ms))
    job = StreamJob(spark, out, replace(DRAIN, batch_limit=2))
    mentions_df = job.in_event_time(
        job.feed(mentions_path, "mentions").withColumn("tags", array("category"))
    )
    payments_df = job.feed(payments_path, "payments").selectExpr(
        "receiver_id AS entity", "timestamp_ms AS paid_ms"
    )
    joined_df = interval_join(
        mentions_df,
        job.in_event_time(payments_df, "paid_ms"),
        ["entity"],
        HOUR,
        MINUTE,
        "left_outer",
    )
    sink = job.output("pairs", "entity string, paid_ms bigint")
    job.each_batch(
        "pairs",
        joined_df,
        lambda batch_df, batch_id: {"pairs": sink.write(batch_df, batch_id)},
    )
    job.run()
    assert_same_rows(sink.read(), [("a", T0), ("a", T0 + HOUR + MINUTE), ("b", None)])


def test_stream_join_evicts_state_across_runs_days_apart(spark, deliver, out):
    state_summaries = []
    for day in (0, 5, 10):
        offsets_ms = [day * DAY, day * DAY + 2 * HOUR]
        payments_path = deliver(
            "payments", *(make_payment("a", offset_ms) for offset_ms in offsets_ms)
        )
        complaints_path = deliver(
            "complaints",
            *(
                {"company": "a", "timestamp_ms": T0 + offset_ms}
                for offset_ms in offsets_ms
            ),
        )
        result = traffic.join_recent_payments(
            spark, complaints_path, payments_path, out, CATCH_UP
        )
        state_df = read_query_state(spark, out, "complaint_payments", joinSide="right")
        state_summaries.append(
            state_df.select(
                count("*"), F.min("value.last_ms") == T0 + day * DAY
            ).first()
        )
    assert state_summaries == [(4, True)] * 3
    assert collect_tuples(result.rows.orderBy("event_ms").select("payment_count")) == [
        (1,),
        (2,),
        (1,),
        (2,),
        (1,),
    ]


@pytest.mark.parametrize("first", [0, 1])
@pytest.mark.parametrize(
    ("job", "feeds", "column"),
    [
        (traffic.join_recent_payments, ["complaints", "payments"], "payment_count"),
        (
            alerting.score_with_live_listings,
            ["mentions", "entity_updates"],
            "sanction_score",
        ),
    ],
    ids=["join", "listings"],
)
def test_two_feed_job_can_start_with_either_feed_empty(
    spark, deliver, tmp_path, out, job, feeds, column, first
):
    row = {
        **make_payment("a", 0),
        "company": "a",
        "entity": "a",
        "entity_name": "a",
        "entity_type": "SANCTIONED_ENTITY",
    }
    feed_dirs = [tmp_path / f"{feed}.parquet" for feed in feeds]
    for feed_dir in feed_dirs:
        feed_dir.mkdir()
    for feed, settings in ((feeds[first], CATCH_UP), (feeds[1 - first], DRAIN)):
        deliver(feed, row)
        result = job(spark, *map(str, feed_dirs), out, settings)
    assert collect_tuples(result.rows.select(column)) == [(1,)]
