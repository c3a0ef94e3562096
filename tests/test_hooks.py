"""Tests for user-defined row, group, window and keyed hooks, and for the built-in rules."""

import json
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import (
    CATCH_UP,
    DRAIN,
    T0,
    assert_same_rows,
    make_input_df,
    make_mention,
    physical_plan,
    collect_tuples,
    read_query_state,
)
from watchglass import cli
from watchglass.functions.times import DAY, HOUR, MINUTE
from watchglass.hooks.extractors import Extractor, apply_extractor
from watchglass.hooks.keyed_rules import KeyedRule
from watchglass.hooks.summaries import Summary, summarise
from watchglass.hooks.window_rules import WindowRule, apply_window_rule
from watchglass.jobs import rules
from watchglass.operators import pass_through
from watchglass.operators.facts import stated_facts
from watchglass.operators.shortlists import ParetoFrontier
from watchglass.operators.silence import InactivityDetector
from watchglass.operators.windows import buffer_until_window_close
from watchglass.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("few_partitions")

SHOUTED = Extractor(
    lambda text: zip(filter(str.isupper, (text or "").split())),
    ["complaint_text"],
    "word string",
)


@pytest.mark.parametrize(
    ("text", "facts"),
    [
        (
            "🙂 1,250.50 POUNDS, 2\n\thours",
            [(2, "AMOUNT", "1,250.50", 1250.5), (19, "DURATION", "2", 120)],
        ),
        (
            "Case  number is 7 days, case number 8.",
            [(16, "CASE_NUMBER", "7", None), (36, "CASE_NUMBER", "8", None)],
        ),
        (
            "1.2.3 pound 4..5 day",
            [(0, "AMOUNT", "1.2.3", None), (15, "DURATION", "5", 7200)],
        ),
        ("(6 minutes)", [(1, "DURATION", "6", 6)]),
        ("showcase number 9 days", [(16, "DURATION", "9", 12960)]),
        (
            "x1.5 pounds, _2 days, 3 poundé, 4\xa0days, ٥ days, 6 dayſ, 7days, case number 8.5x",
            [],
        ),
        (None, []),
    ],
)
def test_fact_extraction(text, facts):
    assert [fact[:4] for fact in stated_facts(text)] == facts


def test_custom_extractor_returns_same_rows_in_streaming_and_batch(spark, deliver, out):
    source_path = deliver(
        "complaints",
        *({"complaint_text": text} for text in ("NO NO and NEVER", "quiet", None)),
    )
    args = [
        "--complaints",
        source_path,
        "--out",
        out,
        "--until",
        "drained",
        "--extractor",
        f"{__name__}:SHOUTED",
    ]
    streamed_df = cli.main(["extract-facts", *args]).rows.drop("complaint_id")
    batch_df = apply_extractor(
        read_table(spark, source_path, "complaints"), SHOUTED, ["msg_id"]
    )
    for actual_df in (streamed_df, batch_df):
        assert_same_rows(actual_df, [(1, 0, "NO"), (1, 1, "NO"), (1, 2, "NEVER")])
    assert "ArrowEvalPythonUDTF" in physical_plan(
        batch_df
    ) and "Exchange" not in physical_plan(batch_df)
    assert (
        spark.read.json(f"{out}/complaint-facts/facts")
        .select("msg_id")
        .distinct()
        .count()
        == 3
    )


@given(
    st.lists(
        st.lists(st.tuples(st.integers(1, 4), st.integers(0, 3)), min_size=1),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_pareto_frontier_is_independent_of_add_and_merge_order(batches):
    frontier = ParetoFrontier()
    added_summary = None
    merged_summary = None
    for batch in batches:
        rows = pa.table(list(zip(*batch)), ["amount", "risk_score"])
        added_summary = frontier.add(added_summary, rows)
        merged_summary = (
            frontier.merge(frontier.add(None, rows), merged_summary)
            if merged_summary
            else added_summary
        )
    rows = [row for batch in batches for row in batch]
    non_dominated = [
        row
        for row in rows
        if all(other == row or other[0] < row[0] or other[1] < row[1] for other in rows)
    ]
    for summary in (added_summary, merged_summary):
        assert_same_rows(
            frontier.finish(summary), [(*row, len(rows)) for row in non_dominated]
        )


class RangesSummary(Summary):
    """Aggregate consecutive values into inclusive ranges."""

    reads, columns = ["value"], "low bigint, high bigint"

    def add(self, summary, rows):
        singleton_ranges = pa.table({"low": rows["value"], "high": rows["value"]})
        return self.merge(summary or singleton_ranges, singleton_ranges)

    def merge(self, left, right):
        ranges = []
        for low, high in sorted(collect_tuples(left) + collect_tuples(right)):
            if ranges and low <= ranges[-1]["high"] + 1:
                ranges[-1]["high"] = max(high, ranges[-1]["high"])
            else:
                ranges.append({"low": low, "high": high})
        return pa.Table.from_pylist(ranges)

    def finish(self, summary):
        return summary


@pytest.mark.parametrize("partitions", [1, 5])
def test_custom_summary_shuffles_only_partial_aggregates_and_is_partition_independent(
    spark, partitions
):
    input_df = spark.range(9000, numPartitions=partitions).where("id != 4000")
    keyed_df = input_df.selectExpr(
        "nullif(id < 100, true) AS key",
        "id AS value",
        f"id DIV 8000 * {DAY} AS timestamp_ms",
    )
    actual_df = summarise(keyed_df, ["key"], RangesSummary())
    assert_same_rows(
        actual_df,
        [
            (None, 0, 0, 99),
            (False, 0, 100, 3999),
            (False, 0, 4001, 7999),
            (False, DAY, 8000, 8999),
        ],
    )
    shuffle_input = physical_plan(actual_df).split(") Exchange")[1].splitlines()[1]
    assert "_summary" in shuffle_input and "value" not in shuffle_input


def test_pareto_frontiers_persist_across_runs_and_are_published_once_then_evicted(
    spark, deliver, out
):
    def make_payment(
        amount: float,
        risk_score: float | None,
        offset_ms: int,
        currency: str | None = "gbp",
    ) -> dict:
        return {
            "amount": amount,
            "risk_score": risk_score,
            "timestamp_ms": T0 + offset_ms,
            "currency": currency,
        }

    source_path = deliver(
        "payments",
        make_payment(9, None, 0),
        make_payment(5, 0.5, 0),
        make_payment(4, 0.5, 0),
        make_payment(-9, 1, 0),
    )
    assert (
        rules.summarise_payment_days(spark, source_path, out, CATCH_UP).rows.count()
        == 0
    )
    deliver(
        "payments",
        make_payment(5, 0.5, 1, "GBP"),
        make_payment(9, 0.1, 2),
        make_payment(1, 0, DAY + MINUTE, None),
    )
    rules.summarise_payment_days(spark, source_path, out, CATCH_UP)
    assert collect_tuples(
        read_query_state(spark, out, "payment_days", stateVarName="summary").select(
            "key.currency"
        )
    ) == [("",)]
    deliver("payments", make_payment(99, 1, 3), make_payment(99, 1, 4))
    result = rules.summarise_payment_days(spark, source_path, out, DRAIN)
    assert_same_rows(
        result.rows.select("msg_id", "group_count"), [(2, 5), (5, 5), (6, 5), (7, 1)]
    )
    assert result.figures["payment_days.late_rows"] == 2


def test_pass_through_matches_python_reference_with_and_without_hot_key_preaggregation(
    spark, either_size
):
    rng = random.Random(2)
    account_ids = ["hot"] * 5 + [None, *"abcdefghij"]
    payments = [
        {
            "sender_id": rng.choice(account_ids),
            "receiver_id": rng.choice(account_ids),
            "amount": rng.choice([None, 0, -5, *range(1, 40)]),
            "currency": rng.choice(["gbp", "GBP", None]),
            "timestamp_ms": T0 + rng.randrange(2) * DAY + rng.randrange(12) * 20_000,
        }
        for _ in range(600)
    ]
    daily_totals = defaultdict(Counter)
    for row in sorted(payments, key=lambda row: row["timestamp_ms"]):
        if (
            (row["amount"] or 0) > 0
            and row["sender_id"]
            and row["receiver_id"] not in (None, row["sender_id"])
        ):
            sender, receiver = (
                daily_totals[
                    row[id_column],
                    (row["currency"] or "").upper(),
                    row["timestamp_ms"] // DAY * DAY,
                ]
                for id_column in ("sender_id", "receiver_id")
            )
            pass_through_amount = min(sender["balance"], row["amount"])
            sender.update(
                rows=1,
                sent=row["amount"],
                passed=pass_through_amount,
                balance=-pass_through_amount,
            )
            receiver.update(rows=1, received=row["amount"], balance=row["amount"])
            receiver["peak"] = max(receiver["peak"], receiver["balance"])
    metric_names = ("received", "sent", "passed", "peak")
    pass_through_days = {
        key: totals for key, totals in daily_totals.items() if totals["passed"]
    }
    expected = [
        (*key, totals["rows"], *(float(totals[name]) for name in metric_names))
        for key, totals in pass_through_days.items()
    ]
    transfers_df = pass_through.filter_transfers(
        make_input_df(spark, "payments", payments)
    )
    ledger_df = pass_through.to_ledger_entries(buffer_until_window_close(transfers_df))
    assert_same_rows(
        apply_window_rule(
            ledger_df, pass_through.ACCOUNT_KEY, pass_through.PASS_THROUGH_RULE
        ),
        expected,
    )


def test_window_rule_receives_large_window_in_ordered_bounded_batches(spark, configure):
    def check_batches(batches):
        row_count, max_batch_bytes = 0, 0
        for batch in batches:
            assert batch["value"].equals(pc.add(pa.arange(0, len(batch)), row_count))
            row_count = row_count + len(batch)
            max_batch_bytes = max(max_batch_bytes, batch.get_total_buffer_size())
        yield row_count, max_batch_bytes < 100_000

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1000})
    input_df = spark.range(299_999, -1, -1).selectExpr(
        "'hot' AS key", "id DIV 7 AS timestamp_ms", "id AS msg_id"
    )
    rule = WindowRule(
        check_batches, ["msg_id AS value"], "n bigint, is_bounded boolean"
    )
    assert collect_tuples(
        apply_window_rule(buffer_until_window_close(input_df), ["key"], rule)
    ) == [("hot", 0, 300_000, True)]


def test_account_day_is_buffered_across_runs_and_evicted_once_published(
    spark, deliver, out
):
    def make_payment(sender: str, receiver: str, amount: float, offset_ms: int) -> dict:
        return {
            "sender_id": sender,
            "receiver_id": receiver,
            "amount": amount,
            "timestamp_ms": T0 + offset_ms,
        }

    source_path = deliver("payments", make_payment("mule", "b", 7, 2 * HOUR))
    rules.review_account_days(spark, source_path, out, CATCH_UP)
    deliver(
        "payments",
        make_payment("a", "mule", 5, HOUR),
        make_payment("a", "b", 1, DAY + MINUTE),
    )
    rules.review_account_days(spark, source_path, out, CATCH_UP)
    assert collect_tuples(
        read_query_state(spark, out, "account_days").select("key.msg_id")
    ) == [(3,)]
    deliver("payments", make_payment("a", "mule", 2, 0))
    result = rules.review_account_days(spark, source_path, out, DRAIN)
    assert collect_tuples(result.rows) == [("mule", "", T0, 2, 5.0, 7.0, 5.0, 5.0)]
    assert result.figures["account_days.late_rows"] == 1


def test_inactive_entity_alerts_once_on_timeout_and_is_evicted(spark, deliver, out):
    def run_job(*mentions: dict):
        return rules.watch_entities(
            spark,
            deliver("mentions", *mentions),
            out,
            DRAIN,
            InactivityDetector(min_mentions=2),
        )

    initial_mentions = [
        make_mention(name, 0)
        for name in ("gone", "gone", "few", "goes on", "starts anew", "starts anew")
    ]
    result = run_job(
        *initial_mentions,
        make_mention("goes on", DAY - 1),
        make_mention("starts anew", DAY),
        make_mention("clock", DAY + MINUTE),
    )
    assert result.rows.count() == 0

    result = run_job(
        make_mention("gone", DAY - 1),
        make_mention("clock", DAY),
        make_mention("clock", DAY + MINUTE + 1),
    )
    expected_alerts = [
        (name, T0 + DAY, "ENTITY_QUIET", T0, T0, 2) for name in ("gone", "starts anew")
    ]
    assert_same_rows(result.rows, expected_alerts)
    assert result.figures["entity_rule.late_rows"] == 1
    state_df = read_query_state(spark, out, "entity_rule", stateVarName="rule").select(
        "key.entity", "value.memory.*"
    )
    assert_same_rows(
        state_df.select("entity", "mention_count"),
        [("goes on", 2), ("starts anew", 1), ("clock", 1)],
    )
    assert_same_rows(run_job().rows, expected_alerts)
    message = json.loads(
        spark.read.text(f"{out}/entity-risk-alerts/entity_rule").first().value
    )["value"]
    assert message["alertType"] == "ENTITY_QUIET"


class EchoRule(KeyedRule):
    """Emit the running total at each event timestamp, and again from timers one and two hours later."""

    memory, columns, sums = (
        "total bigint",
        "at bigint, total bigint, what string",
        {"places": "char_pos"},
    )

    def on_rows(self, state, tick):
        state.memory = (sum(state.memory or ()) + tick.places,)
        state.deadlines |= {tick.first_ms + HOUR, tick.first_ms + 2 * HOUR}
        yield tick.first_ms - T0, *state.memory, "rows"

    def on_deadline(self, state, deadline_ms):
        yield deadline_ms - T0, *state.memory, "deadline"


@pytest.mark.parametrize("batch_limit", [1, None])
def test_custom_keyed_rule_processes_rows_and_timers_in_event_time_order(
    spark, deliver, out, batch_limit
):
    deliver(
        "mentions",
        make_mention("a", 0, char_pos=1),
        make_mention("a", HOUR + 9, char_pos=100),
    )
    deliver(
        "mentions",
        make_mention("a", HOUR, char_pos=10),
        make_mention("a", HOUR + 9, char_pos=100),
    )
    source_path = deliver("mentions", make_mention("clock", 2 * HOUR + MINUTE + 5))
    actual_df = rules.watch_entities(
        spark, source_path, out, replace(CATCH_UP, batch_limit=batch_limit), EchoRule()
    ).rows
    expected = [
        (0, 1, "rows"),
        (HOUR, 1, "deadline"),
        (HOUR, 11, "rows"),
        (HOUR + 9, 211, "rows"),
    ]
    assert_same_rows(
        actual_df.where(col("entity") == "a").drop("entity"),
        [*expected, (2 * HOUR, 211, "deadline")],
    )
