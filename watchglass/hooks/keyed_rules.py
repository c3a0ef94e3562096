"""Apply a user-defined stateful rule to each key of a stream, with event-time deadlines.

A streaming aggregation buffers rows until the watermark passes them. The rule therefore processes each key's
rows and deadlines in event-time order, regardless of arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from watchglass.functions.times import floor_to
from watchglass.operators.windows import aggregate_tumbling_windows
from watchglass.streaming.partials import aggregate_within_partitions


@dataclass
class KeyState:
    """Mutable rule state for one key. It is cleared when it has neither ``memory`` nor ``deadlines``."""

    key: object
    memory: tuple | None = None
    deadlines: set[int] = field(default_factory=set)


class KeyedRule(ABC):
    """A stateful rule. ``memory`` is its state schema and ``columns`` is the schema of the tuples it emits.

    Input rows are pre-aggregated into ticks. A tick holds the ``first_ms``, ``last_ms`` and ``row_count`` of
    rows in one event-time bucket of ``grain_ms``, plus the sum of each named SQL expression in ``sums``.
    A coarser grain produces fewer ticks for a hot key, but micro-batch boundaries then determine how a bucket
    is split into ticks, and a deadline inside a tick fires only after that tick. Use the coarsest grain that
    does not affect the rule's results.
    """

    memory: str
    columns: str
    sums: Mapping[str, str] = {}
    grain_ms: int = 1

    @abstractmethod
    def on_rows(self, state: KeyState, tick: Row) -> Iterable[tuple]:
        """Process one tick. A deadline with the same timestamp fires first."""

    @abstractmethod
    def on_deadline(self, state: KeyState, deadline_ms: int) -> Iterable[tuple]:
        """Process an expired deadline. Called once per deadline, after the watermark passes it."""


def apply_keyed_rule(df: DataFrame, key: str, rule: KeyedRule) -> DataFrame:
    """Apply a rule to a watermarked stream and return the key and the rule's columns. Late rows are dropped."""
    sum_exprs = (
        coalesce(F.sum(expr(sql)), lit(0)).alias(name)
        for name, sql in rule.sums.items()
    )
    per_ms_df = aggregate_tumbling_windows(
        df, [key], count("*").alias("row_count"), *sum_exprs, size_ms=1
    )
    event_ms = col("window_start_ms")
    ticks_df = aggregate_within_partitions(
        per_ms_df.withColumns(
            {
                "grain": floor_to(event_ms, rule.grain_ms),
                "first_ms": event_ms,
                "last_ms": event_ms,
            }
        ),
        [key, "grain"],
        {
            "first_ms": "min",
            "last_ms": "max",
            **dict.fromkeys(["row_count", *rule.sums], "sum"),
        },
    )
    output_schema = StructType(
        [ticks_df.schema[key], *StructType.fromDDL(rule.columns)]
    )
    return ticks_df.groupBy(key).transformWithState(
        _RuleProcessor(rule, output_schema.names), output_schema, "append", "eventTime"
    )


class _RuleProcessor(StatefulProcessor):
    """Runs a keyed rule with one timer per key, set 1 ms after the key's earliest deadline."""

    def __init__(self, rule: KeyedRule, names: list[str]) -> None:
        self._rule, self._names = rule, names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._kept = handle.getValueState(
            "rule", f"memory struct<{self._rule.memory}>, deadlines array<bigint>"
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        state = self._load(key)
        if state.deadlines:
            self._timers.deleteTimer(min(state.deadlines) + 1)
        for _, partials in groupby(
            sorted(rows, key=itemgetter("grain")), itemgetter("grain")
        ):
            tick = self._tick(list(partials))
            yield from self._pass_deadlines(state, tick.first_ms + 1)
            yield from self._results(state, self._rule.on_rows(state, tick))
        yield from self._catch_up(state, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._catch_up(self._load(key), timerValues)

    def _load(self, key: tuple) -> KeyState:
        memory, deadlines = self._kept.get() or (None, ())
        return KeyState(key[0], memory and tuple(memory), set(deadlines))

    def _tick(self, partials: list[Row]) -> Row:
        sums = {
            name: sum(row[name] for row in partials)
            for name in ("row_count", *self._rule.sums)
        }
        return Row(
            first_ms=min(row.first_ms for row in partials),
            last_ms=max(row.last_ms for row in partials),
            **sums,
        )

    def _pass_deadlines(self, state: KeyState, before_ms: int) -> Iterator[Row]:
        while (deadline := min(state.deadlines, default=before_ms)) < before_ms:
            state.deadlines.remove(deadline)
            yield from self._results(state, self._rule.on_deadline(state, deadline))

    def _catch_up(self, state: KeyState, timer_values) -> Iterator[Row]:
        yield from self._pass_deadlines(state, timer_values.getCurrentWatermarkInMs())
        if state.deadlines:
            self._timers.registerTimer(min(state.deadlines) + 1)
        if state.deadlines or state.memory is not None:
            self._kept.update((state.memory, sorted(state.deadlines)))
        else:
            self._kept.clear()

    def _results(self, state: KeyState, results: Iterable[tuple]) -> Iterator[Row]:
        return (Row(*self._names)(state.key, *result) for result in results)
