"""Streaming sliding windows per entity, with rolling statistics over the entity's previous windows.

For each entity, Spark's keyed state holds the slides whose windows are still open and the counts of its most
recent windows. An event-time timer closes the windows, so a micro-batch only processes entities that have new
rows or a window to close, regardless of how many others are idle.

State is accessed through Spark's pandas API, which emits each timer's windows immediately. The Row API would
buffer the output of all timers in a partition in Python until the last one has fired.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from watchglass.operators.windows import HISTORY_SCHEMA, SlidingWindow
from watchglass.streaming.partials import fold_batches
from watchglass.streaming.progress import LATE_ROWS_METRIC

_WINDOW_END_COLUMNS = ["first_end_ms", "last_end_ms"]
_ENTITY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SlidingHistory:
    """Specification of a per-entity sliding window aggregation and its rolling history.

    The ``counts`` columns are summed. The history tracks the first of them over the last ``length``
    non-empty windows, optionally including the current one. The ``earliest`` columns come from a window's
    first row when sorted by those columns, which must start with the event time. Windows with a count below
    ``report_from`` update the history but are not emitted. An entity whose windows have been empty for longer
    than ``forget_after_ms`` is evicted from state and its history resets; by default state never expires.
    """

    window: SlidingWindow
    counts: Sequence[str]
    length: int
    include_current: bool = True
    earliest: Sequence[str] = ()
    report_from: float = 0
    forget_after_ms: int | None = None

    def closed_windows(self, rows: DataFrame) -> DataFrame:
        """Emit each window of the watermarked ``rows`` as it closes, with its aggregates and ``HISTORY_SCHEMA`` columns.

        A late row still contributes to any of its windows that are open. Late row counts are emitted as
        additional rows with a null ``window_end_ms``.
        """
        aggregations = {
            **dict.fromkeys(self.counts, "sum"),
            **dict.fromkeys(self.earliest, "first"),
        }
        windowed_df = rows.select(
            "entity", *self.window.span(col("timestamp_ms")), *aggregations
        )
        serialize = partial(_serialize_slides, folds=aggregations, order=self.earliest)
        slides_df = windowed_df.mapInArrow(serialize, "entity string, slide binary")
        processor = _Processor(self, windowed_df.drop("entity").schema)
        closed_df = slides_df.groupBy("entity").transformWithStateInPandas(
            processor, "spans binary", "append", "eventTime"
        )
        span_ddl = f"{windowed_df.select(*aggregations).schema.toDDL()}, windows array<struct<window_end_ms bigint, {HISTORY_SCHEMA}>>"
        schema = StructType.fromDDL(
            f"entity string, {LATE_ROWS_METRIC} bigint, {span_ddl}"
        ).toNullable()
        spans_df = closed_df.mapInArrow(
            partial(_deserialize_spans, kind=to_arrow_type(schema)), schema
        )
        return spans_df.select(
            "entity", LATE_ROWS_METRIC, *aggregations, inline_outer("windows")
        )


def _serialize_slides(
    batches: Iterable[pa.RecordBatch], folds: Mapping[str, str], order: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's rows into slides. Each is pickled, as pandas would cast nullable integers to floats."""
    for batch in fold_batches(batches, ["entity", *_WINDOW_END_COLUMNS], folds, order):
        slides = zip(*(column.to_pylist() for column in batch.columns[1:]))
        yield pa.record_batch(
            {
                "entity": batch["entity"],
                "slide": pa.array(map(pickle.dumps, slides), pa.binary()),
            }
        )


def _serialize_spans(spans: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame({"spans": [pickle.dumps(spans)]})


def _deserialize_spans(
    batches: Iterable[pa.RecordBatch], kind: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Deserialize spans into rows. Converting many entities at once is much faster than one at a time."""
    for batch in batches:
        for chunk in batched(batch["spans"], _ENTITY_BATCH_SIZE):
            spans = [
                span
                for serialized in chunk
                for span in pickle.loads(serialized.as_py())
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(spans, kind))


class _HistoryState:
    """Recent window counts and the latest window end, with an exact running sum and sum of squares."""

    def __init__(
        self, length: int, counts: Iterable[int] = (), end_ms: int = 0
    ) -> None:
        self.counts = deque(counts, length)
        self.end_ms = end_ms
        self._total, self._squares = sum(self.counts), sum(
            count * count for count in self.counts
        )

    def add(self, count: int, end_ms: int) -> None:
        evicted = self.counts[0] if len(self.counts) == self.counts.maxlen else 0
        self.counts.append(count)
        self.end_ms = end_ms
        self._total += count - evicted
        self._squares += count * count - evicted * evicted

    def statistics(self) -> tuple[int, float, float]:
        size = len(self.counts)
        variance_numerator = size * self._squares - self._total**2
        return (
            size,
            self._total / (size or 1),
            math.sqrt(variance_numerator / (size * (size - 1) or 1)),
        )


class _Processor(StatefulProcessor):
    """Aggregates slides into windows. A slide holds its first and last open window ends, counts and earliest row.

    Each entity's state is a single ValueState of arrays. ListState would be transferred from the JVM one element
    at a time, which takes several times longer than processing it.
    """

    def __init__(self, spec: SlidingHistory, slide: StructType) -> None:
        self._spec = spec
        self._step = spec.window.slide_ms
        slide_fields = (
            f"open_{field.name} array<{field.dataType.simpleString()}>"
            for field in slide
        )
        self._schema = ", ".join(
            ["history array<bigint>", "history_end_ms bigint", *slide_fields]
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._state = handle.getValueState("windows", self._schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first_open_end, (history, slides), new_slides, late_count = (
            self._first_open(timerValues),
            self._load(),
            [],
            0,
        )
        for first_end, last_end, *aggregates in (
            pickle.loads(slide) for pdf in rows for _, slide in pdf.to_numpy()
        ):
            late_count += aggregates[0] if first_end < first_open_end else 0
            if last_end >= first_open_end:
                new_slides.append(
                    (max(first_end, first_open_end), last_end, *aggregates)
                )
        if new_slides:
            merged = self._merged(slides + new_slides)
            self._store(history, merged)
            if not slides or merged[0][0] < slides[0][0]:
                self._timers.registerTimer(merged[0][0])
        if late_count:
            null_aggregates = [None] * len([*self._spec.counts, *self._spec.earliest])
            yield _serialize_spans([(key[0], late_count, *null_aggregates, ())])

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        first_open_end, (history, slides), spans = (
            self._first_open(timerValues),
            self._load(),
            [],
        )
        for window_ends, aggregates in self._closing(slides, first_open_end):
            history = self._unless_lapsed(history, window_ends.start)
            if windows := tuple(self._go_through(window_ends, aggregates[0], history)):
                spans.append((key[0], None, *aggregates, windows))

        history = self._unless_lapsed(history, first_open_end)
        slides = self._merged(
            (max(slide[0], first_open_end), *slide[1:])
            for slide in slides
            if slide[1] >= first_open_end
        )
        self._store(history, slides)
        if slides:
            self._timers.registerTimer(slides[0][0])
        elif history.counts and self._spec.forget_after_ms:
            self._timers.registerTimer(history.end_ms + self._spec.forget_after_ms)
        if spans:
            yield _serialize_spans(spans)

    def _load(self) -> tuple[_HistoryState, list[tuple]]:
        counts, end_ms, *columns = self._state.get() or ((), 0)
        return _HistoryState(self._spec.length, counts, end_ms), list(zip(*columns))

    def _store(self, history: _HistoryState, slides: list[tuple]) -> None:
        if history.counts or slides:
            columns = (
                zip(*slides)
                if slides
                else [()]
                * len([*_WINDOW_END_COLUMNS, *self._spec.counts, *self._spec.earliest])
            )
            self._state.update(
                (list(history.counts), history.end_ms, *map(list, columns))
            )
        else:
            self._state.clear()

    def _first_open(self, timer_values) -> int:
        return (timer_values.getCurrentWatermarkInMs() // self._step + 1) * self._step

    def _merged(self, slides: Iterable[tuple]) -> list[tuple]:
        """Sort the slides and merge those that cover the same open windows."""
        get_bounds = itemgetter(0, 1)
        return [
            (*bounds, *self._tally(list(group)))
            for bounds, group in groupby(sorted(slides, key=get_bounds), get_bounds)
        ]

    def _tally(self, slides: list[tuple]) -> tuple:
        earliest_offset = 2 + len(self._spec.counts)
        counts = [
            sum(map(itemgetter(index), slides)) for index in range(2, earliest_offset)
        ]
        return *counts, *min(map(itemgetter(slice(earliest_offset, None)), slides))

    def _closing(
        self, slides: list[tuple], first_open_end: int
    ) -> Iterator[tuple[range, tuple]]:
        """Yield the end times and aggregates for each range of closing windows that share the same slides."""
        boundaries = {
            min(end, first_open_end)
            for slide in slides
            for end in (slide[0], slide[1] + self._step)
        }
        pending, active = deque(slides), []
        for start, stop in pairwise(sorted(boundaries)):
            while pending and pending[0][0] <= start:
                active.append(pending.popleft())
            active = [slide for slide in active if slide[1] >= start]
            if active:
                yield range(start, stop, self._step), self._tally(active)

    def _go_through(
        self, window_ends: range, count: int, history: _HistoryState
    ) -> Iterator[tuple]:
        include_current = self._spec.include_current
        should_emit = count >= self._spec.report_from
        for end in window_ends:
            if include_current:
                history.add(count, end)
            if should_emit:
                yield end, *history.statistics()
            if not include_current:
                history.add(count, end)

    def _unless_lapsed(self, history: _HistoryState, next_end: int) -> _HistoryState:
        is_expired = (
            self._spec.forget_after_ms
            and next_end - history.end_ms > self._spec.forget_after_ms
        )
        return _HistoryState(self._spec.length) if is_expired else history
