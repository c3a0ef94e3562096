"""User-defined two-phase aggregation per key and window. Only summaries are shuffled or stored, never input rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from watchglass.functions.times import DAY, floor_to
from watchglass.hooks.groups import iter_key_groups
from watchglass.hooks.window_rules import apply_per_group
from watchglass.streaming.partials import PARTIAL_AGG_BYTES, coalesce_batches
from watchglass.streaming.progress import LATE_ROWS_METRIC

# Approximate memory overhead of each summary buffered in a task, on top of its data.
_OVERHEAD_BYTES = 4096


class Summary(ABC):
    """An aggregate whose state is a small Arrow table.

    ``reads`` lists the input columns and ``columns`` is the output schema. A group may produce any number of
    rows. The result must not depend on how rows are split across :meth:`add` calls or on the merge order.
    """

    reads: Sequence[str]
    columns: str

    @abstractmethod
    def add(self, summary: pa.Table | None, rows: pa.Table) -> pa.Table:
        """Return the summary updated with ``rows``. ``summary`` is None on the first call."""

    @abstractmethod
    def merge(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Merge two partial summaries."""

    @abstractmethod
    def finish(self, summary: pa.Table) -> pa.Table:
        """Return a group's output rows from its final summary."""


def summarise(
    df: DataFrame, keys: Sequence[str], summary: Summary, size_ms: int = DAY
) -> DataFrame:
    """Aggregate rows by key and tumbling window on ``timestamp_ms``.

    Returns the keys, ``window_start_ms`` and the summary's columns. For a watermarked stream, Spark's state
    store holds one summary per key and open window, which is finalised and evicted when the window closes.
    Rows that arrive after their window has closed are counted as ``late_rows`` in separate output rows.
    """
    group_cols = [*keys, "window_start_ms"]
    windowed_df = df.withColumn(
        "window_start_ms", floor_to(col("timestamp_ms"), size_ms)
    )
    partials_df = _partial_summaries(
        windowed_df.select(*group_cols, *summary.reads), group_cols, summary
    )
    if df.isStreaming:
        output_schema = f"{partials_df.select(group_cols).schema.toDDL()}, {summary.columns}, {LATE_ROWS_METRIC} bigint"
        processor = _SummaryMergeProcessor(summary, group_cols, size_ms)
        return partials_df.groupBy(group_cols).transformWithState(
            processor, output_schema, "append", "eventTime"
        )

    def finalise_group(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        serialized = (
            value for batch in batches for value in batch["_summary"].to_pylist()
        )
        return zip(
            *summary.finish(
                reduce(summary.merge, map(_deserialize_summary, serialized))
            )
            .to_pydict()
            .values()
        )

    return apply_per_group(
        partials_df.drop("_rows"), group_cols, [], finalise_group, summary.columns
    )


def _partial_summaries(
    df: DataFrame, group_cols: list[str], summary: Summary
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries, row_counts = {}, Counter()

        def flush(table: pa.Table) -> pa.RecordBatch:
            columns = [
                pa.array(values, table[key].type)
                for key, values in zip(group_cols, zip(*summaries))
            ]
            columns += [
                pa.array(row_counts.values()),
                pa.array(map(_serialize_summary, summaries.values())),
            ]
            summaries.clear()
            row_counts.clear()
            return pa.record_batch(columns, [*group_cols, "_rows", "_summary"])

        for table in coalesce_batches(batches):
            for batch in table.sort_by(
                [(key, "ascending") for key in group_cols]
            ).to_batches():
                for key, group_rows in iter_key_groups(batch, group_cols):
                    summaries[key] = summary.add(
                        summaries.get(key), pa.table(group_rows)
                    )
                    row_counts[key] += group_rows.num_rows
            if (
                sum(
                    partial.get_total_buffer_size() + _OVERHEAD_BYTES
                    for partial in summaries.values()
                )
                > PARTIAL_AGG_BYTES
            ):
                yield flush(table)
        if summaries:
            yield flush(table)

    return df.mapInArrow(
        aggregate_partition,
        f"{df.select(group_cols).schema.toNullable().toDDL()}, _rows bigint, _summary binary",
    )


class _SummaryMergeProcessor(StatefulProcessor):
    def __init__(self, summary: Summary, group_cols: list[str], size_ms: int) -> None:
        self._summary = summary
        self._group = group_cols
        self._size_ms = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._kept = handle.getValueState("summary", "summary binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        window_end_ms = key[-1] + self._size_ms
        if window_end_ms <= timerValues.getCurrentWatermarkInMs():
            yield Row(**{LATE_ROWS_METRIC: sum(row["_rows"] for row in rows)})
            return
        merged = reduce(
            self._summary.merge, (_deserialize_summary(row["_summary"]) for row in rows)
        )
        if stored_state := self._kept.get():
            merged = self._summary.merge(_deserialize_summary(*stored_state), merged)
        else:
            self._timers.registerTimer(window_end_ms)
        self._kept.update((_serialize_summary(merged),))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        for result in self._summary.finish(
            _deserialize_summary(*self._kept.get())
        ).to_pylist():
            yield Row(**dict(zip(self._group, key)), **result)
        self._kept.clear()


def _serialize_summary(summary: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, summary.schema) as writer:
        writer.write_table(summary.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_summary(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()
