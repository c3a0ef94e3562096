"""Watermarked stream-stream joins on key and event time. Spark manages the join state and its eviction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    timestamp_millis,
    unix_millis,
)

from watchglass.functions.times import floor_to
from watchglass.operators.windows import EVENT_TIME
from watchglass.streaming.runner import END_OF_TIME_MS


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    before_ms: int,
    after_ms: int = 0,
    how: str = "inner",
) -> DataFrame:
    """Join each left row on ``keys`` to right rows from ``before_ms`` before it to ``after_ms`` after, inclusive.

    A row is evicted from state once the slower stream's watermark passes its last possible match; that is
    also when a ``left_outer`` join emits an unmatched row. The result takes its join keys and event time
    from the left row. Every matching pair is emitted, so use a :class:`LookbackAggregator` for hot keys.
    """
    if how not in ("inner", "left_outer", "left_semi") or before_ms + after_ms < 0:
        raise ValueError(
            "an interval join is inner, left_outer or left_semi, and its interval cannot be empty"
        )
    right_aliases = {name: f"_right_{name}" for name in (*keys, EVENT_TIME)}
    earliest, latest = (
        col(EVENT_TIME) + expr(f"INTERVAL {ms} MILLISECONDS")
        for ms in (-before_ms, after_ms)
    )
    key_conditions = (col(key) == col(right_aliases[key]) for key in keys)
    conditions = [
        *key_conditions,
        col(right_aliases[EVENT_TIME]).between(earliest, latest),
    ]
    without_sentinel = left.where(unix_millis(EVENT_TIME) < END_OF_TIME_MS)
    return without_sentinel.join(
        right.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


@dataclass(frozen=True)
class LookbackAggregator:
    """For each probe row, aggregate its key's events over the preceding ``lookback_ms``, bounds inclusive.

    Events are pre-aggregated into time cells of 1 ms, ``fan_out`` times that, and so on. A probe's window is
    covered by the largest cells that fit, so even for a hot key it joins fewer than twice ``fan_out`` cells
    of each size, and that key's cells are distributed by time across all partitions. A late event still
    counts in any of its cells that remain open; a late probe is dropped.
    """

    keys: Sequence[str]
    counts: Sequence[str]
    lookback_ms: int
    time_ms: str = "event_ms"
    fan_out: int = 128

    def __post_init__(self) -> None:
        if self.lookback_ms < 0 or self.fan_out < 2:
            raise ValueError("a lookback cannot be negative, and its cells must grow")

    def matches(self, probes: DataFrame, events: DataFrame) -> DataFrame:
        """Join distinct probes to their cells. On streams, all matches for a probe are emitted in one batch.

        To ensure this, a probe is buffered until the watermark passes it, by which time all its cells have closed.
        """
        time_ms = col(self.time_ms)
        cell_ms = col("_cell_ms")
        cell_end = unix_millis(EVENT_TIME)
        window_start = time_ms - self.lookback_ms
        bucket = col("_bucket")
        bucket_ms = cell_ms * self.fan_out
        cell_sizes = explode(lit(self._cell_sizes()).cast("array<bigint>"))

        # Add each probe as an empty event, so it has a match even if its key has no events.
        with_probes = events.select(
            *self.keys, time_ms, *self.counts, time_ms.alias("last_ms")
        ).unionByName(probes.select(*self.keys, time_ms), allowMissingColumns=True)
        cells = (
            with_probes.withColumn("_cell_ms", cell_sizes)
            .select("*", _as_event_time(floor_to(time_ms, cell_ms) + cell_ms, events))
            .groupBy(*self.keys, cell_ms, EVENT_TIME)
            .agg(*self._totals())
            .withColumns(
                {
                    "_cell_start": cell_end - cell_ms,
                    "_bucket": floor_to(cell_end - cell_ms, bucket_ms),
                }
            )
        )
        # Derived from the watermarked column, so that no filter on it is pushed below the watermark.
        window_end = _as_event_time(
            (unix_millis(EVENT_TIME) if probes.isStreaming else time_ms) + 1, probes
        )
        shifted_probes = probes.select(*probes.drop(EVENT_TIME).columns, window_end)
        # A bucket that lies entirely within the window is joined as a single cell of the next size up.
        boundary_buckets = array_distinct(
            array(floor_to(window_start, bucket_ms), floor_to(time_ms, bucket_ms))
        )
        probe_buckets = (
            shifted_probes.groupBy(shifted_probes.columns)
            .agg(count("*").alias("_copies"))
            .withColumn("_cell_ms", cell_sizes)
            .withColumn("_bucket", explode(boundary_buckets))
            .where((bucket < window_start) | (bucket + bucket_ms > time_ms + 1))
        )
        joined = interval_join(
            probe_buckets, cells, [*self.keys, "_cell_ms", "_bucket"], self.lookback_ms
        )
        return joined.where(col("_cell_start") >= window_start).select(
            *shifted_probes.columns[:-1], *self.counts, "last_ms"
        )

    def totals(self, matches: DataFrame) -> DataFrame:
        """Aggregate a batch of matches into each probe's counts and ``last_ms`` (null if it has no events)."""
        probe_cols = matches.drop(*self.counts, "last_ms").columns
        return (
            matches.groupBy(probe_cols)
            .agg(*self._totals())
            .fillna(0, list(self.counts))
        )

    def _totals(self) -> list[Column]:
        return [
            *(F.sum(name).alias(name) for name in self.counts),
            F.max("last_ms").alias("last_ms"),
        ]

    def _cell_sizes(self) -> list[int]:
        sizes = [1]
        while sizes[-1] * self.fan_out <= self.lookback_ms + 1:
            sizes.append(sizes[-1] * self.fan_out)
        return sizes


def _as_event_time(time_ms: Column, df: DataFrame) -> Column:
    """Build an event time column with ``df``'s watermark metadata, so aggregations treat it like a window end."""
    watermark_metadata = df.schema[EVENT_TIME].metadata if df.isStreaming else {}
    return timestamp_millis(time_ms).alias(EVENT_TIME, metadata=watermark_metadata)
