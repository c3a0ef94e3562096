"""Epoch-aligned event-time windows, and rolling statistics over a key's recent windows.

Rows are never replicated into every sliding window that contains them. They are pre-aggregated into
*spans*: one row per key and slide interval, covering window ends from ``first_end_ms`` to ``last_end_ms``.
The row count per key is then bounded by the time range, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    unix_millis,
    when,
    window,
)

from watchglass.functions.times import DAY, floor_to
from watchglass.operators.skew import lookup_join, estimate_shuffle_partitions
from watchglass.schemas import INGEST_ORDER

# The event-time column used for a stream's watermark.
EVENT_TIME = "event_time"
# Baseline for scoring a window: the size, mean and sample standard deviation of its key's recent count history.
HISTORY_SCHEMA = "history_size int, history_mean double, history_deviation double"


@dataclass(frozen=True)
class SlidingWindow:
    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms or self.size_ms % self.slide_ms:
            raise ValueError("a window's size must be a positive multiple of its slide")

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size_ms // self.slide_ms

    def first_end(self, timestamp_ms: Column) -> Column:
        return floor_to(timestamp_ms, self.slide_ms) + self.slide_ms

    def span(self, timestamp_ms: Column) -> list[Column]:
        """Return the end times of the first and last windows that contain the timestamp."""
        last_end = floor_to(timestamp_ms, self.slide_ms) + self.size_ms
        return [
            self.first_end(timestamp_ms).alias("first_end_ms"),
            last_end.alias("last_end_ms"),
        ]

    def each_window(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per ``window_end_ms`` that it covers."""
        window_ends = sequence(
            "first_end_ms", "last_end_ms", lit(self.slide_ms).cast("long")
        )
        return spans.withColumn("window_end_ms", explode(window_ends)).drop(
            "first_end_ms", "last_end_ms"
        )

    def add_up(
        self,
        spans: DataFrame,
        key: str,
        count_columns: Sequence[str],
        earliest: Sequence[str] = (),
    ) -> DataFrame:
        """Sum overlapping spans into disjoint ones, dropping those where the first count column is 0.

        Uses a sweep line: each span emits a positive delta at its start and a negative delta after its end,
        and a running sum of the deltas avoids one row per window. Columns in ``earliest`` must sort by
        event time, so their minimum in a window is the minimum over all spans that have not ended before it.
        """
        sign = col("sign")
        deltas = (
            # All later per-key operations reuse this shuffle. Pin the partition count because spans fan out.
            spans.repartition(estimate_shuffle_partitions(spans), key)
            .withColumn("sign", explode(lit([1, -1])))
            .withColumn(
                "at",
                when(sign > 0, col("first_end_ms")).otherwise(
                    col("last_end_ms") + self.slide_ms
                ),
            )
        )
        key_window = Window.partitionBy(key).orderBy("at")
        running_frame = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        following_frame = (
            Window.partitionBy(key)
            .orderBy(desc("at"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        sums = deltas.select(
            key,
            col("at").alias("first_end_ms"),
            (lead("at").over(key_window) - self.slide_ms).alias("last_end_ms"),
            *(
                F.sum(sign * col(name)).over(running_frame).alias(name)
                for name in count_columns
            ),
            *(F.min(name).over(following_frame).alias(name) for name in earliest),
        )
        return sums.where(
            (col("first_end_ms") <= col("last_end_ms")) & (col(count_columns[0]) > 0)
        )


def aggregate_tumbling_windows(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, size_ms: int = DAY
) -> DataFrame:
    """Aggregate per key and window, using watermarked event time for streams and ``timestamp_ms`` for batches."""
    if df.isStreaming:
        grouped = df.groupBy(*keys, window(EVENT_TIME, f"{size_ms} milliseconds")).agg(
            *aggregates
        )
        grouped = grouped.withColumn(
            "window_start_ms", unix_millis("window.start")
        ).drop("window")
    else:
        window_start = floor_to(col("timestamp_ms"), size_ms).alias("window_start_ms")
        grouped = df.groupBy(*keys, window_start).agg(*aggregates)
    return grouped.withColumn("window_end_ms", col("window_start_ms") + size_ms)


def buffer_until_window_close(df: DataFrame, size_ms: int = DAY) -> DataFrame:
    """Add ``window_start_ms`` and, for a watermarked stream, buffer rows until their window closes.

    The state store is keyed on all columns, so a hot key's rows do not accumulate in one partition.
    """
    if not df.isStreaming:
        return df.withColumn("window_start_ms", floor_to(col("timestamp_ms"), size_ms))
    columns = [name for name in df.columns if name != EVENT_TIME]
    counts = aggregate_tumbling_windows(
        df, columns, count("*").alias("_copies"), size_ms=size_ms
    )
    return counts.select(
        *columns, "window_start_ms", explode(sequence(lit(1), "_copies")).alias("_")
    ).drop("_")


def flag_late_rows(
    df: DataFrame, allowed_lateness_ms: int, max_event_ms: int = 0, size_ms: int = DAY
) -> DataFrame:
    """Add ``is_overdue``, which flags rows that arrived after their window closed.

    A window closes when a row arrives with an event time at least ``allowed_lateness_ms`` past its end.
    ``max_event_ms`` is the maximum event time of all rows ingested before ``df``. The input is not sorted;
    the arrival that closes each window is computed on a table with one row per window.
    """
    timestamp_ms = col("timestamp_ms")
    arrival = struct(*INGEST_ORDER)
    windowed = df.withColumn("_window", floor_to(timestamp_ms, size_ms))
    first_open = df.select(
        floor_to(timestamp_ms - allowed_lateness_ms, size_ms).alias("_window"),
        arrival.alias("arrival"),
    )
    windows = first_open.unionByName(
        windowed.select("_window"), allowMissingColumns=True
    ).groupBy("_window")
    following_frame = Window.orderBy(desc("_window")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closing_arrivals = windows.agg(
        F.min(F.min("arrival")).over(following_frame).alias("_closed_by")
    )
    was_closed = col("_window") + size_ms + allowed_lateness_ms <= max_event_ms
    is_overdue = was_closed | (arrival > col("_closed_by")).eqNullSafe(True)
    return lookup_join(windowed, closing_arrivals, ["_window"]).select(
        *df.columns, is_overdue.alias("is_overdue")
    )


@dataclass(frozen=True)
class RollingStats:
    """Rolling statistics of the count column ``value`` over a key's last ``length`` rows, sorted by ``order``.

    Rolling sums are the difference of two cumulative sums, so the cost is independent of ``length``; a sliding
    frame would be recomputed for every row. Sums are integers, so equal counts have a deviation of exactly 0.
    """

    key: str
    order: str
    value: str
    length: int
    include_current: bool = True

    def size(self) -> Column:
        return least(
            row_number().over(self._rows()) - int(not self.include_current),
            lit(self.length),
        )

    def mean(self) -> Column:
        """Return the rolling mean, or 0 if there are no rows."""
        return self._sum(col(self.value)) / greatest(self.size(), lit(1))

    def deviation(self, *, sample: bool) -> Column:
        """Return the sample or population standard deviation, or 0 for fewer than two rows."""
        value = col(self.value).cast("decimal(13, 0)")
        size = self.size()
        value_sum = self._sum(col(self.value)).cast("decimal(18, 0)")
        variance_numerator = (
            size * self._sum(value * value) - value_sum * value_sum
        ).cast("double")
        return sqrt(
            variance_numerator
            / greatest(size.cast("long") * (size - int(sample)), lit(1))
        )

    def history(self) -> dict[str, Column]:
        """Return the column expressions for ``HISTORY_SCHEMA``."""
        stddev = self.deviation(sample=True)
        return {
            "history_size": self.size(),
            "history_mean": self.mean(),
            "history_deviation": stddev,
        }

    def _rows(self):
        return Window.partitionBy(self.key).orderBy(self.order)

    def _sum(self, value: Column) -> Column:
        frame_end = Window.currentRow if self.include_current else -1
        cumsum = F.sum(value).over(
            self._rows().rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return coalesce(cumsum, lit(0)) - coalesce(
            lag(cumsum, self.length).over(self._rows()), lit(0)
        )
