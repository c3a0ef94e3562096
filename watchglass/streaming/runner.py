"""Streaming job runner: manages start modes, watermarks, checkpoints and retries."""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    lit,
    struct,
    timestamp_millis,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType, StructType

from watchglass import files, scratch
from watchglass.functions.times import MINUTE, epoch_ms, floor_to
from watchglass.operators.decoding import decode_json
from watchglass.operators.skew import estimate_size_bytes
from watchglass.operators.windows import EVENT_TIME
from watchglass.schemas import INGEST_FIELDS
from watchglass.session import (
    SHUFFLE_PARTITIONS_CONF,
    default_settings,
    get_shuffle_partitions,
    without_rule,
)
from watchglass.sinks.batches import BatchOutput, next_batch
from watchglass.sources.feeds import Feed, Start
from watchglass.sources.tables import (
    is_small,
    repartition_by_id,
    check_input_fingerprint,
)
from watchglass.streaming.progress import LATE_ROWS_METRIC, ProgressLogger

log = logging.getLogger(__name__)

# Takes a micro-batch and its batch ID, and returns metrics for the progress log.
BatchHandler = Callable[[DataFrame, int], Mapping[str, int]]

RUN_UNTIL_MODES = ("stopped", "caught-up", "drained")
END_OF_TIME_MS = epoch_ms("9999-01-01 00:00:00")
REJECTED_MESSAGES_SCHEMA = f"{INGEST_FIELDS}, payload string, reason string"
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# When a feed is idle, this rule would plan the micro-batch as if the end marker were its only row. Spark would
# then assume that the marker's constant, non-null values also apply to the rows in the state store.
_PROPAGATE_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation"
)


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job.

    ``until`` sets when the job ends: *stopped* runs until it is stopped; *caught-up* processes the available
    data and leaves windows open for the next run; *drained* treats the feeds as ended and closes every window.
    ``batch_limit`` is the maximum number of files or Kafka offsets per micro-batch. ``remember_ids`` is how long
    message IDs are retained for deduplication, such as "7 days". ``forget_after_ms`` is the event-time TTL of
    an idle entity's sliding window history. All three are unlimited when unset.

    ``history_file_bytes`` applies when replaying bounded tables. A table too large for one micro-batch is
    first sorted into files of that size. Each micro-batch then reads one file per shuffle partition, so
    windows close incrementally during the replay.
    """

    start: Start = Start()
    until: str = "stopped"
    trigger_seconds: int = 120
    batch_limit: int | None = None
    disorder_ms: int = MINUTE
    remember_ids: str | None = None
    retries: int = 3
    retry_seconds: float = 20
    history_file_bytes: int | None = None
    forget_after_ms: int | None = None

    def __post_init__(self) -> None:
        if self.until not in RUN_UNTIL_MODES:
            raise ValueError(f"a job runs until one of {', '.join(RUN_UNTIL_MODES)}")
        if self.history_file_bytes and self.until != "drained":
            raise ValueError(
                "only a feed that has ended can be sorted; run the job until it is drained"
            )


LIVE_SETTINGS = StreamSettings()
REPLAY_SETTINGS = StreamSettings(
    start=Start("earliest"), until="drained", history_file_bytes=64 * 2**20
)


class StreamJob:
    """A group of streaming queries that run, fail and restart together, with all output and state under ``out``."""

    def __init__(
        self, spark: SparkSession, out: str, settings: StreamSettings = LIVE_SETTINGS
    ) -> None:
        self.spark = spark
        self.out = out
        self.settings = settings
        self._checkpoints = f"{out}/checkpoints"
        self._marks = f"{out}/state/end_marks"
        self._prefix = f"watchglass_{uuid.uuid4().hex[:8]}_"
        self._progress = ProgressLogger(spark, f"{out}/progress", self._prefix)
        self._stages: list[dict[str, DataStreamWriter]] = [{}]
        self._clocks = 0
        self._holds_rows_back = False

    def feed(
        self,
        location: str,
        table: str,
        *,
        spread: bool = False,
        limited: bool = True,
        order: Column | None = None,
    ) -> DataFrame:
        """Stream a feed's typed rows from the start position, applying the configured batch limit if ``limited``.

        Undecodable messages are quarantined. Historical data is replayed by ``order``, or in arrival order by default.
        """
        feed = Feed(self.spark, location, table)
        batch_limit = self.settings.batch_limit if limited else None
        if limited and self.settings.history_file_bytes and feed.is_table:
            feed, batch_limit = self._as_history(feed, order)
        self._holds_rows_back |= bool(batch_limit)
        stream_df = feed.stream(*self._start_of(feed), batch_limit)
        if (
            spread
            and self.settings.until != "stopped"
            and not feed.is_kafka
            and is_small(feed.present())
        ):
            stream_df = repartition_by_id(stream_df)
        if feed.message_format is None:
            return stream_df
        decoded_df = decode_json(stream_df, feed.message_format)
        self.set_aside(f"undecodable_{table}", decoded_df, REJECTED_MESSAGES_SCHEMA)
        return decoded_df.where(col("reason").isNull()).drop(
            "topic", "msg_key", "payload", "file_name", "reason"
        )

    def in_event_time(
        self, df: DataFrame, timestamp_col: str = "timestamp_ms", *, drains: bool = True
    ) -> DataFrame:
        """Add an event-time watermark to ``df``.

        Spark closes a window only when a later row arrives. To drain a feed, the job therefore appends
        an end marker that advances the watermark to ``END_OF_TIME_MS``; the marker's own window stays open.
        If ``drains`` is false, the marker only triggers a micro-batch.
        """
        self._clocks += 1
        files.make_folder(self.spark, self._marks)
        raw_markers_df = self.spark.readStream.text(self._marks)
        markers_df = (
            raw_markers_df if drains else raw_markers_df.where(col("value") == "")
        ).select(
            lit(END_OF_TIME_MS + self.settings.disorder_ms).alias(timestamp_col),
            *(
                _make_sentinel_value(field.dataType).alias(field.name)
                for field in df.schema
                if field.name != timestamp_col
            ),
        )
        return (
            df.unionByName(markers_df)
            .withColumn(EVENT_TIME, timestamp_millis(timestamp_col))
            .withWatermark(EVENT_TIME, f"{self.settings.disorder_ms} milliseconds")
        )

    def output(self, name: str, schema: str | StructType) -> BatchOutput:
        return BatchOutput(self.spark, f"{self.out}/{name}", schema)

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
    ) -> None:
        """Register a query that calls ``handler`` on each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope(self.spark):
                self._progress.note(name, batch_id, handler(batch_df, batch_id))

        writer = (
            stream_df.writeStream.queryName(self._prefix + name)
            .outputMode(mode)
            .foreachBatch(process_batch)
        )
        if self.settings.until == "stopped":
            writer = writer.trigger(
                processingTime=f"{self.settings.trigger_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        self._stages[-1][name] = writer.option(
            "checkpointLocation", f"{self._checkpoints}/{name}"
        )

    def each_close(
        self,
        name: str,
        windows_df: DataFrame,
        period_ms: int,
        handler: BatchHandler,
        events_df: DataFrame,
    ) -> None:
        """Register a query on aggregates of windows that end every ``period_ms``.

        The handler receives the materialized rows of ``windows_df`` whenever there are any. ``events_df`` holds the
        feed's rows with their ``timestamp_ms``. Spark does not report how many late rows an aggregation drops, so
        these timestamps are unioned with the windows to count the events whose window had already closed.
        """
        arrival_ms = col("arrival_ms")
        row_counts = array(count_if(arrival_ms.isNull()), count(arrival_ms))

        def process_batch(batch_df: DataFrame, batch_id: int) -> Mapping[str, int]:
            is_late = floor_to(
                arrival_ms, period_ms
            ) + period_ms <= self._progress.watermark_before(name, batch_id)
            filtered_df = batch_df.where(arrival_ms.isNull() | is_late)
            materialized_df, (window_count, late_count) = scratch.materialize_with(
                filtered_df, row_counts, self.spark
            )
            metrics = (
                handler(
                    materialized_df.where(arrival_ms.isNull()).drop("arrival_ms"),
                    batch_id,
                )
                if window_count
                else {}
            )
            return {**metrics, LATE_ROWS_METRIC: late_count}

        timestamps_df = events_df.select(col("timestamp_ms").alias("arrival_ms"))
        self.each_batch(
            name,
            windows_df.unionByName(timestamps_df, allowMissingColumns=True),
            process_batch,
        )

    def each_result(
        self, name: str, results_df: DataFrame, handler: BatchHandler
    ) -> None:
        """Register a query on a stateful operator's output, in which some rows only carry a ``late_rows`` count.

        The handler must write the other rows in a single pass without a shuffle; the count is observed in that pass.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> Mapping[str, int]:
            observation = Observation()
            observed_df = batch_df.observe(
                observation, F.sum(LATE_ROWS_METRIC).alias(LATE_ROWS_METRIC)
            )
            metrics = handler(
                observed_df.where(col(LATE_ROWS_METRIC).isNull()).drop(
                    LATE_ROWS_METRIC
                ),
                batch_id,
            )
            return {**metrics, LATE_ROWS_METRIC: observation.get[LATE_ROWS_METRIC] or 0}

        self.each_batch(name, results_df, process_batch)

    def follow(
        self,
        name: str,
        upstream: BatchOutput,
        transform: Callable[[DataFrame], DataFrame],
        handler: BatchHandler,
    ) -> None:
        """Register a downstream query that streams the ``upstream`` output of earlier queries through ``transform``.

        This lets stateful operators follow work that only a batch handler can do. An upstream batch is never split,
        and a bounded run waits for the earlier queries to finish first.
        """
        upstream_batch_ids: dict[int, int] = {}

        def process_batch(batch_df: DataFrame, batch_id: int) -> Mapping[str, int]:
            # Upstream data present two batches ago was consumed no later than the previous batch, which is committed.
            upstream.discard_own(upstream_batch_ids.pop(batch_id - 2, 0))
            upstream_batch_ids[batch_id] = next_batch(self.spark, upstream.path)
            return handler(batch_df, batch_id)

        self._stages.append({})
        files.make_folder(self.spark, upstream.path)
        stream_df = (
            self.spark.readStream.schema(upstream.schema)
            .option("recursiveFileLookup", True)
            .parquet(upstream.path)
        )
        self.each_batch(name, transform(stream_df), process_batch)

    def rereading(self, handler: BatchHandler) -> BatchHandler:
        """Decorate a handler that reads its micro-batch more than once.

        The batch is materialized first, so the stream's stateful operators run only once. Unlike a cached
        batch, it then supports self-joins, has a known size and uses adaptive query execution.
        """
        return lambda batch_df, batch_id: handler(
            scratch.materialize(batch_df, self.spark), batch_id
        )

    def set_aside(self, name: str, stream_df: DataFrame, schema: str) -> None:
        """Register a query that quarantines and counts rows with a non-null ``reason`` under ``name``."""
        output = self.output(name, schema)
        rejected_df = stream_df.where(col("reason").isNotNull()).select(output.columns)
        self.each_batch(
            name,
            rejected_df,
            lambda batch_df, batch_id: {name: output.write(batch_df, batch_id)},
        )

    def run(self) -> dict[str, int]:
        """Run all queries until the configured stop condition and return this run's metric totals."""
        self._check_folder()
        drain = self.settings.until == "drained" and self._clocks > 0
        self.spark.streams.addListener(self._progress)
        try:
            if drain and self._holds_rows_back:
                # Process the backlog first, so the end marker is not read before rows deferred by the batch limit.
                self._run_with_retries(drain=False)
            self._run_with_retries(drain)
        finally:
            self.spark.streams.removeListener(self._progress)
        return dict(self._progress.totals)

    def _as_history(self, feed: Feed, order: Column | None) -> tuple[Feed, int | None]:
        """Return the feed and files per batch for replaying a bounded table. Reruns reuse the first run's source."""
        path = f"{self.out}/state/history_{feed.table}"
        batch_limit = self.settings.batch_limit
        num_files = math.ceil(
            estimate_size_bytes(feed.present()) / self.settings.history_file_bytes
        )
        is_large = num_files > (batch_limit or get_shuffle_partitions(self.spark))
        if not files.exists(self.spark, path) and (
            not is_large or files.exists(self.spark, self._checkpoints)
        ):
            return feed, batch_limit
        check_input_fingerprint(self.spark, f"{path}_fingerprint", [feed.location])
        return feed.sorted_into(
            path, num_files, order
        ), batch_limit or get_shuffle_partitions(self.spark)

    def _check_folder(self) -> None:
        """Validate the checkpoints in ``out``. Outputs are keyed by batch ID, so they need their original checkpoints."""
        checkpointed_queries = set(
            files.list_child_names(self.spark, self._checkpoints)
        )
        logged_queries = set(files.list_child_names(self.spark, f"{self.out}/progress"))
        if (
            not logged_queries
            <= checkpointed_queries
            <= {name for stage in self._stages for name in stage}
        ):
            raise ValueError(
                f"{self.out} belongs to another job or has lost its checkpoints; use a new folder"
            )

    def _run_with_retries(self, drain: bool) -> None:
        for retries_left in range(self.settings.retries, -1, -1):
            if drain:
                # Write one end marker per attempt: a restarted query closes no windows until it receives a new row.
                files.write_text(
                    self.spark, f"{self._marks}/{uuid.uuid4().hex}.txt", "end\n"
                )
            try:
                return self._run_once()
            except StreamingQueryException as exc:
                if not retries_left:
                    raise
                log.warning(
                    "restarting in %s seconds after a failure: %s",
                    self.settings.retry_seconds,
                    exc,
                )
                time.sleep(self.settings.retry_seconds)

    def _run_once(self) -> None:
        queries: list[StreamingQuery] = []
        defaults = {
            **STATE_STORE_CONF,
            SHUFFLE_PARTITIONS_CONF: get_shuffle_partitions(self.spark),
        }
        try:
            for stage in self._stages:
                with default_settings(self.spark, defaults), without_rule(
                    self.spark, _PROPAGATE_EMPTY_RELATION_RULE
                ):
                    for writer in stage.values():
                        queries.append(writer.start())
                running = (
                    queries
                    if self.settings.until != "stopped" or stage is self._stages[-1]
                    else []
                )
                while running:
                    running = [
                        query for query in running if not query.awaitTermination(1)
                    ]
        finally:
            for query in queries:
                query.stop()
            self._progress.catch_up(queries)

    def _start_of(self, feed: Feed) -> tuple[Start, list[int] | None]:
        """Return the start position, which is resolved and persisted when the job first reads the feed."""
        path = f"{self.out}/state/start_{feed.table}.json"
        requested = self.settings.start
        if files.exists(self.spark, path):
            stored = json.loads(files.read_text(self.spark, path))
        else:
            mode = "earliest" if requested.mode == "committed" else requested.mode
            stored = {
                "mode": mode,
                "time": requested.time,
                "after": feed.end() if mode == "latest" else None,
            }
            files.write_text(self.spark, path, json.dumps(stored))
        start = Start(stored["mode"], stored["time"])
        if requested not in (start, Start("committed")):
            raise ValueError(
                f"{self.out} was started from {start.time or start.mode}; resume it or use a new folder"
            )
        return start, stored["after"]


def _make_sentinel_value(kind: DataType) -> Column:
    """Build a placeholder for an end marker. A null would be filtered out before a join and change the state schema."""
    if isinstance(kind, StructType):
        return struct(
            *(_make_sentinel_value(field.dataType).alias(field.name) for field in kind)
        )
    defaults = {
        "array": array(),
        "map": create_map(),
        "binary": lit(""),
        "date": lit("1970-01-01"),
    }
    return defaults.get(kind.typeName(), lit(0)).cast(kind)
