"""Progress and metrics logging for streaming jobs."""

from __future__ import annotations

import json
import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from watchglass import files
from watchglass.functions.times import SECOND

log = logging.getLogger(__name__)

LATE_ROWS_METRIC = "late_rows"
_LISTENER_WAIT_SECONDS = 60


class ProgressLogger(StreamingQueryListener):
    """Log each batch's metrics, write them as JSON under ``log_dir`` and accumulate their totals."""

    def __init__(self, spark: SparkSession, log_dir: str, query_prefix: str) -> None:
        self.totals: Counter[str] = Counter()
        self._spark = spark
        self._folder = log_dir
        self._prefix = query_prefix
        self._pending: dict[tuple[str, int], dict[str, int]] = {}
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)
        self._lock = threading.Condition()

    def note(self, query_name: str, batch_id: int, metrics: Mapping[str, int]) -> None:
        """Buffer a batch handler's metrics until Spark has committed the batch."""
        self._pending[query_name, batch_id] = dict(metrics)

    def watermark_before(self, query_name: str, batch_id: int) -> int:
        """Return the watermark Spark reported for the previous batch. Windows ending at or before it are closed.

        If the job crashed between committing and logging that batch, fall back to the last logged watermark.
        """
        with self._lock:
            self._lock.wait_for(
                lambda: (query_name, batch_id - 1) not in self._pending,
                _LISTENER_WAIT_SECONDS,
            )
        paths = (
            self._path(query_name, previous_id)
            for previous_id in reversed(range(batch_id))
        )
        latest_path = next(
            (path for path in paths if files.exists(self._spark, path)), None
        )
        if latest_path is None:
            return 0
        entry = json.loads(files.read_text(self._spark, latest_path))
        return round(datetime.fromisoformat(entry["watermark"]).timestamp() * SECOND)

    def catch_up(self, queries: Iterable[StreamingQuery]) -> None:
        """Wait until the final listener events of stopped queries have been delivered."""
        for query in queries:
            self._end_of(query.runId).wait(_LISTENER_WAIT_SECONDS)

    def onQueryStarted(self, event) -> None:
        log.debug("query %s started", event.name)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if not (progress.name or "").startswith(self._prefix):
            return
        query_name = progress.name.removeprefix(self._prefix)
        if (query_name, progress.batchId) not in self._pending:
            return
        try:
            self._record(
                query_name, progress, dict(self._pending[query_name, progress.batchId])
            )
        finally:
            with self._lock:
                del self._pending[query_name, progress.batchId]
                self._lock.notify_all()

    def onQueryTerminated(self, event) -> None:
        self._end_of(event.runId).set()

    def _record(self, query_name: str, progress, metrics: dict[str, int]) -> None:
        entry = {"query": query_name, "batch": progress.batchId}
        input_metrics = {"rows_scanned": progress.numInputRows}
        if "watermark" in progress.eventTime:
            entry["watermark"] = progress.eventTime["watermark"]
        if LATE_ROWS_METRIC in metrics:
            input_metrics[LATE_ROWS_METRIC] = metrics.pop(LATE_ROWS_METRIC)
        # A job's queries may read the same rows, so total input metrics per query to avoid double counting.
        self.totals.update(
            {
                **metrics,
                **{
                    f"{query_name}.{name}": count
                    for name, count in input_metrics.items()
                },
            }
        )
        entry_json = json.dumps({**entry, **input_metrics, **metrics})
        log.info("%s", entry_json)
        files.write_text(
            self._spark, self._path(query_name, progress.batchId), entry_json
        )

    def _path(self, query_name: str, batch_id: int) -> str:
        return f"{self._folder}/{query_name}/{batch_id:08d}.json"

    def _end_of(self, run_id) -> threading.Event:
        with self._lock:
            return self._ended[str(run_id)]
