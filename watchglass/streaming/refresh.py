"""Reload the dictionary and the registry of captured tables while a job is running."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchglass import files
from watchglass.functions.times import HOUR, ingest_ms
from watchglass.operators.dictionary import build_term_versions
from watchglass.operators.matching import match_words
from watchglass.operators.registry import Registration, Registry
from watchglass.sinks.batches import list_batch_ids, get_batch_path, next_batch
from watchglass.sources.tables import read_dictionary_entries
from watchglass.streaming.runner import StreamJob

log = logging.getLogger(__name__)

_TERM_VERSIONS_SCHEMA = "term_key string, valid_from_ms bigint, valid_to_ms bigint, entry_id bigint, entity_type string"


class ReloadedTable:
    """A table that is reloaded with ``load`` whenever the feed's ingest time enters a new reload period.

    Each load is saved as a snapshot in the job's directory, so the job can keep running, and restart, while
    the source table is missing or unreadable. A failed load is fatal only if no snapshot exists yet.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        load: Callable[[], DataFrame],
        reload_ms: int,
    ) -> None:
        self._name = name
        self._load = load
        self._reload_ms = reload_ms
        self._copies = job.output(f"state/{name}", schema)
        self._period: int | None = None
        if not self._copies.numbers():
            load()

    def current(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the snapshot to use for a materialized batch with an ``ingest_time`` column."""
        period = (
            batch_df.select(F.max(ingest_ms())).first()[0] or 0
        ) // self._reload_ms
        if self._period is None or period > self._period:
            self._reload(batch_id)
            self._period = period
        return self._copies.latest()

    def _reload(self, batch_id: int) -> None:
        try:
            self._copies.replace(self._load(), batch_id)
        except (OSError, PySparkException, Py4JJavaError) as exc:
            if not self._copies.numbers():
                raise
            log.warning(
                "cannot reload the %s; keeping the one last loaded: %s",
                self._name,
                _get_error_message(exc),
            )


class RefreshedDictionary:
    """The watch terms at ``path``, reloaded every ``reload_ms`` of ingest time.

    A row only matches entries from before its own reload period, so replays are deterministic.
    """

    def __init__(self, job: StreamJob, path: str, reload_ms: int = HOUR) -> None:
        def load_term_versions() -> DataFrame:
            return build_term_versions(
                read_dictionary_entries(job.spark, path), reload_ms
            )

        self._versions = ReloadedTable(
            job, "dictionary", _TERM_VERSIONS_SCHEMA, load_term_versions, reload_ms
        )

    def match(self, batch_df: DataFrame, text_col: str, batch_id: int) -> DataFrame:
        """Match words in a materialized batch against the entries valid at each row's ``ingest_time``."""
        too_early = ingest_ms() < col("valid_from_ms")
        too_late = ingest_ms() >= col("valid_to_ms")
        matches = match_words(
            batch_df, text_col, self._versions.current(batch_df, batch_id)
        )
        return matches.where(~(too_early | too_late).eqNullSafe(True))


class AppendOnlyRegistry:
    """Registrations, passed directly or in a JSON file, validated against those used to write the job's tables.

    A job fails at startup if the registry is unreadable, or removes or changes anything. A running job
    ignores such a file and keeps the ``current`` registry.
    """

    def __init__(self, job: StreamJob, source: str | Sequence[Registration]) -> None:
        if isinstance(source, str) and not files.is_file(job.spark, source):
            raise FileNotFoundError(f"no registry at {source}")
        self._spark = job.spark
        self._source = source
        self._copies = f"{job.out}/state/registry"
        snapshot_paths = [
            get_batch_path(self._copies, version)
            for version in list_batch_ids(job.spark, self._copies)
        ]
        self.current = Registry.from_json(
            files.read_text(job.spark, snapshot_paths[-1]) if snapshot_paths else "[]"
        )
        self._load()

    def reload(self) -> Registry:
        try:
            self._load()
        except (TypeError, ValueError, PySparkException, Py4JJavaError) as exc:
            log.warning(
                "cannot reload the registry; keeping the one last loaded: %s",
                _get_error_message(exc),
            )
        return self.current

    def _load(self) -> None:
        is_file = isinstance(self._source, str)
        registry = (
            Registry.from_json(files.read_text(self._spark, self._source))
            if is_file
            else Registry(self._source)
        )
        if not registry.extends(self.current):
            raise ValueError(
                f"a registry may only add tables and columns to the one in {self._copies}"
            )
        if registry.tables != self.current.tables:
            snapshot_path = get_batch_path(
                self._copies, next_batch(self._spark, self._copies)
            )
            files.write_text(self._spark, snapshot_path, registry.to_json())
            self.current = registry


def _get_error_message(exc: Exception) -> str:
    return str(exc).partition("\n\tat ")[0]
