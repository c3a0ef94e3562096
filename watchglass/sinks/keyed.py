"""Parquet tables with upsert support."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from watchglass import files
from watchglass.operators.ordering import last_per_key
from watchglass.operators.skew import lookup_join
from watchglass.session import get_shuffle_partitions
from watchglass.sinks.batches import BatchOutput, get_batch_path, next_batch

SNAPSHOT_INTERVAL = 30
MIN_BUCKETS = 16
_BUCKET_INDEX_FILE = "_buckets.json"


class KeyedTable:
    """A merge-on-read table keyed by ``keys``, where an upsert writes only the changed rows.

    ``merge_fn`` reduces the rows for each key and must accept its own output. Reads merge the latest
    snapshot with subsequent changes. Accumulated changes are compacted into a new snapshot, which
    rewrites only the affected hash buckets and references older snapshots for the rest. The first
    snapshot fixes the bucket count at one per shuffle partition, with a minimum of ``MIN_BUCKETS``.

    With ``keep_replaced``, superseded data is retained until the next snapshot, for in-flight readers
    and for retries that read the previous table state. Only data written by this instance is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        keep_replaced: bool = True,
    ) -> None:
        self.path = path
        self.changes = BatchOutput(spark, f"{path}/changes", schema)
        self.snapshots = BatchOutput(spark, f"{path}/snapshots", schema)
        self._spark = spark
        self._keys = list(keys)
        self._merge = merge_fn
        self._snapshot_every = snapshot_every
        self._snapshots_kept = 2 if keep_replaced else 1
        self._own_snapshots: set[int] = set()

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        expiry_condition: Column | None = None,
    ) -> int:
        """Upsert ``df`` and return the number of affected keys. Idempotent per ``batch_id``.

        If this triggers a compaction, rows matching ``expiry_condition`` are dropped.
        """
        if batch_id is None:
            batch_id = self.next_batch()
        upserted_count = self.changes.write(self._merge(df), batch_id)
        if len(self._sources()[1]) >= self._snapshot_every:
            self.compact(batch_id, expiry_condition)
        return upserted_count

    def next_batch(self) -> int:
        return max(
            next_batch(self._spark, output.path)
            for output in (self.changes, self.snapshots)
        )

    def read(
        self, *, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch, or pruned to the buckets and rows of distinct ``keys``."""
        index, change_ids = self._sources(before)
        buckets = (
            self._buckets_of(keys, len(index))
            if keys is not None and index
            else range(len(index))
        )
        df = self._stored(index, buckets).unionByName(self.changes.read(change_ids))
        if keys is not None and (index or change_ids):
            df = lookup_join(df, keys, self._keys, "left_semi").select(df.columns)
        return (
            self._merge(df).select(df.columns)
            if bool(index) + len(change_ids) > 1
            else df
        )

    def may_hold(self, condition: Column) -> bool:
        """Return whether any stored row, even a superseded one, matches ``condition``. File statistics usually suffice."""
        index, change_ids = self._sources()
        return (
            not self._stored(index, range(len(index)))
            .union(self.changes.read(change_ids))
            .where(condition)
            .isEmpty()
        )

    def compact(
        self,
        batch_id: int,
        expiry_condition: Column | None = None,
        deletion_log: BatchOutput | None = None,
    ) -> int:
        """Rewrite buckets with changed or expired rows, dropping the expired rows. Idempotent per ``batch_id``.

        If ``deletion_log`` is given, write the dropped rows to it first and return their count; otherwise return 0.
        """
        if self.snapshots.has(batch_id):
            return (
                deletion_log.read([batch_id]).count()
                if deletion_log and deletion_log.has(batch_id)
                else 0
            )
        index, change_ids = self._sources()
        index = index or [None] * max(get_shuffle_partitions(self._spark), MIN_BUCKETS)
        is_expired = (
            lit(False)
            if expiry_condition is None
            else expiry_condition.eqNullSafe(True)
        )
        changes_df = self.changes.read(change_ids)
        dirty_buckets = self._buckets_of(
            changes_df.union(self._stored(index, range(len(index))).where(is_expired)),
            len(index),
        )
        if not dirty_buckets:
            return 0
        merged_df = self._merge(
            self._stored(index, dirty_buckets).union(changes_df)
        ).select(changes_df.columns)
        deleted_count = (
            deletion_log.write(merged_df.where(is_expired), batch_id)
            if deletion_log
            else 0
        )
        self._write_snapshot(
            merged_df.where(~is_expired), index, dirty_buckets, batch_id
        )
        self._discard_replaced()
        return deleted_count

    def superseded(self) -> list[str]:
        """List obsolete directories left by earlier runs. The table owner is responsible for deleting them."""
        min_retained_id, obsolete_paths = self._replaced(self.snapshots.numbers())
        return [
            *(
                get_batch_path(self.changes.path, batch_id)
                for batch_id in self.changes.numbers(min_retained_id)
            ),
            *obsolete_paths,
        ]

    def _write_snapshot(
        self,
        df: DataFrame,
        index: list[int | None],
        dirty_buckets: set[int],
        batch_id: int,
    ) -> None:
        target_path = get_batch_path(self.snapshots.path, batch_id)
        with files.staging(self._spark, target_path) as staging_path:
            bucketed_df = df.withColumn("bucket", self._bucket(len(index))).repartition(
                len(dirty_buckets), "bucket"
            )
            writer = bucketed_df.sortWithinPartitions(
                "bucket", *self._keys
            ).write.partitionBy("bucket")
            writer.options(**files.NO_SUCCESS_MARKER).parquet(staging_path)
            written_buckets = {
                int(name.removeprefix("bucket="))
                for name in self._bucket_names(staging_path)
            }
            index = [
                (
                    batch_id
                    if bucket in written_buckets
                    else None if bucket in dirty_buckets else snapshot_id
                )
                for bucket, snapshot_id in enumerate(index)
            ]
            files.write_text(
                self._spark, f"{staging_path}/{_BUCKET_INDEX_FILE}", json.dumps(index)
            )
            files.commit(self._spark, staging_path, target_path)
        self._own_snapshots.add(batch_id)

    def _replaced(self, snapshot_ids: Iterable[int]) -> tuple[int, list[str]]:
        """Return the earliest change batch ID to retain and the unreferenced directories of the given snapshots."""
        retained_ids = self.snapshots.numbers()[-self._snapshots_kept :]
        obsolete_paths = []
        indexes = [self._index(snapshot_id) for snapshot_id in retained_ids]
        for snapshot_id in sorted(set(snapshot_ids) - set(retained_ids)):
            path = get_batch_path(self.snapshots.path, snapshot_id)
            referenced_names = {
                f"bucket={bucket}"
                for index in indexes
                for bucket, referenced_id in enumerate(index)
                if referenced_id == snapshot_id
            }
            unreferenced_paths = [
                f"{path}/{name}"
                for name in self._bucket_names(path)
                if name not in referenced_names
            ]
            obsolete_paths += unreferenced_paths if referenced_names else [path]
        return (
            retained_ids[0] + 1 if len(retained_ids) == self._snapshots_kept else 0
        ), obsolete_paths

    def _discard_replaced(self) -> None:
        min_retained_id, obsolete_paths = self._replaced(self._own_snapshots)
        self.changes.discard_own(min_retained_id)
        for path in obsolete_paths:
            files.remove_folder(self._spark, path)
        self._own_snapshots.intersection_update(self.snapshots.numbers())

    def _sources(self, before: int | None = None) -> tuple[list[int | None], list[int]]:
        """Return the latest bucket index (snapshot ID per bucket, ``None`` if empty) and subsequent change batch IDs."""
        snapshot_id = max(self.snapshots.numbers(before), default=-1)
        change_ids = [
            batch_id
            for batch_id in self.changes.numbers(before)
            if batch_id > snapshot_id
        ]
        return self._index(snapshot_id) if snapshot_id >= 0 else [], change_ids

    def _index(self, snapshot_id: int) -> list[int | None]:
        return json.loads(
            files.read_text(
                self._spark,
                f"{get_batch_path(self.snapshots.path, snapshot_id)}/{_BUCKET_INDEX_FILE}",
            )
        )

    def _bucket(self, num_buckets: int) -> Column:
        key_columns = (
            col(key).cast(self.changes.schema[key].dataType) for key in self._keys
        )
        return pmod(xxhash64(*key_columns), lit(num_buckets))

    def _buckets_of(self, df: DataFrame, num_buckets: int) -> set[int]:
        return set(df.select(collect_set(self._bucket(num_buckets))).first()[0])

    def _bucket_names(self, snapshot_path: str) -> list[str]:
        return [
            name
            for name in files.list_child_names(self._spark, snapshot_path)
            if name.startswith("bucket=")
        ]

    def _stored(self, index: list[int | None], buckets: Iterable[int]) -> DataFrame:
        nonempty_buckets = [bucket for bucket in buckets if index[bucket] is not None]
        paths = [
            f"{get_batch_path(self.snapshots.path, index[bucket])}/bucket={bucket}"
            for bucket in nonempty_buckets
        ]
        return (
            self._spark.read.schema(self.snapshots.schema).parquet(*paths)
            if paths
            else self.snapshots.read([])
        )


def create_upsert_table(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: Sequence[str],
    order: Sequence[str],
) -> KeyedTable:
    """Create a table that keeps the latest row for each key, as determined by ``order``."""
    return KeyedTable(
        spark, path, schema, keys, lambda df: last_per_key(df, keys, order)
    )
