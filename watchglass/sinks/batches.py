"""Sinks made of numbered, write-once batch directories that are committed atomically."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from watchglass import files

_BATCH_PREFIX = "batch="


def list_batch_ids(
    spark: SparkSession, path: str, before: int | None = None
) -> list[int]:
    """Return the IDs of the committed batches under ``path``, in ascending order."""
    names = files.list_child_names(spark, path)
    batch_ids = sorted(
        int(name.removeprefix(_BATCH_PREFIX))
        for name in names
        if name.startswith(_BATCH_PREFIX)
    )
    return [batch_id for batch_id in batch_ids if before is None or batch_id < before]


def get_batch_path(path: str, number: int) -> str:
    return f"{path}/{_BATCH_PREFIX}{number:08d}"


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest batch, or ``path`` itself if it contains no batches."""
    batch_ids = list_batch_ids(spark, path)
    return get_batch_path(path, batch_ids[-1]) if batch_ids else path


def next_batch(spark: SparkSession, path: str) -> int:
    return max(list_batch_ids(spark, path), default=-1) + 1


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate a batch and discard the output, since a stream only commits state when its rows are consumed."""
    rows.write.format("noop").mode("append").save()


class BatchOutput:
    """A directory of ``batch=<n>`` subdirectories.

    Use it either as a log (``write`` or ``append``, then ``read``) or as a versioned table
    (``replace``, then ``latest``). Each batch is staged under a hidden name and then renamed, so readers
    never see a partial batch. Writes are idempotent per batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.names
        self._format = file_format
        self._own: set[int] = set()

    def has(self, number: int) -> bool:
        return files.exists(self.spark, get_batch_path(self.path, number))

    def numbers(self, before: int | None = None) -> list[int]:
        return list_batch_ids(self.spark, self.path, before)

    def write(self, rows: DataFrame, number: int) -> int:
        """Write batch ``number`` to the log, unless it is empty, and return its row count."""
        return self._store(rows, number, keep_empty=False)

    def append(self, rows: DataFrame) -> int:
        """Append the next batch to the log, unless it is empty, and return its row count."""
        return self.write(rows, next_batch(self.spark, self.path))

    def replace(self, rows: DataFrame, number: int | None = None) -> int:
        """Write a new version and return its row count. The previous version is retained for retries."""
        if number is None:
            number = next_batch(self.spark, self.path)
        row_count = self._store(rows, number, keep_empty=True)
        self.discard_own(max(self.numbers(number), default=0))
        return row_count

    def discard_own(self, before: int) -> None:
        """Delete superseded batches written by this instance. Batches from earlier runs are retained."""
        for batch_id in [
            batch_id for batch_id in sorted(self._own) if batch_id < before
        ]:
            files.remove_folder(self.spark, get_batch_path(self.path, batch_id))
            self._own.remove(batch_id)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = [
            get_batch_path(self.path, batch_id)
            for batch_id in (self.numbers() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.format(self._format).schema(self.schema).load(paths)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, optionally restricted to IDs less than ``before``."""
        return self.read(self.numbers(before)[-1:])

    def _store(self, rows: DataFrame, number: int, keep_empty: bool) -> int:
        observation = Observation()
        observed_df = rows.select(self.columns).observe(
            observation, count("*").alias("rows")
        )
        if self.has(number):
            force_evaluation(observed_df)
            return observation.get["rows"]
        target_path = get_batch_path(self.path, number)
        with files.staging(self.spark, target_path) as staging_path:
            observed_df.write.format(self._format).options(
                ignoreNullFields=True, **files.NO_SUCCESS_MARKER
            ).save(staging_path)
            if keep_empty or observation.get["rows"]:
                files.commit(self.spark, staging_path, target_path)
                self._own.add(number)
        return observation.get["rows"]
