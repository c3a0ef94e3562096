"""Live feeds as streaming DataFrames.

A feed's location is one of

* a Parquet file or directory with the feed's declared schema,
* ``topic:<folder>``, JSON messages that another job has published there,
* ``kafka://<servers>/<topic>``, which requires Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, shiftleft, timestamp_millis

from watchglass import files, messages
from watchglass.functions.times import SECOND, epoch_ms, ingest_ms
from watchglass.schemas import INGEST_ORDER, TABLE_SCHEMAS
from watchglass.sinks.topics import build_envelope_schema

START_MODES = ("committed", "earliest", "latest", "timestamp")
# Message format of each typed feed, used when the feed arrives as JSON messages.
MESSAGE_FORMATS = {
    "payments": messages.PAYMENT,
    "complaints": messages.COMPLAINT,
    "mentions": messages.MENTION,
    "entity_updates": messages.ENTITY,
}

_TOPIC_PREFIX = "topic:"
_KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class Start:
    """A consumer's starting position. ``committed`` resumes from the last commit, falling back to earliest."""

    mode: str = "committed"
    time: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in START_MODES:
            raise ValueError(f"the start mode must be one of {', '.join(START_MODES)}")
        if (self.mode == "timestamp") != (self.time is not None):
            raise ValueError(
                "start mode timestamp, and only that, takes a time as yyyy-MM-dd HH:mm:ss"
            )
        if self.time is not None:
            epoch_ms(self.time)


@dataclass(frozen=True)
class Feed:
    """A source that reads the rows of ``table`` from ``location``."""

    spark: SparkSession
    location: str
    table: str

    @property
    def is_kafka(self) -> bool:
        return self.location.startswith(_KAFKA_PREFIX)

    @property
    def is_table(self) -> bool:
        return not self.location.startswith((_TOPIC_PREFIX, _KAFKA_PREFIX))

    @property
    def message_format(self) -> messages.MessageFormat | None:
        """The format used to decode this feed's rows, or None if they need no decoding."""
        return None if self.is_table else MESSAGE_FORMATS.get(self.table)

    def present(self) -> DataFrame:
        """Read the current contents of a file-based feed as a batch DataFrame."""
        return self._load(self.spark.read)

    def sorted_into(
        self, path: str, num_files: int, order: Column | None = None
    ) -> Feed:
        """Return a copy of a static table, written once, whose files stream by ``order`` and then ingest order."""
        if not files.exists(self.spark, path):
            sort_keys = INGEST_ORDER if order is None else (order, *INGEST_ORDER)
            with files.staging(self.spark, path) as staging_dir:
                self.present().repartitionByRange(num_files, *sort_keys).write.parquet(
                    staging_dir
                )
                # The file source reads the oldest files first, so set modification times in partition order.
                for name in files.list_child_names(self.spark, staging_dir):
                    if name.startswith("part-"):
                        files.set_modification_time(
                            self.spark,
                            f"{staging_dir}/{name}",
                            (int(name.split("-")[1]) + 1) * SECOND,
                        )
                files.commit(self.spark, staging_dir, path)
        return Feed(self.spark, path, self.table)

    def end(self) -> list[int] | None:
        """Return the latest row's ingest time and ID, if any. None for Kafka, which tracks its own offsets."""
        last_position = (
            None
            if self.is_kafka
            else self.present().select(F.max(_ingest_position())).first()[0]
        )
        return last_position and list(last_position)

    def stream(
        self,
        start: Start = Start(),
        after: list[int] | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream rows from ``start``, in micro-batches of at most ``batch_limit`` files or Kafka offsets."""
        if self.is_kafka:
            options = build_kafka_options(self.location, start, batch_limit)
            return from_kafka(
                self.spark.readStream.format("kafka").options(**options).load()
            )
        reader = self.spark.readStream
        df = self._load(
            reader.option("maxFilesPerTrigger", batch_limit) if batch_limit else reader
        )
        if start.mode == "timestamp":
            return df.where(_ingested_since(epoch_ms(start.time)))
        if after:
            # The first predicate is implied by the second, but can be pushed down to skip old row groups.
            return df.where(
                _ingested_since(after[0])
                & (_ingest_position() > lit(after).cast("array<bigint>"))
            )
        return df

    def _load(self, reader) -> DataFrame:
        path = self.location.removeprefix(_TOPIC_PREFIX)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"no {self.table} feed at {path}")
        reader = reader.option("recursiveFileLookup", True)
        if self.location.startswith(_TOPIC_PREFIX):
            return (
                reader.schema(build_envelope_schema())
                .json(path)
                .select(
                    "msg_id",
                    col("_metadata.file_modification_time").alias("ingest_time"),
                    lit(posixpath.basename(path.rstrip("/"))).alias("topic"),
                    col("key").alias("msg_key"),
                    col("value").alias("payload"),
                    "file_name",
                )
            )
        if files.is_file(self.spark, path):
            # The streaming file source requires a directory or a glob, so pass a single file as a glob.
            parent_dir, file_name = posixpath.split(path)
            path = posixpath.join(parent_dir, "{" + file_name + "}")
        return reader.schema(TABLE_SCHEMAS[self.table]).parquet(path)


def _ingested_since(start_ms: int) -> Column:
    return col("ingest_time") >= timestamp_millis(lit(start_ms))


def _ingest_position() -> Column:
    return array(ingest_ms(), "msg_id")


def parse_kafka_location(location: str) -> tuple[str, str]:
    """Parse a ``kafka://<servers>/<topic>`` location into its bootstrap servers and topic."""
    parts = urlsplit(location)
    if (
        not location.startswith(_KAFKA_PREFIX)
        or not parts.netloc
        or not parts.path.strip("/")
    ):
        raise ValueError(f"expected kafka://<servers>/<topic>, got {location}")
    return parts.netloc, parts.path.strip("/")


def build_kafka_options(
    location: str, start: Start, batch_limit: int | None = None
) -> dict[str, str]:
    servers, topic = parse_kafka_location(location)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "kafka.isolation.level": "read_committed",
    }
    if start.mode == "timestamp":
        options.update(
            startingTimestamp=str(epoch_ms(start.time)),
            startingOffsetsByTimestampStrategy="latest",
        )
    else:
        options.update(
            startingOffsets="latest" if start.mode == "latest" else "earliest"
        )
    return (
        {**options, "maxOffsetsPerTrigger": str(batch_limit)}
        if batch_limit
        else options
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to bus messages, deriving ``msg_id`` from the partition and offset."""
    return records.select(
        (shiftleft(col("partition").cast("long"), 48) + col("offset")).alias("msg_id"),
        col("timestamp").alias("ingest_time"),
        "topic",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
