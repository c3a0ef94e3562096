"""Publish JSON messages to topics.

A topic is a directory of JSON Lines files with one subdirectory per producer. Each line is an envelope
containing the message as ``value``, its ``key``, a ``msg_id`` that is stable across redeliveries
and, for a message loaded from a file, its ``file_name``, ``delivery`` and ``line_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, xxhash64

from watchglass.messages import MessageFormat
from watchglass.sinks.batches import BatchOutput

# Idempotent producer settings, so the broker itself does not duplicate or reorder messages.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.max.in.flight.requests.per.connection": "1",
}
# Provenance fields for messages loaded from a file.
_ORIGIN_FIELD_TYPES = {"file_name": "string", "delivery": "bigint", "line_id": "bigint"}


def build_envelope_schema(value_type: str = "string") -> str:
    """Build the envelope DDL schema. With the default type, ``value`` is read as a raw JSON string."""
    origin_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _ORIGIN_FIELD_TYPES.items()
    )
    return f"msg_id bigint, key string, {origin_ddl}, value {value_type}"


class Producer:
    """Writes messages of a given format to a topic.

    The message ID is a hash of ``id_columns``, or the row's ``msg_id`` if none are given.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        name: str,
        message_format: MessageFormat,
        id_columns: Sequence[str] = (),
    ) -> None:
        self.name = name
        self._key = message_format.key
        self._identity = id_columns
        self._fields = {
            message_format.json_names(field.name)[0]: field
            for field in message_format.schema
        }
        value_ddl = ", ".join(
            f"`{name}`: {field.dataType.simpleString()}"
            for name, field in self._fields.items()
        )
        self.output = BatchOutput(
            spark,
            f"{topic}/{name}",
            build_envelope_schema(f"struct<{value_ddl}>"),
            "json",
        )

    def envelopes(self, df: DataFrame) -> DataFrame:
        """Wrap each row in an envelope. Missing columns, like nulls, are omitted from the message."""
        input_columns = set(df.columns)
        value_columns = (
            col(field.name).alias(name)
            for name, field in self._fields.items()
            if field.name in input_columns
        )
        return df.select(
            (
                xxhash64(lit(self.name), *self._identity).alias("msg_id")
                if self._identity
                else "msg_id"
            ),
            col(self._key).alias("key"),
            *(
                name if name in input_columns else lit(None).cast(data_type).alias(name)
                for name, data_type in _ORIGIN_FIELD_TYPES.items()
            ),
            struct(*value_columns).alias("value"),
        )

    def publish(self, df: DataFrame, batch_id: int) -> int:
        """Publish ``df`` and return its row count. Idempotent per ``batch_id``."""
        return self.output.write(self.envelopes(df), batch_id)

    def read(self, envelope_field: str = "msg_id") -> DataFrame:
        """Read the published messages as columns, with ``envelope_field`` as the first column."""
        return self.output.read().select(envelope_field, *self._columns())

    def read_messages(self) -> DataFrame:
        """Read the published messages as columns, without envelope fields."""
        return self.output.read().select(self._columns())

    def read_payloads(self) -> DataFrame:
        """Read the published messages as ``(msg_id, msg_key, payload)``, where ``payload`` is raw JSON."""
        raw_df = BatchOutput(
            self.output.spark, self.output.path, build_envelope_schema(), "json"
        ).read()
        return raw_df.select(
            "msg_id", col("key").alias("msg_key"), col("value").alias("payload")
        )

    def _columns(self) -> list[Column]:
        return [
            col("value")[name].alias(field.name) for name, field in self._fields.items()
        ]


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Delivery is at-least-once, so a ``msg_id`` header allows deduplication."""
    header = struct(
        lit("msg_id").alias("key"),
        col("msg_id").cast("string").cast("binary").alias("value"),
    )
    return messages_df.select(
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        array(header).alias("headers"),
    )


def send_to_kafka(messages_df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        **KAFKA_PRODUCER_OPTIONS,
    }
    to_kafka_records(messages_df).write.format("kafka").options(**options).save()
