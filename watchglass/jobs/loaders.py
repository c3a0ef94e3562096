"""Jobs that ingest delivered text files and publish their lines as JSON messages.

A delivery is identified by its file name and content, and is published once: a rerun adds only new or
changed files. Message ids are derived from the producer, delivery and line, so they stay distinct
even when different deliveries reuse the same line ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from watchglass import messages
from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import exports
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize
from watchglass.sinks.batches import BatchOutput
from watchglass.sinks.topics import Producer, build_envelope_schema

# Store only a reference to each rejected line, as its content may include card numbers.
REJECTED_LINES_SCHEMA = "file_name string, line_id bigint, reason string"
CARD_PAYMENT = messages.PAYMENT.plus(
    "latitude double, longitude double, is_fraud boolean"
)
_STRING_MAP_TYPE = "map<string, string>"
_LINE_KEY = ("delivery", "line_id")


def publish_complaint_files(
    spark: SparkSession, complaint_lines: DataFrame, out: str
) -> JobResult:
    """Publish each line of complaint files in any layout, without validation, keyed by complaint id."""
    records_df = exports.parse_complaint_fields(complaint_lines).withColumnsRenamed(
        {"complaint_id": "key", "data": "value"}
    )
    return _publish_raw(
        spark,
        complaint_lines,
        records_df,
        f"{out}/{messages.COMPLAINT_TOPIC}",
        _STRING_MAP_TYPE,
    )


def publish_sanctions_files(
    spark: SparkSession, sanction_lines: DataFrame, out: str
) -> JobResult:
    """Publish each line of sanctions files in any layout as a record with a stable id."""
    records_df = exports.parse_sanction_fields(sanction_lines).withColumns(
        {"key": col("id"), "value": struct("id", "data")}
    )
    value_type = f"struct<id: string, data: {_STRING_MAP_TYPE}>"
    return _publish_raw(
        spark,
        sanction_lines,
        records_df,
        f"{out}/{messages.SANCTIONS_TOPIC}",
        value_type,
    )


def ingest_complaint_files(
    spark: SparkSession, complaint_lines: DataFrame, out: str
) -> JobResult:
    """Validate complaint files and publish the valid lines as typed complaints, in date order."""
    producer = Producer(
        spark,
        f"{out}/{messages.COMPLAINT_TOPIC}",
        "complaint_files",
        messages.COMPLAINT,
        _LINE_KEY,
    )
    return _publish_validated(
        spark, complaint_lines, exports.parse_complaints(complaint_lines), producer, out
    )


def ingest_card_files(
    spark: SparkSession, card_lines: DataFrame, out: str
) -> JobResult:
    """Validate card files and publish the valid lines as masked transactions, in time order."""
    producer = Producer(
        spark,
        f"{out}/{messages.TRANSACTION_TOPIC}",
        "card_files",
        CARD_PAYMENT,
        _LINE_KEY,
    )
    return _publish_validated(
        spark, card_lines, exports.parse_card_payments(card_lines), producer, out
    )


def _publish_validated(
    spark: SparkSession,
    lines_df: DataFrame,
    parsed_df: DataFrame,
    producer: Producer,
    out: str,
) -> JobResult:
    parsed_df = materialize(
        filter_new_deliveries(producer.output, _with_delivery(parsed_df, lines_df))
    )
    quarantine = BatchOutput(
        spark,
        f"{out}/rejected_{producer.name}",
        f"{REJECTED_LINES_SCHEMA}, delivery bigint",
    )
    # Write to the quarantine first: reruns skip a delivery once it has been published.
    rejected_count = quarantine.append(
        filter_new_deliveries(quarantine, parsed_df.where(col("reason").isNotNull()))
    )
    valid_df = parsed_df.where(col("reason").isNull()).orderBy(
        "timestamp_ms", "line_id"
    )
    metrics = {
        "published": producer.output.append(producer.envelopes(valid_df)),
        "rejected": rejected_count,
    }
    return finish_job(
        producer.read("line_id"), metrics, quarantine.read().drop("delivery")
    )


def _publish_raw(
    spark: SparkSession,
    lines_df: DataFrame,
    records_df: DataFrame,
    topic_path: str,
    value_type: str,
) -> JobResult:
    producer_name = "raw_files"
    output = BatchOutput(
        spark,
        f"{topic_path}/{producer_name}",
        build_envelope_schema(value_type),
        "json",
    )
    new_records_df = filter_new_deliveries(output, _with_delivery(records_df, lines_df))
    published_count = output.append(
        new_records_df.withColumn("msg_id", xxhash64(lit(producer_name), *_LINE_KEY))
    )
    return finish_job(output.read(), {"published": published_count})


def filter_new_deliveries(output: BatchOutput, df: DataFrame) -> DataFrame:
    """Return the rows whose ``delivery`` is not already in the output."""
    if not output.numbers():
        return df
    return lookup_join(
        df, output.read().select("delivery").distinct(), ["delivery"], "left_anti"
    )


def _with_delivery(records_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return lookup_join(
        records_df,
        exports.fingerprint_files(lines_df).drop("line_count"),
        ["file_name"],
    )
