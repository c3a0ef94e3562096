"""Ingestion queries that parse delivered files and raw messages into records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from watchglass.jobs import bus, loaders, reconciliation
from watchglass.operators import exports
from watchglass.plans.inputs import replay, table
from watchglass.scratch import create_scratch_dir


def complaint_file_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per line from complaint files of any layout and return the exploded fields."""
    lines = table(spark, data_dir, "complaint_lines", spread=True)
    messages = loaders.publish_complaint_files(
        spark, lines, create_scratch_dir(spark)
    ).rows
    return _explode_fields(messages, "value", "msg_key")


def sanctions_file_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per line from sanctions files of any layout and return the exploded fields."""
    lines = table(spark, data_dir, "sanction_lines", spread=True)
    messages = loaders.publish_sanctions_files(
        spark, lines, create_scratch_dir(spark)
    ).rows
    return _explode_fields(messages, "value.data", "record_id")


def complaint_file_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid complaint file lines and publish them as typed complaint records."""
    lines = table(spark, data_dir, "complaint_lines", spread=True)
    return loaders.ingest_complaint_files(
        spark, lines, create_scratch_dir(spark)
    ).rows.select(
        "line_id",
        "complaint_id",
        "complaint_date",
        "timestamp_ms",
        "company",
        "issue_category",
        "issue_type",
        "complaint_text",
        "state_code",
    )


def card_file_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid card file lines and publish them as masked transactions in the standard schema."""
    lines = table(spark, data_dir, "card_lines", spread=True)
    return loaders.ingest_card_files(
        spark, lines, create_scratch_dir(spark)
    ).rows.select(
        "line_id",
        "transaction_id",
        "timestamp_ms",
        "receiver_id",
        "receiver_name",
        "amount",
        "currency",
        "transaction_type",
        "merchant_category",
        "card_number_hash",
        "latitude",
        "longitude",
        "location_data",
        "is_fraud",
    )


def delivery_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load card and complaint files in two batches and reconcile delivered, rejected and stored lines per file."""
    line_dfs = (
        table(spark, data_dir, name, spread=True)
        for name in ("card_lines", "complaint_lines")
    )
    return reconciliation.reconcile_deliveries(
        spark, *line_dfs, create_scratch_dir(spark), instalments=2
    ).rows


def card_peak_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's card line count and peak minute, for sizing topics and their consumers."""
    return exports.find_peak_minutes(table(spark, data_dir, "card_lines"))


def transaction_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message on the JSON transaction topic into a typed record, or flag it as corrupt."""
    result = replay(bus.decode_transactions, spark, data_dir, "bus_messages")
    corrupt_records = result.rejected.select("msg_id", lit(True).alias("is_corrupt"))
    return corrupt_records.unionByName(
        result.rows.withColumn("is_corrupt", lit(False)), allowMissingColumns=True
    )


def complaint_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages from all producers on the JSON complaint topic into a common schema."""
    return replay(bus.decode_complaints, spark, data_dir, "bus_messages").rows


def text_message_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed CSV transactions with the dictionary phrases matched in their descriptions."""
    return replay(
        bus.screen_text_messages, spark, data_dir, "bus_messages", "watch_terms"
    ).rows


def _explode_fields(messages: DataFrame, map_col: str, key_alias: str) -> DataFrame:
    return messages.select(
        "line_id",
        explode(map_col).alias("field_name", "field_value"),
        col("key").alias(key_alias),
    )
