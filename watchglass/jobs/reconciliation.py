"""Job that ingests delivered files through topics into typed tables and reconciles the line counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from watchglass import files, messages
from watchglass.jobs import loaders
from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import exports
from watchglass.operators.decoding import decode_json
from watchglass.operators.ordering import ordered_scan, row_count
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize
from watchglass.session import run_concurrently
from watchglass.sinks.batches import BatchOutput
from watchglass.streaming.runner import (
    REJECTED_MESSAGES_SCHEMA,
    StreamJob,
    StreamSettings,
)


@dataclass(frozen=True)
class _FeedSpec:
    """Ingestion settings for one file type: its loader, topic and message format."""

    name: str
    load: Callable[[SparkSession, DataFrame, str], JobResult]
    topic: str
    message_format: messages.MessageFormat

    def receipts(self, spark: SparkSession, out: str) -> BatchOutput:
        schema = "file_name string, delivery bigint, line_count bigint"
        return BatchOutput(spark, f"{out}/{self.name}_deliveries", schema)

    def records(self, spark: SparkSession, out: str) -> BatchOutput:
        schema = f"msg_id bigint, file_name string, {self.message_format.columns}"
        return BatchOutput(spark, f"{out}/{self.name}_records", schema)


_FEEDS = (
    _FeedSpec(
        "card",
        loaders.ingest_card_files,
        messages.TRANSACTION_TOPIC,
        loaders.CARD_PAYMENT,
    ),
    _FeedSpec(
        "complaint",
        loaders.ingest_complaint_files,
        messages.COMPLAINT_TOPIC,
        messages.COMPLAINT,
    ),
)


def reconcile_deliveries(
    spark: SparkSession,
    card_lines: DataFrame,
    complaint_lines: DataFrame,
    out: str,
    instalments: int = 1,
) -> JobResult:
    """Publish card and complaint files, decode the topics into tables, and return a per-file reconciliation report.

    The report covers every run in the output directory. A backlog can be split into several ``instalments``.
    Each is a separate run whose records are available before the next one starts.
    """
    if instalments < 1:
        raise ValueError("there must be at least one instalment")
    splits_by_feed = [
        _split_by_file(lines, instalments) for lines in (card_lines, complaint_lines)
    ]
    metrics: Counter[str] = Counter()
    for instalment in zip(*splits_by_feed):
        load_tasks = {
            feed.name: partial(_ingest_delivery, spark, feed, lines, out)
            for feed, lines in zip(_FEEDS, instalment)
        }
        load_results = run_concurrently(spark, load_tasks)
        job = StreamJob(spark, out, StreamSettings(until="caught-up"))
        for feed in _FEEDS:
            metrics.update(load_results[feed.name].figures)
            _add_decoding(job, feed)
        metrics.update(job.run())
    reports = (
        _build_feed_report(spark, feed, load_results[feed.name].rejected, out)
        for feed in _FEEDS
    )
    return finish_job(DataFrame.union(*reports), metrics)


def _split_by_file(lines: DataFrame, num_splits: int) -> list[DataFrame]:
    if num_splits == 1:
        return [lines]
    file_names_df = lines.select("file_name").distinct()
    numbered_df = materialize(
        ordered_scan(file_names_df, [], ["file_name"]).before(number=row_count()).rows()
    )
    file_splits = (
        numbered_df.where(col("number") % num_splits == split_index)
        for split_index in range(num_splits)
    )
    return [
        lookup_join(lines, split_df, ["file_name"], "left_semi")
        for split_df in file_splits
    ]


def _ingest_delivery(
    spark: SparkSession, feed: _FeedSpec, lines: DataFrame, out: str
) -> JobResult:
    """Load the files, recording line counts before parsing so that downstream data loss is detectable."""
    delivery_log = feed.receipts(spark, out)
    delivery_log.append(
        loaders.filter_new_deliveries(delivery_log, exports.fingerprint_files(lines))
    )
    files.make_folder(spark, f"{out}/{feed.topic}")
    return feed.load(spark, lines, out)


def _add_decoding(job: StreamJob, feed: _FeedSpec) -> None:
    table = feed.records(job.spark, job.out)
    quarantine = job.output(f"undecodable_{feed.name}s", REJECTED_MESSAGES_SCHEMA)

    @job.rereading
    def write_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "stored": table.write(batch_df.where(col("reason").isNull()), batch_id),
            "undecodable": quarantine.write(
                batch_df.where(col("reason").isNotNull()), batch_id
            ),
        }

    messages_df = job.feed(f"topic:{job.out}/{feed.topic}", "bus_messages")
    job.each_batch(
        f"{feed.name}_records",
        decode_json(messages_df, feed.message_format),
        write_batch,
    )


def _build_feed_report(
    spark: SparkSession, feed: _FeedSpec, quarantine_df: DataFrame, out: str
) -> DataFrame:
    records_df = feed.records(spark, out).read()
    amount = (
        col("amount") if "amount" in records_df.columns else lit(None).cast("double")
    )
    stored_stats_df = records_df.groupBy("file_name").agg(
        count("*").alias("stored_count"),
        count_distinct(feed.message_format.key).alias("id_count"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
        F.sum(amount).alias("amount_total"),
    )
    line_counts_df = (
        feed.receipts(spark, out)
        .read()
        .groupBy("file_name")
        .agg(F.sum("line_count").alias("line_count"))
    )
    rejected_counts_df = quarantine_df.groupBy("file_name").agg(
        count("*").alias("rejected_count")
    )
    joined_df = line_counts_df.join(rejected_counts_df, "file_name", "left").join(
        stored_stats_df, "file_name", "left"
    )
    report_df = joined_df.fillna(0, ["rejected_count", "stored_count", "id_count"])
    return report_df.select(lit(feed.name.upper()).alias("feed"), "*")
