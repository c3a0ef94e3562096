"""Mention extraction from payments and complaints: topic classification, dictionary matching and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from watchglass.jobs import extraction
from watchglass.operators import mentions, merchants
from watchglass.operators.matching import match_phrases, match_words
from watchglass.operators.topics import classify
from watchglass.plans.inputs import replay, table, terms


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complaint to every topic its text matches, falling back to its issue type."""
    classified = classify(table(spark, data_dir, "complaints", spread=True))
    return classified.select("msg_id", "topic", "complaint_id", "is_fallback")


def complaint_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all single-word dictionary matches in the complaint narratives, with character offsets."""
    complaints = table(spark, data_dir, "complaints", spread=True).select(
        "msg_id", "complaint_text"
    )
    matches = match_words(
        complaints,
        "complaint_text",
        terms(spark, data_dir).select("term_key", "entity_type"),
    )
    return matches.select(
        "msg_id",
        "start_pos",
        "end_pos",
        "entity",
        "entity_type",
        lit(1.0).alias("confidence"),
    )


def complaint_phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dictionary terms of up to three words in each complaint narrative."""
    complaints = table(spark, data_dir, "complaints", spread=True).select(
        "msg_id", "complaint_id", "complaint_text"
    )
    matches = match_phrases(
        complaints,
        "complaint_text",
        terms(spark, data_dir).select("term_key", "entity_type"),
    )
    return matches.select(
        "msg_id",
        col("term_key").alias("term"),
        "complaint_id",
        "entity_type",
        "word_count",
    )


def transaction_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a mention for each payment's receiver and each dictionary word in its description."""
    payments = table(spark, data_dir, "payments", spread=True)
    return mentions.extract_payment_mentions(payments, terms(spark, data_dir)).drop(
        "ingest_time"
    )


def complaint_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one mention per topic for each complaint's company and each dictionary word in its narrative."""
    return mentions.extract_complaint_mentions(
        table(spark, data_dir, "complaints", spread=True), terms(spark, data_dir)
    )


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union company mentions from complaints and payments, with normalised names."""
    complaints, payments = (
        table(spark, data_dir, name, spread=True) for name in ("complaints", "payments")
    )
    return mentions.extract_company_mentions(complaints, payments)


def merchant_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each receiver's payment count per 7-day sliding window with the mean of its previous 30 windows."""
    return merchants.compute_volume_baseline(table(spark, data_dir, "payments"))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per receiver and 7-day sliding window to detect fan-in spikes."""
    sender_counts = merchants.count_distinct_senders(table(spark, data_dir, "payments"))
    return sender_counts.withColumnRenamed("sender_count", "sender_estimate")


def merchant_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants from the payment stream and return the 7-day windows above the risk threshold."""
    return replay(
        extraction.score_merchants, spark, data_dir, "payments", "watch_terms"
    ).rows.select(
        "entity",
        "window_end_ms",
        "mention_count",
        "risk_score",
        "entity_type",
        "category",
        "char_pos",
        "context",
        "timestamp_ms",
    )


def complaint_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the complaint stream into daily summaries per entity and topic."""
    return replay(
        extraction.summarise_complaints, spark, data_dir, "complaints", "watch_terms"
    ).rows.select(
        "entity",
        "category",
        "window_start_ms",
        "mention_count",
        "entity_type",
        "context",
        "timestamp_ms",
        "source_type",
        "risk_score",
    )


def complaint_entity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the complaint stream into daily summaries per entity across all topics."""
    result = replay(
        extraction.summarise_complaints,
        spark,
        data_dir,
        "complaints",
        "watch_terms",
        per_topic=False,
    )
    return result.rows.select(
        "entity",
        "window_start_ms",
        "mention_count",
        "entity_type",
        "category",
        "context",
        "timestamp_ms",
        "source_type",
        "risk_score",
    )


def mention_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the merchant and complaint jobs publish to the shared mentions topic."""
    result = replay(
        extraction.extract_mentions,
        spark,
        data_dir,
        "payments",
        "complaints",
        "watch_terms",
    )
    return result.rows.drop(
        "msg_id", "mention_count", "window_start_ms", "window_end_ms"
    )


def dictionary_refresh_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match words in streamed payments against the dictionary snapshot from the start of each hour."""
    return replay(
        extraction.match_descriptions, spark, data_dir, "payments", "watch_terms"
    ).rows
