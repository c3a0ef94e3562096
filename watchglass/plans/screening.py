"""Queries that screen mentions and payments for sanctioned parties and risk indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchglass.jobs import alerting, listings
from watchglass.operators import screening
from watchglass.plans.inputs import replay, table, terms
from watchglass.scratch import create_scratch_dir
from watchglass.sources.tables import table_path
from watchglass.streaming.runner import REPLAY_SETTINGS


def sanctioned_entity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published for streamed mentions of sanctioned names, with supporting evidence."""
    return replay(
        alerting.watch_sanctioned, spark, data_dir, "mentions", "entity_updates"
    ).rows


def suspicious_transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published for streamed payments that are flagged as suspicious or have a high risk score."""
    return replay(alerting.watch_payments, spark, data_dir, "payments").rows


def sanctioned_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and distinct senders for each sanctioned dictionary term found in payment descriptions."""
    return screening.aggregate_term_hits(
        table(spark, data_dir, "payments", spread=True), terms(spark, data_dir)
    )


def fuzzy_name_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receiver names within edit distance two of a sanctioned name, which exact matching would miss."""
    return screening.find_fuzzy_matches(
        table(spark, data_dir, "payments"), table(spark, data_dir, "entity_updates")
    )


def payment_screening_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each payment's sender and receiver against the TTL-based sanctions lookup as of its event time."""
    return screening.screen_as_of(
        table(spark, data_dir, "payments"), table(spark, data_dir, "entity_updates")
    )


def new_listing_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sanctioned party's pre-listing payments by counterparty and currency."""
    payments = table(spark, data_dir, "payments")
    updates = table(spark, data_dir, "entity_updates")
    return screening.aggregate_pre_listing_payments(payments, updates)


def sanctions_onboarding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sanctions lists as entity records, each enriched with a summary of its name's daily risk scores."""
    lines = table(spark, data_dir, "sanction_lines", spread=True)
    return listings.onboard_sanctions(
        spark, lines, table_path(data_dir, "mentions"), create_scratch_dir(spark)
    ).rows


def list_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sanctions list matches in the party names and free text of streamed payments and complaints."""
    lines = table(spark, data_dir, "sanction_lines", spread=True)
    feed_paths = table_path(data_dir, "payments"), table_path(data_dir, "complaints")
    return listings.screen_against_lists(
        spark, lines, *feed_paths, create_scratch_dir(spark), REPLAY_SETTINGS
    ).rows
