"""Extract entity mentions from payments and complaints. All functions support streaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, explode_outer, lit, when

from watchglass.functions.names import normal_name
from watchglass.functions.numbers import plain_number
from watchglass.functions.text import null_to_empty
from watchglass.functions.times import event_ms
from watchglass.operators.matching import WHOLE_TEXT, match_words
from watchglass.operators.topics import TOPIC_PATTERNS, TopicPattern, topics

# Characters of context kept on each side of a dictionary match.
DESCRIPTION_MARGIN = 20
NARRATIVE_MARGIN = 50


def mention_reject_reason() -> Column:
    """Return the reason a mention is excluded from windowed counts, or null if it is valid."""
    has_invalid_timestamp = coalesce("timestamp_ms", lit(0)) <= 0
    return when(col("entity").isNull(), "no entity").when(
        has_invalid_timestamp, "no time"
    )


def dated(mentions: DataFrame) -> DataFrame:
    """Filter to mentions with a non-null entity and a positive timestamp."""
    return mentions.where(col("entity").isNotNull() & (col("timestamp_ms") > 0))


def extract_payment_mentions(payments: DataFrame, terms: DataFrame) -> DataFrame:
    """Extract one mention for each payment's receiver and one per dictionary match in its description."""
    timestamped = payments.withColumn("timestamp_ms", event_ms())
    receiver_mentions = timestamped.where(col("receiver_id").isNotNull()).select(
        "msg_id",
        lit("TRANSACTION").alias("category"),
        lit(0).alias("char_pos"),
        col("receiver_id").alias("entity"),
        lit("MERCHANT").alias("entity_type"),
        _payment_context(": ").alias("context"),
        "timestamp_ms",
        "ingest_time",
    )
    descriptions = timestamped.select(
        "msg_id", "timestamp_ms", "ingest_time", "description"
    )
    term_mentions = _extract_term_mentions(
        descriptions, "description", terms, DESCRIPTION_MARGIN
    )
    return receiver_mentions.unionByName(
        term_mentions.withColumn("category", lit("TRANSACTION_DESC"))
    )


def extract_complaint_mentions(
    complaints: DataFrame,
    terms: DataFrame,
    topic_patterns: Mapping[str, TopicPattern] = TOPIC_PATTERNS,
) -> DataFrame:
    """Extract one mention for each complaint's company and one per dictionary match, repeated for each topic."""
    narratives = complaints.select(
        "msg_id",
        "complaint_id",
        "company",
        "issue_type",
        "complaint_text",
        topics(topic_patterns).alias("topics"),
        event_ms().alias("timestamp_ms"),
    )
    term_mentions = _extract_term_mentions(
        narratives, "complaint_text", terms, NARRATIVE_MARGIN, mark_texts=True
    )
    is_company = col("entity") == WHOLE_TEXT
    company_overrides = {
        "char_pos": lit(0),
        "entity": col("company"),
        "entity_type": lit("FINANCIAL_INSTITUTION"),
        "context": null_to_empty("issue_type"),
    }
    return term_mentions.where(~is_company | col("company").isNotNull()).select(
        "msg_id",
        explode_outer("topics").alias("category"),
        when(is_company, "COMPLAINT").otherwise("COMPLAINT_TEXT").alias("source_type"),
        *(
            when(is_company, value).otherwise(col(name)).alias(name)
            for name, value in company_overrides.items()
        ),
        col("complaint_id").alias("source_id"),
        "timestamp_ms",
    )


def extract_company_mentions(complaints: DataFrame, payments: DataFrame) -> DataFrame:
    """Extract one company mention per complaint and per payment, using the normalised company name."""

    def build_mention_columns(
        source_type: str, name_col: str, source_id_col: str, context: Column
    ) -> list[Column]:
        return [
            lit(source_type).alias("source_type"),
            col("msg_id"),
            normal_name(name_col).alias("entity"),
            lit("COMPANY").alias("entity_type"),
            col(source_id_col).alias("source_id"),
            context.alias("context"),
            event_ms().alias("timestamp_ms"),
        ]

    complaint_mentions = complaints.where(col("company").rlike(r"\S")).select(
        build_mention_columns(
            "COMPLAINT", "company", "complaint_id", col("complaint_text")
        )
    )
    payment_mentions = payments.where(col("receiver_name").rlike(r"\S")).select(
        build_mention_columns(
            "TRANSACTION", "receiver_name", "transaction_id", _payment_context(" of ")
        )
    )
    return complaint_mentions.unionByName(payment_mentions)


def _extract_term_mentions(
    texts: DataFrame,
    text_col: str,
    terms: DataFrame,
    margin: int,
    mark_texts: bool = False,
) -> DataFrame:
    matches = match_words(
        texts, text_col, terms.select("term_key", "entity_type"), margin, mark_texts
    )
    return matches.withColumnRenamed("start_pos", "char_pos").drop("end_pos")


def _payment_context(separator: str) -> Column:
    transaction_id, amount, currency = (
        coalesce(value, lit("null"))
        for value in ("transaction_id", plain_number(col("amount")), "currency")
    )
    return concat(
        lit("Transaction "), transaction_id, lit(separator), amount, lit(" "), currency
    )
