"""Screening of mentions and payments against sanctioned parties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    struct,
    upper,
    when,
)

from watchglass.functions.entity_types import SANCTIONED
from watchglass.functions.names import trim_and_lowercase_name, list_name_key
from watchglass.functions.text import null_to_empty
from watchglass.functions.times import event_ms, ingest_ms
from watchglass.operators.entities import LOOKUP_TTL_MS, listings, filter_sanctioned
from watchglass.operators.matching import match_phrases
from watchglass.operators.ordering import running_max, ordered_scan
from watchglass.operators.similarity import fuzzy_join_names
from watchglass.operators.skew import lookup_join

# Payment and complaint fields to screen: those containing a single party name, and those containing free text.
NAME_FIELDS = ("sender_name", "receiver_name", "company")
TEXT_FIELDS = ("description", "complaint_text")


def get_sanctioned_names(entity_updates: DataFrame) -> DataFrame:
    """Return every name under which an entity has been sanctioned, lowercased as ``name_lc``."""
    return (
        filter_sanctioned(entity_updates)
        .select(lower("entity_name").alias("name_lc"))
        .dropna()
        .distinct()
    )


def flag_sanctioned(df: DataFrame, sanctioned_names: DataFrame) -> DataFrame:
    """Add an ``is_listed`` flag. Expects few rows per ``entity``. Supports streaming."""
    flags = sanctioned_names.select("name_lc", lit(True).alias("is_listed"))
    joined = df.withColumn("name_lc", lower("entity")).join(flags, "name_lc", "left")
    return joined.withColumn("is_listed", col("is_listed").isNotNull()).drop("name_lc")


def aggregate_term_hits(
    payments: DataFrame, terms: DataFrame, entity_type: str = SANCTIONED
) -> DataFrame:
    """For each dictionary term of the given type, aggregate the payments whose description contains it."""
    texts = payments.select(
        "msg_id", "sender_id", event_ms().alias("event_ms"), "description"
    )
    hits = match_phrases(
        texts,
        "description",
        terms.where(col("entity_type") == entity_type).select("term_key"),
    )
    return hits.groupBy(col("term_key").alias("term")).agg(
        count("*").alias("payment_count"),
        count_distinct("sender_id").alias("sender_count"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )


def screened_fields(messages: DataFrame) -> DataFrame:
    """Unpivot payments or complaints to one row per non-null name or text ``value``. Supports streaming."""
    columns = [
        name for name in (*NAME_FIELDS, *TEXT_FIELDS) if name in messages.columns
    ]
    events = messages.withColumn("event_ms", event_ms())
    return events.unpivot(
        ["msg_id", "ingest_time", "event_ms"], columns, "field_name", "value"
    ).dropna(subset="value")


def list_hits(fields: DataFrame, merged_lists: DataFrame) -> DataFrame:
    """Match fields to sanctions list entries: name fields by exact name key, and text fields by phrase."""
    entries = merged_lists.where(col("name_key").rlike("[A-Z0-9]"))
    values = fields.drop("ingest_time")
    is_text = col("field_name").isin(*TEXT_FIELDS)
    name_keys = (
        values.where(~is_text)
        .withColumn("name_key", list_name_key("value"))
        .drop("value")
    )
    phrase_hits = match_phrases(
        values.where(is_text),
        "value",
        entries.withColumn("term_key", lower("entity_name")),
    )
    return lookup_join(name_keys, entries, ["name_key"]).unionByName(
        phrase_hits.drop("term_key", "word_count")
    )


def find_fuzzy_matches(payments: DataFrame, entity_updates: DataFrame) -> DataFrame:
    """Return receiver names within edit distance 2 of a sanctioned name, with their payment counts."""
    receivers = payments.groupBy(
        trim_and_lowercase_name("receiver_name").alias("receiver_key")
    ).agg(count("*").alias("payment_count"))
    sanctioned = (
        filter_sanctioned(entity_updates)
        .select(trim_and_lowercase_name("entity_name").alias("listed_key"))
        .distinct()
    )
    matches = fuzzy_join_names(receivers, "receiver_key", sanctioned, "listed_key")
    return matches.select("receiver_key", "listed_key", "distance", "payment_count")


def screen_as_of(
    payments: DataFrame, entity_updates: DataFrame, lifetime_ms: int = LOOKUP_TTL_MS
) -> DataFrame:
    """Return each sender or receiver already listed at payment time, with its latest listing as of that time.

    The as-of join unions listings and payments into one timeline per party, so the cost for a party
    is the sum of its listing and payment counts rather than their product.
    """
    listing_events = listings(entity_updates).select(
        col("entity_id").alias("party_id"),
        ingest_ms().alias("event_ms"),
        struct(ingest_ms().alias("listed_ms"), "msg_id", "entity_name").alias(
            "listing"
        ),
    )
    payment_parties = _explode_payment_parties(payments).select(
        "party_id", "event_ms", "party_role", "msg_id"
    )
    candidates = lookup_join(
        payment_parties,
        listing_events.select("party_id").distinct(),
        ["party_id"],
        "left_semi",
    )
    # Listings have a null role and nulls sort first, so a listing precedes payments in the same millisecond.
    timeline = ordered_scan(
        candidates.unionByName(listing_events, allowMissingColumns=True),
        ["party_id"],
        ["event_ms", "party_role", "msg_id"],
    )
    screened = timeline.before(known=running_max(col("listing"))).rows()
    is_active = col("event_ms") <= col("known.listed_ms") + lifetime_ms
    return screened.where(
        col("party_role").isNotNull() & col("known").isNotNull()
    ).select(
        "msg_id",
        "party_role",
        "party_id",
        "event_ms",
        "known.entity_name",
        "known.listed_ms",
        when(is_active, "ACTIVE").otherwise("EXPIRED").alias("lookup_status"),
    )


def aggregate_pre_listing_payments(
    payments: DataFrame, entity_updates: DataFrame
) -> DataFrame:
    """Aggregate each sanctioned party's payments before its first listing, by counterparty and currency."""
    first_listings = (
        filter_sanctioned(entity_updates)
        .groupBy(col("entity_id").alias("party_id"))
        .agg(F.min(ingest_ms()).alias("listed_ms"))
    )
    payment_parties = _explode_payment_parties(
        payments.where(col("sender_id") != col("receiver_id"))
    ).select(
        "party_id",
        "party_role",
        "counterparty_id",
        "event_ms",
        "amount",
        upper(null_to_empty("currency")).alias("currency"),
    )

    def sum_amount_for_role(role: str) -> Column:
        return F.round(
            coalesce(F.sum(when(col("party_role") == role, col("amount"))), lit(0.0)), 2
        )

    return (
        lookup_join(payment_parties, first_listings, ["party_id"])
        .where(col("event_ms") < col("listed_ms"))
        .groupBy("party_id", "counterparty_id", "currency", "listed_ms")
        .agg(
            count("*").alias("payment_count"),
            sum_amount_for_role("SENDER").alias("amount_sent"),
            sum_amount_for_role("RECEIVER").alias("amount_received"),
            F.max("event_ms").alias("last_payment_ms"),
        )
    )


def _explode_payment_parties(payments: DataFrame) -> DataFrame:
    def build_party(role: str, party: str, counterparty: str) -> Column:
        return struct(
            lit(role).alias("party_role"),
            col(party).alias("party_id"),
            col(counterparty).alias("counterparty_id"),
        )

    parties = array(
        build_party("SENDER", "sender_id", "receiver_id"),
        build_party("RECEIVER", "receiver_id", "sender_id"),
    )
    return payments.select("*", event_ms().alias("event_ms"), inline(parties))
