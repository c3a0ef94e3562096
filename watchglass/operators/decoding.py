"""Decode raw messages. ``reason`` is null for valid messages and describes the error otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from watchglass.functions.arrays import prevent_inlining
from watchglass.functions.delimited import comma_fields
from watchglass.functions.json_fields import as_type, is_present, parse_json_object
from watchglass.messages import MessageFormat
from watchglass.operators.matching import match_phrases

# The fields of a comma-separated transaction message, by position.
TEXT_FIELDS = (
    "transaction_id",
    "time_text",
    "account_number",
    "amount_text",
    "currency",
    "transaction_type",
    "description",
)


def decode_json(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Parse the JSON ``payload`` into the format's columns; missing fields are null. Supports streaming."""
    candidates_by_column = {
        field.name: {
            name: as_type(col("body")[name], field.dataType.simpleString())
            for name in message_format.json_names(field.name)
        }
        for field in message_format.schema
    }
    values_by_name = {
        name: value
        for candidates in candidates_by_column.values()
        for name, value in candidates.items()
    }
    type_errors = (
        when(is_present(col("body")[name]) & value.isNull(), f"bad {name}")
        for name, value in values_by_name.items()
    )
    return (
        messages.withColumn(
            "body", prevent_inlining(parse_json_object("payload", values_by_name))
        )
        .withColumns(
            {
                column: coalesce(*candidates.values())
                for column, candidates in candidates_by_column.items()
            }
        )
        .withColumn(
            "reason",
            coalesce(when(col("body").isNull(), "not a JSON object"), *type_errors),
        )
        .drop("body")
    )


def decode_text(messages: DataFrame) -> DataFrame:
    """Split comma-separated transaction messages into columns and add ``field_count``."""
    field_count = coalesce(array_size("fields"), lit(0))
    return (
        messages.withColumn("fields", comma_fields("payload", trimmed=False))
        .withColumns(
            {name: get("fields", index) for index, name in enumerate(TEXT_FIELDS)}
        )
        .withColumns(
            {
                "field_count": field_count,
                "reason": when(field_count < len(TEXT_FIELDS), "too few fields"),
            }
        )
        .drop("fields")
    )


def screen_descriptions(transactions: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the dictionary phrases matched in each decoded message's description, along with their entity types."""
    descriptions = transactions.select("msg_id", "description")
    matches = (
        match_phrases(
            descriptions, "description", terms.select("term_key", "entity_type")
        )
        .groupBy("msg_id")
        .agg(sort_array(collect_list(struct("term_key", "entity_type"))).alias("found"))
    )
    return transactions.join(matches, "msg_id", "left").select(
        "msg_id",
        *TEXT_FIELDS,
        coalesce("found.term_key", array()).alias("terms"),
        coalesce("found.entity_type", array()).alias("entity_types"),
    )
