"""Parse, audit and merge change data capture (CDC) envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    get,
    isnotnull,
    map_entries,
    posexplode_outer,
    sort_array,
    try_element_at,
    when,
)

from watchglass.functions.arrays import prevent_inlining
from watchglass.functions.json_fields import (
    as_integer,
    as_string,
    as_text_records,
    is_present,
    parse_json_object,
)
from watchglass.operators.ordering import last_per_key
from watchglass.operators.registry import Field, Registration, Registry, TableName
from watchglass.schemas import INGEST_ORDER

OPERATIONS = ("INSERT", "UPDATE", "DELETE")
# Default tables to capture when a job has no registry. All fields are strings, and the first is the primary key.
COMPLIANCE_REGISTRATIONS = [
    Registration(
        "compliance", table, ", ".join(f"{name} string" for name in field_names)
    )
    for table, field_names in {
        "financial_entity": (
            "id",
            "entity_name",
            "entity_type",
            "risk_level",
            "jurisdiction",
        ),
        "financial_transaction": (
            "transaction_id",
            "receiver_id",
            "amount",
            "currency",
            "description",
        ),
        "complaint_record": (
            "complaint_id",
            "company",
            "issue_type",
            "response_status",
            "consumer_disputed",
        ),
    }.items()
]

SCHEMA_CHANGE_REASON = "schema change"
UNREGISTERED_TABLE_REASON = "other database or table"


def parse_envelopes(
    messages: DataFrame,
    registry: Registry | None = None,
    *,
    objects_only: bool = False,
    quoted_ts: bool = False,
) -> DataFrame:
    """Parse each ``payload`` as a CDC envelope, setting ``reason`` if it is rejected.

    With ``objects_only``, any non-object element in ``data`` invalidates the whole envelope. With
    ``quoted_ts``, the commit timestamp may be a string.
    """
    body = parse_json_object(
        "payload", ["database", "table", "type", "ts", "data", "old"]
    )
    envelopes = (
        messages.withColumn("body", prevent_inlining(body))
        .withColumns(
            {
                "database_name": as_string(col("body.database")),
                "table_name": as_string(col("body.table")),
                "op": as_string(col("body.type")),
                "ts_ms": as_integer(col("body.ts"), allow_quoted=quoted_ts),
                "data": as_text_records(col("body.data")),
                "old": as_text_records(col("body.old")),
            }
        )
        .withColumn(
            "key_field", (registry or Registry(COMPLIANCE_REGISTRATIONS)).key_field()
        )
    )
    validation_rules = {
        "not a JSON object": col("body").isNotNull(),
        SCHEMA_CHANGE_REASON: is_present(col("body.data")),
        UNREGISTERED_TABLE_REASON: col("key_field").isNotNull(),
        "unknown type": col("op").isin(*OPERATIONS),
        "bad ts": col("ts_ms").isNotNull(),
        "bad data": (
            forall("data", isnotnull) if objects_only else col("data").isNotNull()
        ),
    }
    errors = (
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in validation_rules.items()
    )
    return envelopes.withColumn("reason", coalesce(*errors)).drop("body")


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Like :func:`explode_row_changes`, but keep rejected and empty envelopes with a null ``row_index``."""
    is_valid = col("reason").isNull()
    return envelopes.select(
        *INGEST_ORDER,
        "database_name",
        "table_name",
        "op",
        "ts_ms",
        "key_field",
        "old",
        "reason",
        when(~is_valid, col("payload")).alias("payload"),
        posexplode_outer(when(is_valid, col("data"))).alias("row_index", "new"),
    ).withColumns(
        {
            "old": get("old", "row_index"),
            "record_key": try_element_at("new", "key_field"),
        }
    )


def explode_row_changes(envelopes: DataFrame) -> DataFrame:
    """Explode valid envelopes into one row per ``data`` element, with ``new`` and ``old`` fields as maps."""
    return (
        flatten_envelopes(envelopes)
        .where(col("row_index").isNotNull())
        .drop("payload", "reason")
    )


def is_from_table(table: TableName) -> Column:
    return (col("database_name") == table[0]) & (col("table_name") == table[1])


def to_typed_changes(changes: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one table's changes with registered fields as typed columns and all fields as sorted arrays."""

    def to_sorted_entries(map_col: str) -> Column:
        return sort_array(
            map_entries(map_col).cast(
                "array<struct<field_name: string, field_value: string>>"
            )
        )

    return changes.select(
        "msg_id",
        "row_index",
        "database_name",
        "table_name",
        "op",
        "ts_ms",
        "record_key",
        to_sorted_entries("new").alias("new_values"),
        to_sorted_entries("old").alias("old_values"),
        *(field.of(col("new")) for field in fields),
    )


def build_field_audit(changes: DataFrame) -> DataFrame:
    """Return one audit row per field changed by an update."""
    return (
        changes.where(col("op") == "UPDATE")
        .select("*", explode("old").alias("field_name", "old_value"))
        .withColumn("new_value", try_element_at("new", "field_name"))
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "msg_id",
            "row_index",
            "field_name",
            "table_name",
            "record_key",
            "old_value",
            "new_value",
            "ts_ms",
        )
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key in commit order.

    Deletes are kept as tombstones so that an older change cannot restore a deleted row.
    """
    return last_per_key(changes, ["record_key"], ["ts_ms", "msg_id", "row_index"])
