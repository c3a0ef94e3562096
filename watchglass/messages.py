"""Formats of the JSON messages exchanged between jobs, and their field-to-column mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from watchglass import schemas

TRANSACTION_TOPIC = "financial-transactions"
COMPLAINT_TOPIC = "financial-complaints"
TRANSACTION_TEXT_TOPIC = "transaction-text"
SANCTIONS_TOPIC = "sanctions"
MENTION_TOPIC = "entity-mentions"
ALERT_TOPIC = "entity-risk-alerts"
SCORE_TOPIC = "entity-risk-scores"
LIST_HIT_TOPIC = "sanctions-list-hits"
FACT_TOPIC = "complaint-facts"
PAYMENT_DAY_TOPIC = "payment-day-summaries"
ACCOUNT_DAY_TOPIC = "account-day-findings"


@dataclass(frozen=True)
class MessageFormat:
    """A message's DDL schema, key column and JSON field aliases (``spellings``).

    If a column has several aliases, the first is used on write and all are accepted on read.
    """

    columns: str
    key: str
    spellings: Mapping[str, tuple[str, ...]]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def json_names(self, column: str) -> tuple[str, ...]:
        return self.spellings.get(column, (column,))

    def plus(self, columns: str) -> MessageFormat:
        return replace(self, columns=f"{self.columns}, {columns}")

    def only(self, *names: str) -> MessageFormat:
        schema = self.schema
        selected_columns = (
            f"{name} {schema[name].dataType.simpleString()}" for name in names
        )
        return replace(self, columns=", ".join(selected_columns))


_TIMESTAMP_ALIASES = {"timestamp_ms": ("timestamp",), "ts_ms": ("ts",)}

PAYMENT = MessageFormat(schemas.PAYMENT_FIELDS, "transaction_id", _TIMESTAMP_ALIASES)

COMPLAINT = MessageFormat(
    schemas.COMPLAINT_FIELDS,
    "complaint_id",
    {
        **_TIMESTAMP_ALIASES,
        "complaint_id": ("complaint_id", "complaintId"),
        "complaint_date": ("date",),
        "issue_category": ("issue_category", "issueCategory"),
        "issue_type": ("issue_type", "issueType"),
        "complaint_text": ("complaint_text", "text"),
        "state_code": ("state",),
    },
)

ENTITY = MessageFormat(
    schemas.ENTITY_FIELDS,
    "entity_id",
    {"entity_id": ("id",), "source_name": ("source",)},
)

MENTION = MessageFormat(
    schemas.MENTION_FIELDS,
    "entity",
    {
        **_TIMESTAMP_ALIASES,
        "entity_type": ("entityType",),
        "char_pos": ("position",),
        "source_type": ("sourceType",),
        "source_id": ("sourceId",),
        "risk_score": ("riskScore",),
        "mention_count": ("mentionCount",),
        "window_start_ms": ("windowStart",),
        "window_end_ms": ("windowEnd",),
    },
)

# A single mention representing all mentions of its entity in one window.
SCORED_MENTION = MENTION.plus(
    "risk_score double, mention_count bigint, window_start_ms bigint, window_end_ms bigint"
)

_ALERT_ALIASES = {
    **_TIMESTAMP_ALIASES,
    "alert_type": ("alertType",),
    "z_score": ("zScore",),
    "observed_value": ("observedValue",),
    "expected_value": ("expectedValue",),
    "source_id": ("sourceId",),
    "transaction_id": ("transactionId",),
    "entity_id": ("entityId",),
    "risk_score": ("riskScore",),
    "risk_level": ("riskLevel",),
    "risk_factors": ("riskFactors",),
}

RISK_ALERT = MessageFormat(
    """entity string, alert_type string, timestamp_ms bigint, severity int, score double,
    z_score double, observed_value double, expected_value double, description string""",
    "entity",
    _ALERT_ALIASES,
)

SANCTION_ALERT = MessageFormat(
    "entity string, alert_type string, source_id string, timestamp_ms bigint, evidence string",
    "entity",
    _ALERT_ALIASES,
)

TRANSACTION_ALERT = MessageFormat(
    """alert_type string, transaction_id string, entity_id string, risk_score double,
    risk_level string, risk_factors array<struct<factor_type: string, score: double>>,
    timestamp_ms bigint""",
    "transaction_id",
    _ALERT_ALIASES,
)

DAILY_SCORE = MessageFormat(
    """entity string, window_end_ms bigint, mention_count bigint, listed_ms bigint, sanction_score double,
    score double, risk_level string, previous_level string, direction string""",
    "entity",
    {},
)

LIST_HIT = MessageFormat(
    """source_msg_id bigint, field_name string, name_key string, entity_id string, entity_name string,
    entity_type string, list_code string, event_ms bigint""",
    "entity_id",
    {},
)


def alert_format(columns: str) -> MessageFormat:
    """Build an alert format keyed by ``entity``, with the same JSON aliases as other alerts on the topic."""
    return MessageFormat(columns, "entity", _ALERT_ALIASES)
