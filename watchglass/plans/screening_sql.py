"""DuckDB reference SQL for the queries in :mod:`watchglass.plans.screening`."""

from watchglass.plans.dictionary_sql import SANCTION_LIST_ENTRIES, SANCTIONS_DICTIONARY
from watchglass.plans.inputs_sql import (
    DAY_MS,
    EVENT_MS,
    IS_LISTED,
    SANCTIONED_UPDATES,
    level,
    match_phrases,
    expand_legal_suffixes,
    clean_name,
)
from watchglass.plans.risk_sql import ENTITY_RISK_SCORES

SANCTIONED_ENTITY_ALERTS = f"""
    SELECT msg_id, entity, 'SANCTIONED_ENTITY' AS alert_type, source_id, timestamp_ms,
           if(length(context) > 100,
              '...' || context[greatest(char_pos - 50, 0) + 1:greatest(char_pos + 50, 0)] || '...',
              coalesce(context, '')) AS evidence
    FROM mentions WHERE {IS_LISTED}"""

SUSPICIOUS_TRANSACTION_ALERTS = f"""
    SELECT msg_id, 'SUSPICIOUS_TRANSACTION' AS alert_type, transaction_id, receiver_id AS entity_id,
           coalesce(risk_score, 0) AS risk_score, {level("risk_score")} AS risk_level,
           if(is_suspicious, [{{'factor_type': 'FLAGGED', 'score': 1.0::DOUBLE}}], [])
               || if(risk_score > 0.7, [{{'factor_type': 'HIGH_SCORE', 'score': risk_score}}], []) AS risk_factors,
           {EVENT_MS} AS timestamp_ms
    FROM payments WHERE is_suspicious OR risk_score > 0.7"""

SANCTIONED_TERM_HITS = f"""
    SELECT term_key AS term, count(*) AS payment_count, count(DISTINCT sender_id) AS sender_count,
           min({EVENT_MS}) AS first_ms, max({EVENT_MS}) AS last_ms
    FROM ({match_phrases("payments", "description")}) JOIN payments USING (msg_id)
    WHERE entity_type = 'SANCTIONED_ENTITY' GROUP BY term_key"""

_PAYMENT_PARTIES = f"""
    SELECT *, {EVENT_MS} AS event_ms, unnest(['SENDER', 'RECEIVER']) AS party_role,
           unnest([sender_id, receiver_id]) AS party_id, unnest([receiver_id, sender_id]) AS counterparty_id
    FROM payments"""

PAYMENT_SCREENING_AS_OF = f"""
    SELECT side.msg_id, party_role, party_id, event_ms, entity_name, epoch_ms(listing.ingest_time) AS listed_ms,
           if(event_ms - listed_ms <= {90 * DAY_MS}, 'ACTIVE', 'EXPIRED') AS lookup_status
    FROM ({_PAYMENT_PARTIES}) side JOIN ({SANCTIONED_UPDATES}) listing
        ON party_id = entity_id AND entity_name IS NOT NULL AND epoch_ms(listing.ingest_time) <= event_ms
    QUALIFY row_number() OVER (
        PARTITION BY side.msg_id, party_role ORDER BY listing.ingest_time DESC, listing.msg_id DESC) = 1"""

DEALINGS_BEFORE_LISTING = f"""
    SELECT party_id, counterparty_id, upper(coalesce(currency, '')) AS currency, listed_ms, count(*) AS payment_count,
           round(coalesce(sum(amount) FILTER (party_role = 'SENDER'), 0), 2) AS amount_sent,
           round(coalesce(sum(amount) FILTER (party_role = 'RECEIVER'), 0), 2) AS amount_received,
           max(event_ms) AS last_payment_ms
    FROM ({_PAYMENT_PARTIES}) JOIN (
        SELECT entity_id AS party_id, min(epoch_ms(ingest_time)) AS listed_ms FROM ({SANCTIONED_UPDATES}) GROUP BY 1
    ) USING (party_id)
    WHERE party_id <> counterparty_id AND event_ms < listed_ms GROUP BY 1, 2, 3, 4"""

LISTED_ENTITY_RECORDS = f"""
    SELECT entity_id, entity_name, entity_type, jurisdiction, is_sanctioned, risk_level, list_code AS source_name,
           CASE list_code WHEN 'UKCH' THEN 'UK Companies House Disqualified Director'
               WHEN 'FCDO' THEN 'UK FCDO Sanctions List' ELSE 'UK HMTOFSI Consolidated List' END AS sanctions_detail,
           coalesce(days, 0) AS score_count, peak_score
    FROM (FROM ({SANCTION_LIST_ENTRIES}) QUALIFY line_id = max(line_id) OVER (PARTITION BY entity_id))
    LEFT JOIN (SELECT lower(entity) AS name, count(*) AS days, max(score + 0.4 * (1 - sanction_score)) AS peak_score
               FROM ({ENTITY_RISK_SCORES}) GROUP BY 1) ON name = lower(entity_name)"""

_NAME_KEY = expand_legal_suffixes(
    f"regexp_replace({clean_name('name')}, '[^A-Z0-9 ]', '', 'g')",
    "WHEN 'PLC' THEN 'PUBLIC LIMITED COMPANY'",
)


def _build_name_hits_sql(table_name: str, column: str) -> str:
    return f"""
        SELECT msg_id, '{column}' AS field_name, {_NAME_KEY} AS name_key, {EVENT_MS} AS event_ms
        FROM (SELECT *, {column} AS name FROM {table_name})"""


def _build_text_hits_sql(table_name: str, column: str) -> str:
    return f"""
        SELECT msg_id, '{column}', name_key, {EVENT_MS}
        FROM ({match_phrases(table_name, column, "FROM listed")}) JOIN listed USING (term_key) JOIN {table_name} USING (msg_id)"""


LIST_HITS = f"""
    WITH listed AS MATERIALIZED (
        SELECT *, lower(entity_name) AS term_key FROM ({SANCTIONS_DICTIONARY}) WHERE trim(name_key) <> '')
    SELECT msg_id, field_name, name_key, entity_id, entity_name, entity_type, list_code, event_ms
    FROM ({_build_name_hits_sql("payments", "sender_name")} UNION {_build_name_hits_sql("payments", "receiver_name")}
          UNION {_build_name_hits_sql("complaints", "company")}
          UNION {_build_text_hits_sql("payments", "description")} UNION {_build_text_hits_sql("complaints", "complaint_text")})
    JOIN listed USING (name_key)"""
