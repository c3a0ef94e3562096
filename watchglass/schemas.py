"""Input schemas. Time columns named ``*_ms`` are epoch milliseconds."""

# Every feed row has a message ID and an ingestion time; together they define the ingestion order.
INGEST_FIELDS = "msg_id bigint, ingest_time timestamp"
INGEST_ORDER = ("ingest_time", "msg_id")

PAYMENT_FIELDS = """
    transaction_id string, sender_id string, sender_name string, receiver_id string,
    receiver_name string, amount double, currency string, timestamp_ms bigint, ts_ms bigint,
    transaction_type string, risk_score double, is_suspicious boolean, location_data string,
    merchant_category string, device_info string, ip_address string, card_number_hash string,
    description string"""

COMPLAINT_FIELDS = """
    complaint_id string, complaint_date string, issue_category string, issue_type string,
    specific_issue string, complaint_text string, company string, state_code string,
    zip_code string, submission_channel string, timely_response string, response_status string,
    consumer_disputed string, severity_score double, timestamp_ms bigint, ts_ms bigint"""

MENTION_FIELDS = """
    entity string, entity_type string, char_pos int, context string, timestamp_ms bigint,
    source_type string, source_id string, confidence double, category string"""

ENTITY_FIELDS = """
    entity_id string, entity_name string, entity_type string, risk_level string,
    jurisdiction string, first_seen_date string, is_sanctioned boolean, sanctions_detail string,
    source_name string, aliases array<string>,
    meta_entries array<struct<meta_key: string, meta_value: string>>"""

# One row per line of a text file; line_id increases in read order.
LINE_FIELDS = "line_id bigint, file_name string, line_text string"

TABLE_SCHEMAS = {
    "payments": f"{INGEST_FIELDS}, {PAYMENT_FIELDS}",
    "complaints": f"{INGEST_FIELDS}, {COMPLAINT_FIELDS}",
    "mentions": f"{INGEST_FIELDS}, {MENTION_FIELDS}",
    "entity_updates": f"{INGEST_FIELDS}, {ENTITY_FIELDS}",
    "bus_messages": f"{INGEST_FIELDS}, topic string, msg_key string, payload string",
    "change_log": f"{INGEST_FIELDS}, payload string",
    "card_lines": LINE_FIELDS,
    "complaint_lines": LINE_FIELDS,
    "sanction_lines": f"{LINE_FIELDS}, list_code string",
    "dictionary_lines": f"{LINE_FIELDS}, layout string",
    "watch_terms": """entry_id bigint, added_time timestamp, term string, entity_type string,
        frequency int, list_ref string""",
    "term_lookups": "lookup_id bigint, prefix_text string, type_code int",
}
