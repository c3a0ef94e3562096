"""DuckDB reference SQL for the queries in :mod:`watchglass.plans.intake`."""

from watchglass.plans.inputs_sql import (
    EVENT_MS,
    split_csv_line,
    parse_csv_records,
    parse_decimal,
    get_csv_field,
    parse_integer,
    parse_json_object,
    normal_name,
    match_phrases,
    parse_date_ms,
)


def _build_field_pairs_sql(source: str) -> str:
    return f"""
        SELECT * FROM (SELECT line_id, line_text, unnest(header) AS field_name, unnest(fields) AS field_value,
                              generate_subscripts(header, 1) AS place FROM ({parse_csv_records(source)}))
        WHERE field_name IS NOT NULL AND field_value IS NOT NULL
        QUALIFY place = max(place) OVER (PARTITION BY line_id, field_name)"""


COMPLAINT_FILE_FIELDS = f"""
    SELECT line_id, field_name, if(field_name = 'company', {normal_name("field_value")}, field_value) AS field_value,
           max(field_value) FILTER (field_name = 'complaint_id') OVER (PARTITION BY line_id) AS msg_key
    FROM ({_build_field_pairs_sql("complaint_lines")})"""

SANCTIONS_FILE_FIELDS = f"""
    SELECT line_id, field_name, field_value,
           coalesce(nullif(max(field_value) FILTER (field_name = 'id') OVER (PARTITION BY line_id), ''),
                    sha256(line_text)) AS record_id
    FROM ({_build_field_pairs_sql("sanction_lines")})"""

COMPLAINT_FILE_RECORDS = f"""
    SELECT line_id, {get_csv_field("complaint_id")} AS complaint_id, {get_csv_field("date")} AS complaint_date,
           {parse_date_ms("complaint_date")} AS timestamp_ms, {normal_name(get_csv_field("company"))} AS company,
           coalesce(fields[list_position(header, 'issue_type') - 1], '') AS issue_category,
           coalesce({get_csv_field("issue_type")}, '') AS issue_type, coalesce({get_csv_field("specific_issue")}, '') AS complaint_text,
           coalesce({get_csv_field("state")}, '') AS state_code
    FROM ({parse_csv_records("complaint_lines")})
    WHERE complaint_id IS NOT NULL AND {get_csv_field("company")} IS NOT NULL AND timestamp_ms IS NOT NULL"""

CARD_PAYMENTS = rf"""
    SELECT * FROM (
        SELECT line_id, f[1] AS transaction_id,
               CASE WHEN regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN epoch_ms(try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) END AS timestamp_ms,
               {normal_name("f[6]")} AS receiver_id, receiver_id AS receiver_name, {parse_decimal("f[5]")} AS amount,
               'GBP' AS currency, 'CARD_PAYMENT' AS transaction_type, f[4] AS merchant_category,
               if(length(f[2]) < 4, '****', 'XXXX-XXXX-XXXX-' || right(f[2], 4)) AS card_number_hash,
               if(f[7] = '', 0, {parse_decimal("f[7]")}) AS latitude, if(f[8] = '', 0, {parse_decimal("f[8]")}) AS longitude,
               to_json({{'lat': latitude, 'long': longitude}})::VARCHAR AS location_data, f[9] = '1' AS is_fraud
        FROM (SELECT line_id, string_split(rtrim(line_text, '|'), '|') AS f FROM card_lines
              QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)))
    WHERE COLUMNS(*) IS NOT NULL"""


def _build_decode_sql(
    topic: str, string_fields: list[str], extra_corrupt_condition: str = "false"
) -> str:
    """Build SQL that deduplicates a topic's messages and parses their JSON ``body`` (null if corrupt) and timestamps."""
    corrupt_conditions = [
        f"json_type(body, '{name}') NOT IN ('NULL', 'VARCHAR')"
        for name in string_fields
    ]
    timestamp_exprs = ("body ->> 'timestamp'", "body ->> 'ts'")
    corrupt_conditions += [
        f"({expr}) IS NOT NULL AND {parse_integer(expr)} IS NULL"
        for expr in timestamp_exprs
    ]
    return f"""
        SELECT msg_id, ingest_time, if({" OR ".join(corrupt_conditions)} OR {extra_corrupt_condition}, NULL, body) AS body,
               {parse_integer("body ->> 'timestamp'")} AS timestamp_ms, {parse_integer("body ->> 'ts'")} AS ts_ms
        FROM (SELECT DISTINCT msg_id, ingest_time, {parse_json_object("payload")} AS body
              FROM bus_messages WHERE topic = '{topic}')"""


_TRANSACTION_STRING_FIELDS = """transaction_id sender_id sender_name receiver_id receiver_name currency transaction_type
    location_data description""".split()
_AMOUNT = parse_decimal("body ->> 'amount'")
_TRANSACTIONS = _build_decode_sql(
    "financial-transactions",
    _TRANSACTION_STRING_FIELDS,
    f"""(body ->> 'amount') IS NOT NULL AND {_AMOUNT} IS NULL
        OR json_type(body, 'is_suspicious') NOT IN ('NULL', 'BOOLEAN')""",
)

DECODED_TRANSACTIONS = f"""
    SELECT msg_id, false AS is_corrupt, body ->> 'transaction_id' AS transaction_id, body ->> 'sender_id' AS sender_id,
           body ->> 'sender_name' AS sender_name, body ->> 'receiver_id' AS receiver_id,
           body ->> 'receiver_name' AS receiver_name, coalesce({_AMOUNT}, 0) AS amount, body ->> 'currency' AS currency,
           body ->> 'transaction_type' AS transaction_type,
           coalesce((body ->> 'is_suspicious') = 'true', false) AS is_suspicious,
           body ->> 'location_data' AS location_data, body ->> 'description' AS description,
           coalesce(timestamp_ms, 0) AS timestamp_ms, coalesce(ts_ms, 0) AS ts_ms
    FROM ({_TRANSACTIONS}) WHERE body IS NOT NULL
    UNION ALL BY NAME
    SELECT msg_id, true AS is_corrupt FROM ({_TRANSACTIONS}) WHERE body IS NULL"""

_COMPLAINT_STRING_FIELDS = """complaint_id complaintId date issue_category issueCategory issue_type issueType complaint_text
    text company state""".split()

DECODED_COMPLAINTS = f"""
    SELECT msg_id, coalesce(body ->> 'complaint_id', body ->> 'complaintId') AS complaint_id,
           body ->> 'date' AS complaint_date,
           coalesce(body ->> 'issue_category', body ->> 'issueCategory') AS issue_category,
           coalesce(body ->> 'issue_type', body ->> 'issueType') AS issue_type,
           coalesce(body ->> 'complaint_text', body ->> 'text') AS complaint_text, body ->> 'company' AS company,
           body ->> 'state' AS state_code, {EVENT_MS} AS event_ms
    FROM ({_build_decode_sql("financial-complaints", _COMPLAINT_STRING_FIELDS)}) WHERE body IS NOT NULL"""

SCREENED_TEXT_MESSAGES = f"""
    WITH accepted AS (
        SELECT msg_id, f[1] AS transaction_id, f[2] AS time_text, f[3] AS account_number, f[4] AS amount_text,
               f[5] AS currency, f[6] AS transaction_type, f[7] AS description
        FROM (SELECT DISTINCT msg_id, {split_csv_line("payload")} AS f FROM bus_messages WHERE topic = 'transaction-text')
        WHERE len(f) >= 7)
    SELECT accepted.*, coalesce(terms, []) AS terms, coalesce(entity_types, []) AS entity_types
    FROM accepted LEFT JOIN (
        SELECT msg_id, list(term_key ORDER BY term_key) AS terms, list(entity_type ORDER BY term_key) AS entity_types
        FROM ({match_phrases("accepted", "description")}) GROUP BY msg_id
    ) USING (msg_id)"""


def _build_reconciliation_sql(
    feed: str, lines_table: str, records_sql: str, id_column: str, amount_expr: str
) -> str:
    return f"""
        SELECT '{feed}' AS feed, file_name, count(*) - 1 AS line_count,
               count(*) - 1 - count(timestamp_ms) AS rejected_count, count(timestamp_ms) AS stored_count,
               count(DISTINCT {id_column}) AS id_count, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
               sum({amount_expr}) AS amount_total
        FROM {lines_table} LEFT JOIN ({records_sql}) USING (line_id) GROUP BY file_name"""


DELIVERY_ACCOUNTS = f"""
    {_build_reconciliation_sql("CARD", "card_lines", CARD_PAYMENTS, "transaction_id", "amount")}
    UNION ALL {_build_reconciliation_sql("COMPLAINT", "complaint_lines", COMPLAINT_FILE_RECORDS, "complaint_id", "NULL::DOUBLE")}"""

PEAK_MINUTES = r"""
    SELECT strftime(at_minute, '%Y%m%d') AS dt, sum(n)::BIGINT AS line_count, count(at_minute) AS active_minutes,
           epoch_ms(first(at_minute ORDER BY n DESC, at_minute)) AS peak_minute_ms,
           max(n) FILTER (at_minute IS NOT NULL) AS peak_line_count
    FROM (SELECT try_strptime(regexp_extract(stated, '^(\d{4}-\d\d-\d\d \d\d:\d\d)(:|$)', 1), '%Y-%m-%d %H:%M')
                     AS at_minute, count(*) AS n
          FROM (SELECT split_part(line_text, '|', 3) AS stated FROM card_lines
                QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name))
          GROUP BY 1)
    GROUP BY 1"""
