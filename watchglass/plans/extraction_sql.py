"""DuckDB reference SQL for the queries in :mod:`watchglass.plans.extraction`."""

from watchglass.plans.inputs_sql import (
    DAY_MS,
    EVENT_MS,
    HOUR_MS,
    WHITESPACE_PATTERN,
    TERMS,
    tokenize_with_offsets,
    normal_name,
    match_phrases,
)

COMPLAINT_TOPICS = f"""
    SELECT msg_id, coalesce(topic, issue_type, '') AS topic, complaint_id, wording IS NULL AS is_fallback
    FROM complaints LEFT JOIN (VALUES
        ('fees', '(hidden|excessive|unexpected|undisclosed) fee'),
        ('interest_rates', '(high|excessive|undisclosed) interest rate'),
        ('customer_service', '(poor|terrible|inadequate) (service|support|response)'),
        ('account_access', '(unable|difficult|impossible) to access'),
        ('fraud', 'fraud|scam|unauthorized|suspicious'),
        ('data_privacy', 'data breach|privacy violation|personal information')
    ) wordings(topic, wording) ON regexp_matches(regexp_replace(complaint_text, '{WHITESPACE_PATTERN}+', ' ', 'g'), wording, 'i')"""

COMPLAINT_TERM_MATCHES = f"""
    SELECT msg_id, start_pos, end_pos, word AS entity, entity_type, 1.0::DOUBLE AS confidence
    FROM ({tokenize_with_offsets("complaints", "complaint_text")}) JOIN ({TERMS}) ON lower(word) = term_key"""

COMPLAINT_PHRASE_MATCHES = f"""
    SELECT msg_id, term_key AS term, complaint_id, entity_type, word_count
    FROM ({match_phrases("complaints", "complaint_text")}) JOIN complaints USING (msg_id)"""

_AMOUNT = "coalesce(amount::VARCHAR, 'null') || ' ' || coalesce(currency, 'null')"
_TRANSACTION = "'Transaction ' || coalesce(transaction_id, 'null')"

TRANSACTION_MENTIONS = f"""
    SELECT msg_id, 'TRANSACTION' AS category, 0 AS char_pos, receiver_id AS entity, 'MERCHANT' AS entity_type,
           {_TRANSACTION} || ': ' || {_AMOUNT} AS context, {EVENT_MS} AS timestamp_ms
    FROM payments WHERE receiver_id IS NOT NULL
    UNION ALL
    SELECT msg_id, 'TRANSACTION_DESC', start_pos, word, entity_type,
           description[greatest(start_pos - 20, 0) + 1:end_pos + 20], {EVENT_MS}
    FROM ({tokenize_with_offsets("payments", "description")})
    JOIN ({TERMS}) ON lower(word) = term_key JOIN payments USING (msg_id)"""

COMPLAINT_MENTIONS = f"""
    SELECT msg_id, topic AS category, source_type, char_pos, entity, entity_type, context,
           complaint_id AS source_id, event_ms AS timestamp_ms
    FROM ({COMPLAINT_TOPICS}) JOIN (
        SELECT msg_id, 'COMPLAINT' AS source_type, 0 AS char_pos, company AS entity,
               'FINANCIAL_INSTITUTION' AS entity_type, coalesce(issue_type, '') AS context, {EVENT_MS} AS event_ms
        FROM complaints WHERE company IS NOT NULL
        UNION ALL
        SELECT msg_id, 'COMPLAINT_TEXT', start_pos, entity, entity_type,
               complaint_text[greatest(start_pos - 50, 0) + 1:end_pos + 50], {EVENT_MS}
        FROM ({COMPLAINT_TERM_MATCHES}) JOIN complaints USING (msg_id)
    ) USING (msg_id)"""

COMPANY_MENTIONS = f"""
    SELECT * FROM (
        SELECT 'COMPLAINT' AS source_type, msg_id, {normal_name("company")} AS entity, 'COMPANY' AS entity_type,
               complaint_id AS source_id, complaint_text AS context, {EVENT_MS} AS timestamp_ms
        FROM complaints
        UNION ALL
        SELECT 'TRANSACTION', msg_id, {normal_name("receiver_name")}, 'COMPANY', transaction_id,
               {_TRANSACTION} || ' of ' || {_AMOUNT}, {EVENT_MS}
        FROM payments
    ) WHERE entity <> ''"""

DISTINCT_SENDERS = f"""
    SELECT receiver_id, ({EVENT_MS} // {12 * HOUR_MS} + step) * {12 * HOUR_MS} AS window_end_ms,
           count(*) AS payment_count, count(DISTINCT sender_id) AS sender_estimate
    FROM payments, range(1, 15) steps(step) WHERE receiver_id IS NOT NULL GROUP BY ALL"""

MERCHANT_VOLUME_BASELINE = f"""
    SELECT receiver_id, window_end_ms, payment_count, (count(*) OVER past)::INT AS history_size,
           coalesce(avg(payment_count) OVER past, 0) AS baseline,
           if(history_size = 0, 0.5, least(1, payment_count / (2 * baseline))) AS frequency_factor
    FROM ({DISTINCT_SENDERS})
    WINDOW past AS (PARTITION BY receiver_id ORDER BY window_end_ms ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"""

RISKY_WEEKS = f"""
    SELECT entity, window_end_ms, mention_count,
           0.6 * if(usual IS NULL, 0.5, least(1, mention_count / (2 * usual)))
               + 0.4 * least(1, 0.2 * sanctioned::DOUBLE) AS risk_score,
           unnest(opener)
    FROM (SELECT *, avg(mention_count) OVER (
                    PARTITION BY entity ORDER BY window_end_ms ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS usual
          FROM (SELECT entity, (timestamp_ms // {12 * HOUR_MS} + step) * {12 * HOUR_MS} AS window_end_ms,
                       count(*) AS mention_count, count(*) FILTER (entity_type = 'SANCTIONED_ENTITY') AS sanctioned,
                       arg_min(struct_pack(entity_type, category, char_pos, context, timestamp_ms),
                               (timestamp_ms, msg_id, category, char_pos)) AS opener
                FROM ({TRANSACTION_MENTIONS}), range(1, 15) steps(step) GROUP BY ALL))
    WHERE round(risk_score, 9) > 0.3"""


def _build_summaries_sql(keys: str) -> str:
    sort_key = "(timestamp_ms, msg_id, category, source_type, char_pos)"
    return f"""
        SELECT {keys}, timestamp_ms // {DAY_MS} * {DAY_MS} AS window_start_ms, count(*) AS mention_count,
               arg_max(entity_type, {sort_key}) AS entity_type, arg_max(category, {sort_key}) AS last_category,
               'Entity mentioned in ' || count(*) || ' complaints. Latest: '
                   || arg_min(context, (-timestamp_ms, {sort_key})) AS context,
               max(timestamp_ms) AS timestamp_ms, 'COMPLAINT_SUMMARY' AS source_type,
               least(1, log10(1 + count(*)) / 2) AS risk_score
        FROM ({COMPLAINT_MENTIONS}) GROUP BY {keys}, window_start_ms"""


TOPIC_SUMMARIES = f"SELECT * EXCLUDE (last_category) FROM ({_build_summaries_sql('entity, category')})"

ENTITY_SUMMARIES = f"SELECT * RENAME (last_category AS category) FROM ({_build_summaries_sql('entity')})"

EXTRACTED_MENTIONS = f"""
    SELECT entity, entity_type, char_pos, context, timestamp_ms, '' AS source_type, '' AS source_id,
           1.0::DOUBLE AS confidence, category, risk_score
    FROM ({RISKY_WEEKS})
    UNION ALL
    SELECT entity, entity_type, 0, context, timestamp_ms, source_type, '', 1.0, category, risk_score
    FROM ({TOPIC_SUMMARIES})"""

HOURLY_DICTIONARY_MATCHES = f"""
    SELECT msg_id, start_pos, word AS entity, entry_id, entity_type
    FROM ({tokenize_with_offsets("payments", "description")}) JOIN payments USING (msg_id)
    JOIN watch_terms ON lower(word) = lower(term) AND epoch_ms(added_time) <= epoch_ms(ingest_time) // {HOUR_MS} * {HOUR_MS}
    QUALIFY row_number() OVER (PARTITION BY msg_id, start_pos ORDER BY entry_id DESC) = 1"""
