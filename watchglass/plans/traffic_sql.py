"""DuckDB reference SQL for the queries in :mod:`watchglass.plans.traffic`."""

from watchglass.plans.inputs_sql import (
    TIMESTAMPED_MENTIONS,
    DAY_MS,
    EVENT_MS,
    HOUR_MS,
    MINUTE_MS,
    WHITESPACE_PATTERN,
    parse_decimal,
    parse_integer,
    parse_json_object,
    normal_name,
    parse_date_ms,
    trim_whitespace,
)

COMPANY_NAME_VARIANTS = f"""
    SELECT {normal_name("spelling")} AS normal_name, sum(c)::BIGINT AS complaint_count, sum(p)::BIGINT AS payment_count,
           count(spelling) AS spelling_count,
           first(spelling ORDER BY spelling IS NULL, c + p DESC, spelling) AS usual_spelling
    FROM (SELECT spelling, sum(c) AS c, sum(1 - c) AS p
          FROM (SELECT company AS spelling, 1 AS c FROM complaints UNION ALL SELECT receiver_name, 0 FROM payments)
          GROUP BY 1)
    GROUP BY 1"""


def _build_dedup_sql(table_name: str, id_column: str) -> str:
    return f"""SELECT * FROM {table_name}
        QUALIFY {id_column} IS NULL OR row_number() OVER (PARTITION BY {id_column} ORDER BY ingest_time, msg_id) = 1"""


COMPANY_SCORECARD = f"""
    SELECT * EXCLUDE (paid), coalesce(paid, 0) AS payment_count,
           1000 * complaint_count / paid AS complaints_per_thousand
    FROM (SELECT {normal_name("company")} AS company, count(*) AS complaint_count,
                 avg(CASE timely_response WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS timely_rate,
                 avg(CASE consumer_disputed WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS dispute_rate,
                 avg(severity_score) AS mean_severity
          FROM ({_build_dedup_sql("complaints", "complaint_id")}) GROUP BY 1)
    LEFT JOIN (SELECT {normal_name("receiver_name")} AS company, count(*) AS paid
               FROM ({_build_dedup_sql("payments", "transaction_id")}) GROUP BY 1) USING (company)
    WHERE company <> ''"""

COMPLAINT_COMPLETENESS = f"""
    SELECT coalesce(submission_channel, '') AS submission_channel, count(*) AS row_count,
           count(*) FILTER (complaint_text <> '') AS with_text,
           count(*) FILTER (concat(complaint_text, specific_issue, issue_type) <> '') AS with_any_issue,
           count(*) FILTER (concat(state_code, zip_code) <> '') AS with_any_place,
           count(*) FILTER ({parse_date_ms("complaint_date")} IS NULL) AS bad_date_count,
           count(*) FILTER ({parse_date_ms("complaint_date")} <> {EVENT_MS} // {DAY_MS} * {DAY_MS}) AS date_mismatch_count
    FROM complaints GROUP BY 1"""

RUNNING_PROFILES = """
    SELECT msg_id, company, count(*) OVER so_far AS complaint_count,
           avg(coalesce(severity_score, 0)) OVER so_far AS average_severity,
           min(epoch_ms(ingest_time)) OVER so_far AS first_seen_ms
    FROM complaints WHERE company IS NOT NULL WINDOW so_far AS (PARTITION BY company ORDER BY ingest_time, msg_id)"""

PAYMENTS_BEFORE_COMPLAINTS = f"""
    SELECT msg_id, complaint_id, event_ms, count(paid_ms) AS payment_count,
           count(*) FILTER (is_suspicious) AS suspicious_count, max(paid_ms) AS last_payment_ms
    FROM (SELECT msg_id, complaint_id, {EVENT_MS} AS event_ms, lower({trim_whitespace("company")}) AS name FROM complaints)
    LEFT JOIN (SELECT {EVENT_MS} AS paid_ms, is_suspicious, lower({trim_whitespace("receiver_name")}) AS payee FROM payments)
        ON name = payee AND paid_ms BETWEEN event_ms - {DAY_MS} AND event_ms
    WHERE name <> '' GROUP BY ALL"""

DEVICE_ATTRIBUTES = """
    SELECT msg_id, split_part(piece, '=', 1) AS attr_key, arg_max(piece[strpos(piece, '=') + 1:], place) AS attr_value
    FROM (SELECT msg_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
          FROM (SELECT msg_id, string_split(device_info, '&') AS pieces FROM payments))
    WHERE contains(piece, '=') GROUP BY ALL"""


def _extract_json_string(json_expr: str, key: str) -> str:
    return f"if(json_type({json_expr}, '{key}') = 'VARCHAR', {json_expr} ->> '{key}', NULL)"


LOCATION_FIELDS = f"""
    SELECT msg_id, body IS NOT NULL AS is_object, coalesce({parse_decimal("body ->> 'lat'")}, 0) AS latitude,
           coalesce({parse_decimal("body ->> 'long'")}, 0) AS longitude,
           coalesce({parse_integer("body ->> 'accuracy'")}, 0) AS accuracy, {_extract_json_string("body", "town")} AS town,
           {_extract_json_string(parse_json_object(_extract_json_string("body", "extra")), "terminal")} AS terminal
    FROM (SELECT msg_id, {parse_json_object("location_data")} AS body FROM payments)"""

PAYMENT_ARCHIVE = f"""
    SELECT msg_id, transaction_id, {EVENT_MS} AS event_ms,
           CASE WHEN timestamp_ms > 0 THEN 'timestamp_ms' WHEN ts_ms > 0 THEN 'ts_ms' ELSE 'ingest_time' END
               AS time_source,
           strftime(make_timestamp_ms(event_ms), '%Y%m%d') AS dt,
           strftime(make_timestamp_ms(event_ms), '%Y-%m-%d %H:%M:%S') AS event_text
    FROM payments"""

UNIQUE_PAYMENTS = f"""
    SELECT msg_id, transaction_id, sender_id, receiver_id, amount, currency, {EVENT_MS} AS event_ms
    FROM ({_build_dedup_sql("payments", "transaction_id")})"""

DAILY_COUNTS = f"""
    SELECT entity, timestamp_ms // {DAY_MS} * {DAY_MS} AS window_start_ms, count(*) AS mention_count
    FROM (FROM ({TIMESTAMPED_MENTIONS})
          QUALIFY max(timestamp_ms) OVER (ORDER BY ingest_time, msg_id)
                  < (timestamp_ms // {DAY_MS} + 1) * {DAY_MS} + {MINUTE_MS})
    GROUP BY ALL"""

FEED_HOURS = f"""
    SELECT feed, epoch_ms(ingest_time) // {HOUR_MS} * {HOUR_MS} AS hour_start_ms, count(*) AS row_count,
           count(*) - count(record_id) AS missing_id_count,
           last(record_id ORDER BY ingest_time, msg_id) AS last_record_id, max(epoch_ms(ingest_time)) AS last_ingest_ms
    FROM (SELECT 'complaints' AS feed, msg_id, ingest_time, complaint_id AS record_id FROM complaints
          UNION ALL SELECT 'entity_updates', msg_id, ingest_time, entity_id FROM entity_updates)
    GROUP BY ALL"""

_NUMBER_PATTERN = r"[0-9]+([.,][0-9]+)*"
_NON_WORD_PATTERN = r"[^\pL\pN_]"


def _make_case_insensitive(pattern: str) -> str:
    return "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in pattern
    )


_CASE_NUMBER_PATTERN = f"(^|{_NON_WORD_PATTERN}){_make_case_insensitive('case number (is )?').replace(' ', f'{WHITESPACE_PATTERN}+')}$"
_UNIT_PATTERN = f"^{WHITESPACE_PATTERN}+{_make_case_insensitive('(pound|minute|hour|day)s?')}($|{_NON_WORD_PATTERN})"

STATED_FACTS = f"""
    SELECT msg_id, start_pos, complaint_id, fact_type, piece AS fact_text,
           if(fact_type = 'CASE_NUMBER', NULL, {parse_decimal("replace(piece, ',', '')")})
               * CASE unit WHEN 'hour' THEN 60 WHEN 'day' THEN 1440 ELSE 1 END AS fact_value,
           right(head, 50) || piece || left(tail, 50) AS context
    FROM (SELECT *, left(complaint_text, start_pos) AS head,
                 substr(complaint_text, start_pos + length(piece) + 1) AS tail,
                 lower(regexp_extract(tail, '{_UNIT_PATTERN}', 1)) AS unit,
                 CASE WHEN regexp_matches(head, '{_CASE_NUMBER_PATTERN}') THEN 'CASE_NUMBER'
                      WHEN unit = 'pound' THEN 'AMOUNT' WHEN unit <> '' THEN 'DURATION' END AS fact_type
          FROM (SELECT *, (sum(length(piece)) OVER (PARTITION BY msg_id ORDER BY place) - length(piece))::INT
                              AS start_pos
                FROM (SELECT * EXCLUDE (pieces), unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
                      FROM (SELECT msg_id, complaint_id, complaint_text,
                                   regexp_extract_all(complaint_text, '{_NUMBER_PATTERN}|[^0-9]+') AS pieces FROM complaints)))
          WHERE regexp_full_match(piece, '{_NUMBER_PATTERN}'))
    WHERE fact_type IS NOT NULL AND regexp_full_match(right(head, 1) || left(tail, 1), '{_NON_WORD_PATTERN}*')"""

UNBEATEN_PAYMENTS = f"""
    WITH used AS (
        SELECT *, count(*) OVER (PARTITION BY day_start_ms, transaction_type, currency) AS group_count
        FROM (SELECT msg_id, ({EVENT_MS}) // {DAY_MS} * {DAY_MS} AS day_start_ms,
                     coalesce(transaction_type, '') AS transaction_type, upper(coalesce(currency, '')) AS currency,
                     transaction_id, receiver_id, amount, coalesce(risk_score, 0) AS risk_score
              FROM payments WHERE amount > 0))
    FROM used a
    WHERE NOT EXISTS (
        FROM used b
        WHERE b.day_start_ms = a.day_start_ms AND b.transaction_type = a.transaction_type AND b.currency = a.currency
              AND b.amount >= a.amount AND b.risk_score >= a.risk_score
              AND (b.amount > a.amount OR b.risk_score > a.risk_score))"""

MONEY_PASSED_ON = f"""
    SELECT party_id, currency, day_start_ms, payment_count, amount_received, amount_sent,
           outcome[2] AS amount_passed, outcome[3] AS peak_balance
    FROM (SELECT party_id, currency, at_ms // {DAY_MS} * {DAY_MS} AS day_start_ms, count(*) AS payment_count,
                 sum(greatest(change, 0)) AS amount_received, sum(greatest(-change, 0)) AS amount_sent,
                 list_reduce(
                     list([change] ORDER BY at_ms, msg_id),
                     lambda so_far, step: [
                         greatest(so_far[1] + step[1], 0),
                         so_far[2] + least(so_far[1], greatest(-step[1], 0)),
                         greatest(so_far[3], so_far[1] + step[1])],
                     [0, 0, 0]::DOUBLE[]) AS outcome
          FROM (SELECT msg_id, unnest([receiver_id, sender_id]) AS party_id, unnest([amount, -amount]) AS change,
                       upper(coalesce(currency, '')) AS currency, {EVENT_MS} AS at_ms
                FROM payments WHERE amount > 0 AND sender_id <> receiver_id)
          GROUP BY 1, 2, 3)
    WHERE outcome[2] > 0"""
