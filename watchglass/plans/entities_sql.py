"""DuckDB reference SQL for the queries in :mod:`watchglass.plans.entities`."""

from watchglass.plans.inputs_sql import (
    DAY_MS,
    SANCTIONED_UPDATES,
    parse_decimal,
    parse_integer,
    parse_json_object,
    normal_name,
)

ENTITY_DIMENSIONS = """
    SELECT dimension, entity_id, entity_name, jurisdiction, first_seen_date,
           if(is_listing, NULL, risk_level) AS risk_level,
           if(is_listing, NULL, coalesce(is_sanctioned, false)) AS is_sanctioned,
           arg_max(sanctions_detail, (ingest_time, msg_id)) OVER (PARTITION BY dimension, entity_id)
               AS sanctions_detail,
           if(is_listing, source_name, NULL) AS source_name, epoch_ms(ingest_time) AS updated_ms
    FROM entity_updates JOIN (VALUES
        ('FINANCIAL_INSTITUTION', 'financial_institutions', false),
        ('INDIVIDUAL', 'individuals', false),
        ('SANCTIONED_ENTITY', 'sanctioned_entities', true)
    ) routes(entity_type, dimension, is_listing) USING (entity_type)
    WHERE entity_id || entity_name || jurisdiction || first_seen_date
          || if(is_listing, sanctions_detail || source_name, risk_level) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dimension, entity_id ORDER BY ingest_time DESC, msg_id DESC) = 1"""

SANCTIONED_NAME_SET = f"""
    SELECT lower(entity_name) AS name_lc, min(epoch_ms(ingest_time)) AS first_listed_ms,
           count(DISTINCT entity_id) AS entity_count
    FROM ({SANCTIONED_UPDATES}) WHERE entity_name IS NOT NULL GROUP BY 1"""

_IS_LATEST = "row_number() OVER (PARTITION BY entity_id ORDER BY ingest_time DESC, msg_id DESC) = 1"

SANCTIONED_LOOKUP = f"""
    SELECT entity_id, entity_name, entity_type, source_name, epoch_ms(ingest_time) AS updated_ms,
           updated_ms + {90 * DAY_MS} AS expires_ms
    FROM ({SANCTIONED_UPDATES}) WHERE entity_id || entity_name IS NOT NULL AND updated_ms <= epoch_ms(DATE '2025-04-01')
    QUALIFY {_IS_LATEST} AND expires_ms >= epoch_ms(DATE '2025-04-01')"""

_STATE = "to_json([entity_name, entity_type, risk_level, jurisdiction, is_sanctioned::VARCHAR])"

VERSION_HISTORY = f"""
    SELECT entity_id, (row_number() OVER in_time)::INT AS version_no, entity_name, entity_type, risk_level,
           jurisdiction, is_sanctioned, epoch_ms(ingest_time) AS valid_from_ms,
           lead(epoch_ms(ingest_time)) OVER in_time AS valid_to_ms
    FROM (SELECT * FROM entity_updates WHERE entity_id IS NOT NULL
          QUALIFY {_STATE} IS DISTINCT FROM lag({_STATE}) OVER (PARTITION BY entity_id ORDER BY ingest_time, msg_id))
    WINDOW in_time AS (PARTITION BY entity_id ORDER BY ingest_time, msg_id)"""

RESOLVED_MENTIONS = f"""
    WITH records AS (SELECT * FROM entity_updates WHERE entity_id IS NOT NULL QUALIFY {_IS_LATEST}),
        by_name AS (SELECT {normal_name("entity_name")} AS name, list(entity_id) AS ids FROM records GROUP BY 1),
        by_alias AS (SELECT {normal_name("spelling")} AS name, list(DISTINCT entity_id) AS ids
                     FROM (SELECT entity_id, unnest(aliases) AS spelling FROM records) GROUP BY 1)
    SELECT msg_id,
           CASE WHEN by_name.ids IS NOT NULL THEN 'NAME' WHEN by_alias.ids IS NOT NULL THEN 'ALIAS' ELSE 'NONE' END
               AS match_kind,
           len(coalesce(by_name.ids, by_alias.ids, [])) AS candidate_count,
           if(candidate_count = 1, coalesce(by_name.ids, by_alias.ids)[1], NULL) AS entity_id
    FROM (SELECT msg_id, nullif({normal_name("entity")}, '') AS name FROM mentions)
    LEFT JOIN by_name USING (name) LEFT JOIN by_alias USING (name)"""

UNREGISTERED_ENTITIES = f"""
    SELECT sha256(name) AS entity_id, entity AS entity_name, coalesce(entity_type, 'GENERIC') AS entity_type,
           'MEDIUM' AS risk_level, '' AS jurisdiction,
           strftime(make_timestamp_ms(known_ms), '%Y-%m-%d') AS first_seen_date, false AS is_sanctioned,
           count(*) OVER (PARTITION BY name) AS mention_count
    FROM (SELECT *, {normal_name("entity")} AS name, if(timestamp_ms > 0, timestamp_ms, NULL) AS known_ms FROM mentions)
    JOIN ({RESOLVED_MENTIONS}) USING (msg_id)
    WHERE match_kind = 'NONE' AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY known_ms NULLS LAST, msg_id) = 1"""

_CDC_CHANGES = f"""
    SELECT msg_id, place::INT AS row_index, table_name, op, ts_ms, new ->> key_field AS record_key, new,
           if(json_type(body -> 'old' -> place) = 'OBJECT', body -> 'old' -> place, NULL) AS old
    FROM (SELECT *, body -> 'data' -> place AS new
          FROM (SELECT *, body ->> 'table' AS table_name, body ->> 'type' AS op, (body ->> 'ts')::BIGINT AS ts_ms,
                       unnest(range(json_array_length(body, 'data')::BIGINT)) AS place
                FROM (SELECT DISTINCT msg_id, {parse_json_object("payload")} AS body FROM change_log)
                WHERE (body ->> 'database') = 'compliance' AND json_type(body, 'ts') IN ('BIGINT', 'UBIGINT')))
    JOIN (VALUES ('financial_entity', 'id'), ('financial_transaction', 'transaction_id'),
                 ('complaint_record', 'complaint_id')) known(table_name, key_field) USING (table_name)
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')"""

CHANGED_ROWS = f"""
    SELECT * EXCLUDE (new, old),
           [{{'field_name': k, 'field_value': new ->> k}} FOR k IN list_sort(json_keys(new))] AS new_values,
           [{{'field_name': k, 'field_value': old ->> k}} FOR k IN list_sort(json_keys(old))] AS old_values
    FROM ({_CDC_CHANGES}) QUALIFY bool_and(json_type(new) = 'OBJECT') OVER (PARTITION BY msg_id)"""

ENTITY_REPLICA = f"""
    SELECT record_key, new ->> 'entity_name' AS entity_name, new ->> 'entity_type' AS entity_type,
           new ->> 'risk_level' AS risk_level, new ->> 'jurisdiction' AS jurisdiction, ts_ms
    FROM ({_CDC_CHANGES}) WHERE table_name = 'financial_entity' AND record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY ts_ms DESC, msg_id DESC, row_index DESC) = 1
            AND op <> 'DELETE'"""

FIELD_AUDIT = f"""
    SELECT msg_id, row_index, field_name, table_name, record_key, old ->> field_name AS old_value,
           new ->> field_name AS new_value, ts_ms
    FROM (SELECT *, unnest(json_keys(old)) AS field_name FROM ({_CDC_CHANGES}) WHERE op = 'UPDATE')
    WHERE old_value IS DISTINCT FROM new_value"""

_ROUTED_CHANGES = f"""
    SELECT *, body -> 'data' -> place AS new
    FROM (SELECT *, unnest(range(json_array_length(body, 'data')::BIGINT)) AS place
          FROM (SELECT *, body ->> 'database' AS database_name, body ->> 'table' AS table_name, body ->> 'type' AS op,
                       {parse_integer("(body ->> 'ts')")} AS ts_ms, ingest_time >= '2025-03-16' AS is_later
                FROM (SELECT DISTINCT msg_id, ingest_time, {parse_json_object("payload")} AS body FROM change_log))
          WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND ts_ms IS NOT NULL
                AND (database_name IN ('compliance', 'sandbox')
                     AND table_name IN ('financial_entity', 'financial_transaction', 'complaint_record')
                     OR database_name = 'compliance' AND table_name = 'login_audit' AND is_later))
    QUALIFY bool_and(json_type(new) = 'OBJECT') OVER (PARTITION BY msg_id)"""


def _select_string_fields(table_name: str, *field_names: str) -> str:
    return ", ".join(
        f"if(table_name = '{table_name}', new ->> '{name}', NULL) AS {name}"
        for name in field_names
    )


TYPED_CHANGES = f"""
    SELECT msg_id, place::INT AS row_index, database_name, table_name, op, ts_ms,
           new ->> (CASE table_name WHEN 'financial_transaction' THEN 'transaction_id'
                                    WHEN 'complaint_record' THEN 'complaint_id' ELSE 'id' END) AS record_key,
           {_select_string_fields("financial_entity", "entity_name", "entity_type", "risk_level")},
           if(table_name = 'financial_entity' AND is_later, new ->> 'jurisdiction', NULL) AS jurisdiction,
           {_select_string_fields("financial_transaction", "receiver_id")},
           if(table_name = 'financial_transaction', coalesce({parse_decimal("(new ->> 'amount')")}, 0), NULL) AS amount,
           {_select_string_fields("financial_transaction", "currency", "description")},
           {_select_string_fields("complaint_record", "company", "issue_type", "response_status", "consumer_disputed")},
           if(table_name = 'login_audit', coalesce({parse_integer("(new ->> 'attempts')")}, 0), NULL) AS attempts
    FROM ({_ROUTED_CHANGES})"""

LOOKUP_STAYS = f"""
    SELECT entity_id, min(at_ms) AS added_ms, last(entity_name ORDER BY at_ms, msg_id) AS entity_name,
           last(source_name ORDER BY at_ms, msg_id) AS source_name, count(*) AS listing_count,
           max(at_ms) + {90 * DAY_MS} AS expires_ms,
           if(expires_ms < (SELECT max(epoch_ms(ingest_time)) FROM entity_updates), 'REMOVED', 'ACTIVE')
               AS lookup_status
    FROM (SELECT *, count(*) FILTER (gap_ms > {90 * DAY_MS}) OVER (PARTITION BY entity_id ORDER BY at_ms) AS stay
          FROM (SELECT *, at_ms - lag(at_ms) OVER (PARTITION BY entity_id ORDER BY at_ms) AS gap_ms
                FROM (SELECT *, epoch_ms(ingest_time) AS at_ms FROM ({SANCTIONED_UPDATES}))
                WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL))
    GROUP BY entity_id, stay"""
