"""DuckDB reference SQL for the queries in :mod:`watchglass.plans.network`."""

from watchglass.plans.inputs_sql import (
    TIMESTAMPED_MENTIONS,
    DAY_MS,
    EVENT_MS,
    IS_LISTED,
    SANCTIONED_UPDATES,
    trim_whitespace,
)

CO_OCCURRENCE_PAIRS = f"""
    SELECT a.msg_id AS source_msg_id, b.msg_id AS target_msg_id, a.entity AS source_entity, b.entity AS target_entity,
           'CO_OCCURRENCE' AS relation_type, 1.0::DOUBLE AS strength, a.timestamp_ms // {DAY_MS} * {DAY_MS} AS first_seen_ms,
           first_seen_ms + {DAY_MS} AS last_seen_ms, a.source_id AS contexts
    FROM ({TIMESTAMPED_MENTIONS}) a JOIN ({TIMESTAMPED_MENTIONS}) b ON a.source_id = b.source_id AND a.timestamp_ms // {DAY_MS} = b.timestamp_ms // {DAY_MS}
    WHERE a.source_id <> '' AND [a.timestamp_ms, a.char_pos, a.msg_id] < [b.timestamp_ms, b.char_pos, b.msg_id]"""

RELATION_STRENGTH = f"""
    SELECT source_entity, target_entity, count(*) AS occurrence_count, count(DISTINCT contexts) AS document_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source_entity) AS strength,
           min(first_seen_ms) AS first_seen_ms, max(last_seen_ms) AS last_seen_ms,
           max(last_seen_ms) - min(first_seen_ms) AS duration_ms
    FROM ({CO_OCCURRENCE_PAIRS}) GROUP BY 1, 2"""

RELATION_DIMENSION = f"""
    SELECT source_entity, target_entity, source_entity || ':' || target_entity AS row_key, relation_type, strength,
           1::BIGINT AS occurrence_count, first_seen_ms, last_seen_ms, contexts
    FROM ({CO_OCCURRENCE_PAIRS})
    QUALIFY row_number() OVER (
        PARTITION BY source_entity, target_entity ORDER BY first_seen_ms DESC, contexts DESC) = 1"""

_EDGES = f"""
    SELECT DISTINCT * FROM (
        SELECT unnest([source_entity, target_entity]) AS a, unnest([target_entity, source_entity]) AS b
        FROM ({CO_OCCURRENCE_PAIRS}) WHERE source_entity <> target_entity)"""

_ENTITIES = (
    f"SELECT DISTINCT entity, {IS_LISTED} AS is_listed FROM ({TIMESTAMPED_MENTIONS})"
)

ENTITY_PROFILES = f"""
    SELECT entity, first_seen_ms, last_seen_ms, mention_count, coalesce(degree, 0) AS network_degree,
           {IS_LISTED} AS is_sanctioned, coalesce(complaint_count, 0) AS complaint_count,
           coalesce(severity, 0) AS average_complaint_severity
    FROM (SELECT entity, min(timestamp_ms) AS first_seen_ms, max(timestamp_ms) AS last_seen_ms,
                 count(*) AS mention_count FROM ({TIMESTAMPED_MENTIONS}) GROUP BY 1)
    LEFT JOIN (SELECT a AS entity, count(*) AS degree FROM ({_EDGES}) GROUP BY 1) USING (entity)
    LEFT JOIN (SELECT company AS entity, count(*) AS complaint_count, avg(coalesce(severity_score, 0)) AS severity
               FROM complaints GROUP BY 1) USING (entity)"""

RELATIONS_WITH_DEGREES = f"""
    WITH degrees AS (SELECT a AS entity, count(*) AS degree FROM ({_EDGES}) GROUP BY 1)
    SELECT relations.* EXCLUDE (duration_ms),
           coalesce(s.degree, 0) AS source_degree, coalesce(t.degree, 0) AS target_degree
    FROM ({RELATION_STRENGTH}) relations
    LEFT JOIN degrees s ON s.entity = source_entity LEFT JOIN degrees t ON t.entity = target_entity"""


def _build_connected_components_sql(nodes_sql: str, edges_sql: str) -> str:
    """Build SQL that returns ``(node, is_listed, root)``, where ``root`` is the smallest node ID in the component."""
    return f"""
        WITH RECURSIVE nodes(node, is_listed) AS ({nodes_sql}), links AS MATERIALIZED ({edges_sql}),
            reach(node, root) AS (
                SELECT node, node FROM nodes UNION SELECT b, root FROM reach JOIN links ON a = node WHERE root < b)
        SELECT node, is_listed, min(root) AS root FROM reach JOIN nodes USING (node) GROUP BY ALL"""


NETWORK_COMPONENTS = f"""
    SELECT node AS entity, root AS component, count(*) OVER (PARTITION BY root) AS component_size,
           count(*) FILTER (is_listed) OVER (PARTITION BY root) AS listed_count
    FROM ({_build_connected_components_sql(_ENTITIES, _EDGES)})"""

_IDS = """
    SELECT entity_id, coalesce(bool_or(entity_type = 'SANCTIONED_ENTITY'), false)
    FROM entity_updates WHERE entity_id IS NOT NULL GROUP BY 1"""

_NAMES = f"""
    SELECT DISTINCT entity_id, nullif(lower({trim_whitespace("spelling")}), '') AS name
    FROM (SELECT entity_id, unnest(list_append(aliases, entity_name)) AS spelling FROM entity_updates)"""

_SHARED_NAME_EDGES = f"SELECT DISTINCT x.entity_id AS a, y.entity_id AS b FROM ({_NAMES}) x JOIN ({_NAMES}) y USING (name)"

IDENTITY_CLUSTERS = f"""
    SELECT node AS entity_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size,
           bool_or(is_listed) OVER (PARTITION BY root) AS has_sanctioned
    FROM ({_build_connected_components_sql(_IDS, _SHARED_NAME_EDGES)})"""

SANCTION_DISTANCE = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_EDGES}), found(entity, hops, nearest_listed) USING KEY (entity) AS (
        SELECT entity, 0, entity FROM ({_ENTITIES}) WHERE is_listed
        UNION ALL
        (SELECT b, min(hops) + 1, min(nearest_listed) FROM found JOIN links ON a = entity
         WHERE b NOT IN (SELECT entity FROM recurring.found) GROUP BY b))
    SELECT entity, hops, nearest_listed FROM ({_ENTITIES}) LEFT JOIN found USING (entity)"""

FUNDS_TRACE = f"""
    WITH RECURSIVE origins AS (SELECT entity_id FROM ({SANCTIONED_UPDATES}) WHERE entity_id IS NOT NULL),
        transfers AS MATERIALIZED (
            SELECT sender_id, receiver_id, {EVENT_MS} AS sent_ms FROM payments
            WHERE transaction_type = 'TRANSFER' AND amount > 0 AND receiver_id IS NOT NULL),
        chains(party_id, reached_ms, is_direct) AS (
            SELECT receiver_id, sent_ms, true FROM transfers WHERE sender_id IN (FROM origins)
            UNION
            SELECT receiver_id, sent_ms, false
            FROM chains JOIN transfers ON sender_id = party_id AND sent_ms > reached_ms)
    SELECT party_id, min(reached_ms) AS reached_ms, bool_or(is_direct) AS is_direct
    FROM chains WHERE party_id NOT IN (FROM origins) GROUP BY party_id"""
