"""DuckDB reference SQL for the queries in :mod:`watchglass.plans.risk`."""

from watchglass.plans.entities_sql import RESOLVED_MENTIONS
from watchglass.plans.extraction_sql import EXTRACTED_MENTIONS
from watchglass.plans.inputs_sql import (
    TIMESTAMPED_MENTIONS,
    DAY_MS,
    EVENT_MS,
    HOUR_MS,
    IS_LISTED,
    MINUTE_MS,
    SANCTIONED_UPDATES,
    level,
)

_SLIDE_MS = 10 * MINUTE_MS


def _build_frequencies_sql(mentions_sql: str) -> str:
    return f"""
        SELECT entity, window_end_ms - {4 * HOUR_MS} AS window_start_ms, window_end_ms,
               count(*) AS mention_count, count(*) / 4 AS hourly_rate
        FROM (SELECT entity, (timestamp_ms // {_SLIDE_MS} + step) * {_SLIDE_MS} AS window_end_ms
              FROM ({mentions_sql}), range(1, 25) steps(step))
        GROUP BY entity, window_end_ms"""


def _build_anomalies_sql(mentions_sql: str, state_ttl_ms: int = 2**62) -> str:
    sessions_sql = f"""
        SELECT *, count(*) FILTER (idle_ms > {state_ttl_ms})
                      OVER (PARTITION BY entity ORDER BY window_end_ms) AS life
        FROM (SELECT *, window_end_ms - lag(window_end_ms) OVER (PARTITION BY entity ORDER BY window_end_ms) AS idle_ms
              FROM ({_build_frequencies_sql(mentions_sql)}))"""
    return f"""
        SELECT entity, window_end_ms - 1 AS timestamp_ms,
               CASE WHEN round(z, 9) > 5 THEN 5 WHEN round(z, 9) > 3.75 THEN 4 ELSE 3 END AS severity,
               ['MEDIUM', 'HIGH', 'VERY HIGH'][severity - 2] AS severity_text, z AS z_score,
               mention_count::DOUBLE AS observed_value, mean AS expected_value,
               100 * (mention_count / mean - 1) AS deviation_pct,
               'Unusual activity detected for entity ' || entity || '. Observed frequency (' || mention_count
                   || ') is ' || trunc(round(z, 9))::BIGINT || ' standard deviations above expected ('
                   || trunc(round(mean, 9))::BIGINT || ').' AS description
        FROM (SELECT *, row_number() OVER recent AS seen, avg(mention_count) OVER recent AS mean,
                     (mention_count - mean) / greatest(stddev_samp(mention_count) OVER recent, 1) AS z
              FROM ({sessions_sql})
              WINDOW recent AS (PARTITION BY entity, life ORDER BY window_end_ms ROWS 167 PRECEDING))
        WHERE seen >= 24 AND round(z, 9) > 2.5"""


def _build_scores_sql(
    mentions_sql: str, complaint_condition: str = "category = 'COMPLAINT'"
) -> str:
    return f"""
        SELECT entity, window_end_ms, n AS mention_count, 1 - exp(-0.05 * n) AS frequency_score,
               is_listed::INT::DOUBLE AS sanction_score, c / n * (1 - exp(-0.1 * c)) AS complaint_score,
               1 - exp(-0.2 * h) AS network_score,
               0.3 * frequency_score + 0.4 * sanction_score + 0.2 * complaint_score + 0.1 * network_score AS score,
               {level("round(score, 9)")} AS risk_level
        FROM (SELECT entity, {IS_LISTED} AS is_listed, (timestamp_ms // {DAY_MS} + 1) * {DAY_MS} AS window_end_ms,
                     count(*) AS n, count(*) FILTER ({complaint_condition}) AS c,
                     count(*) FILTER (regexp_matches(lower(context), 'fraud|sanction|money laundering')) AS h
              FROM ({mentions_sql}) GROUP BY 1, 2, 3)"""


def _alerts(anomalies_sql: str, scores_sql: str) -> str:
    return f"""
        SELECT entity, 'FREQUENCY_ANOMALY' AS alert_type, timestamp_ms, severity, NULL::DOUBLE AS score,
               z_score, observed_value, expected_value, description
        FROM ({anomalies_sql})
        UNION ALL
        SELECT entity, 'HIGH_RISK_ENTITY', window_end_ms,
               CASE WHEN round(score, 9) > 0.9 THEN 5 WHEN round(score, 9) > 0.8 THEN 4 ELSE 3 END, score,
               NULL, NULL, NULL, 'High risk entity detected: ' || entity || ' with score ' || round(score, 9)
        FROM ({scores_sql}) WHERE round(score, 9) > 0.7"""


ENTITY_FREQUENCY = _build_frequencies_sql(TIMESTAMPED_MENTIONS)

FREQUENCY_ANOMALIES = _build_anomalies_sql(TIMESTAMPED_MENTIONS)

ENTITY_RISK_SCORES = _build_scores_sql(TIMESTAMPED_MENTIONS)

RISK_ALERTS = _alerts(FREQUENCY_ANOMALIES, ENTITY_RISK_SCORES)

ALERTS_FROM_RECENT_HISTORY = _alerts(
    _build_anomalies_sql(TIMESTAMPED_MENTIONS, 2 * DAY_MS), ENTITY_RISK_SCORES
)

ENDED_SPELLS = f"""
    SELECT entity, max(timestamp_ms) + {DAY_MS} AS quiet_ms, 'ENTITY_QUIET' AS alert_type,
           min(timestamp_ms) AS first_seen_ms, max(timestamp_ms) AS last_seen_ms, count(*) AS mention_count
    FROM (SELECT *, count(*) FILTER (gap_ms >= {DAY_MS}) OVER (PARTITION BY entity ORDER BY timestamp_ms) AS spell
          FROM (SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY entity ORDER BY timestamp_ms) AS gap_ms
                FROM ({TIMESTAMPED_MENTIONS})))
    GROUP BY entity, spell
    HAVING mention_count >= 10 AND quiet_ms < (SELECT max(timestamp_ms) - {MINUTE_MS} FROM ({TIMESTAMPED_MENTIONS}))"""

BACKFILLED_ALERTS = f"""
    WITH extracted AS MATERIALIZED ({EXTRACTED_MENTIONS})
    {_alerts(_build_anomalies_sql("FROM extracted"), _build_scores_sql("FROM extracted", "source_type LIKE 'COMPLAINT%'"))}"""

ANOMALY_EPISODES = f"""
    SELECT entity, min(timestamp_ms) AS first_alert_ms, max(timestamp_ms) AS last_alert_ms, count(*) AS alert_count,
           max(severity) AS peak_severity, max(z_score) AS peak_z_score, max(observed_value)::BIGINT AS peak_count
    FROM (SELECT *, sum(if(gap < {4 * HOUR_MS}, 0, 1)) OVER (PARTITION BY entity ORDER BY timestamp_ms) AS episode
          FROM (SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY entity ORDER BY timestamp_ms) AS gap
                FROM ({FREQUENCY_ANOMALIES})))
    GROUP BY entity, episode"""

HOURLY_Z_SCORES = f"""
    SELECT entity, hour_start_ms, n AS mention_count, frame_size, mean_count, std_count,
           if(std_count = 0, 0, (n - mean_count) / std_count) AS z_score,
           if(prior_std = 0, if(n > prior_mean, 3, 0), (n - prior_mean) / prior_std) AS prior_z_score
    FROM (SELECT *, len(ring)::INT AS frame_size, list_avg(ring) AS mean_count, list_stddev_pop(ring) AS std_count,
                 coalesce(list_avg(earlier), 0) AS prior_mean, coalesce(list_stddev_pop(earlier), 0) AS prior_std
          FROM (SELECT *, list(n) OVER (in_time ROWS 99 PRECEDING) AS ring,
                       list(n) OVER (in_time ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS earlier
                FROM (SELECT entity, timestamp_ms // {HOUR_MS} * {HOUR_MS} AS hour_start_ms, count(*) AS n
                      FROM ({TIMESTAMPED_MENTIONS}) GROUP BY ALL)
                WINDOW in_time AS (PARTITION BY entity ORDER BY hour_start_ms)))"""

LATE_MENTIONS = f"""
    SELECT msg_id, entity, timestamp_ms, mark - timestamp_ms AS behind_ms,
           len([step FOR step IN range(1, 25) IF (timestamp_ms // {_SLIDE_MS} + step) * {_SLIDE_MS} + {MINUTE_MS} <= mark])::INT
               AS closed_frequency_windows,
           (timestamp_ms // {DAY_MS} + 1) * {DAY_MS} + {MINUTE_MS} <= mark AS day_closed
    FROM (SELECT *, max(timestamp_ms) OVER (
              ORDER BY ingest_time, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM ({TIMESTAMPED_MENTIONS}))
    WHERE mark - timestamp_ms > {MINUTE_MS}"""

TOP_RISK_FACTORS = f"""
    SELECT entity, window_end_ms,
           (row_number() OVER (PARTITION BY entity, window_end_ms ORDER BY round(factor_score, 9) DESC, factor))::INT
               AS rank_no,
           factor, factor_score
    FROM (SELECT entity, window_end_ms, unnest(['FREQUENCY', 'SANCTION', 'COMPLAINT', 'NETWORK']) AS factor,
                 unnest([frequency_score, sanction_score, complaint_score, network_score]) AS factor_score
          FROM ({ENTITY_RISK_SCORES}))
    WHERE round(factor_score, 9) > if(factor = 'SANCTION', 0, 0.3) QUALIFY rank_no <= 3"""

DAILY_TOP_RISK_ENTITIES = f"""
    SELECT window_end_ms,
           (row_number() OVER (PARTITION BY window_end_ms ORDER BY rounded DESC, entity))::INT AS rank_no,
           entity, score, risk_level,
           CASE WHEN rounded > 0.9 THEN 5 WHEN rounded > 0.8 THEN 4 WHEN rounded > 0.7 THEN 3
                WHEN rounded > 0.6 THEN 2 ELSE 1 END AS severity,
           ['VERY LOW', 'LOW', 'MEDIUM', 'HIGH', 'VERY HIGH'][severity] AS severity_text
    FROM (SELECT *, round(score, 9) AS rounded FROM ({ENTITY_RISK_SCORES})) QUALIFY rank_no <= 10"""

RISK_LEVEL_TRANSITIONS = f"""
    SELECT *, if(risk_level = 'HIGH' OR previous_level = 'LOW', 'UP', 'DOWN') AS direction
    FROM (SELECT entity, window_end_ms, risk_level, score, lag(risk_level) OVER in_time AS previous_level,
                 lag(score) OVER in_time AS previous_score, lag(window_end_ms) OVER in_time AS previous_end_ms
          FROM ({ENTITY_RISK_SCORES}) WINDOW in_time AS (PARTITION BY entity ORDER BY window_end_ms))
    WHERE risk_level <> previous_level"""

_ON_TIME_MENTIONS = f"{TIMESTAMPED_MENTIONS} AND epoch_ms(ingest_time) < (timestamp_ms // {DAY_MS} + 1) * {DAY_MS} + {MINUTE_MS}"

RESTATED_SCORES = f"""
    SELECT entity, window_end_ms, whole.mention_count - coalesce(early.mention_count, 0) AS late_count,
           early.score AS first_score, early.risk_level AS first_level,
           whole.score AS final_score, whole.risk_level AS final_level
    FROM ({ENTITY_RISK_SCORES}) whole LEFT JOIN ({_build_scores_sql(_ON_TIME_MENTIONS)}) early USING (entity, window_end_ms)
    WHERE late_count > 0"""

_UNLISTED_SCORE = "0.3 * frequency_score + 0.2 * complaint_score + 0.1 * network_score"
_RANK = "list_position(['LOW', 'MEDIUM', 'HIGH'], {})"

SCORES_AS_THEN_LISTED = f"""
    SELECT *, lag(risk_level) OVER (PARTITION BY entity ORDER BY window_end_ms) AS previous_level,
           CASE sign({_RANK.format("risk_level")} - {_RANK.format("previous_level")})
               WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' END AS direction
    FROM (SELECT * EXCLUDE (rest), (listed_ms IS NOT NULL)::INT::DOUBLE AS sanction_score,
                 rest + 0.4 * sanction_score AS score, {level("round(score, 9)")} AS risk_level
          FROM (SELECT entity, window_end_ms, mention_count, {_UNLISTED_SCORE} AS rest,
                       (SELECT min(epoch_ms(ingest_time)) FROM ({SANCTIONED_UPDATES})
                        WHERE lower(entity_name) = lower(entity) AND epoch_ms(ingest_time) < window_end_ms) AS listed_ms
                FROM ({ENTITY_RISK_SCORES})))"""

LIVE_PROFILES = f"""
    WITH seen AS (SELECT entity, count(*) AS n, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
                  FROM ({TIMESTAMPED_MENTIONS}) GROUP BY 1),
        blamed AS (SELECT company AS entity, count(*) AS c, avg(coalesce(severity_score, 0)) AS severity
                   FROM complaints WHERE company IS NOT NULL GROUP BY 1),
        latest AS (SELECT entity, factor, arg_max(factor_score, window_end_ms) AS factor_score
                   FROM (SELECT *, unnest(['FREQUENCY', 'SANCTION', 'COMPLAINT', 'NETWORK']) AS factor,
                                unnest([frequency_score, sanction_score, complaint_score, network_score])
                                    AS factor_score
                         FROM ({ENTITY_RISK_SCORES}))
                   WHERE round(factor_score, 9) > if(factor = 'SANCTION', 0, 0.3) GROUP BY 1, 2),
        factors AS (SELECT entity, list(struct_pack(factor, factor_score) ORDER BY factor) AS found
                    FROM latest GROUP BY 1)
    SELECT entity, coalesce(n, 0) AS mention_count, coalesce(first_ms, 0) AS first_seen_ms,
           coalesce(last_ms, 0) AS last_seen_ms, coalesce(c, 0) AS complaint_count,
           coalesce(severity, 0) AS average_complaint_severity, {IS_LISTED} AS is_sanctioned,
           coalesce(found, []) AS risk_factors
    FROM (FROM seen FULL JOIN blamed USING (entity)) LEFT JOIN factors USING (entity)"""

_MENTIONS_BY_ENTITY_ID = f"""
    SELECT entity_id AS entity, timestamp_ms, category, context
    FROM ({TIMESTAMPED_MENTIONS}) JOIN ({RESOLVED_MENTIONS}) USING (msg_id) WHERE entity_id IS NOT NULL"""

RISK_REVIEWS = f"""
    SELECT entity_id, entity_name, risk_level AS assigned_level, coalesce(days, 0) AS scored_days,
           coalesce(peak, 0) AS peak_score, {level("round(peak_score, 9)")} AS computed_level,
           coalesce(nullif(risk_level, ''), computed_level) AS effective_level,
           coalesce({_RANK.format("computed_level")} > {_RANK.format("risk_level")}, false) AS is_understated
    FROM (FROM entity_updates WHERE entity_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY ingest_time DESC, msg_id DESC) = 1)
    LEFT JOIN (SELECT entity AS entity_id, count(*) AS days,
                      max({_UNLISTED_SCORE} + if(entity IN (SELECT s.entity_id FROM ({SANCTIONED_UPDATES}) s), 0.4, 0)) AS peak
               FROM ({_build_scores_sql(_MENTIONS_BY_ENTITY_ID)}) GROUP BY 1) USING (entity_id)"""

ALERT_CASES = f"""
    WITH ids AS (SELECT DISTINCT entity, entity_id FROM mentions JOIN ({RESOLVED_MENTIONS}) USING (msg_id)),
        named AS (SELECT entity, alert_type, timestamp_ms FROM ({RISK_ALERTS})
                  UNION ALL SELECT entity, 'SANCTIONED_ENTITY', timestamp_ms FROM mentions WHERE {IS_LISTED}),
        filed AS (SELECT if(entity_id IS NULL, 'NAME', 'ID') AS subject_kind, coalesce(entity_id, entity) AS subject,
                         alert_type, timestamp_ms FROM named JOIN ids USING (entity)
                  UNION ALL
                  SELECT if(receiver_id IS NULL, 'NONE', 'ID'), coalesce(receiver_id, ''), 'SUSPICIOUS_TRANSACTION',
                         {EVENT_MS} FROM payments WHERE is_suspicious OR risk_score > 0.7)
    SELECT *, row_number() OVER (PARTITION BY day_start_ms
                                 ORDER BY len(alert_types) DESC, alert_count DESC, subject_kind, subject) AS rank_no
    FROM (SELECT subject_kind, subject,
                 CASE WHEN timestamp_ms <= 0 THEN 0 WHEN alert_type = 'HIGH_RISK_ENTITY' THEN timestamp_ms - {DAY_MS}
                      ELSE timestamp_ms // {DAY_MS} * {DAY_MS} END AS day_start_ms,
                 count(*) AS alert_count, list_sort(list(DISTINCT alert_type)) AS alert_types,
                 min(timestamp_ms) AS first_alert_ms, max(timestamp_ms) AS last_alert_ms
          FROM filed GROUP BY 1, 2, 3)"""
