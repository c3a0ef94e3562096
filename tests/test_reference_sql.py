"""Compare each query that can be expressed in SQL with its reference SQL run in DuckDB."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, data_dir
from watchglass.plans import (
    dictionary,
    dictionary_sql,
    entities,
    entities_sql,
    extraction,
    extraction_sql,
    intake,
    intake_sql,
    network,
    network_sql,
    risk,
    risk_sql,
    screening,
    screening_sql,
    traffic,
    traffic_sql,
)

REFERENCE_SQL = {
    extraction.complaint_topics: extraction_sql.COMPLAINT_TOPICS,
    extraction.complaint_term_matches: extraction_sql.COMPLAINT_TERM_MATCHES,
    extraction.complaint_phrase_matches: extraction_sql.COMPLAINT_PHRASE_MATCHES,
    extraction.transaction_mentions: extraction_sql.TRANSACTION_MENTIONS,
    extraction.complaint_mentions: extraction_sql.COMPLAINT_MENTIONS,
    extraction.company_mentions: extraction_sql.COMPANY_MENTIONS,
    extraction.merchant_volume_baseline: extraction_sql.MERCHANT_VOLUME_BASELINE,
    extraction.approx_distinct_senders: extraction_sql.DISTINCT_SENDERS,
    extraction.merchant_risk_job: extraction_sql.RISKY_WEEKS,
    extraction.complaint_summary_job: extraction_sql.TOPIC_SUMMARIES,
    extraction.complaint_entity_summary_job: extraction_sql.ENTITY_SUMMARIES,
    extraction.mention_extraction_job: extraction_sql.EXTRACTED_MENTIONS,
    extraction.dictionary_refresh_matching: extraction_sql.HOURLY_DICTIONARY_MATCHES,
    risk.entity_frequency: risk_sql.ENTITY_FREQUENCY,
    risk.frequency_anomalies: risk_sql.FREQUENCY_ANOMALIES,
    risk.anomaly_episodes: risk_sql.ANOMALY_EPISODES,
    risk.hourly_ring_zscores: risk_sql.HOURLY_Z_SCORES,
    risk.late_mention_audit: risk_sql.LATE_MENTIONS,
    risk.entity_risk_scores: risk_sql.ENTITY_RISK_SCORES,
    risk.top_risk_factors: risk_sql.TOP_RISK_FACTORS,
    risk.daily_top_risk_entities: risk_sql.DAILY_TOP_RISK_ENTITIES,
    risk.risk_level_transitions: risk_sql.RISK_LEVEL_TRANSITIONS,
    risk.risk_transition_stream: risk_sql.RISK_LEVEL_TRANSITIONS,
    risk.risk_score_restatement: risk_sql.RESTATED_SCORES,
    risk.risk_alert_job: risk_sql.RISK_ALERTS,
    risk.end_to_end_monitoring_job: risk_sql.BACKFILLED_ALERTS,
    screening.sanctioned_entity_alerts: screening_sql.SANCTIONED_ENTITY_ALERTS,
    screening.suspicious_transaction_alerts: screening_sql.SUSPICIOUS_TRANSACTION_ALERTS,
    screening.sanctioned_term_hits: screening_sql.SANCTIONED_TERM_HITS,
    screening.payment_screening_as_of: screening_sql.PAYMENT_SCREENING_AS_OF,
    screening.new_listing_lookback: screening_sql.DEALINGS_BEFORE_LISTING,
    network.co_occurrence_pairs: network_sql.CO_OCCURRENCE_PAIRS,
    network.relation_strength: network_sql.RELATION_STRENGTH,
    network.relation_dimension_job: network_sql.RELATION_DIMENSION,
    network.entity_profiles: network_sql.ENTITY_PROFILES,
    network.entity_network_components: network_sql.NETWORK_COMPONENTS,
    network.sanction_distance: network_sql.SANCTION_DISTANCE,
    network.entity_identity_clusters: network_sql.IDENTITY_CLUSTERS,
    network.sanctioned_funds_trace: network_sql.FUNDS_TRACE,
    entities.entity_dimension_job: entities_sql.ENTITY_DIMENSIONS,
    entities.sanctioned_name_set: entities_sql.SANCTIONED_NAME_SET,
    entities.sanctioned_lookup_expiry: entities_sql.SANCTIONED_LOOKUP,
    entities.entity_version_history: entities_sql.VERSION_HISTORY,
    entities.mention_entity_resolution: entities_sql.RESOLVED_MENTIONS,
    entities.unregistered_entities: entities_sql.UNREGISTERED_ENTITIES,
    entities.change_log_ingest_job: entities_sql.CHANGED_ROWS,
    entities.change_log_current_state: entities_sql.ENTITY_REPLICA,
    entities.change_log_field_audit: entities_sql.FIELD_AUDIT,
    intake.complaint_file_publish_job: intake_sql.COMPLAINT_FILE_FIELDS,
    intake.sanctions_file_publish_job: intake_sql.SANCTIONS_FILE_FIELDS,
    intake.complaint_file_ingest_job: intake_sql.COMPLAINT_FILE_RECORDS,
    intake.card_file_ingest_job: intake_sql.CARD_PAYMENTS,
    intake.transaction_message_decode: intake_sql.DECODED_TRANSACTIONS,
    intake.complaint_message_decode: intake_sql.DECODED_COMPLAINTS,
    intake.text_message_screening_job: intake_sql.SCREENED_TEXT_MESSAGES,
    dictionary.sanction_list_entries: dictionary_sql.SANCTION_LIST_ENTRIES,
    dictionary.sanctions_dictionary_job: dictionary_sql.SANCTIONS_DICTIONARY,
    dictionary.sanction_list_overlap: dictionary_sql.SANCTION_LIST_OVERLAP,
    dictionary.dictionary_file_load: dictionary_sql.LOADED_DICTIONARY,
    dictionary.dictionary_append_terms: dictionary_sql.EXTENDED_DICTIONARY,
    dictionary.dictionary_type_totals: dictionary_sql.DICTIONARY_TYPE_TOTALS,
    dictionary.dictionary_term_usage: dictionary_sql.DICTIONARY_TERM_USAGE,
    dictionary.term_frequency: dictionary_sql.TERM_FREQUENCY,
    dictionary.prefix_completions: dictionary_sql.PREFIX_COMPLETIONS,
    dictionary.typed_prefix_completions: dictionary_sql.TYPED_PREFIX_COMPLETIONS,
    traffic.company_name_variants: traffic_sql.COMPANY_NAME_VARIANTS,
    traffic.company_complaint_scorecard: traffic_sql.COMPANY_SCORECARD,
    traffic.complaint_completeness: traffic_sql.COMPLAINT_COMPLETENESS,
    traffic.complaint_profile_stream: traffic_sql.RUNNING_PROFILES,
    traffic.complaint_payment_stream_join: traffic_sql.PAYMENTS_BEFORE_COMPLAINTS,
    traffic.device_attributes: traffic_sql.DEVICE_ATTRIBUTES,
    traffic.location_fields: traffic_sql.LOCATION_FIELDS,
    traffic.payment_daily_archive: traffic_sql.PAYMENT_ARCHIVE,
    traffic.payment_dedup_stream: traffic_sql.UNIQUE_PAYMENTS,
    traffic.daily_counts_with_late_drop: traffic_sql.DAILY_COUNTS,
    traffic.feed_progress_log: traffic_sql.FEED_HOURS,
    screening.sanctions_onboarding_job: screening_sql.LISTED_ENTITY_RECORDS,
    screening.list_screening_job: screening_sql.LIST_HITS,
    risk.live_listing_risk_job: risk_sql.SCORES_AS_THEN_LISTED,
    risk.live_entity_profile_job: risk_sql.LIVE_PROFILES,
    risk.entity_risk_review_job: risk_sql.RISK_REVIEWS,
    risk.alert_case_job: risk_sql.ALERT_CASES,
    intake.delivery_reconciliation_job: intake_sql.DELIVERY_ACCOUNTS,
    network.live_network_job: network_sql.RELATIONS_WITH_DEGREES,
    entities.change_log_registry_job: entities_sql.TYPED_CHANGES,
    entities.sanctioned_retention_job: entities_sql.LOOKUP_STAYS,
    risk.quiet_entity_alert_job: risk_sql.ENDED_SPELLS,
    risk.recent_history_alerts: risk_sql.ALERTS_FROM_RECENT_HISTORY,
    traffic.pass_through_job: traffic_sql.MONEY_PASSED_ON,
    traffic.complaint_fact_job: traffic_sql.STATED_FACTS,
    traffic.payment_shortlist_job: traffic_sql.UNBEATEN_PAYMENTS,
    intake.card_peak_minutes: intake_sql.PEAK_MINUTES,
}

# Queries whose plan changes when a key is hot or a lookup table is too large to broadcast.
SIZE_DEPENDENT = [
    extraction.complaint_mentions,
    screening.payment_screening_as_of,
    entities.entity_version_history,
    entities.mention_entity_resolution,
    dictionary.sanction_list_entries,
    dictionary.typed_prefix_completions,
    screening.sanctioned_entity_alerts,
    traffic.complaint_profile_stream,
    traffic.complaint_payment_stream_join,
    extraction.complaint_summary_job,
    risk.alert_case_job,
    network.live_network_job,
]


def compare(spark, query) -> None:
    input_dir = data_dir("sf0.01")
    assert_matches_sql(query(spark, input_dir), REFERENCE_SQL[query], input_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[Callable, Future]:
    """Run the selected comparisons concurrently, since one query on small tables leaves most cores idle."""
    selected = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare, spark, query)
            for query in (i.callspec.params["query"] for i in selected)
        }


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_its_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_query_matches_its_sql_with_large_data_plan(spark, as_if_large, query):
    compare(spark, query)
