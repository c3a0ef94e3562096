"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import data_dir, physical_plan
from watchglass.operators.matching import match_phrases, match_words
from watchglass.plans import dictionary, extraction, risk, screening


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        extraction.complaint_mentions,
        dictionary.term_frequency,
        dictionary.prefix_completions,
        screening.payment_screening_as_of,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        physical_plan(query(spark, data_dir("sf0.001"))),
    )


@pytest.mark.parametrize(
    "query",
    [risk.entity_frequency, risk.anomaly_episodes, extraction.merchant_volume_baseline],
)
def test_sliding_windows_pre_aggregate_before_shuffle(spark, query):
    plan = physical_plan(query(spark, data_dir("sf0.001")))
    assert (
        count_shuffles(plan) == 2 and "Expand" not in plan and "partial_count" in plan
    )


def test_frequency_anomalies_prunes_columns_and_pushes_down_filters(spark):
    plan = physical_plan(risk.frequency_anomalies(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<entity:string,timestamp_ms:bigint>" in plan
    assert "GreaterThan(timestamp_ms,0)" in plan


def test_complaint_mentions_scans_complaints_once(spark):
    plan = physical_plan(extraction.complaint_mentions(spark, data_dir("sf0.001")))
    assert len(re.findall(r"ReadSchema: .*complaint_text", plan)) == 1


def test_multi_word_terms_do_not_count_toward_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 50_000})
    terms_df = spark.range(100_000).selectExpr(
        "if(id = 7, 'acme', concat('bank of ', xxhash64(id))) AS term_key"
    )
    matches_df = match_words(
        spark.range(3).selectExpr("id", "'paid to Acme' AS text"), "text", terms_df
    )
    assert count_shuffles(physical_plan(matches_df)) == 0 and matches_df.count() == 3


def test_daily_top_ten_applies_partial_limit_before_shuffle(spark):
    assert re.search(
        r"row_number\(\), 10, Partial",
        physical_plan(risk.daily_top_risk_entities(spark, data_dir("sf0.001"))),
    )


@pytest.mark.parametrize("match", [match_words, match_phrases])
def test_large_dictionary_join_shuffles_only_candidate_words(spark, as_if_large, match):
    texts_df = spark.range(2000).selectExpr(
        "id", "concat('plain', id, ' word', id % 100, ' filler') AS text"
    )
    terms_df = spark.range(0, 50_000, 50).selectExpr("concat('word', id) AS term_key")
    matches_df = match(texts_df, "text", terms_df)
    # The shuffle join reads only the materialized terms and candidates.
    assert "Range" not in physical_plan(matches_df)
    assert (
        spark.read.schema("term_key string").parquet(*matches_df.inputFiles()).count()
        == 1000 + 40
    )
    assert matches_df.count() == 40
