"""Tests for the predefined queries, run against the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, size

from tests.llm.corpus import reference_component_ids
from tests.llm.test_embedding_dedup import brute_force_groups
from tests.llm.test_simhash import brute_force_near_pairs, reference_simhash
from tests.support import assert_same_rows, data_dir, connect_duckdb
from watchglass.llm import queries, queries_sql


def sample_rows(name):
    return pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet").to_pylist()


def run_sql(sql):
    connection = connect_duckdb(data_dir("sf0.01"))
    connection.register(
        "documents", pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    )
    return connection.sql(sql).to_arrow_table()


def held_out_accuracy(rows, prediction_col, labels):
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert len(rows) == len(sample_rows("documents")) and all(
        0 <= row.score <= 1 for row in rows
    )
    correct = [
        row[prediction_col] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    return sum(correct) / len(correct)


def test_base_license_phrases_match_sql(spark):
    expected = run_sql(queries_sql.BASE_LICENSE_PHRASES)
    assert_same_rows(
        queries.license_findings(spark, data_dir("sf0.01")).select(
            expected.column_names
        ),
        expected,
    )


def test_source_mix_approximates_sql_targets(spark):
    mix = queries.source_mix(spark, data_dir("sf0.01")).collect()
    sampled_words = Counter()
    assert_same_rows(
        [tuple(row)[:4] for row in mix], run_sql(queries_sql.SOURCE_TARGETS)
    )
    for row in mix:
        assert row.taken <= 3 * row["size"]
        sampled_words[row.source, row.target] += row.taken
    assert all(
        n_words == pytest.approx(target, rel=0.1)
        for (_, target), n_words in sampled_words.items()
    )


def test_held_out_language_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    assert (
        held_out_accuracy(
            queries.document_languages(spark, data_dir("sf0.01")).collect(),
            "lang_pred",
            labels,
        )
        > 0.97
    )


def test_held_out_quality_accuracy(spark):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels")}
    assert (
        held_out_accuracy(
            queries.document_quality(spark, data_dir("sf0.01")).collect(),
            "predicted",
            labels,
        )
        > 0.95
    )


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize(row["text"]) for row in sample_rows("benchmark")]
    texts = {row["doc_id"]: normalize(row["text"]) for row in sample_rows("documents")}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert sum(expected.values()) > 10
    report = queries.benchmark_leaks(spark, data_dir("sf0.01"))
    assert dict(report.select("doc_id", "contaminated").collect()) == expected


def test_spelling_variants_match_sql(spark):
    assert_same_rows(
        queries.spelling_variants(spark, data_dir("sf0.01")),
        run_sql(queries_sql.SPELLING_VARIANTS),
    )


def test_quality_rule_results_match_sql_and_agree_with_labels(spark):
    input_dir = data_dir("sf0.01")
    results_df = queries.quality_rule_results(spark, input_dir)
    assert_same_rows(
        results_df.select(results_df.columns[:7]), run_sql(queries_sql.BASE_RULE_COUNTS)
    )
    labelled_df = results_df.where("NOT base_failed").join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.35


def test_only_documents_with_periodic_runs_are_modified(spark):
    input_dir = data_dir("sf0.01")
    joined_df = queries.document_repetitions(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id"
    )
    outcomes = joined_df.select(
        size("runs") > 0, col("collapsed") != col("text")
    ).distinct()
    assert sorted(map(tuple, outcomes.collect())) == [(False, False), (True, True)]


def test_formatted_chats_contain_every_turn(spark):
    chats = {
        row.conv_id: row
        for row in queries.formatted_chats(spark, data_dir("sf0.01")).collect()
    }
    turns = sample_rows("conversations")
    assert {conv_id: chat.n_turns for conv_id, chat in chats.items()} == Counter(
        turn["conv_id"] for turn in turns
    )
    assert all(turn["text"] in chats[turn["conv_id"]].text for turn in turns)
    assert {chat.roles[-1] for chat in chats.values()} == {"assistant"}


def test_target_similarity_identifies_target_language(spark):
    lang_by_id = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    scores = queries.target_similarity(spark, data_dir("sf0.01")).collect()
    correct = [
        (row.difference < 0) == (lang_by_id[row.doc_id] == "en")
        for row in scores
        if row.n_words >= 50
    ]
    assert len(scores) == len(lang_by_id) and sum(correct) > 0.9 * len(correct)


def test_token_counts_are_bounded_by_pre_token_and_byte_counts(spark):
    byte_counts = {
        row["doc_id"]: len(row["text"].encode()) for row in sample_rows("documents")
    }
    counts = queries.document_tokens(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.n_bytes for row in counts} == byte_counts
    assert all(row.n_pre_tokens <= row.n_tokens <= row.n_bytes + 1 for row in counts)


def test_embedding_duplicates_match_brute_force(spark):
    rows = sorted(sample_rows("embeddings"), key=lambda row: row["vec_id"])
    degrees, roots = brute_force_groups(np.array([row["embedding"] for row in rows]))
    expected = [
        (row["vec_id"], degree, rows[root]["vec_id"])
        for row, degree, root in zip(rows, degrees, roots)
    ]
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir("sf0.01")).drop("kept"), expected
    )


def test_simhash_duplicates_match_brute_force(spark):
    rows = sorted(sample_rows("documents"), key=lambda row: row["doc_id"])
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    roots = reference_component_ids(len(rows), brute_force_near_pairs(fingerprints))
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", rows[root]["doc_id"])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert_same_rows(queries.simhash_duplicates(spark, data_dir("sf0.01")), expected)
