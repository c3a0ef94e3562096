"""The benchmark items and their leaks are made up for the tests."""

import math
import posixpath
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from watchglass.llm.alignment import (
    find_best_chain,
    longest_common_subsequence,
    trim_outlier_matches,
    longest_common_substring,
)
from watchglass.llm.decontamination import LeakThresholds, RetrievalSettings, find_leaks
from watchglass.llm.latent import (
    NUM_FEATURES,
    HALF_PASSAGE_WORDS,
    Passages,
    fit_latent_space,
    compute_idf,
)
from watchglass.llm.texts import tokenize_words

BENCHMARK_SCHEMA = "item_id long, text string"


def embed_in_document(seed, passage):
    return " ".join(
        [
            *words((seed, "before"), 40 + seed % 16),
            *passage,
            *words((seed, "after"), 50),
        ]
    )


def paraphrase_item(item, interval):
    return [
        f"other{index}" if index % interval == 1 else word
        for index, word in enumerate(item)
    ]


@given(st.text("abc", max_size=9), st.text("abc", max_size=14))
@settings(deadline=None)
def test_longest_common_subsequence_matches_reference(item, text):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        return (
            lcs_length(i - 1, j - 1) + 1
            if item[i - 1] == text[j - 1]
            else max(lcs_length(i - 1, j), lcs_length(i, j - 1))
        )

    pairs = longest_common_subsequence(item, text)
    assert len(pairs) == lcs_length(len(item), len(text))
    assert all(item[i] == text[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
    )


@given(st.text("abc", max_size=9), st.text("abcd", max_size=14))
@settings(deadline=None)
def test_longest_common_substring_matches_brute_force(item, text):
    common_substrings = [
        text[start:end]
        for end in range(len(text) + 1)
        for start in range(end + 1)
        if text[start:end] in item
    ]
    pairs = longest_common_substring(item, text)
    assert (
        "".join(item[i] for i, _ in pairs)
        == "".join(text[j] for _, j in pairs)
        == max(common_substrings, key=len)
    )


def test_segments_are_chained_only_in_order_and_across_small_gaps():
    first = [(0, 5), (1, 6), (2, 7)]
    overlapping = [(4, 7), (5, 8), (6, 9)]
    distant = [(9, 90)]
    out_of_order = [(0, 11), (1, 12)]
    assert (
        find_best_chain([distant, overlapping, out_of_order, first, []])
        == first + overlapping[1:]
    )


def test_trims_outlier_matches():
    assert trim_outlier_matches([(0, 0), (1, 20), (2, 21), (4, 23), (5, 50)]) == [
        (1, 20),
        (2, 21),
        (4, 23),
    ]


def test_randomised_svd_matches_exact_singular_values(spark):
    rng = random.Random(0)
    topics = [words(topic, 12) for topic in range(4)]
    texts = [
        " ".join(rng.choices(topics[doc_id % 4], k=25) + words(doc_id + 9, 5))
        for doc_id in range(120)
    ]
    docs = documents(spark, texts).withColumn("weight", lit(1.0))
    tokens = tokenize_words(pa.array(texts))
    features, feature_indices = np.unique(
        (tokens.hashes % NUM_FEATURES).astype(int), return_inverse=True
    )
    distinct_per_half = [
        [*set(indices[:HALF_PASSAGE_WORDS]), *set(indices[HALF_PASSAGE_WORDS:])]
        for indices in feature_indices.reshape(120, 30)
    ]
    counts = np.array(
        [np.bincount(indices, minlength=len(features)) for indices in distinct_per_half]
    )

    idf = compute_idf(docs)
    assert idf[features] == pytest.approx(np.log(122 / ((counts > 0).sum(axis=0) + 1)))
    tfidf = counts * idf[features]
    expected = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), compute_uv=False
    )
    latent = fit_latent_space(docs, idf, features, rank=4).project(Passages.of(tokens))
    assert np.linalg.norm(latent, axis=0) == pytest.approx(expected[:4], rel=1e-3)


def test_cosines_match_latent_space_fitted_on_all_documents(spark):
    rng = random.Random(2)
    vocabulary = [f"word{i}" for i in range(16)]
    texts = [
        vocabulary,
        *(rng.sample(vocabulary[: rng.randrange(4, 17)], 3) for _ in range(2000)),
    ]
    term_presence = np.array([[word in text for word in vocabulary] for text in texts])
    tfidf = term_presence * np.log((len(texts) + 2) / (term_presence.sum(axis=0) + 1))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    item, *_ = texts = [" ".join(text) for text in texts]
    weight = math.sqrt(len(item) / sum(map(len, texts)))
    latent = (
        tfidf
        @ np.linalg.svd(np.vstack([weight * tfidf, tfidf[0]]), full_matrices=False)
        .Vh[:3]
        .T
    )
    expected = np.minimum(latent @ latent[0] / (latent[0] @ latent[0]), 1)

    docs = documents(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, [(0, item)])
    leaks = find_leaks(
        docs,
        benchmark,
        RetrievalSettings(rank=3),
        LeakThresholds(excerpt_words=1, min_words=1),
    )
    assert [row.cosine for row in sorted(leaks.collect())] == pytest.approx(
        expected, abs=1e-4
    )


def test_classifies_leak_kinds_and_handles_edge_cases(spark):
    item = words("item", 30)
    long_item = words("long", 200)
    texts = [
        embed_in_document(0, [f"{word.upper()}," for word in item]),
        embed_in_document(1, paraphrase_item(item, 3)),
        embed_in_document(2, long_item[90:115]),
        embed_in_document(3, item[10:16]),
        embed_in_document(4, random.Random(0).sample(item, len(item))),
        embed_in_document(5, paraphrase_item(item, 7)[:21]),
        generate_text("very long", 200_000) + " " + " ".join(item),
        "Who won?",
        embed_in_document(8, ["who", "won"]),
        None,
        "",
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*enumerate(texts), (7, texts[7])])
    )
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, " ".join(long_item)),
        (3, "who won"),
        (4, None),
        (5, "?"),
    ]
    leaks = sorted(
        find_leaks(
            docs, with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
        ).collect()
    )
    expected = [
        (0, 1, "copy"),
        (1, 1, "paraphrase"),
        (2, 2, "excerpt"),
        (6, 1, "copy"),
        (7, 3, "copy"),
        (7, 3, "copy"),
    ]
    assert [(row.doc_id, row.item_id, row.kind) for row in leaks] == expected
    assert [(leaks[index].first_word, leaks[index].last_word) for index in (0, 3)] == [
        (40, 69),
        (200_000, 200_029),
    ]


def test_finds_short_item_between_repeated_words_with_null_ids(spark):
    item = words("short", 12)
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (None, " ".join(["spam"] * 40 + item + ["spam"] * 40)),
            (1, generate_text(1, 20_000)),
        ],
    )
    leaks = find_leaks(
        docs, table(spark, BENCHMARK_SCHEMA, [(None, " ".join(item))])
    ).collect()
    assert [(row.doc_id, row.item_id, row.first_word) for row in leaks] == [
        (None, None, 40)
    ]


def test_very_long_item_is_scored_over_its_full_length(spark):
    item = words("book", 20_000)
    passages = [
        item[-700:],
        item[9_210:9_223],
        item,
        paraphrase_item(item, 4),
        paraphrase_item(item, 10)[:14_000],
        words(5, 500),
    ]
    docs = documents(
        spark,
        [embed_in_document(doc_id, passage) for doc_id, passage in enumerate(passages)],
    )
    leaks = sorted(
        find_leaks(
            docs, table(spark, BENCHMARK_SCHEMA, [(0, " ".join(item))])
        ).collect()
    )
    assert [(row.doc_id, row.kind, row.has_answer) for row in leaks] == [
        (0, "excerpt", False),
        (1, "excerpt", False),
        (2, "copy", True),
        (3, "paraphrase", True),
    ]
    assert [row.matched_words for row in leaks] == pytest.approx(
        [700, 13, 20_000, 15_000], abs=60
    )
    assert all(row.matched_share == row.matched_words / 20_000 for row in leaks)
    assert (leaks[2].matched_share, leaks[2].first_word, leaks[2].last_word) == (
        1,
        42,
        20_041,
    )


def test_embedded_short_item_is_flagged_only_if_its_words_are_distinctive(spark):
    items = [
        "which river flows through the old capital",
        "who painted starry nights",
        "ka lo mi ne",
    ]
    texts = [
        embed_in_document(doc_id, items[doc_id % 3].split()) for doc_id in range(48)
    ]
    texts += [
        embed_in_document(0, paraphrase_item(items[0].split(), 6)),
        generate_text("plain", 20_000),
    ]
    leaks = find_leaks(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    ).collect()
    assert sorted(row[:3] for row in leaks) == [
        (doc_id, doc_id % 3, "copy") for doc_id in range(48) if doc_id % 3 < 2
    ]


def brute_force_leak_kind(item, text):
    """Classify a leak by running the standard LCS dynamic program over every item-length window of the text."""

    def compute_lcs_ratios(query, windows):
        lcs_lengths = np.zeros((len(windows), len(item) + 1), int)
        for word_hash in map(hash, query):
            lcs_lengths[:, 1:] = np.maximum.accumulate(
                np.maximum(
                    lcs_lengths[:, 1:], lcs_lengths[:, :-1] + (windows == word_hash)
                ),
                axis=1,
            )
        return lcs_lengths[:, -1] / len(query)

    # Prefilter: no window can contain more of the item's words than the full text does.
    if sum(map(set(text).__contains__, item)) >= len(item) / 2:
        windows = np.lib.stride_tricks.sliding_window_view(
            [*map(hash, text)], min(len(item), len(text))
        )
        item_ratios, answer_ratios = (
            compute_lcs_ratios(query, windows)
            for query in (item, item[-math.ceil(len(item) / 4) :])
        )
        if (
            item_ratios.max() >= 0.8
            or np.minimum(item_ratios, answer_ratios).max() >= 0.5
        ):
            return "copy" if item_ratios.max() >= 0.8 else "paraphrase"
    ngram_sets = (
        {tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)}
        for tokens in (item, text)
    )
    return "excerpt" if set.intersection(*ngram_sets) else None


@pytest.mark.parametrize("kind", ["copy", "paraphrase", "excerpt"])
def test_recall_against_brute_force(spark, kind):
    items = [words(("item", item_id), 100) for item_id in range(30)]
    rng = random.Random(1)
    leak_builders = {
        "copy": lambda item: paraphrase_item(item, rng.randrange(7, 40)),
        "paraphrase": lambda item: paraphrase_item(item, 3),
        "excerpt": lambda item: item[rng.randrange(88) :][:13],
    }
    texts = [
        embed_in_document(
            doc_id, leak_builders[kind](items[doc_id % 30]) if doc_id < 300 else []
        )
        for doc_id in range(340)
    ]
    pairs = (
        (doc_id, item_id)
        for doc_id in range(len(texts))
        for item_id in range(len(items))
    )
    expected = {
        (doc_id, item_id, leak_kind)
        for doc_id, item_id in pairs
        if (leak_kind := brute_force_leak_kind(items[item_id], texts[doc_id].split()))
    }
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    leaks = {
        row[:3] for row in find_leaks(documents(spark, texts), benchmark).collect()
    }
    assert {leak[2] for leak in expected} == {kind} and len(expected) == 300
    assert leaks <= expected and len(leaks) >= 0.99 * len(expected)


def test_paraphrased_question_is_flagged_only_with_its_answer(spark):
    question = words("question", 24)
    texts = [
        embed_in_document(0, [*paraphrase_item(question, 3), "forty", "two"]),
        embed_in_document(1, paraphrase_item(question, 3)),
    ]
    benchmark = table(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(0, " ".join(question), "Forty-two")],
    )
    leaks = find_leaks(documents(spark, texts), benchmark).collect()
    assert [(row.doc_id, row.kind) for row in leaks] == [(0, "paraphrase")]


def test_recall_with_several_blocks_and_far_more_items_than_dimensions(spark):
    items = [words(("item", item_id), 12 + item_id % 50) for item_id in range(900)]
    leaked_passages = [
        items[doc_id] if doc_id % 2 else paraphrase_item(items[doc_id], 5)
        for doc_id in range(400)
    ]
    texts = [
        embed_in_document(doc_id, passage)
        for doc_id, passage in enumerate(leaked_passages + [[]] * 200)
    ]
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    leaks = find_leaks(
        documents(spark, texts), benchmark, RetrievalSettings(block_bytes=120_000)
    )
    actual = {(row.doc_id, row.item_id) for row in leaks.collect()}
    expected = {(doc_id, doc_id) for doc_id in range(400)}
    assert {(doc_id, doc_id) for doc_id in range(1, 400, 2)} <= actual <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_blocks_share_one_scan_unless_they_exceed_task_memory_budget(spark):
    items = [words(("item", item_id), 30) for item_id in range(9)]
    docs = documents(
        spark, [embed_in_document(doc_id, item) for doc_id, item in enumerate(items)]
    )
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    for retrieval, expected_scans in (
        (RetrievalSettings(block_bytes=1000), 1),
        (RetrievalSettings(block_bytes=1000, scan_bytes=1), 2),
    ):
        leaks = find_leaks(docs, benchmark, retrieval)
        assert sorted(row[:2] for row in leaks.collect()) == [
            (doc_id, doc_id) for doc_id in range(9)
        ]
        assert (
            len({posixpath.dirname(path) for path in leaks.inputFiles()})
            == expected_scans
        )


def test_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(0, "words")])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, ["words"]), table(spark, BENCHMARK_SCHEMA, [])
        ).collect()
        == []
    )
