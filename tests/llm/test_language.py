import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from watchglass.llm.language import (
    fit_languages,
    identify_languages,
    fit_bits_per_byte_limits,
)

ORDER = 3
TRAINING_TEXTS = {
    language: [generate_text((language, seed), 60, language) for seed in range(5)]
    for language in SYLLABLES
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, text, language)
        for language, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    ignored_rows = [(1, None, "zz"), (2, "", "zz"), (3, "no label", None), rows[0]]
    return fit_languages(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows + ignored_rows)),
        ORDER,
    )


def reference_ppm_bits(training_texts, text):
    """Compute the code length in bits using byte-level PPM with escape method C and exclusion."""

    def iter_byte_contexts(sample):
        data = b"\xff" * ORDER + sample.encode()
        for pos in range(ORDER, len(data)):
            yield data[pos], [data[pos - depth : pos] for depth in range(ORDER, -1, -1)]

    counts = defaultdict(Counter)
    for byte, contexts in (
        pair for sample in training_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = [
        "",
        "k",
        "ka",
        generate_text("new", 30),
        "",
        generate_text("new", 30, "cc"),
        "Unseen 😀 bytes\x00",
        "",
    ]
    expected = [
        [
            reference_ppm_bits(TRAINING_TEXTS[language], text)
            for language in model.languages
        ]
        for text in texts
    ]
    assert model.languages == sorted(SYLLABLES)
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"kal", b"xka", b"xyz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees[0].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_texts(spark, model):
    expected = sorted(SYLLABLES) * 10
    texts = [
        generate_text(doc_id, 4, language) for doc_id, language in enumerate(expected)
    ]
    result = collect_by_id(identify_languages(documents(spark, texts), model))
    assert [result[doc_id].lang_pred for doc_id in range(30)] == expected
    assert all(0.5 < row.score <= 1 for row in result.values())


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = generate_text(1, 20_000) + generate_text(2, 200_000, "bb")
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 = 15 …"),
        (3, mixed_language_text),
        (4, "ka lo"),
        (4, "ka lo"),
        (5, "日本語"),
    ]
    result = sorted(
        identify_languages(
            with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), model
        ).collect()
    )
    assert [tuple(row)[1:] for row in result[:3]] == [("und", 0.0, None)] * 3
    assert [row.lang_pred for row in result[3:6]] == ["bb", "aa", "aa"]
    assert result[6].bits_per_byte > 8


def test_language_ties_are_broken_alphabetically(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(0, "same", "yy"), (1, "same", "xx")])
    predictions = identify_languages(docs, fit_languages(docs))
    assert {(row.lang_pred, row.score) for row in predictions.collect()} == {
        ("xx", 0.5)
    }


def test_training_uses_all_input_texts(spark):
    """The training set is limited only by the size of the input table."""
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(0, letter * 10, "xx") for letter in "abcdef"]
    )
    assert len(fit_languages(docs).trees[0].levels[0].grams) == 6


def test_large_training_set_counts_each_distinct_text_once(spark, either_size):
    corpus = [generate_text(seed, 8) for seed in range(2500)]
    texts_by_language = {"aa": set(corpus), "bb": {corpus[0], *TRAINING_TEXTS["bb"]}}
    rows = [
        (0, text, language)
        for language, texts in texts_by_language.items()
        for text in texts
    ]
    duplicates = [(None, text, "aa") for text in corpus[:300] + corpus[:1] * 200]
    model = fit_languages(table(spark, DOCUMENTS_SCHEMA, rows + duplicates), ORDER)
    texts = [corpus[0], generate_text("new", 200), generate_text("new", 30, "bb")]
    expected = [
        [
            reference_ppm_bits(training_texts, text)
            for training_texts in texts_by_language.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-9
    )


def test_limits_are_calibrated_on_all_non_training_texts(spark, model, either_size):
    training_rows = [
        (0, text, language)
        for language, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    held_out_texts = [generate_text(("new", seed), 40) for seed in range(5)]
    rows = [(None, text, "aa") for text in held_out_texts + held_out_texts[:1] * 9] + [
        (1, "123", "bb"),
        (2, None, "cc"),
        (3, "other", "zz"),
    ]
    median = np.median(
        [
            round(reference_ppm_bits(TRAINING_TEXTS["aa"], text) / len(text), 2)
            for text in held_out_texts
        ]
    )
    limits = fit_bits_per_byte_limits(
        table(spark, DOCUMENTS_SCHEMA, rows + training_rows),
        model,
        table(spark, DOCUMENTS_SCHEMA, training_rows),
    )
    assert limits == pytest.approx({"aa": 1.75 * median, "bb": 8, "cc": 8})


def test_empty_table(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(documents(spark, ["words"]), fit_languages(empty_df))
        .first()
        .lang_pred
        == "und"
    )
