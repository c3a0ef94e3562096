import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from watchglass.llm.cross_entropy import NgramSettings, cross_entropy_difference


def reference_leave_one_out_bits(rows, held_out_index, settings):
    """Yield one row's target and background cross-entropy, using models retrained on all other rows."""
    word_counts = Counter(
        word for _, text, lang in rows if lang == "aa" for word in (text or "").split()
    )
    min_count = max(settings.min_count, settings.min_share * word_counts.total())
    vocabulary = {word for word, count in word_counts.items() if count >= min_count}

    def extract_ngrams(text):
        vocab_tokens = [
            word if word in vocabulary else "?" for word in (text or "").split()
        ]
        tokens = ["$"] * settings.order + vocab_tokens + ["$"]
        ends = range(settings.order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, settings.order + 1)]
            for end in ends
        ]

    training_rows = rows[:held_out_index] + rows[held_out_index + 1 :]
    target = [
        ngrams
        for _, text, lang in training_rows
        if lang == "aa"
        for ngrams in extract_ngrams(text)
    ]
    for training in (
        target,
        [ngrams for _, text, _ in training_rows for ngrams in extract_ngrams(text)],
    ):
        ngram_counts = Counter(ngram for ngrams in training for ngram in ngrams)
        context_counts = Counter(ngram[:-1] for ngrams in training for ngram in ngrams)
        scale, losses = len(target) / len(training), []
        for unigram, *higher_order in extract_ngrams(rows[held_out_index][1]):
            prob = (scale * ngram_counts[unigram] + 1) / (
                len(target) + len(vocabulary) + 2
            )
            for ngram in higher_order:
                prob = (scale * ngram_counts[ngram] + settings.prior * prob) / (
                    scale * context_counts[ngram[:-1]] + settings.prior
                )
            losses.append(-math.log2(prob))
        yield sum(losses) / len(losses)


@pytest.mark.parametrize("order, block_bytes", [(2, 2**20), (3, 300)])
def test_losses_match_leave_one_out_reference(spark, order, block_bytes):
    settings = NgramSettings(order, min_share=0.005, prior=3.0, block_bytes=block_bytes)
    rows = [
        (doc_id, generate_text(doc_id, 5 + 4 * doc_id, language), language)
        for doc_id, language in enumerate(["aa", "aa", "bb"] * 6)
    ]
    rows += [rows[0], (20, "ka lo ka lo ka lo", None), (21, None, "aa"), (22, "", "bb")]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    scores = cross_entropy_difference(docs, col("lang") == "aa", settings).collect()
    result = {row.doc_id: row for row in scores}
    assert len(scores) == len(rows)
    for index, (doc_id, text, _) in enumerate(rows[:-2]):
        target, background = reference_leave_one_out_bits(rows, index, settings)
        assert tuple(result[doc_id])[1:] == pytest.approx(
            (len(text.split()), target, background, target - background)
        )
    assert tuple(result[21])[1:] == tuple(result[22])[1:] == (0, None, None, None)


def test_unlabelled_in_domain_texts_score_lower_regardless_of_length(spark):
    rows = [
        (doc_id, generate_text(doc_id, 3000, language), language)
        for doc_id, language in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (100, generate_text("x", 150_000), None),
        (101, generate_text("y", 200, "bb"), None),
        (102, generate_text("z", 200), None),
    ]
    result = collect_by_id(
        cross_entropy_difference(
            table(spark, DOCUMENTS_SCHEMA, rows, 1), col("lang") == "aa"
        )
    )
    assert result[100].n_words == 150_000
    assert (
        max(result[100].difference, result[102].difference) < 0 < result[101].difference
    )


@pytest.mark.parametrize("shard_blocks", [1000, 3], ids=["one level", "two levels"])
def test_losses_match_reference_with_many_blocks_and_shards(
    spark, as_if_large, shard_blocks
):
    settings = NgramSettings(
        prior=3.0, block_bytes=100, shard_entries=20, shard_blocks=shard_blocks
    )
    rows = [
        (doc_id, generate_text(doc_id, 40, language), language)
        for doc_id, language in enumerate(["aa", "bb"] * 8)
    ]
    result = collect_by_id(
        cross_entropy_difference(
            table(spark, DOCUMENTS_SCHEMA, rows), col("lang") == "aa", settings
        )
    )
    for doc_id, _, _ in rows:
        assert tuple(result[doc_id])[2:4] == pytest.approx(
            tuple(reference_leave_one_out_bits(rows, doc_id, settings))
        )


def test_large_target_vocabulary_retains_rare_words(spark):
    long_text = " ".join(f"w{i}" for i in range(120_000))
    rows = [
        (0, long_text, "aa"),
        (1, long_text, "aa"),
        (2, "w7 w8", None),
        (3, "x7 x8", None),
    ]
    result = collect_by_id(
        cross_entropy_difference(
            table(spark, DOCUMENTS_SCHEMA, rows), col("lang") == "aa"
        )
    )
    assert result[2].target_bits < result[3].target_bits
    assert tuple(result[2])[2:4] == pytest.approx(
        tuple(reference_leave_one_out_bits(rows, 2, NgramSettings()))
    )


def test_table_without_words_gets_null_scores(spark):
    scores = cross_entropy_difference(documents(spark, [None, "", "..."]), lit(True))
    assert [tuple(row)[1:] for row in scores.collect()] == [(0, None, None, None)] * 3


def test_empty_target_and_empty_table(spark):
    scores = cross_entropy_difference(documents(spark, ["a b a", "b"]), lit(False))
    assert [row.difference for row in scores.collect()] == [0, 0]
    assert cross_entropy_difference(documents(spark, []), lit(True)).collect() == []
