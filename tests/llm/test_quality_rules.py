"""The texts, clean and junk, are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from watchglass.llm.quality_rules import (
    BASE_COUNTS,
    CHARACTER_CLASSES,
    QualityRules,
    apply_quality_rules,
)


def split(text):
    return re.findall(r"\S+", text or "", re.ASCII)


def reference_base_counts(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def char_class_distribution(text):
    patterns = [*CHARACTER_CLASSES.values(), "."]
    counts = np.zeros(len(patterns))
    for char, count in Counter(text).items():
        counts[
            next(i for i, pattern in enumerate(patterns) if regex.match(pattern, char))
        ] += count
    return counts / len(text)


def word_distribution(text, vocabulary):
    counts = np.array([split(text).count(word) for word in vocabulary])
    return np.append(counts, len(split(text)) - counts.sum()) / len(split(text))


def js_distance(p, q):
    def entropy(probs):
        return -(probs[probs > 0] * np.log2(probs[probs > 0])).sum()

    return np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)


def test_base_counts_match_brute_force_including_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "🙂", "#<", " ", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    distinct_words = [f"w{i}" for i in range(50)]
    half_repeated = " ".join(distinct_words[:26] + distinct_words[30:43] * 2)
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        " ".join(distinct_words),
        " ".join(distinct_words[1:]),
    ]
    texts += [
        half_repeated,
        half_repeated[3:],
        generate_text("long", 200_000),
        "again " * 200_000,
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*enumerate(texts), (0, texts[0]), (None, texts[0])],
        )
    )
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert [row[name] for name in BASE_COUNTS] == reference_base_counts(
            texts[row.doc_id or 0]
        )
        assert not (row.kept and row.base_failed)
    base_failed_by_id = {row.doc_id: row.base_failed for row in rows}
    assert [base_failed_by_id[doc_id] for doc_id in range(150, 160)] == [True] * 4 + [
        False,
        True,
    ] * 3


def test_repeat_counts_are_exact_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(-1).cast("long"))
    texts = [" ".join(random.Random(seed).choices("abcd", k=40)) for seed in range(20)]
    counts = [
        row.n_repeat_words
        for row in sorted(apply_quality_rules(documents(spark, texts)).collect())
    ]
    assert counts == [reference_base_counts(text)[-1] for text in texts]


def test_js_distances_match_reference(spark, either_size):
    texts = {
        lang: [
            generate_text((lang, doc_id), 100 + 9 * doc_id, lang)
            for doc_id in range(12)
        ]
        for lang in ("aa", "bb")
    }
    rows = [
        (text, language)
        for language, lang_texts in texts.items()
        for text in lang_texts + [lang_texts[0]] * 5
    ]
    result = collect_by_id(
        apply_quality_rules(
            table(
                spark,
                DOCUMENTS_SCHEMA,
                [(doc_id, *row) for doc_id, row in enumerate(rows)],
            )
        )
    )
    for doc_id, (text, language) in enumerate(rows):
        doc_freq = Counter(
            word
            for other in texts[language]
            for word in set(split(other))
            if len(word) <= 6
        )
        doc_freq.update(
            word
            for _ in range(5)
            for word in set(split(texts[language][0]))
            if len(word) <= 6
        )
        vocabulary = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:32]
        mean_class_dist = np.mean(
            [char_class_distribution(other) for other in texts[language]], axis=0
        )
        mean_word_dist = np.mean(
            [word_distribution(other, vocabulary) for other in texts[language]], axis=0
        )
        assert result[doc_id].class_distance == pytest.approx(
            js_distance(char_class_distribution(text), mean_class_dist), abs=1e-7
        )
        assert result[doc_id].word_distance == pytest.approx(
            js_distance(word_distribution(text, vocabulary), mean_word_dist)
        )


def test_reports_rejection_reasons_and_skips_checks_with_insufficient_data(spark):
    rare_words = " ".join(word for word in words("list", 900) if len(word) > 6)
    cases = [
        (generate_text("shout", 300).upper(), "aa", "character classes"),
        ("### ".join(words("marks", 300)), "aa", "character classes"),
        (" ".join(map(str, range(1000, 1300))), "aa", "character classes"),
        (rare_words, "aa", "common words"),
        (generate_text("foreign", 600, "cc"), "aa", "common words"),
        ("buy it now " * 40, "aa", "repetitive"),
        (generate_text("short", 49), "aa", "too short"),
        (" ".join(rare_words.split()[:99]), "aa", None),
        (generate_text("shout", 300).upper(), "too rare", None),
        (generate_text("shout", 300).upper(), None, "character classes"),
    ]
    cases += [
        (
            generate_text(seed, 50 + 7 * seed, ("aa", "cc")[seed % 2]),
            ("aa", "cc")[seed % 2],
            None,
        )
        for seed in range(120)
    ]
    cases += [
        (generate_text(seed, 200, ("aa", "cc")[seed % 2]), None, None)
        for seed in range(20)
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, language) for doc_id, (text, language, _) in enumerate(cases)],
    )
    result = collect_by_id(apply_quality_rules(docs))
    assert [
        (result[doc_id].reason, result[doc_id].kept) for doc_id in sorted(result)
    ] == [(reason, not reason) for *_, reason in cases]
    assert (
        result[7].word_distance,
        result[8].class_distance,
        result[9].word_distance,
    ) == (None, None, None)


def test_empty_table_and_disabled_minimum_thresholds(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
    permissive_rules = QualityRules(
        min_words=0, min_words_to_compare=0, min_documents=1
    )
    docs = table(spark, DOCUMENTS_SCHEMA, [(0, "", "aa"), (1, "ka", "aa")])
    assert [
        row.kept for row in apply_quality_rules(docs, permissive_rules).collect()
    ] == [True, True]
